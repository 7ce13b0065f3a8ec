"""A toxicity classifier trained by weak supervision.

1. Labelled documents, if there are any, extend the built-in lexicons.
2. Labeling functions run on every document, and a label model learns their accuracies and correlations from the
   vote counts.
3. A linear classifier over hashed words, votes and abuse scores is trained on the label model's posterior labels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.llm.batches import (
    to_list_array,
    lists_to_matrix,
    matrix_to_lists,
    deduplicate_pairs,
    get_list_lengths,
    map_text_batches,
    make_text_udf,
)
from wattloom.llm.frames import sample_by_hash, sanitize_text, select_id_and_text
from wattloom.llm.label_model import LabelModel
from wattloom.llm.lexicons import MiningLimits, Words, mine_terms
from wattloom.llm.logistic import Features, fit_logistic, sigmoid
from wattloom.llm.toxicity_voters import (
    ABUSIVE_TERMS,
    LABELING_FUNCTIONS,
    apply_labeling_functions,
)
from wattloom.workspace import materialize

_WORD_BUCKETS = 1 << 17
_N_DENSE_FEATURES = 1 + len(LABELING_FUNCTIONS) + 3
_SIGNAL_PENALTY, _WORD_PENALTY = 0.05, 1.0
_VOTE_BITS = 1 << np.arange(len(LABELING_FUNCTIONS))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model: the mined terms, the fitted label model and the classifier weights."""

    mined_terms: tuple[str, ...]
    label_model: LabelModel
    weights: np.ndarray

    def score_text(self, text_col: str = "text") -> Column:
        """Return the probability that the full text is toxic. Null is treated as empty and scores like clean text."""
        mined_terms = self.mined_terms
        weights = self.weights

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _build_design_matrix(
                        *_extract_features(texts, mined_terms)
                    ).margins(weights)
                )
            )

        return make_text_udf(predict, "double")(sanitize_text(text_col))

    def score(
        self, documents: DataFrame, key_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row, including rows with null or duplicate keys."""
        return documents.select(
            F.col(key_col).alias("doc_id"), self.score_text(text_col).alias("score")
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    rows_per_class: int = 5000,
    mining_limits: MiningLimits = MiningLimits(),
) -> ToxicityModel:
    """Train a toxicity model on a corpus. ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 clean) for any subset.

    The label model is fitted on the votes for all documents. Term mining samples at most ``rows_per_class`` labelled
    documents per class. The classifier samples at most as many per posterior class, reweighted to match the corpus.

    Null labels are ignored, and a document with several labels gets the highest. Without labels, only the built-in
    labeling functions are used. Rows with a null key count towards the votes but are not used to train the classifier.
    An empty corpus yields a model that scores everything 0.5. Texts are never truncated, duplicate rows are counted
    each time, and extra columns are ignored. A step that stops at a limit emits a ``LimitReachedWarning``.
    """
    texts = select_id_and_text(documents, key_col, text_col)
    gold_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("double").alias("label"))
    )
    gold_labels = materialize(gold_labels.join(texts, "doc_id", "left_semi"))
    examples, (clean_weight, toxic_weight) = _sample_per_class(
        texts, gold_labels, F.col("label") == 1, rows_per_class
    )
    mined_terms = tuple(
        mine_terms(examples, ABUSIVE_TERMS, clean_weight / toxic_weight, mining_limits)
    )

    votes_df = materialize(
        _compute_vote_patterns(texts, mined_terms).join(gold_labels, "doc_id", "left")
    )
    # A pattern has one bit per labeling function, which bounds the number of rows collected to the driver.
    counts = votes_df.groupBy("pattern", "label").count().toArrow()
    counts = counts.sort_by([("pattern", "ascending"), ("label", "ascending")])
    patterns = counts["pattern"].to_numpy()
    polarities = np.array(list(LABELING_FUNCTIONS.values()))
    label_model = LabelModel.fit(
        polarities,
        _unpack_votes(patterns),
        counts["count"].to_numpy(),
        counts["label"].to_numpy(),
    )

    toxic_patterns = np.unique(
        patterns[label_model.posterior(_unpack_votes(patterns)) >= 0.5]
    ).tolist()
    likely_toxic = F.coalesce(
        F.col("label") == 1, F.col("pattern").isin(toxic_patterns)
    )
    examples, class_weights = _sample_per_class(
        texts, votes_df.dropna(subset="doc_id"), likely_toxic, rows_per_class
    )
    return ToxicityModel(
        mined_terms,
        label_model,
        _fit_classifier(examples, class_weights, mined_terms, label_model),
    )


def _sample_per_class(
    texts: DataFrame, df: DataFrame, is_toxic: Column, size: int
) -> tuple[DataFrame, list[float]]:
    """Return up to ``size`` rows per class with their texts, and the sampling weights of the clean and toxic class."""
    classified = df.withColumn("is_toxic", is_toxic)
    class_counts = dict(classified.groupBy("is_toxic").count().collect())
    clean, toxic = (
        sample_by_hash(classified.filter(F.col("is_toxic") == label), "doc_id", size)
        for label in (False, True)
    )
    examples = texts.join(
        F.broadcast(clean.union(toxic).dropDuplicates(["doc_id"])), "doc_id"
    )
    return examples, [
        max(1.0, class_counts.get(label, 0) / size) for label in (False, True)
    ]


def _compute_vote_patterns(texts: DataFrame, mined_terms: Sequence[str]) -> DataFrame:
    def encode_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lowercased = pc.utf8_lower(batch["text"])
            votes, _ = apply_labeling_functions(
                lowercased, Words.of(lowercased), mined_terms
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "pattern": votes @ _VOTE_BITS}
            )

    return map_text_batches(
        texts, encode_votes, StructType([texts.schema["doc_id"]]).add("pattern", "long")
    )


def _unpack_votes(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] & _VOTE_BITS > 0


def _extract_features(
    texts: pa.Array, mined_terms: Sequence[str]
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's dense features (intercept, votes and abuse scores) and the hash buckets of its words."""
    lowercased = pc.utf8_lower(texts)
    words = Words.of(lowercased)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, words.vocabulary.cast(pa.binary()).to_numpy(False)),
        np.int64,
    )
    doc_indices, buckets = deduplicate_pairs(
        words.owners, (hashes % _WORD_BUCKETS)[words.ids]
    )
    dense_features = np.column_stack(
        [np.ones(len(texts)), *apply_labeling_functions(lowercased, words, mined_terms)]
    )
    return matrix_to_lists(dense_features), to_list_array(
        buckets.astype(np.int32), np.bincount(doc_indices, minlength=len(texts))
    )


def _build_design_matrix(dense_features: pa.Array, buckets: pa.Array) -> Features:
    dense_matrix = lists_to_matrix(dense_features, _N_DENSE_FEATURES)
    return Features(
        dense_matrix,
        pc.list_flatten(buckets).to_numpy(),
        get_list_lengths(buckets),
        _WORD_BUCKETS,
    )


def _fit_classifier(
    examples: DataFrame,
    class_weights: Sequence[float],
    mined_terms: Sequence[str],
    label_model: LabelModel,
) -> np.ndarray:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dense_features, buckets = _extract_features(batch["text"], mined_terms)
            yield batch.drop_columns("text").append_column(
                "signals", dense_features
            ).append_column("buckets", buckets)

    examples = examples.dropDuplicates(["doc_id"])
    feature_schema = StructType.fromDDL("signals array<double>, buckets array<int>")
    schema = StructType([*examples.drop("text").schema, *feature_schema])
    sample = map_text_batches(examples, featurize, schema).toArrow().sort_by("doc_id")
    labels = sample["label"].to_numpy()
    targets = np.where(
        np.isnan(labels),
        label_model.posterior(_unpack_votes(sample["pattern"].to_numpy())),
        labels,
    )
    row_weights = np.where(
        sample["is_toxic"].to_numpy(), class_weights[1], class_weights[0]
    )
    penalties = np.repeat(
        [_SIGNAL_PENALTY, _WORD_PENALTY], [_N_DENSE_FEATURES, _WORD_BUCKETS]
    )
    design_matrix = _build_design_matrix(sample["signals"], sample["buckets"])
    return fit_logistic(
        design_matrix,
        targets,
        row_weights * len(sample) / max(row_weights.sum(), 1),
        penalties,
    )
