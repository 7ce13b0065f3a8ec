"""Language identification by one-vs-rest kernel ridge regression with a string kernel.

The Nystroem method (Williams and Seeger, 2001) restricts the regression to the span of a few landmark passages. Each
task then returns only a small matrix of partial sums, and scoring a batch of texts takes two matrix products.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import map_text_batches, make_text_udf
from wattloom.llm.frames import sanitize_text
from wattloom.llm.string_kernel import LandmarkKernel
from wattloom.operators.joins import join_skewed
from wattloom.operators.selection import top_n_per_group
from wattloom.workspace import materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"

# The driver collects one matrix of partial sums per task.
_TRAINING_TASKS = 32


@dataclass(frozen=True)
class KernelSettings:
    """Training hyperparameters.

    The kernel compares character n-grams of length 1 to ``max_order``. Training uses up to ``rows_per_language``
    distinct, untruncated texts per language, with L2 penalty ``ridge``. ``n_landmarks`` passages of up to
    ``landmark_chars`` characters are sampled at arbitrary offsets in those texts, split evenly across languages. They
    bound the model size.
    """

    max_order: int = 4
    n_landmarks: int = 128
    landmark_chars: int = 2000
    rows_per_language: int = 3000
    ridge: float = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier: sorted ``languages``, the ``kernel`` and a landmark-by-language matrix of ``weights``."""

    languages: tuple[str, ...]
    kernel: LandmarkKernel
    weights: np.ndarray

    def identify_text(self, text_col: str = "text") -> Column:
        """Return a struct column of ``lang_pred`` and ``score``, computed from the full text regardless of length.

        The score, from 0 to 1, is the regression's confidence in the prediction. Ties go to the language that sorts
        first. Null texts and texts without letters get 'und' with a score of 0.
        """
        kernel = self.kernel
        weights = self.weights
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict(texts: pa.Array) -> pa.Array:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            # Round away differences due to summation order, so identical texts get identical results in any batch.
            estimates = np.round(
                kernel(texts.filter(has_letter).to_pylist()) @ weights, 6
            )
            label_ids = np.full(len(texts), len(labels) - 1)
            scores = np.zeros(len(texts))
            label_ids[has_letter], scores[has_letter] = estimates.argmax(
                axis=1
            ), estimates.max(axis=1).clip(0, 1)
            return pa.StructArray.from_arrays(
                [labels.take(label_ids), scores], ["lang_pred", "score"]
            )

        return make_text_udf(predict, "struct<lang_pred: string, score: double>")(
            sanitize_text(text_col)
        )

    def identify(
        self, documents: DataFrame, key_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including rows with null or duplicate keys."""
        predictions = documents.select(
            F.col(key_col).alias("doc_id"),
            self.identify_text(text_col).alias("language"),
        )
        return predictions.select("doc_id", "language.*")


def train_language_id(
    documents: DataFrame,
    settings: KernelSettings = KernelSettings(),
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Train on the texts that have a language label and at least one letter. No other columns are read.

    Texts are deduplicated per language, so a text with several labels counts once for each. If there are no usable
    texts, such as for an empty table, the model always predicts 'und' with a score of 0. Raises ``ValueError`` if
    there are more languages than landmarks.
    """
    labelled = documents.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    sample = _sample_per_language(
        labelled.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
        ),
        settings,
    )

    max_offset = F.greatest(F.length("text") - settings.landmark_chars, F.lit(0))
    passage = F.substring(
        "text",
        (F.pmod("draw", max_offset + 1) + 1).cast("int"),
        settings.landmark_chars,
    )
    passages = sample.select("place", "lang", passage.alias("passage")).orderBy(
        "place", "lang"
    )
    landmarks = passages.take(settings.n_landmarks + 1)
    languages = tuple(row.lang for row in landmarks if row.place == 1)
    if len(languages) > settings.n_landmarks:
        raise ValueError(
            f"there are more languages than the {settings.n_landmarks} landmarks: raise n_landmarks"
        )
    if not languages:
        return LanguageModel(
            (UNDETERMINED,),
            LandmarkKernel.of([""], settings.max_order),
            np.zeros((1, 1)),
        )

    landmarks = [row.passage for row in landmarks[: settings.n_landmarks]]
    kernel = LandmarkKernel.of(landmarks, settings.max_order)
    gram, rhs = _compute_normal_equations(sample, kernel, languages)
    return LanguageModel(
        languages, kernel, _solve_ridge(kernel(landmarks), gram, rhs, settings.ridge)
    )


def _sample_per_language(labelled: DataFrame, settings: KernelSettings) -> DataFrame:
    """Return each language's distinct texts with the lowest hashes, ranked from 1 in ``place``.

    Only the sampled texts are shuffled.
    """
    hashed = labelled.withColumn("draw", F.xxhash64("text"))
    join_keys = ["lang", "draw"]
    hashes = materialize(hashed.select(join_keys).distinct())
    # Hashes are uniform, so a threshold cuts each language to little more than its sample size before ranking.
    fraction = F.least(
        F.lit(1.0), (1.2 * settings.rows_per_language + 100) / F.count("*")
    )
    thresholds = materialize(
        hashes.groupBy("lang").agg(((2 * fraction - 1) * 2.0**63).alias("bound"))
    )
    candidates = join_skewed(
        hashes, thresholds, ["lang"], "left_semi", F.col("draw") <= F.col("bound")
    )
    sampled_keys = top_n_per_group(
        candidates, ["lang"], [F.col("draw")], settings.rows_per_language, "place"
    )
    # Training fails if there are more languages than landmarks, so rows beyond this limit are never needed.
    sampled_keys = sampled_keys.orderBy("place", "lang").limit(
        (settings.n_landmarks + 1) * settings.rows_per_language
    )
    return materialize(
        hashed.join(F.broadcast(sampled_keys), join_keys).dropDuplicates(join_keys)
    )


def _compute_normal_equations(
    sample: DataFrame, kernel: LandmarkKernel, languages: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``K'K`` and ``K'Y``, where ``K`` is the sample's kernel matrix and ``Y`` its one-hot encoded languages."""
    n_landmarks = len(kernel.sizes)
    labels = pa.array(languages)
    shape = (n_landmarks, n_landmarks + len(languages))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = kernel(batch["text"].to_pylist())
            sums += features.T @ np.hstack(
                [
                    features,
                    np.eye(len(labels))[pc.index_in(batch["lang"], labels).to_numpy()],
                ]
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partials = map_text_batches(
        sample.select("lang", "text").coalesce(_TRAINING_TASKS),
        compute_partial_sums,
        "sums binary",
    ).collect()
    total = sum(np.frombuffer(row.sums).reshape(shape) for row in partials)
    return total[:, :n_landmarks], total[:, n_landmarks:]


def _solve_ridge(
    landmark_gram: np.ndarray, gram: np.ndarray, rhs: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve ``(K'K + penalty * landmark_gram) W = K'Y`` in a truncated eigenbasis, to tolerate redundant landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_gram)
    is_nonzero = eigenvalues > 1e-9 * eigenvalues.max()
    basis = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    return basis @ np.linalg.solve(
        basis.T @ gram @ basis + penalty * np.eye(basis.shape[1]), basis.T @ rhs
    )
