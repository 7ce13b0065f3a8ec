"""Positive-unlabelled (PU) quality classifier, trained on trusted documents and the corpus without negative labels."""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.evaluation import once
from wattloom.llm.batches import lists_to_matrix, matrix_to_lists, make_text_udf
from wattloom.llm.frames import sample_by_hash, sanitize_text
from wattloom.llm.positive_unlabelled import (
    predict_probability,
    estimate_prior,
    minimise_risk,
)
from wattloom.llm.text_statistics import STATISTICS, compute_text_statistics
from wattloom.workspace import materialize

logger = logging.getLogger(__name__)

FEATURES = ("constant", *STATISTICS)


def extract_text_features(text: str) -> Column:
    """Compute the ``FEATURES`` vector for a text column, without truncation. Null text is treated as empty."""

    def featurize(texts: pa.Array) -> pa.Array:
        return matrix_to_lists(
            np.column_stack([np.ones(len(texts)), compute_text_statistics(texts)])
        )

    return make_text_udf(featurize, "array<double>")(sanitize_text(text))


def build_quality_features(
    documents: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Materialize ``doc_id`` and ``features`` so that training scans the text only once.

    Rows with null or duplicate keys are kept. Extra columns are ignored.
    """
    return materialize(
        documents.select(
            F.col(key).alias("doc_id"), extract_text_features(text).alias("features")
        )
    )


@dataclass(frozen=True)
class QualityModel:
    """Weights for ``FEATURES``, the class prior (estimated fraction of good documents) and the trusted document count."""

    weights: np.ndarray
    prior: float
    n_trusted: int

    def score_text(self, text: str = "text") -> Column:
        """Score a text column, without truncation, from 0 (junk) to 1 (high quality). Text with no words scores 0."""
        return once(extract_text_features(text), self._score_features)

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row of ``build_quality_features``. Scores match ``score_text``."""
        return features.select(
            "doc_id", self._score_features(F.col("features")).alias("score")
        )

    def _score_features(self, features: Column) -> Column:
        has_words = features[FEATURES.index("log_words")] > 0
        return F.when(has_words, predict_probability(features, self.weights)).otherwise(
            0.0
        )


def train_quality(
    features: DataFrame, trusted: DataFrame, sample_size: int = 20_000
) -> QualityModel:
    """Train a quality model on corpus features, using the ``doc_id`` values in ``trusted`` as positive examples.

    At most ``sample_size`` trusted documents are used. The class prior and the risk are evaluated on the full corpus;
    a corpus sample of the same size only guides the intermediate steps. Null, duplicate and unknown trusted IDs have no
    effect. Fewer trusted documents make the model more conservative, and with only a handful it rejects very little.

    If there are no trusted documents (e.g. on empty input), logs a warning and returns an untrained model, which has
    ``n_trusted`` 0 and scores any text with words as 0.5. Texts are never truncated, and empty input yields no scores.
    """

    def collect_sample(df: DataFrame) -> np.ndarray:
        return lists_to_matrix(
            sample_by_hash(df, "doc_id", sample_size).toArrow()["features"],
            len(FEATURES),
        )

    positives = collect_sample(
        features.join(trusted.select("doc_id"), "doc_id", "left_semi")
    )
    if not len(positives):
        logger.warning("no document is trusted, so the quality model is untrained")
        return QualityModel(np.zeros(len(FEATURES)), 1.0, 0)
    corpus_sample = collect_sample(features)
    prior = estimate_prior(positives, features, corpus_sample)
    return QualityModel(
        minimise_risk(positives, features, corpus_sample, prior), prior, len(positives)
    )
