"""Small test corpora and brute-force reference implementations. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

_SYLLABLES = "ba ke li mo nu pa re si to vu an el or is ut".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def embeddings(spark: SparkSession, vectors: Iterable) -> DataFrame:
    """Create an embeddings DataFrame with sequential IDs starting at 0."""
    rows = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    return create_df(spark, "vec_id long, embedding array<double>", enumerate(rows))


def add_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(names.split(), F.lit("clash")))


def brute_force_components(adjacency: np.ndarray) -> list[int]:
    """Return the smallest node in each node's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels
