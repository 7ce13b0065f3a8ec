"""Filter toxic, low-quality and near-duplicate documents, then pack the rest into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and processes the full
output of the previous stage. Stages never truncate text, and return an empty result for empty input. The filters
preserve all input columns, regardless of name. The two classifiers score each row's text during the scan, so they do
not shuffle text and duplicate rows get the same result.

``python corpus_pipeline.py DATA_DIR OUT_PATH`` writes the token ID sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm import queries
from wattloom.llm.frames import get_unused_column_name
from wattloom.llm.quality import build_quality_features
from wattloom.llm.simhash import find_near_duplicate_groups
from wattloom.llm.tables import read_corpus_table
from wattloom.operators.joins import join_skewed
from wattloom.session import build_session
from wattloom.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold. Null and empty texts are kept."""
    model = queries.fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.score_text() < queries.SCORE_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score is at or above the threshold. Null and empty texts are dropped."""
    model = queries.fit_quality_model(
        build_quality_features(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.score_text() >= queries.SCORE_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash group: the smallest ID (nulls last), with ties broken by lowest text hash.

    Rows that share an ID are evaluated independently by their text. Null and empty texts form a single group.
    """
    key_col = get_unused_column_name(docs, "row_key")
    hash_col = get_unused_column_name(docs, "text_hash")
    hashed = docs.withColumn(hash_col, F.xxhash64("text"))
    keyed = hashed.withColumn(
        key_col, F.struct(F.col("doc_id").isNull(), "doc_id", hash_col)
    )
    groups = find_near_duplicate_groups(
        keyed, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS, key_col
    )
    members = materialize(
        groups.selectExpr("doc_id.*", "doc_id = component_id as leads")
    )

    # Rows with a unique ID can be filtered by ID alone. Only duplicate IDs also need the text hash in the join key.
    id_flags = members.groupBy("doc_id").agg(
        F.expr("count(*) = 1 and bool_and(leads) as stays")
    )
    flagged_ids = materialize(id_flags.filter("not stays").select("doc_id"))
    retained_keys = materialize(
        join_skewed(
            members.filter("leads"),
            flagged_ids,
            ["doc_id"],
            "left_semi",
            match_nulls=True,
        )
    )
    unique_id_docs = join_skewed(
        docs, flagged_ids, ["doc_id"], "left_anti", match_nulls=True
    )
    if retained_keys.isEmpty():
        return unique_id_docs
    duplicate_id_docs = join_skewed(
        hashed,
        retained_keys.drop("leads"),
        ["doc_id", hash_col],
        "left_semi",
        match_nulls=True,
    )
    return unique_id_docs.union(
        duplicate_id_docs.dropDuplicates(["doc_id", hash_col]).drop(hash_col)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per chunk with a checksum of its token IDs.

    Every row is packed, including those with null or duplicate IDs. A null or empty text yields only the EOS token, and
    a long text is split into several chunks. Chunks of equal length are ordered by their IDs. Other columns are ignored.
    """
    return queries.build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the filter stages to ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packing layout."""
    return materialize(pack(spark, clean_documents(spark, sf_dir), sf_dir))


def write_sequences(spark: SparkSession, sf_dir: str, path: str) -> None:
    """Write the packed sequences, including their token IDs, to a new directory."""
    queries.build_token_sequences(clean_documents(spark, sf_dir)).write.parquet(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of corpus tables")
    parser.add_argument("out_path", help="a new folder for the sequences, as Parquet")
    options = parser.parse_args()
    write_sequences(
        build_session("wattloom corpus pipeline"), options.data_dir, options.out_path
    )
