"""Tests for the corpus pipeline. All abusive and corrupted texts are synthetic."""

import numpy as np

import corpus_pipeline
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, create_df
from wattloom.llm.tables import SCHEMAS
from wattloom.workspace import materialize


def write_corpus_tables(
    spark, data_dir: str, documents: list[tuple], labels: list[tuple]
) -> None:
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in documents]
    corpus_df = add_conflicting_columns(
        create_df(spark, SCHEMAS["documents"], rows),
        "score predicted component_id length",
    )
    corpus_df.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, SCHEMAS["labels"], labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_drops_only_expected_documents(spark, data_dir, out_dir, tokenizer):
    clean = [
        (doc_id, generate_text(doc_id, 60 + 7 * doc_id)) for doc_id in range(200)
    ] + [(None, generate_text(999))]
    toxic = [
        (doc_id, generate_text(doc_id) + " You worthless idiot.")
        for doc_id in range(200, 220)
    ]
    low_quality = [
        (doc_id, generate_text(doc_id).replace(" ", " | "))
        for doc_id in range(220, 250)
    ] + [(250, None), (251, "")]
    duplicates = [(300, clean[7][1]), (301, clean[199][1] + " The end."), clean[9]]
    labels = [
        (doc_id, int(doc_id < 220), int(200 <= doc_id < 220))
        for doc_id in range(0, 250, 2)
    ]
    write_corpus_tables(
        spark,
        data_dir,
        clean + toxic + low_quality + duplicates,
        [*labels, (1, None, None)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filter_stages,
        [clean + low_quality + duplicates, clean + duplicates, clean],
        strict=True,
    ):
        input_schema = docs_df.schema
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.schema == input_schema
        assert_same_rows(docs_df.select("doc_id", "text"), expected)
    pieces_df = pack_stage(spark, docs_df, data_dir)
    assert {row.doc_id for row in pieces_df.collect()} == {
        doc_id for doc_id, _ in clean
    }
    assert_same_rows(corpus_pipeline.run(spark, data_dir), pieces_df)

    corpus_pipeline.write_sequences(spark, data_dir, out_dir)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in spark.read.parquet(out_dir).collect()
    }
    expected_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in clean
    }
    for piece in pieces_df.collect():
        written_ids = sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        assert (
            written_ids.tolist()
            == expected_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )


def test_deduplication_keeps_one_row_per_group_with_duplicate_ids_ties_and_long_texts(
    spark, data_dir
):
    long_text = generate_text(4, 200_000)
    originals = [
        (1, generate_text(1)),
        (2, generate_text(2)),
        (2, generate_text(3)),
        (3, long_text),
        (None, generate_text(5)),
        (8, None),
    ]
    duplicates = [
        (2, generate_text(1)),
        (None, generate_text(2)),
        (3, long_text),
        (4, f"{long_text} The end."),
        (None, generate_text(5)),
        (9, ""),
    ]
    tied_rows = [(5, generate_text(6)), (5, generate_text(6).upper())]
    docs_df = create_df(
        spark, "doc_id long, text string", originals + duplicates + tied_rows
    )
    docs_df = add_conflicting_columns(
        docs_df, "row_key _other_doc_id _other_row_key_ leads n fingerprint"
    )
    result_df = materialize(
        corpus_pipeline.drop_near_duplicates(spark, docs_df, data_dir)
    )
    assert (
        result_df.columns == docs_df.columns
        and result_df.filter("doc_id = 5").count() == 1
    )
    assert_same_rows(
        result_df.filter("doc_id is distinct from 5").select("doc_id", "text"),
        originals,
    )


def test_empty_corpus_returns_no_pieces(spark, data_dir):
    write_corpus_tables(spark, data_dir, [], [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
