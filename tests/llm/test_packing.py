import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest

from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import assert_same_rows, create_df
from wattloom.llm.packing import (
    _rebalance_buckets,
    assemble_sequences,
    chunk_documents,
    harmonic_pack,
    compute_chunk_lengths,
)
from wattloom.llm.queries import packed_pieces
from wattloom.llm.tables import read_corpus_table

PIECES_SCHEMA = "doc_id long, start long, length long"


def validate_and_get_piece_lengths(rows, capacity: int) -> list[list[int]]:
    """Check for overlaps, overflows and gaps, then return the piece lengths of each sequence."""
    sequences = []
    placements = sorted((row.sequence_id, row.offset, row.length) for row in rows)
    for sequence_id, pieces in groupby(placements, lambda piece: piece[0]):
        _, offsets, lengths = zip(*pieces)
        assert sequence_id == len(sequences)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
        sequences.append(list(lengths))
    return sequences


def test_remainder_is_split_only_while_padding_exceeds_tolerance():
    assert compute_chunk_lengths(2048 + 1000, 2048, 0.02) == [2048, 1000]
    assert compute_chunk_lengths(1530, 2048, 0.02) == [1024, 506]
    assert compute_chunk_lengths(1530, 2048, 1) == [1530]
    assert all(
        sum(compute_chunk_lengths(total, 64, 0)) == total for total in range(200)
    )


def test_each_size_class_packs_fixed_piece_count_per_sequence(spark):
    lengths = [100] * 3 + [51] * 2 + [50, 34] * 1500 + [26] * 7 + [10] * 25
    pieces_df = create_df(
        spark,
        PIECES_SCHEMA,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
    )
    rows = harmonic_pack(pieces_df, 100).collect()
    *full_sequences, mixed_sequence = validate_and_get_piece_lengths(rows, 100)
    assert all(
        {100 // length for length in sequence} == {len(sequence)}
        for sequence in full_sequences
    )
    assert len(full_sequences) == 5 + 1500 + 2 + 2 and mixed_sequence == [
        26,
        10,
        10,
        10,
        10,
        10,
    ]
    assert_same_rows(harmonic_pack(pieces_df.repartition(5), 100), rows)


def test_heavily_duplicated_piece_does_not_reduce_packing_efficiency(spark):
    pieces_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, null, id) as doc_id", "0L as start", "25L as length"
    )
    assert (
        validate_and_get_piece_lengths(harmonic_pack(pieces_df, 100).collect(), 100)
        == [[25] * 4] * 2250
    )


def test_rebalances_only_oversized_buckets(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 5, id % 32) as lane"
    )
    rebalanced_df = _rebalance_buckets(skewed_df, "lane", "id", 32)
    assert (
        max(size for _, size in rebalanced_df.groupBy("lane").count().collect()) < 1100
    )
    assert skewed_df.filter("lane != 5").exceptAll(rebalanced_df).isEmpty()


def test_edge_case_documents_round_trip_through_sequences(spark, codec, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no key"),
        (4, generate_text(4, 20_000)),
        (5, generate_text(5)),
        (5, generate_text(5)),
    ]
    corpus_df = add_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "ids start length"
    )
    pieces_df = chunk_documents(corpus_df, codec, 96, 1)
    packed_df = harmonic_pack(
        add_conflicting_columns(pieces_df, "lane number size_class offset"), 96
    )
    packed_rows = packed_df.collect()
    assert {(row.lane, row.number, row.size_class) for row in packed_rows} == {
        ("clash",) * 3
    }
    assert sum(map(sum, validate_and_get_piece_lengths(packed_rows, 96))) == sum(
        len(tokenizer.encode(text or "")) + 1 for _, text in rows
    )

    expected_ids = {
        doc_id: [*tokenizer.encode(text or "").ids, 1] for doc_id, text in rows
    }
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 96, pad_id=7).collect()
    }
    for piece in packed_rows:
        actual_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset :
        ][: piece.length]
        assert (
            actual_ids.tolist()
            == expected_ids[piece.doc_id][piece.start :][: piece.length]
        )
    for sequence in sequences.values():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 96 - sequence.n_tokens
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
            == [7] * padding
        )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark, codec):
    assert (
        harmonic_pack(chunk_documents(documents(spark, []), codec, 96, 1), 96).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        harmonic_pack(
            create_df(spark, PIECES_SCHEMA, [(1, 0, 0), (2, 0, 97), (3, 0, None)]), 96
        )


def test_packs_all_sample_documents_with_little_padding(spark, sample_dir, tokenizer):
    rows = packed_pieces(spark, sample_dir).collect()
    sequences = validate_and_get_piece_lengths(rows, 2048)
    assert sum(map(sum, sequences)) > 0.98 * 2048 * len(sequences)

    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for doc_id, pieces in groupby(sorted(rows), lambda row: row.doc_id):
        token_ids = np.array([*tokenizer.encode(texts.pop(doc_id)).ids, 1], "<u4")
        tokens_covered = 0
        for piece in pieces:
            assert (piece.start, piece.doc_tokens) == (tokens_covered, len(token_ids))
            tokens_covered += piece.length
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[piece.start : tokens_covered].tobytes()
            )
        assert tokens_covered == len(token_ids)
    assert not texts


def test_matches_sequential_harmonic_bin_packing(spark):
    lengths = (
        np.random.default_rng(3)
        .permutation([100, 50, 50, 33, 25, 25] * 36 + [20] * 35)
        .tolist()
    )
    open_bins, closed_bins = {}, []
    for length in lengths:
        open_bins.setdefault(100 // length, []).append(length)
        if len(open_bins[100 // length]) == 100 // length:
            closed_bins.append(open_bins.pop(100 // length))
    packed_df = harmonic_pack(
        create_df(
            spark,
            PIECES_SCHEMA,
            [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        ),
        100,
    )
    assert sorted(
        map(list, validate_and_get_piece_lengths(packed_df.collect(), 100))
    ) == sorted(closed_bins)
