import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import assert_same_rows, apply_column_function, create_df
from wattloom.llm.bpe import BytePairCodec, encode_documents, get_tokenizer_path
from wattloom.llm.merge_tree import (
    TOMBSTONE,
    MergeRules,
    merge_words_vectorized,
    merge_word,
)
from wattloom.llm.queries import token_digests
from wattloom.llm.tables import read_corpus_table

# Synthetic edge cases for normalization, pre-tokenization and special tokens.
EDGE_CASE_TEXTS = [
    "",
    " \t\n\x0b\x0c\r",
    "It's DON'T we'LL ''s 's'S !'s 3.14 ½ ² ×÷ÿß",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 \u0301a \u212b 각 \u1100\u1161",
    "a\u00a0b\u2003c\u0085d\x1ce\x1ff\u200bg\u180eh\ufeffi\x00j\x7f",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|> <|endoftext",
    "日本語のテキスト 😀👍🏽 \U0010ffff \U0001e030 \ua7cb",
    "a" * 5001 + " " + "ab" * 3000 + " " + "!" * 777,
]


def brute_force_merge(word: list[int], merges: list[tuple[int, int, int]]) -> list[int]:
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], merges[rank][2], *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(5))
def test_merge_tree_selects_leftmost_lowest_rank_pair(seed):
    rng = random.Random(seed)
    pairs = rng.sample([(left, right) for left in range(6) for right in range(6)], 14)
    merges = [(*pair, rng.randrange(6)) for pair in pairs]
    words = [rng.choices(range(4), k=rng.randint(1, 32)) for _ in range(200)]
    rules = MergeRules(merges)
    scalar_results = [merge_word(word, rules) for word in words]
    expected = [brute_force_merge(word, merges) for word in words]
    assert [
        [symbol for symbol in word if symbol != TOMBSTONE] for word in scalar_results
    ] == expected
    vectorized_results = merge_words_vectorized(
        np.concatenate(words), np.array([len(word) for word in words]), 5, rules
    )
    assert vectorized_results.tolist() == np.concatenate(scalar_results).tolist()


@settings(max_examples=150)
@given(
    st.lists(
        st.text() | st.text(st.characters(max_codepoint=0x17F)), min_size=1, max_size=20
    )
)
def test_encode_matches_reference_tokenizer_for_arbitrary_text(codec, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_encode_matches_reference_tokenizer_for_all_latin1_pairs(codec, tokenizer):
    texts = [
        " ".join(f"{chr(first)}{chr(second)}e" for second in range(256))
        for first in range(256)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    codec = BytePairCodec(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [*EDGE_CASE_TEXTS, None, generate_text(1, 100_000)]
    encoded = encode_documents(
        add_conflicting_columns(documents(spark, texts), "ids"), codec
    )
    rows = encoded.withColumn("decoded", codec.decode(F.col("ids"))).collect()
    assert len(rows) == len(texts)
    for doc_id, ids, decoded in rows:
        assert (
            ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        )
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert name.startswith("word") or decoded == (texts[doc_id] or "")


def test_preserves_null_and_duplicate_keys_and_skips_unknown_token_ids(spark, codec):
    df = create_df(
        spark, "name string, body string", [(None, "a"), ("x", "a"), ("x", "a")]
    )
    assert_same_rows(
        encode_documents(df, codec, "name", "body"),
        [(None, [320]), ("x", [320]), ("x", [320])],
    )
    assert encode_documents(documents(spark, []), codec).collect() == []
    assert_same_rows(encode_documents(documents(spark, [None]), codec), [(0, [])])
    assert apply_column_function(
        spark, codec.decode, [[320, None, -1, 10**6, 0], [], None], "array<int>"
    ) == ["a</w> !", "", None]


def test_rejects_unsupported_tokenizer_config(tokenizer, tmp_path):
    config = json.loads(tokenizer.to_str())
    config["model"]["dropout"] = 0.1
    (tmp_path / "altered.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(str(tmp_path / "altered.json"))


def test_token_digests_match_reference_tokenizer_on_full_table(
    spark, sample_dir, tokenizer
):
    expected = []
    for row in read_corpus_table(spark, sample_dir, "documents").collect():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_same_rows(token_digests(spark, sample_dir), expected)
