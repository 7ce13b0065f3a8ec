"""Tests for collocation mining. The texts defined here are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import add_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
)
from wattloom.llm import queries, sql
from wattloom.llm.collocations import (
    MiningSettings,
    get_top_collocations,
    mine_collocations,
    score_phrases,
)
from wattloom.llm.fm_index import SEPARATOR, FmIndex
from wattloom.llm.phrase_counts import count_phrases
from wattloom.session import temporary_settings

SCHEMA = "lang string, text string"


def brute_force_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            for size in range(max_words + 1):
                counts.update(
                    (lang, words[start : start + size])
                    for start in range(len(words) - max(size - 1, 0))
                )
    return counts


def brute_force_collocations(rows: list[tuple], config: MiningSettings) -> list[tuple]:
    counts = brute_force_counts(rows, config.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    collocations = []
    for (lang, words), count in candidates.items():
        longer = [
            other
            for language, other in candidates
            if language == lang and len(other) > len(words)
        ]
        containing = [
            other
            for other in longer
            if any(other[i : i + len(words)] == words for i in range(len(other)))
        ]
        if all(
            100 * counts[lang, other] < config.fragment_percent * count
            for other in containing
        ):
            splits = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                splits, key=lambda split: 10**6 * count**2 // (split[0] * split[1])
            )
            extensions = sum(other[1:] == words for other in containing), sum(
                other[:-1] == words for other in containing
            )
            score = 10**6 * count**2 // (left * right)
            collocations.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    left,
                    right,
                    counts[lang, ()],
                    score,
                    *extensions,
                )
            )
    return collocations


def generate_text(seed: int, n_tokens: int) -> str:
    tokens = [
        "a ",
        "A\t",
        "b  ",
        "É ",
        "é ",
        "😀 ",
        "x\0y\x1c\x85\xa0z ",
        "new york city ",
        "york ",
        ". ",
        "\v",
        "?!",
    ]
    return "".join(random.Random(seed).choices(tokens, k=n_tokens))


@settings(max_examples=100)
@given(
    ids=st.lists(st.integers(0, 3), max_size=60),
    sides=st.lists(st.booleans(), min_size=1, max_size=5),
)
def test_fm_index_finds_all_ngrams_in_any_extension_order(ids, sides):
    index = FmIndex(np.array(ids, np.int64), len(sides))
    ngrams = index.empty_gram()
    for size, is_left in enumerate(sides, 1):
        ngrams = index.extend_left(ngrams) if is_left else index.extend_right(ngrams)
        windows = (
            tuple(ids[start : start + size]) for start in range(len(ids) - size + 1)
        )
        expected = Counter(window for window in windows if SEPARATOR not in window)
        assert sorted(
            zip(map(tuple, ngrams.words.tolist()), ngrams.counts.tolist())
        ) == sorted(expected.items())


@pytest.mark.parametrize("shard_words", [1, 7, 1000])
def test_phrase_counts_are_independent_of_shard_boundaries(spark, shard_words):
    rows = [("en", generate_text(seed, 60)) for seed in range(3)] + [
        ("fr", "a a a a a"),
        ("de", " . "),
        ("es", ""),
    ]
    counts = count_phrases(create_df(spark, SCHEMA, rows), 4, 1, shard_words)
    assert_same_rows(
        counts,
        [
            (lang, " ".join(words), n)
            for (lang, words), n in brute_force_counts(rows, 4).items()
        ],
    )


@pytest.mark.parametrize(
    "wanted",
    [MiningSettings(), MiningSettings(max_words=5, min_count=4, fragment_percent=30)],
)
def test_collocations_match_brute_force_on_edge_case_rows(spark, wanted):
    rows = [
        (lang, generate_text(seed, 300))
        for seed, lang in enumerate(["en", "en", "fr", None, "und", ""] * 2)
    ]
    rows += [rows[0], ("en", None), ("en", ""), (None, None), ("de", "no phrase")]
    df = add_conflicting_columns(
        create_df(spark, SCHEMA, rows), "phrase count a words bucket"
    )
    assert_same_rows(
        mine_collocations(df, wanted), brute_force_collocations(rows, wanted)
    )


def test_clause_with_millions_of_words_is_counted_without_truncation(spark):
    df = spark.sql(
        "select 'en' as lang, concat(repeat('tick tock ', 1200000), repeat('the end. ', 10)) as text"
    )
    result = mine_collocations(df).select("phrase", "a", "n")
    counts = {"tick tock tick": 1_199_999, "tock tick tock": 1_199_999, "the end": 10}
    assert_same_rows(
        result, [(phrase, count, 2_400_020) for phrase, count in counts.items()]
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    scale = 10**15
    counts = {"": 9 * scale, "a": 3 * scale, "b": 3 * scale + 1, "a b": 3 * scale}
    counts |= {"x": 40, "y": 90, "z": 30, "x y": 40, "y z": 30, "x y z": 20}
    df = create_df(
        spark,
        "lang string, phrase string, count long",
        [("en", *item) for item in counts.items()],
    )
    scored = score_phrases(df, MiningSettings()).select("phrase", "l", "r", "score")
    assert_same_rows(
        scored, [("a b", 3 * scale, 3 * scale + 1, 999_999), ("x y z", 40, 30, 333_333)]
    )


def test_score_ties_are_broken_by_count_then_byte_order(spark):
    phrases = [
        ("en", "😀 a", 10, 5),
        ("en", "￿ a", 10, 5),
        ("en", "z a", 10, 5),
        ("en", "é a", 11, 5),
    ]
    df = create_df(
        spark,
        "lang string, phrase string, a long, score long",
        [*phrases, ("fr", "a b", 10, 1)],
    )
    ranked = get_top_collocations(df, 3).select("lang", "rank", "phrase")
    assert_same_rows(
        ranked, [("en", 1, "é a"), ("en", 2, "z a"), ("en", 3, "￿ a"), ("fr", 1, "a b")]
    )


def test_top_k_with_many_shuffle_partitions_adds_stages_and_matches_full_sort(spark):
    rng = random.Random(4)
    phrases = [
        ("en", f"phrase {number}", rng.randrange(10, 13), rng.randrange(20))
        for number in range(3000)
    ]
    expected_top = sorted(phrases, key=lambda row: (-row[3], -row[2], row[1]))[:7]
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        ranked = get_top_collocations(
            create_df(spark, "lang string, phrase string, a long, score long", phrases),
            7,
        )
        assert get_physical_plan(ranked).count("Exchange") == 3
        assert_same_rows(
            ranked.select("rank", "phrase"),
            enumerate((row[1] for row in expected_top), 1),
        )


def test_top_collocations_match_reference_sql_on_sample_data(spark, sample_dir):
    assert (
        assert_matches_sql(
            queries.top_collocations(spark, sample_dir),
            sample_dir,
            sql.TOP_COLLOCATIONS,
        )
        > 1000
    )


def test_empty_input_returns_no_collocations(spark):
    assert (
        get_top_collocations(
            mine_collocations(create_df(spark, SCHEMA, [])), 5
        ).collect()
        == []
    )
