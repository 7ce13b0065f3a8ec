"""Tests for language identification. The three languages defined here are synthetic."""

import random
import zlib
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, add_conflicting_columns
from tests.support import assert_same_rows, create_df, to_sorted_rows
from wattloom.llm import queries, string_kernel
from wattloom.llm.language_id import KernelSettings, train_language_id
from wattloom.llm.string_kernel import LandmarkKernel

SCHEMA = "lang string, text string"
SYLLABLES = {
    "ka": "ka ki ko ta na ri".split(),
    "lu": "lu le la ta mé on".split(),
    "zh": "жа зо ми ta ну ri".split(),
}


def generate_text(lang: str, seed: int, n_words: int = 30) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def brute_force_kernel(texts: list[str], landmarks: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[start : start + size]
            for size in range(1, 5)
            for start in range(len(padded) - size + 1)
        }

    text_ngrams = list(map(extract_ngrams, texts))
    landmark_ngrams = list(map(extract_ngrams, landmarks))
    return np.array(
        [
            [len(x & y) / (len(x) * len(y)) ** 0.5 for y in landmark_ngrams]
            for x in text_ngrams
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(lang, seed)) for lang in SYLLABLES for seed in range(60)
    ]
    noisy_rows = [
        (None, generate_text("ka", 0)),
        ("digits", "123"),
        ("blank", None),
        *[("lu", generate_text("ka", 99))] * 500,
    ]
    return train_language_id(
        add_conflicting_columns(
            create_df(spark, SCHEMA, rows + noisy_rows), "draw place bound passage"
        )
    )


def test_kernel_matches_brute_force_regardless_of_chunk_sizes():
    landmarks = [generate_text(lang, seed) for lang in SYLLABLES for seed in range(3)]
    texts = ["", "K", "😀 Ta", generate_text("zh", 9, 300), *landmarks]
    expected = brute_force_kernel(texts, landmarks)
    assert np.allclose(LandmarkKernel.of(landmarks, 4)(texts), expected, rtol=1e-12)
    with mock.patch.multiple(
        string_kernel, _CHARS_PER_STEP=5, _TEXTS_PER_PRODUCT=3, _GRAMS_PER_PRODUCT=50
    ):
        assert np.allclose(LandmarkKernel.of(landmarks, 4)(texts), expected, rtol=1e-12)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = [
        (lang, generate_text(lang, seed, 4)) for lang in SYLLABLES for seed in range(10)
    ]
    train_texts = [text for _, text in rows]
    test_texts = [
        generate_text(lang, seed, 2) for lang in SYLLABLES for seed in range(50, 60)
    ]
    one_hot_labels = np.array(
        [[lang == name for name in SYLLABLES] for lang, _ in rows], float
    )
    dual_coefs = np.linalg.solve(
        brute_force_kernel(train_texts, train_texts) + 0.3 * np.eye(len(rows)),
        one_hot_labels,
    )
    scores = brute_force_kernel(test_texts, train_texts) @ dual_coefs
    expected = [
        (doc_id, [*SYLLABLES][row.argmax()], min(row.max().item(), 1.0))
        for doc_id, row in enumerate(scores)
    ]

    trained_model = train_language_id(
        create_df(spark, SCHEMA, rows), KernelSettings(ridge=0.3)
    )
    assert_same_rows(
        trained_model.identify(documents(spark, test_texts)), expected, tolerance=1e-6
    )


def test_training_is_robust_to_duplicate_unlabeled_and_non_alphabetic_rows(
    spark, model
):
    test_rows = [
        (lang, generate_text(lang, seed, 5))
        for lang in SYLLABLES
        for seed in range(100, 120)
    ]
    assert model.languages == tuple(SYLLABLES)
    assert all(
        row.doc_id == row.lang_pred
        for row in model.identify(create_df(spark, SCHEMA, test_rows), "lang").collect()
    )


def test_identify_handles_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    non_alphabetic = [None, "", " \n", "12 + 3 😀"]
    rows = [
        *enumerate(non_alphabetic),
        (None, "ЖАЗО"),
        (7, "lulemé"),
        (7, "lulemé"),
        (8, "0 " * 10**6 + generate_text("zh", 1)),
    ]
    df = add_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows),
        "language lang_pred score lang",
    )
    predictions = to_sorted_rows(model.identify(df))
    assert predictions[:4] == [(doc_id, "und", 0.0) for doc_id in range(4)]
    assert [row[:2] for row in predictions[4:]] == [
        (7, "lu"),
        (7, "lu"),
        (8, "zh"),
        (None, "zh"),
    ]
    assert predictions[4] == predictions[5] and all(
        0 < row[2] <= 1 for row in predictions[4:]
    )
    assert model.identify(documents(spark, [])).collect() == []


def test_ties_resolve_to_first_language_alphabetically(spark):
    trained_model = train_language_id(
        create_df(spark, SCHEMA, [("b", "same"), ("a", "same")])
    )
    assert_same_rows(
        trained_model.identify(documents(spark, ["same"])),
        [(0, "a", 1 / 3)],
        tolerance=1e-6,
    )


def test_empty_training_set_predicts_undetermined(spark):
    trained_model = train_language_id(create_df(spark, SCHEMA, []))
    assert_same_rows(
        trained_model.identify(documents(spark, ["words", None])),
        [(0, "und", 0.0), (1, "und", 0.0)],
    )


def test_training_raises_with_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="more languages than the 2 landmarks"):
        train_language_id(
            create_df(spark, SCHEMA, [(lang, lang) for lang in SYLLABLES]),
            KernelSettings(n_landmarks=2),
        )


def test_held_out_documents_are_identified_without_label_leakage(
    spark, sample_dir, data_dir
):
    source_rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["lang"]
        for row in source_rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    masked_rows = [
        (row["doc_id"], "xx" if row["doc_id"] in held_out else row["lang"], row["text"])
        for row in source_rows
    ]
    create_df(spark, f"doc_id long, {SCHEMA}", masked_rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    predictions = queries.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(source_rows) and {
        row.doc_id for row in predictions if row.held_out
    } == set(held_out)
    assert (
        np.mean(
            [
                row.lang_pred == held_out[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )
