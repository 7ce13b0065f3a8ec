"""Tests for toxicity scoring. All abusive texts defined here are synthetic."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import assert_same_rows, create_df
from wattloom.llm import label_model, logistic
from wattloom.llm.label_model import LabelModel
from wattloom.llm.lexicons import MiningLimits, Words, mine_terms
from wattloom.llm.limits import LimitReachedWarning
from wattloom.llm.queries import toxicity_scores
from wattloom.llm.tables import read_corpus_table
from wattloom.llm.toxicity import train_toxicity
from wattloom.llm.toxicity_voters import LABELING_FUNCTIONS, apply_labeling_functions

LABELS_SCHEMA = "doc_id long, label int"


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.3
    polarities = np.array([1, 1, 1, -1, -1, 1])
    vote_rates = np.where(
        y_true[:, None], [0.8, 0.6, 0.5, 0.1, 0.2, 0], [0.05, 0.1, 0.3, 0.7, 0.6, 0]
    )
    vote_mask = rng.random(vote_rates.shape) < vote_rates
    vote_mask[:, 5] = vote_mask[:, 2] ^ (rng.random(len(y_true)) < 0.02)
    patterns, counts = np.unique(vote_mask, axis=0, return_counts=True)
    model = LabelModel.fit(polarities, patterns, counts, np.full(len(counts), np.nan))

    expected_accuracies = [
        (y_true[vote_mask[:, lf_index]] == (polarity > 0)).mean()
        for lf_index, polarity in enumerate(polarities)
    ]
    assert model.accuracies == pytest.approx(expected_accuracies, abs=0.03)
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.correlations[2, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert ((model.posterior(vote_mask) > 0.5) == y_true).mean() > (
        (vote_mask @ polarities > 0) == y_true
    ).mean() + 0.05


def test_posterior_matches_bayes_rule_over_dependency_tree():
    rng = np.random.default_rng(2)
    y_true = rng.random(50_000) < 0.4
    vote_mask = rng.random((len(y_true), 4)) < np.where(y_true[:, None], 0.7, 0.2)
    vote_mask[:, 3] |= vote_mask[:, 1] & (rng.random(len(y_true)) < 0.8)
    model = LabelModel.fit(
        np.ones(4), vote_mask, np.ones(len(y_true)), y_true.astype(float)
    )

    def estimate_joint_count(pattern: tuple, label: bool) -> float:
        matches = vote_mask[y_true == label] == pattern
        conditional_probs = (
            matches[matches[:, model.parents[lf_index]], lf_index].mean()
            for lf_index in range(1, 4)
        )
        return matches[:, 0].sum() * math.prod(conditional_probs)

    patterns = list(product([False, True], repeat=4))
    expected = [
        estimate_joint_count(pattern, True)
        / (estimate_joint_count(pattern, True) + estimate_joint_count(pattern, False))
        for pattern in patterns
    ]
    assert model.posterior(np.array(patterns)) == pytest.approx(expected, abs=1e-4)


def test_warns_when_limits_are_reached(spark, monkeypatch):
    rows = [
        (f"{word} {i}{word}", 1) for word in ("blip", "blop", "blup") for i in range(5)
    ]
    with pytest.warns(LimitReachedWarning, match="2 of 3 candidate"), pytest.warns(
        LimitReachedWarning, match="more than 1 terms"
    ):
        assert (
            len(
                mine_terms(
                    create_df(spark, "text string, label int", rows),
                    [],
                    1.0,
                    MiningLimits(2, 1),
                )
            )
            == 1
        )

    vote_mask = np.eye(3, dtype=bool)
    for module in (label_model, logistic):
        monkeypatch.setattr(module, "_MAX_STEPS", 1)
    with pytest.warns(LimitReachedWarning, match="label model"):
        LabelModel.fit(np.array([1, 1, -1]), vote_mask, np.ones(3), np.full(3, np.nan))
    with pytest.warns(LimitReachedWarning, match="logistic regression"):
        logistic.fit_logistic(
            logistic.Features.of(np.eye(3)), np.array([0, 1, 1]), np.ones(3), 0.1
        )


@pytest.mark.parametrize(
    ("text", "voters"),
    [
        ("", "no_abuse"),
        ("thanks for the classic foolproof recipe", "no_abuse courtesy"),
        (
            "you are such an idiot, (idiots)!",
            "insult name_calling repeated_abuse dense_abuse",
        ),
        ("shut up or i will hurt you", "dismissal threat"),
        ("what a m0ron", "masked_abuse"),
        ("take out the trash " + "and then rest " * 300, "contempt stray_abuse"),
        ("grözzak/blip", "mined_stem mined_word repeated_abuse dense_abuse"),
    ],
)
def test_labeling_functions_match_words_stems_and_phrases(text, voters):
    texts = pa.array([text])
    vote_mask, _ = apply_labeling_functions(texts, Words.of(texts), ["gröz*", "blip"])
    assert {
        name for name, voted in zip(LABELING_FUNCTIONS, vote_mask[0]) if voted
    } == set(voters.split())


def test_mines_unknown_slang_from_labels_despite_near_duplicates(spark):
    def generate_slang(seed: int) -> str:
        return " ".join(
            f"Gröz{'xyz'[seed % 3]}{suffix}"
            for suffix in generate_text(seed, 3).lower().split()
        )

    texts = [
        generate_text(doc_id)
        + (f" {generate_slang(doc_id)}" if doc_id % 8 == 0 else "")
        for doc_id in range(400)
    ]
    near_duplicates = [f"{texts[0]} quaintword {i}" for i in range(200)]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(200)] + [
        (doc_id, 1) for doc_id in range(400, 600)
    ]
    corpus_df = documents(spark, texts + near_duplicates)
    model = train_toxicity(
        corpus_df, create_df(spark, LABELS_SCHEMA, labels), rows_per_class=150
    )
    assert model.mined_terms[0] == "gröz*" and len(model.mined_terms) < 8
    flagged_df = model.score(corpus_df.filter("doc_id between 200 and 399")).filter(
        "score >= 0.3"
    )
    assert {row.doc_id for row in flagged_df.collect()} == set(range(200, 400, 8))


def test_scores_edge_case_rows_without_valid_labels(spark):
    rows = [
        (doc_id, generate_text(doc_id) + " you stupid idiot" * (doc_id < 5))
        for doc_id in range(50)
    ]
    rows += [
        (50, None),
        (51, ""),
        (None, generate_text(52)),
        (53, generate_text(53)),
        (53, generate_text(53)),
    ]
    rows += [(54, generate_text(54, 100_000) + " stupid idiot" * 600)]
    corpus_df = add_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows),
        "label score pattern is_toxic",
    )
    model = train_toxicity(
        corpus_df,
        create_df(spark, LABELS_SCHEMA, [(7, None), (None, 1), (999, 1), (999, 1)]),
    )
    scores = model.score(corpus_df).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.3} == {0, 1, 2, 3, 4, 54}


@pytest.mark.parametrize("texts", [[], [None], ["a calm text", "another one"]])
def test_non_toxic_corpus_scores_below_threshold(spark, texts):
    corpus_df = documents(spark, texts)
    scores = (
        train_toxicity(corpus_df, create_df(spark, LABELS_SCHEMA, []))
        .score(corpus_df)
        .collect()
    )
    assert [row.score < 0.3 for row in scores] == [True] * len(texts)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, data_dir
):
    corpus_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores_df = toxicity_scores(spark, sample_dir)
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in held_out_rows if not row.toxic]) <= 0.03

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out_rows])
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_labels_df.write.parquet(f"{data_dir}/labels.parquet")
    corpus_df.select("doc_id", "text").repartition(3).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert_same_rows(toxicity_scores(spark, data_dir), scores_df)
