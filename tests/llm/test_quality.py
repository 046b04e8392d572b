"""Tests for the weakly supervised quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from abasto.llm.quality import (
    LabelModel,
    LabellingFunction,
    classify_quality,
    featurize_documents,
    fit_quality_model,
    score_quality,
)
from abasto.llm.quality_features import featurize_texts
from abasto.llm.tables import read_table
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    with_duplicate_and_null_ids,
)
from tests.support import get_data_dir

HIGH_QUALITY_TEXTS = [
    "The harbour opened at dawn, as it always did, and the boats went out. Nobody waved.",
    "Am Mittag drehte der Wind, und die Netze kamen langsam herauf. Es regnete über der Bucht.",
    "Volvieron tarde, cansados y con frío, con menos de lo que esperaban. Así es el mar.",
    "Yes.",
]
# Synthetic spam.
LOW_QUALITY_TEXTS = [
    "BUY!! NOW!! CHEAP!! PILLS!! " * 20,
    "win### the$$$ big%%% prize*** today&&& and### more$$$",
    "shoes " * 50 + "boots " * 50,
    " | ".join(f"keyword{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"),
]


def test_text_statistics_match_hand_computed_values():
    statistics, _ = featurize_texts(pa.array(["The the cat SAT on #1 mat. 42", None]))
    assert {name: values[0] * 8 for name, values in statistics.items()} == {
        "n_words": 64,
        "plain_words": 5,
        "short_words": 5,
        "symbol_words": 1,
        "shouted_words": 1,
        "letterless_words": 2,
        "sentence_ends": 1,
        "stutters": 1,
        "distinct_words": 7,
        "repeated_trigrams": 0,
    }
    assert not any(values[1] for values in statistics.values())


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    is_good = rng.random(200_000) < 0.7
    # (true positive rate, false positive rate) of each labelling function for its target class.
    rates = [(0.9, 0.02), (0.8, 0.1), (0.7, 0.2), (0.8, 0.05)]
    labellers = [
        LabellingFunction("", label, "") for label in (True, False) for _ in rates
    ]
    votes = np.column_stack(
        [
            rng.random(len(is_good)) < np.where(is_good == labeller.is_good, *rate)
            for labeller, rate in zip(labellers, rates * 2, strict=True)
        ]
    )
    model = LabelModel.fit(labellers, *np.unique(votes, axis=0, return_counts=True))

    expected = [
        (is_good[votes[:, i]] == labeller.is_good).mean()
        for i, labeller in enumerate(labellers)
    ]
    assert model.accuracies == pytest.approx(expected, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert ((model.posteriors(votes) > 0.5) == is_good).mean() > 0.98


def test_rejects_low_quality_and_edge_case_texts(spark):
    texts = [
        *HIGH_QUALITY_TEXTS * 5,
        *LOW_QUALITY_TEXTS,
        None,
        "",
        " \n",
        "buy now " * 300_000,
    ]
    rows_by_id = collect_by_id(
        classify_quality(with_duplicate_and_null_ids(make_documents_df(spark, texts)))
    )
    assert [rows_by_id[i].kept for i in range(len(rows_by_id))] == [True] * 20 + [
        False
    ] * 8
    assert rows_by_id[0][1:] == rows_by_id[4][1:]
    assert "shouting" in rows_by_id[20].objections
    assert rows_by_id[24].score == 0


@pytest.mark.parametrize(
    ("texts", "outcomes"),
    [(HIGH_QUALITY_TEXTS, {True}), (LOW_QUALITY_TEXTS, {False}), ([], set())],
)
def test_single_class_corpus_gets_uniform_predictions(spark, texts, outcomes):
    scored_df = classify_quality(make_documents_df(spark, texts * 9))
    assert {row.kept for row in scored_df.collect()} == outcomes


def test_accuracy_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    features_df = featurize_documents(read_table(spark, data_dir, "documents"))
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality_model(features_df.join(labels_df, "doc_id", "anti"))
    scored_pdf = (
        score_quality(features_df, model)
        .join(labels_df, "doc_id")
        .toArrow()
        .to_pandas()
    )
    retention_rates = scored_pdf.groupby("quality").kept.mean()
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.99
