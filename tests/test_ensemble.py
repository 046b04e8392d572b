"""Tests for tree ensemble loading, scoring and recursive forecasting."""

import math
import random
import subprocess
import sys
from statistics import pstdev

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from abasto.errors import InputError
from abasto.models import ensemble, kernels
from abasto.models.ensemble import Ensemble, summarize_feature_usage, load_ensemble
from abasto.operators.features import (
    CATEGORICAL_FEATURES,
    HISTORY_FEATURES,
    NUMERIC_FEATURES,
)
from abasto.sources.tables import SCHEMAS
from tests.support import frame
from tests.trees import generate_random_trees, score_row

VALUES = [None, -3.0, -1.0, 0.0, 0.1, 2.0, 4.5, 7.0]


def make_ensemble(spark, trees) -> Ensemble:
    return Ensemble.from_table(frame(spark, trees, SCHEMAS["model_trees"]))


def log1p(value: float | None) -> float | None:
    return None if value is None or value <= -1 else math.log1p(value)


def compute_expected_history_features(window: list) -> dict:
    mean, stddev = (
        (None, None) if None in window else (sum(window) / len(window), pstdev(window))
    )
    values = (
        window[-1],
        mean,
        stddev,
        log1p(window[-1]),
        log1p(mean),
        log1p(stddev or 0),
    )
    return dict(zip(HISTORY_FEATURES, values, strict=True))


@pytest.mark.parametrize("identity", [True, False])
def test_scores_match_reference_tree_traversal(spark, identity):
    rng = random.Random(1)
    trees = generate_random_trees(1)
    levels = ["SAL", "sal", None], ["Lunes", "Jueves", "Martes"], ["otoño", "verano"]
    rows = [(*rng.choices(VALUES, k=7), *map(rng.choice, levels)) for _ in range(3000)]
    columns = [f"{name} double" for name in NUMERIC_FEATURES] + [
        f"{c} string" for c in CATEGORICAL_FEATURES
    ]
    features_df = frame(spark, rows, ", ".join(columns)).coalesce(1)

    for row in make_ensemble(spark, trees).score(features_df, identity).collect():
        one_hot = {
            f"{feature}_{row[feature]}": 1
            for feature in CATEGORICAL_FEATURES
            if identity
        }
        assert row.prediction == score_row(trees, row.asDict() | one_hot)


def test_recursive_forecast_uses_rounded_clipped_predictions(spark):
    rng = random.Random(2)
    trees = generate_random_trees(2)
    rows = [
        (rng.choices(VALUES, k=rng.randint(1, 3)), rng.choice(VALUES), horizon)
        for horizon in [-1, 0, 1, 2, 9] * 60 + [400]
    ]
    series_df = frame(
        spark, rows, "quantities array<double>, unit_price double, days int"
    )

    for row in make_ensemble(spark, trees).forecast(series_df).collect():
        values = list(row.quantities)
        for _ in range(row.days):
            score = score_row(
                trees,
                {
                    "unit_price": row.unit_price,
                    **compute_expected_history_features(values[-3:]),
                },
            )
            values.append(max(round(score * 100) / 100, 0))
        assert row.path == values[len(row.quantities) :]


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(
        st.none() | st.integers(-400, 400).map(lambda n: n / 8), min_size=1, max_size=3
    )
)
def test_recursive_features_match_reference_for_short_series(window):
    padding = 3 - len(window)
    padded = np.array([[0.0] * padding + window], float)
    [features] = kernels.recursive_features(padded, np.arange(3)[None] >= padding)
    np.testing.assert_allclose(
        features, np.array([*compute_expected_history_features(window).values()], float)
    )


def test_kernels_unpickle_without_importing_package():
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'abasto' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(kernels), check=True
    )


def split(node_id: int, child_id: int) -> dict:
    children = dict.fromkeys(["yes_node", "no_node", "missing_node"], child_id)
    return {"node_id": node_id, "feature": "lag_1", "threshold": 1.0, **children}


@pytest.mark.parametrize(
    ("trees", "complaint"),
    [
        ([], "no tree"),
        ([(0, [split(0, 5)])], "lacks its root or a child"),
        ([(0, [{"node_id": 1, "leaf_value": 1.0}])], "lacks its root or a child"),
        ([(0, [split(0, 1), split(1, 0)])], "cycle"),
    ],
)
def test_rejects_malformed_model(spark, trees, complaint):
    with pytest.raises(InputError, match=complaint):
        make_ensemble(spark, trees)


def test_rejects_model_exceeding_max_nodes(spark, monkeypatch):
    monkeypatch.setattr(ensemble, "MAX_NODES", 10)
    with pytest.raises(InputError, match="more than 10 nodes"):
        make_ensemble(spark, generate_random_trees(3))


def test_missing_or_empty_model_raises(spark, tmp_path):
    with pytest.raises(InputError, match="model is missing"):
        load_ensemble(spark, str(tmp_path / "nowhere"))
    with pytest.raises(InputError, match="no tree"):
        summarize_feature_usage(frame(spark, [], SCHEMAS["model_trees"]))
