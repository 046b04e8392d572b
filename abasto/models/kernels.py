"""Executor-side kernels for tree scoring and recursive forecasting on Arrow batches.

A model may have hundreds of thousands of nodes, far more than Spark can compile as one expression.
Missing values are represented as NaN.
"""

import sys
from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from abasto.functions.calendar import SEASONS, WEEKDAYS
from abasto.operators.features import WINDOW_SIZE

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of (tree, row) pairs scored at a time, sized to fit in the CPU cache.
_PAIRS_PER_SLICE = 32_768
# Number of forecast days a task keeps in memory at once, unless a single slice is longer.
_DAYS_PER_BATCH = 1_000_000
# The Unix epoch, 1970-01-01, was a Thursday.
_EPOCH_WEEKDAY = 3


class ForecastStep(NamedTuple):
    """Inputs for forecast day ``number`` (1-based) of the series at indices ``rows``.

    ``tails`` holds each series' trailing values, and ``known`` marks the populated positions.
    """

    number: int
    rows: np.ndarray
    tails: np.ndarray
    known: np.ndarray


# Factory that takes a batch of series and returns their one-step prediction function.
Forecaster = Callable[[pa.RecordBatch], Callable[[ForecastStep], np.ndarray]]


class TreeArrays(NamedTuple):
    """All nodes of a tree ensemble, stored as parallel arrays.

    An input row holds the price, the six history features, and the product, weekday and season
    codes, which are indices into ``indicators``. Each node splits on input ``column``. If the
    node's ``code`` is not NaN, it splits on whether the input equals that code.
    ``children`` holds three indices per node (yes, no and missing); a leaf points to itself.
    """

    indicators: pa.Array
    roots: np.ndarray
    column: np.ndarray
    code: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    leaf_value: np.ndarray
    depth: int

    def codes_of(self, names: pa.Array) -> np.ndarray:
        """Return the code for each indicator name, or NaN if the model does not use it."""
        return _to_numpy(pc.index_in(names, self.indicators))

    def score(self, inputs: np.ndarray) -> np.ndarray:
        """Score each row of ``inputs`` by summing its leaf values in tree order."""
        scores = np.empty(len(inputs))
        slice_size = max(1, _PAIRS_PER_SLICE // len(self.roots))
        for start in range(0, len(inputs), slice_size):
            leaves = self._leaves(inputs[start : start + slice_size])
            scores[start : start + slice_size] = self.leaf_value[leaves].cumsum(axis=0)[
                -1
            ]
        return scores

    def _leaves(self, inputs: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(len(inputs)) * inputs.shape[1]
        nodes = np.repeat(self.roots[:, None], len(inputs), axis=1)
        for _ in range(self.depth):
            values = inputs.take(row_offsets + self.column[nodes])
            codes = self.code[nodes]
            values = np.where(np.isnan(codes), values, values == codes)
            branches = (values >= self.threshold[nodes]) + 2 * np.isnan(values)
            nodes = self.children[3 * nodes + branches]
        return nodes


def score_rows(
    trees: TreeArrays, numerics: pa.StructArray, indicators: pa.StructArray
) -> pa.Array:
    """Score rows from their numeric features and the names of their three active indicators."""
    inputs = [
        *map(_to_numpy, numerics.flatten()),
        *map(trees.codes_of, indicators.flatten()),
    ]
    return pa.array(trees.score(np.column_stack(inputs)))


def from_orders(
    trees: TreeArrays, series: pa.RecordBatch
) -> Callable[[ForecastStep], np.ndarray]:
    """Build a predictor that uses ``unit_price`` and ``recursive_features``, with no indicators."""
    prices = _to_numpy(series["unit_price"])

    def predict(step: ForecastStep) -> np.ndarray:
        features = recursive_features(step.tails, step.known)
        shape = (len(step.rows), 3)
        return trees.score(
            np.column_stack([prices[step.rows], features, np.full(shape, np.nan)])
        )

    return predict


def as_trained(
    trees: TreeArrays, series: pa.RecordBatch
) -> Callable[[ForecastStep], np.ndarray]:
    """Build a predictor that uses price, ``training_features``, product and calendar features."""
    prices = _to_numpy(series["unit_price"])
    origins = _to_numpy(series["origin"])
    product_codes, requested_season_codes, weekday_codes, season_codes = (
        trees.codes_of(
            pc.binary_join_element_wise(category, values.cast(pa.string()), "_")
        )
        for category, values in (
            ("product", series["product"]),
            ("season", series["season"]),
            ("weekday", pa.array(WEEKDAYS)),
            ("season", pa.array(SEASONS)),
        )
    )
    has_season = _to_numpy(series["season"].is_valid())

    def predict(step: ForecastStep) -> np.ndarray:
        rows = step.rows
        dates = origins[step.rows] + step.number
        weekday = weekday_codes[(dates.astype(int) + _EPOCH_WEEKDAY) % 7]
        calendar_season = season_codes[
            (dates.astype("datetime64[M]").astype(int) + 1) % 12 // 3
        ]
        season = np.where(
            has_season[rows], requested_season_codes[rows], calendar_season
        )
        features = training_features(step.tails, step.known)
        inputs = [prices[rows], features, product_codes[rows], weekday, season]
        return trees.score(np.column_stack(inputs))

    return predict


def moving_average(_: pa.RecordBatch) -> Callable[[ForecastStep], np.ndarray]:
    """Build a predictor that returns the mean of the trailing window."""
    return lambda step: _masked_mean(step.tails, step.known)


def forecast_slices(
    forecaster: Forecaster, slice_days: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run a vectorised recursive forecast, feeding back each rounded, clipped prediction.

    Each series yields one row per ``slice_days`` of its ``days``, and at least one row, holding
    that slice's ``path`` and ``first_step``. Only the trailing window is kept between slices.
    """
    for batch in filter(len, batches):
        cumulative_days = (
            _to_numpy(batch["days"]).clip(0, slice_days).cumsum(dtype=np.int64)
        )
        starts = np.unique(cumulative_days // _DAYS_PER_BATCH, return_index=True)[1]
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            series = batch.slice(start, length)
            yield from _forecast_recursively(series, forecaster(series), slice_days)


def _forecast_recursively(
    series: pa.RecordBatch,
    predict: Callable[[ForecastStep], np.ndarray],
    slice_days: int,
) -> Iterator[pa.RecordBatch]:
    horizons = _to_numpy(series["days"]).astype(np.int64)
    quantities = series["quantities"]
    mask = (
        np.arange(WINDOW_SIZE)
        >= WINDOW_SIZE - _to_numpy(quantities.value_lengths())[:, None]
    )
    windows = np.zeros(mask.shape)
    windows[mask] = _to_numpy(quantities.flatten())

    days_done = 0
    pending_rows = np.arange(len(series))
    while len(pending_rows):
        lengths = (horizons[pending_rows] - days_done).clip(0, slice_days)
        offsets = np.append(0, lengths.cumsum())
        paths = np.empty(offsets[-1])
        active = np.arange(len(pending_rows))
        for i in range(lengths.max()):
            active = active[lengths[active] > i]
            rows = pending_rows[active]
            rounded = np.rint(
                predict(
                    ForecastStep(days_done + i + 1, rows, windows[rows], mask[rows])
                )
                * 100
            )
            paths[offsets[active] + i] = predictions = np.where(
                rounded > 0, rounded / 100, 0.0
            )
            windows[rows, :-1], mask[rows, :-1] = windows[rows, 1:], mask[rows, 1:]
            windows[rows, -1], mask[rows, -1] = predictions, True
        output_batch = series.take(pending_rows).append_column(
            "first_step", pa.array(np.full(len(pending_rows), days_done + 1, np.int32))
        )
        yield output_batch.append_column(
            "path", pa.ListArray.from_arrays(offsets, paths)
        )
        days_done += slice_days
        pending_rows = pending_rows[horizons[pending_rows] > days_done]


def recursive_features(windows: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute the last value, mean and population standard deviation, followed by their logs.

    Mirrors ``add_initial_forecast_features``.
    """
    last, mean, stddev = _compute_window_stats(windows, mask, ddof=0)
    log_stddev = np.nan_to_num(_safe_log1p(stddev))
    return np.column_stack(
        [last, mean, stddev, _safe_log1p(last), _safe_log1p(mean), log_stddev]
    )


def training_features(windows: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute the last value, mean and sample standard deviation of the raw and log values.

    Mirrors ``add_rolling_features``.
    """
    logs = np.nan_to_num(_safe_log1p(windows))
    return np.column_stack(
        [
            *_compute_window_stats(windows, mask, ddof=1),
            *_compute_window_stats(logs, mask, ddof=1),
        ]
    )


def _compute_window_stats(
    windows: np.ndarray, mask: np.ndarray, ddof: int
) -> tuple[np.ndarray, ...]:
    count = mask.sum(axis=1)
    # Use pairwise differences so that the variance is exactly 0 when all values are equal.
    sum_squared_diffs = sum(
        np.where(mask[:, older], (windows[:, older] - windows[:, newer]) ** 2, 0.0)
        for older, newer in combinations(range(WINDOW_SIZE), 2)
    )
    mean = _masked_mean(windows, mask)
    stddev = np.sqrt(sum_squared_diffs / (count * np.maximum(count - ddof, 1)))
    return windows[:, -1], mean, np.where(np.isnan(mean), np.nan, stddev)


def _masked_mean(windows: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return windows.cumsum(axis=1)[:, -1] / mask.sum(axis=1)


def _safe_log1p(values: np.ndarray) -> np.ndarray:
    return np.log1p(np.where(values > -1, values, np.nan))


def _to_numpy(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)
