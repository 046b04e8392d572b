"""Rolling statistics over a short window frame, given as lag columns of one row, oldest first.

For small windows, lags and arithmetic are much cheaper than sliding aggregates. Standard deviations
are computed from differences between values, so they are exactly 0 when all values are equal.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    greatest,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

# Unrolling a longer frame generates code that is too large for the JVM to compile.
_MOST_WRITTEN_TERMS = 8


def lag_columns(column: str, window: WindowSpec, count: int) -> dict[str, Column]:
    """Return lags 1 to ``count`` of a column, keyed by the names that ``lagged`` expects."""
    return {
        f"{column}_{lag}": F.lag(column, lag).over(window)
        for lag in range(1, count + 1)
    }


def lagged(column: str, lag: int) -> Column:
    """Return the value ``lag`` rows earlier. Requires the columns from ``lag_columns``."""
    return col(f"{column}_{lag}" if lag else column)


def trailing_values(column: str, size: int, lag: int = 0) -> list[Column]:
    """Return the frame of ``size`` values ending ``lag`` rows before the current row."""
    return [lagged(column, lag + offset) for offset in reversed(range(size))]


def rolling_mean(frame: Sequence[Column]) -> Column:
    """Return the mean of the frame; null if any value is null."""
    return reduce(add, frame) / len(frame)


def rolling_std(frame: Sequence[Column]) -> Column:
    """Return the sample standard deviation of the frame; null if any value is null."""
    count, (first, *rest) = len(frame), frame

    def sum_terms(term: Callable[[Column], Column]) -> Column:
        if count <= _MOST_WRITTEN_TERMS:
            return reduce(add, (term(value - first) for value in rest))
        return aggregate(array(*rest), lit(0.0), lambda acc, x: acc + term(x - first))

    total = sum_terms(lambda diff: diff)
    sum_squares = sum_terms(lambda diff: diff * diff)
    return sqrt((sum_squares * count - F.pow(total, 2)) / (count * (count - 1)))


def rolling_mean_partial(frame: Sequence[Column]) -> Column:
    """Return the mean of the non-null values; null if there are none."""
    return try_divide(_sum_non_null(frame), _count_non_null(frame))


def rolling_std_partial(frame: Sequence[Column]) -> Column:
    """Return the sample standard deviation of the non-null values; 0 with fewer than two."""
    count = greatest(_count_non_null(frame), lit(2))
    return sqrt(_sum_non_null(_squared_differences(frame)) / (count * (count - 1)))


def _squared_differences(frame: Sequence[Column]) -> list[Column]:
    return [
        (older - newer) * (older - newer) for older, newer in combinations(frame, 2)
    ]


def _sum_non_null(values: Iterable[Column]) -> Column:
    return reduce(add, map(zeroifnull, values))


def _count_non_null(values: Iterable[Column]) -> Column:
    return reduce(add, (value.isNotNull().cast("int") for value in values))
