"""Weekday labels, season labels and date ranges."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    element_at,
    get,
    lit,
    quarter,
    sequence,
    weekday,
    when,
)

# Weekday labels, starting on Monday.
WEEKDAYS = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")
# Southern-hemisphere seasons of three months each, starting in December.
SEASONS = ("verano", "otoño", "invierno", "primavera")


def weekday_label(day: Column | str, labels: Sequence[str] = WEEKDAYS) -> Column:
    """Return the weekday label for a date."""
    return get(lit(list(labels)), weekday(day))


def season_label(day: Column | str, labels: Sequence[str] = SEASONS) -> Column:
    """Return the season label for a date."""
    return element_at(lit(list(labels)), quarter(add_months(day, 1)))


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive; empty if ``end`` is earlier."""
    return when(start <= end, sequence(start, end)).otherwise(array())
