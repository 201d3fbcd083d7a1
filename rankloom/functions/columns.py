"""Column expressions shared by the operators. All are evaluated in the JVM, without Python UDFs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    floor,
    get,
    lit,
    map_from_arrays,
    nanvl,
    pmod,
    regr_sxx,
    regr_sxy,
    regr_syy,
    rint,
    shiftright,
    shiftrightunsigned,
    sqrt,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    weekday,
    when,
    xxhash64,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

DIGIT_BASE = 2.0**50
PLACE_VALUES = tuple(DIGIT_BASE**power for power in range(-1, 4))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, lit(False))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_digits(value: Column | str) -> list[Column]:
    """Sum non-negative doubles per base-2**50 digit, so that row order and row count do not affect precision.

    The total is the sum of each result times its entry in ``PLACE_VALUES``. The digits are integers, so their sums are
    exact. They cover every term below 2**150, far above any squared rank position; the last result holds the overflow.
    """
    value = col(value) if isinstance(value, str) else value
    quotients = [_floor_as_double(value / place) for place in PLACE_VALUES]
    digits = [
        nanvl(quotient - next_quotient * DIGIT_BASE, lit(0.0))
        for quotient, next_quotient in pairwise(quotients)
    ]
    return [
        *(_sum_as_decimal(digit.cast("bigint")) for digit in digits),
        F.sum(quotients[-1]),
    ]


def stable_sum(value: Column | str) -> Column:
    """Combine the results of ``sum_digits`` into an order-independent sum, as a double."""
    return sum(
        digit.cast("double") * place
        for digit, place in zip(sum_digits(value), PLACE_VALUES)
    )


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation, returning null instead of failing when either column is constant.

    The result is rounded to twelve decimal places so that it does not depend on row order.
    """
    return F.round(
        try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x))), 12
    )


def score_key(score: str = "score") -> Column:
    """Quantize a score to units of 1e-9, so that floating-point error from summation order cannot break ties.

    Sparse graphs produce scores such as 0.3276234375 that fall exactly on a rounding midpoint. A bias of a few ULPs
    makes them all round up, regardless of the direction of the floating-point error.
    """
    return rint(col(score) * (1e9 * (1 + 4e-15)))


def score_sort_order(score: str = "score") -> list[Column]:
    """Return the ranking sort order: score descending, with ties broken by ``id``."""
    return [score_key(score).desc(), col("id").asc()]


def label_sort_order() -> list[Column]:
    """Return the ground-truth sort order: ``true_rank`` ascending, with ties broken by ``id``."""
    return [col("true_rank").asc(), col("id").asc()]


def look_up(mapping: Mapping, key: Column) -> Column:
    """Look up a key column in a small literal map, returning null for missing keys."""
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]


def type_weight(weights: Mapping[str, float]) -> Column:
    """Return the weight for each row's ``edge_type``, or null if the type has no weight."""
    return look_up(weights, col("edge_type")).cast("double")


def literal_at(values: Iterable, index: Column | str) -> Column:
    """Select an element of a literal array using a 0-based index column."""
    return get(lit(list(values)), index)


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def utc_hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    seconds = unix_seconds(timestamp_col)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def utc_week_start(timestamp_col: str) -> Column:
    """Return the Monday of a timestamp's UTC week, regardless of the session time zone."""
    utc_date = date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )
    return date_sub(utc_date, weekday(utc_date))


def _floor_as_double(value: Column) -> Column:
    """Compute ``floor`` as a double to avoid integer overflow."""
    return rint(value) - (rint(value) > value).cast("double")


def _sum_as_decimal(digit: Column) -> Column:
    """Sum a digit column to a decimal. High and low bits are summed as integers, which is several times faster."""
    half_base = math.isqrt(int(DIGIT_BASE))
    parts = shiftright(digit, half_base.bit_length() - 1), digit.bitwiseAND(
        half_base - 1
    )
    high, low = (F.sum(part).cast("decimal(19,0)") for part in parts)
    return high * half_base + low
