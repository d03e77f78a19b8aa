"""Mergeable aggregates that can be computed per segment, for ``Series.running``."""

from collections.abc import Callable
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    first,
    greatest,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

# Applies an aggregate expression over a window, or returns it unchanged for use in a groupBy.
AggregateScope = Callable[[Column], Column]


class WindowFrame(Enum):
    """The rows of a series that an aggregate covers, relative to the current row."""

    SO_FAR = auto()
    EARLIER = auto()
    LATER = auto()
    WHOLE = auto()


class Aggregator(NamedTuple):
    """Functions to aggregate rows, aggregate partial results, and merge two partial results."""

    of_rows: Callable[[AggregateScope], Column]
    of_parts: Callable[[AggregateScope, Column], Column]
    merge: Callable[[Column, Column], Column]
    span: WindowFrame


def _simple_aggregator(
    agg_func, merge_func, value: Column, span: WindowFrame
) -> Aggregator:
    return Aggregator(
        lambda scope: scope(agg_func(value)),
        lambda scope, partial: scope(agg_func(partial)),
        merge_func,
        span,
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    """Add two partial sums, either of which may be null if it covers no rows."""
    return coalesce(left + right, left, right)


def total(value: Column, span: WindowFrame = WindowFrame.SO_FAR) -> Aggregator:
    """Return an aggregator for the sum of the non-null values."""
    return _simple_aggregator(F.sum, _null_safe_add, value, span)


def max_aggregator(value: Column, span: WindowFrame = WindowFrame.SO_FAR) -> Aggregator:
    """Return an aggregator for the maximum non-null value."""
    return _simple_aggregator(F.max, greatest, value, span)


def least(value: Column, span: WindowFrame = WindowFrame.SO_FAR) -> Aggregator:
    """Return an aggregator for the minimum non-null value."""
    return _simple_aggregator(F.min, F.least, value, span)


def moments(value: Column, span: WindowFrame = WindowFrame.SO_FAR) -> Aggregator:
    """Return an aggregator for a struct of count ``n``, ``mean`` and sum of squared deviations ``m2``.

    Unlike raw sums of squares, these are numerically stable when the values are nearly equal.
    """

    def aggregate_rows(scope: AggregateScope) -> Column:
        n = scope(count(value))
        return _moments_struct(n, scope(avg(value)), scope(var_pop(value)) * n)

    def aggregate_partials(scope: AggregateScope, partial: Column) -> Column:
        reference_mean = scope(
            first(when(partial["n"] > 0, partial["mean"]), ignorenulls=True)
        )
        offset = partial["mean"] - reference_mean
        n = scope(F.sum(partial["n"]))
        shift = try_divide(scope(F.sum(partial["n"] * offset)), n)
        shifted_m2 = scope(F.sum(partial["m2"] + partial["n"] * offset * offset))
        return _moments_struct(
            n,
            reference_mean + shift,
            greatest(shifted_m2 - n * shift * shift, lit(0.0)),
        )

    return Aggregator(aggregate_rows, aggregate_partials, merge_moments, span)


def merge_moments(left: Column, right: Column) -> Column:
    """Merge the :func:`moments` of two disjoint sets of values (Chan, Golub and LeVeque, 1979)."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    shift = delta * try_divide(right["n"], n)
    return _moments_struct(
        n, left["mean"] + shift, left["m2"] + right["m2"] + left["n"] * shift * delta
    )


def _moments_struct(n: Column, mean: Column, m2: Column) -> Column:
    fields = {"n": n, "mean": mean, "m2": m2}
    return struct(
        *(coalesce(value, lit(0)).alias(name) for name, value in fields.items())
    )
