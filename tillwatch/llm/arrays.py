"""Array expressions that Spark lacks, composed from built-ins and running in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    log2,
    sequence,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` or a nested lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def sliding(
    values: Column,
    width: int,
    combine: Callable[[Column, Column, int], Column],
    filler: int,
) -> Column:
    """Aggregate each sliding window of `width` longs, in about log2(width) passes.

    `combine(left, right, n)` merges the aggregates of two adjacent windows, where `n` is the width
    of the right one. Arrays shorter than `width` are padded with `filler`; empty arrays stay empty.
    """

    def merge(left: Column, left_width: int, right: Column, right_width: int) -> Column:
        n_windows = greatest(F.size(left) - right_width, lit(0))
        return zip_with(
            F.slice(left, 1, n_windows),
            F.slice(right, left_width + 1, n_windows),
            lambda left_agg, right_agg: combine(left_agg, right_agg, right_width),
        )

    def fold_windows(items: Column, size: int) -> Column:
        if size == 1:
            return items
        if size % 2:
            return let(
                fold_windows(items, size - 1),
                lambda aggs: merge(aggs, size - 1, items, 1),
            )
        half = size // 2
        return let(
            fold_windows(items, half), lambda aggs: merge(aggs, half, aggs, half)
        )

    def pad_to_width(items: Column) -> Column:
        padding = array_repeat(lit(filler).cast("long"), width - F.size(items))
        needs_padding = F.size(items).between(1, width - 1)
        return when(needs_padding, concat(items, padding)).otherwise(items)

    return let(let(values, pad_to_width), lambda items: fold_windows(items, width))


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums of an integer array, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda total, i: total + coalesce(get(acc, i - stride), lit(0))
        )

    def scan(items: Column) -> Column:
        steps = sequence(lit(0), log2(F.size(items) + 1).cast("int"))
        return aggregate(steps, items, scan_step)

    return let(values.cast("array<int>"), scan)
