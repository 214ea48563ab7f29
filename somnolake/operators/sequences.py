"""Ordered-sequence operators that stay balanced when one partition key is hot.

A window partitioned by a single key sends every row of that key to one task.
When one key can hold a large share of all rows (a factory-default serial
reported by thousands of units), the sequence is split into buckets (for
example the day of the ordering timestamp): the window runs per (key, bucket),
and a small per-bucket summary (one row per key and bucket) carries the
values across bucket boundaries.  The bucket must be non-decreasing along the
order, and the order must be total (add tie-breakers).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def previous_values(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
    descending: bool = False,
) -> DataFrame:
    """Add ``prev_<v>``: the values of the preceding row in (partition, order).

    With ``descending`` the sequence runs backwards, giving the following row
    instead.  Order columns must be non-NULL.
    """
    b = "__bucket"
    d = df.withColumn(b, bucket)
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    w_in = Window.partitionBy(*_cols(partition), F.col(b)).orderBy(*sort)
    d = d.withColumn("__pos", F.row_number().over(w_in))
    d = d.withColumns({f"{prefix}{v}": F.lag(v).over(w_in) for v in values})
    ordering = F.struct(*[F.col(c) for c in order])
    picker = F.min_by if descending else F.max_by
    tails = d.groupBy(*_cols(partition), F.col(b)).agg(
        picker(F.struct(*[F.col(v).alias(v) for v in values]), ordering).alias("__tail")
    )
    w_b = Window.partitionBy(*_cols(partition)).orderBy(F.col(b).desc() if descending else F.col(b).asc())
    carry = tails.select(*partition, b, F.lag("__tail").over(w_b).alias("__carry"))
    d = d.join(carry, on=[*partition, b], how="left")
    first = F.col("__pos") == 1
    d = d.withColumns(
        {f"{prefix}{v}": F.when(first, F.col("__carry")[v]).otherwise(F.col(f"{prefix}{v}")) for v in values}
    )
    return d.drop(b, "__pos", "__carry")


def running_sum(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Inclusive prefix sum of ``value`` along (partition, order), in two levels."""
    b = "__bucket"
    d = df.withColumn(b, bucket)
    w_in = (
        Window.partitionBy(*_cols(partition), F.col(b))
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    d = d.withColumn(out, F.sum(value).over(w_in))
    totals = d.groupBy(*_cols(partition), F.col(b)).agg(F.sum(value).alias("__total"))
    w_b = Window.partitionBy(*_cols(partition)).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*partition, b, F.coalesce(F.sum("__total").over(w_b), F.lit(0)).alias("__carry"))
    d = d.join(carry, on=[*partition, b], how="left")
    return d.withColumn(out, F.col(out) + F.col("__carry")).drop(b, "__carry")


def running_max_before(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Max of ``value`` over the rows strictly before each row, in two levels (NULL for the first)."""
    b = "__bucket"
    d = df.withColumn(b, bucket)
    w_in = (
        Window.partitionBy(*_cols(partition), F.col(b))
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    d = d.withColumn(out, F.max(value).over(w_in))
    tops = d.groupBy(*_cols(partition), F.col(b)).agg(F.max(value).alias("__top"))
    w_b = Window.partitionBy(*_cols(partition)).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(*partition, b, F.max("__top").over(w_b).alias("__carry"))
    d = d.join(carry, on=[*partition, b], how="left")
    return d.withColumn(out, F.greatest(F.col(out), F.col("__carry"))).drop(b, "__carry")


def with_trailing_rows(df: DataFrame, order: Column, span: int, block: int, ahead: int = 0) -> DataFrame:
    """Deal rows into blocks of the order value, each with the rows that frames at its edges reach.

    Adds ``_block`` and ``_copy``.  A window partitioned by (key, ``_block``)
    over a range from ``span`` before to ``ahead`` after a row then sees what
    one over the whole key would, in tasks of bounded length; keep its rows
    where ``_copy`` is 0.  Only rows that close to an edge are copied.
    """
    at = F.floor(order / F.lit(block))
    place = order - at * block
    blocks = [at, F.when(place >= F.lit(block - span), at + 1)]
    if ahead:
        blocks.append(F.when(place < F.lit(ahead), at - 1))
    return df.select("*", F.posexplode(F.array_compact(F.array(*blocks))).alias("_copy", "_block"))
