"""Exact ranks computed without placing a whole ranking group in one task.

A window such as ``percent_rank().over(Window.partitionBy("run_date"))`` sends every row of a run date to a single
task. Approximate quantiles would change who lands in the top third, so ranks must stay exact. Instead:

1. Spark cuts the rows into ranges of the (group, sort key) order, so a large group spans several ranges. They are
   written once with the number of their range, which a lost executor cannot change any more;
2. an ordinary window numbers the rows of each (range, group);
3. a table with one row per (range, group) adds the rows of the same group in earlier ranges.

Ranks of values with ties come from the same steps over one row per distinct value and its number of rows, so a very
common value is one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.frames import materialize


def _sort_columns(order: Sequence) -> list[Column]:
    """Sort columns from names or (name, ascending[, nulls_last]); nulls come first ascending and last descending."""
    out = []
    for item in order:
        name, ascending, *rest = (item, True) if isinstance(item, str) else item
        c, last = F.col(name), rest[0] if rest else not ascending
        if ascending:
            out.append(c.asc_nulls_last() if last else c.asc_nulls_first())
        else:
            out.append(c.desc_nulls_last() if last else c.desc_nulls_first())
    return out


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on equal keys, null matching null; the keys come once."""
    renamed = right.select(*[F.col(k).alias(f"_on_{k}") if k in keys else F.col(k) for k in right.columns])
    on = [F.col(k).eqNullSafe(F.col(f"_on_{k}")) for k in keys]
    return left.join(renamed, on).drop(*[f"_on_{k}" for k in keys])


def rows_below(df: DataFrame, partition_by: Sequence[str], order_by: Sequence, below_col: str = "below",
               size_col: str = "group_size", rows: Column | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``below_col``, the rows of the same partition that sort before, and ``size_col``, all rows of the partition.

    ``order_by`` lists column names or ``(name, ascending[, nulls_last])``. Partition and order columns together
    identify a row. ``rows`` is the number of rows that one row stands for (1 if not given).
    """
    group = list(partition_by)
    order = _sort_columns(order_by)
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = df.withColumn("_rows", F.lit(1) if rows is None else rows).repartitionByRange(n, *_sort_columns(group), *order)
    cut = materialize(cut.withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy("_range", *group).agg(F.sum("_rows").alias("_sum")).select(
        "_range", *group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_sum").over(Window.partitionBy(*group)).alias(size_col))
    placed = cut.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    return null_safe_join(placed, offsets, ["_range", *group]).withColumn(
        below_col, F.col("_before") + F.col("_offset")).drop("_range", "_rows", "_before", "_offset")


def row_number_exact(df: DataFrame, partition_by: Sequence[str], order_by: Sequence, out_col: str,
                     ranges: int | None = None) -> DataFrame:
    """``row_number()`` where the partition and order columns identify each row."""
    ranked = rows_below(df, partition_by, order_by, "_below", "_size", ranges=ranges)
    return ranked.withColumn(out_col, (F.col("_below") + 1).cast("int")).drop("_below", "_size")


def _with_ranks(df: DataFrame, partition_by: Sequence[str], columns: Mapping[str, str], rank: Column, ranges: int | None) -> DataFrame:
    """Add a column per entry of ``columns`` (output: value column), computed from ``_below`` and ``_size`` of its value."""
    group = list(partition_by)
    stacked = df.select(*group, F.explode(F.array(*[
        F.struct(F.lit(name).alias("_metric"), F.col(value).cast("double").alias("_value")) for name, value in columns.items()])).alias("_m"))
    distinct = stacked.groupBy(*group, "_m._metric", "_m._value").agg(F.count("*").alias("_count"))
    ranks = rows_below(distinct, [*group, "_metric"], ["_value"], "_below", "_size", F.col("_count"), ranges).select(
        *group, "_metric", "_value", rank.alias("_rank"))
    for name, value in columns.items():
        one = ranks.where(F.col("_metric") == name).select(*group, "_value", F.col("_rank").alias(name))
        df = null_safe_join(df.withColumn("_value", F.col(value).cast("double")), one, [*group, "_value"]).drop("_value")
    return df


def percent_ranks_exact(df: DataFrame, partition_by: Sequence[str], columns: Mapping[str, str], ranges: int | None = None) -> DataFrame:
    """Several ascending ``percent_rank`` columns in one pass: rows strictly lower over (n - 1), 0 when n is 1."""
    share = F.when(F.col("_size") <= 1, F.lit(0.0)).otherwise(F.col("_below").cast("double") / (F.col("_size") - 1))
    return _with_ranks(df, partition_by, columns, share, ranges)


def min_ranks_exact(df: DataFrame, partition_by: Sequence[str], columns: Mapping[str, str], ranges: int | None = None) -> DataFrame:
    """Several SQL ``rank()`` columns (ascending, ties share the lowest rank) in one pass."""
    return _with_ranks(df, partition_by, columns, (F.col("_below") + 1).cast("long"), ranges)
