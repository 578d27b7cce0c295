"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalyard.session import scratch_path


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
                   payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (ascending, ``(col, nulls_last)``).

    Implemented as ``min`` over a struct, so copies collapse in the map-side partial
    aggregate before any shuffle and a key with very many copies never lands whole in
    one task. Remaining ties are broken by the other payload columns in order, nulls last.
    """
    sorts = dict(order)
    sorts |= {c: True for c in payload if c not in sorts and c not in keys}
    packed = F.struct(*[x for name, nulls_last in sorts.items() for x in (
        (F.col(name).isNull() if nulls_last else F.col(name).isNotNull()).alias(f"_null_{name}"), name)])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}") for c in payload if c not in keys])


def run_dates_frame(spark: SparkSession, run_dates: Sequence[dt.date], window_days: int) -> DataFrame:
    """One row per run date with its window ``[run_date - (days - 1), run_date + 1)`` as UTC instants.

    Joins send these few rows to every task. Spark does not know their size, and would pair all partitions of both sides.
    """
    utc = dt.timezone.utc
    rows = []
    for d in sorted(set(run_dates)):
        start = dt.datetime.combine(d - dt.timedelta(days=window_days - 1), dt.time(), utc)
        end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), utc)
        rows.append((d, start, end))
    schema = T.StructType([
        T.StructField("run_date", T.DateType(), False),
        T.StructField("window_start", T.TimestampType(), False),
        T.StructField("window_end", T.TimestampType(), False),
    ])
    return F.broadcast(spark.createDataFrame(rows, schema))


def window_bounds(run_dates: Sequence[dt.date], window_days: int) -> tuple[dt.datetime, dt.datetime]:
    """The earliest window start and latest window end: a literal filter the scan can push down."""
    utc = dt.timezone.utc
    lo = dt.datetime.combine(min(run_dates) - dt.timedelta(days=window_days - 1), dt.time(), utc)
    hi = dt.datetime.combine(max(run_dates) + dt.timedelta(days=1), dt.time(), utc)
    return lo, hi


def in_window(ts: Column) -> Column:
    """True when ``ts`` lies in the run-date window columns of a joined run-dates frame."""
    return (ts >= F.col("window_start")) & (ts < F.col("window_end"))


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and continue from the written copy.

    Used before an exact rank, whose bucket sampling would otherwise recompute the
    whole upstream plan, and to cut long lineage so a lost executor does not replay
    it. One write job; the folder is the cluster's ``spark.checkpoint.dir`` (a
    private one is created only when the session has none).
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
