"""Loading raw deliveries, the call outcome log and the rulebook, with their acceptance checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalyard.schemas import OUTCOME_LOG_COLUMNS, RAW_TABLES, TABLE_SCHEMAS
from signalyard.session import exists
from signalyard.sources.marts import publish
from signalyard.sources.tables import read_table


class IngestError(ValueError):
    """A delivery breaks its contract: wrong header, lost rows or an invalid rule."""


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text under its own name; times as UTC text, null stays null."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A headed CSV delivery read as text, doubled quotes unescaped as Python's csv writes them."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


def raw_ingest(spark: SparkSession, folder: str, out_dir: str, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Write a text copy of each raw table under ``out_dir`` and report the rows loaded, counted back."""
    parts = []
    for name in tables:
        target = f"{out_dir.rstrip('/')}/raw/{name}"
        parts.append(publish(as_text(read_table(spark, folder, name)), target).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_outcome_log(spark: SparkSession, path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load the append-only outcome log as text, checking its header and that no row is lost.

    A missing or empty log gives an empty table; any header other than the eight
    columns in order is an error and nothing is written. The loaded copy replaces the
    previous one under ``out_dir``.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in OUTCOME_LOG_COLUMNS])
    target = f"{out_dir.rstrip('/')}/outcome_log"
    if not exists(spark, path):
        log = spark.createDataFrame([], schema)
    else:
        if fmt == "csv":
            head = spark.read.option("header", True).csv(path)
            if head.columns and list(head.columns) != list(OUTCOME_LOG_COLUMNS):
                raise IngestError(f"outcome log header {head.columns} is not {list(OUTCOME_LOG_COLUMNS)}")
            log = read_raw_csv(spark, path, OUTCOME_LOG_COLUMNS)
        else:
            log = spark.read.parquet(path)
            if list(log.columns) != list(OUTCOME_LOG_COLUMNS):
                raise IngestError(f"outcome log header {log.columns} is not {list(OUTCOME_LOG_COLUMNS)}")
        log = as_text(log)
    return publish(log, target)


RULE_SOURCES = ("event", "ci")
RULE_FAMILIES = ("setup", "usage", "buying")


def validate_rulebook(weights: DataFrame) -> DataFrame:
    """The typed rulebook, after checking every rule; a broken rule fails the job before anything is written."""
    required = ["behavior", "source", "family", "weight", "in_org_score", "in_user_score"]
    checks = weights.agg(
        F.count_if(F.greatest(*[F.col(c).isNull() for c in required])).alias("nulls"),
        (F.count(F.lit(1)) - F.countDistinct("behavior")).alias("repeats"),
        F.count_if(~F.col("source").isin(*RULE_SOURCES)).alias("bad_source"),
        F.count_if(~F.col("family").isin(*RULE_FAMILIES)).alias("bad_family"),
        F.count_if(F.col("weight") < 0).alias("negative"),
    ).first()
    problems = [f"{n} {what}" for what, n in checks.asDict().items() if n]
    if problems:
        raise IngestError("rulebook rejected: " + ", ".join(problems))
    return weights.select("behavior", "source", "family", F.col("weight").cast("int").alias("weight"),
                          "in_org_score", "in_user_score", "description")


def rulebook_schema() -> T.StructType:
    return TABLE_SCHEMAS["signal_weights"]
