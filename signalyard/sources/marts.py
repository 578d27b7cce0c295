"""Published tables: each publication is a new version, and readers take the latest complete one.

No publication changes or deletes the files of another. So a stopped write leaves no half table, readers keep what they
have open, and a rerun replaces what came before it. A version is complete once it has a ``_SUCCESS`` file, which it gets when its
rows were read back and counted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = "mart string, run_date date, row_count bigint"


class PublishError(RuntimeError):
    """A mart read back with other counts than were written, or nothing was published yet."""


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """The names under ``path`` that start with ``prefix``; none if there is no such folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []
    return [name for name in names if name.startswith(prefix)]


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name.split("=")[1]) for name in _children(spark, path, "version="))


def _complete(spark: SparkSession, path: str) -> list[int]:
    return [v for v in _versions(spark, path) if _children(spark, f"{path}/version={v}", "_SUCCESS")]


def _create(spark: SparkSession, file: str) -> bool:
    """Create an empty file; false if it exists already."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(path)


def _new_version(spark: SparkSession, path: str) -> str:
    """The folder for the next version of the table at ``path``. Its number is claimed, so no other publisher takes it."""
    version = max(_versions(spark, path), default=0) + 1
    while not _create(spark, f"{path}/_claimed_{version}"):
        version += 1
    return f"{path}/version={version}"


def publish(df: DataFrame, path: str, by_date: bool = False, form: str = "parquet", **options) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return it as read from there.

    With ``by_date`` the version is partitioned by run date, and replaces only the run dates that it holds. ``form`` and
    ``options`` are those of Spark's readers and writers. If fewer or more rows are read back than were written, the version
    stays incomplete and readers keep the one before.
    """
    spark = df.sparkSession
    target, written = _new_version(spark, path), Observation()
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(form).options(**options)
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    (writer.partitionBy("run_date") if by_date else writer).save(target)
    back = spark.read.schema(df.schema).format(form).options(**options).load(target).select(*df.columns)
    found = back.count()
    if found != written.get["rows"]:
        raise PublishError(f"{target}: wrote {written.get['rows']} rows but read back {found}")
    _create(spark, f"{target}/_SUCCESS")
    return back


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as CSV with a header that any CSV reader takes: quotes are doubled, and line breaks stay inside quotes."""
    return publish(df, path, form="csv", header=True, quote='"', escape='"', multiLine=True)


def is_published(spark: SparkSession, path: str) -> bool:
    return bool(_complete(spark, path))


def read_published(spark: SparkSession, path: str, schema: T.StructType | str | None = None, by_date: bool = False,
                   form: str = "parquet", **options) -> DataFrame:
    """The latest complete version of the table at ``path``; with ``by_date``, the latest of each run date."""
    versions = _complete(spark, path)
    if not versions:
        raise PublishError(f"nothing is published at {path}")
    reader = (spark.read.schema(schema) if schema else spark.read).format(form).options(**options)
    if not by_date:
        return reader.load(f"{path}/version={versions[-1]}")
    latest = {date: v for v in versions for date in _children(spark, f"{path}/version={v}", "run_date=")}
    if not latest:
        return reader.load(f"{path}/version={versions[-1]}")
    return reader.option("basePath", path).load([f"{path}/version={v}/{date}" for date, v in latest.items()]).drop("version")


def publish_marts(spark: SparkSession, marts: Mapping[str, tuple[DataFrame, bool]], root: str) -> DataFrame:
    """Publish each mart under ``root/<name>``.

    Returns (mart, run_date, row_count) for what was just published, counted from the published files.
    """
    report = []
    for name, (df, by_date) in marts.items():
        back = publish(df, f"{root.rstrip('/')}/{name}", by_date)
        counts = back.groupBy(*["run_date"] if by_date else []).count().collect()
        report += [(name, r["run_date"] if by_date else None, r["count"]) for r in counts]
    return spark.createDataFrame(report, REPORT_SCHEMA)
