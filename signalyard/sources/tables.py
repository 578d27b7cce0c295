"""Typed access to the stored Parquet tables of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from signalyard.schemas import TABLE_SCHEMAS
from signalyard.session import pin_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """The project's stored tables in one folder, each read lazily once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = pin_utc(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def organizations(self) -> DataFrame:
        return self.table("organizations")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def product_events(self) -> DataFrame:
        return self.table("product_events")

    @cached_property
    def projects(self) -> DataFrame:
        return self.table("projects")

    @cached_property
    def pipelines(self) -> DataFrame:
        return self.table("pipelines")

    @cached_property
    def workflows(self) -> DataFrame:
        return self.table("workflows")

    @cached_property
    def jobs(self) -> DataFrame:
        return self.table("jobs")

    @cached_property
    def signal_weights(self) -> DataFrame:
        return self.table("signal_weights")

    @cached_property
    def pqa_outcomes(self) -> DataFrame:
        return self.table("pqa_outcomes")

    @cached_property
    def transcript_lines(self) -> DataFrame:
        return self.table("transcript_lines")

    @cached_property
    def run_records(self) -> DataFrame:
        return self.table("run_records")

    @cached_property
    def brief_drafts(self) -> DataFrame:
        return self.table("brief_drafts")

    @cached_property
    def written_briefs(self) -> DataFrame:
        return self.table("written_briefs")
