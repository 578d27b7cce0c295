"""The scoring build: every staged, cleaned and scored DataFrame of one data folder.

Each attribute is a lazy DataFrame built once per instance, so a job that needs
organization scores and signal reasons shares one logical plan for both and
Catalyst can reuse the common exchanges.
"""

from __future__ import annotations

import hashlib
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.config import DEFAULT_CONFIG, ScoringConfig
from signalyard.functions.frames import materialize, run_dates_frame
from signalyard.operators import cleaning as C
from signalyard.operators import scoring as B
from signalyard.schemas import TABLE_SCHEMAS
from signalyard.sources.tables import Tables


_OPEN_BUILDS: dict = {}


def _fingerprint(spark: SparkSession, folder: str) -> tuple:
    """(table, bytes, modification time) of each stored table under ``folder``."""
    sc = spark.sparkContext
    jvm = sc._jvm
    out = []
    for name in TABLE_SCHEMAS:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        if fs.exists(path):
            out.append((name, fs.getContentSummary(path).getLength(), fs.getFileStatus(path).getModificationTime()))
    return tuple(out)


class ScoreBuild:
    """Staging, cleaning and scoring of one folder of tables over the configured run dates."""

    def __init__(self, tables: Tables, config: ScoringConfig = DEFAULT_CONFIG):
        self.tables = tables
        self.spark: SparkSession = tables.spark
        self.config = config

    @classmethod
    def open(cls, spark: SparkSession, folder: str, config: ScoringConfig = DEFAULT_CONFIG) -> "ScoreBuild":
        """The build of ``folder`` under ``config``, shared by every job of this Spark application.

        Builds are keyed by the folder, the configuration and the size and modification
        time of every stored table, so a changed input gets a fresh build while jobs
        over one data snapshot reuse the tables written once (staging, flags, scores).
        """
        snapshot = _fingerprint(spark, folder)
        key = (spark.sparkContext.applicationId, folder.rstrip("/"), config, snapshot)
        build = _OPEN_BUILDS.get(key)
        if build is None:
            build = cls(Tables(spark, folder), config)
            build.snapshot = hashlib.sha256(repr((config, snapshot)).encode()).hexdigest()[:16]
            _OPEN_BUILDS[key] = build
        return build

    def with_more_outcomes(self, logged: DataFrame) -> "ScoreBuild":
        """This build with further rows of the outcome log. Scores do not depend on outcomes, so both builds share them."""
        self.signal_reasons, self.user_scores  # written once, before the builds part
        other = copy(self)
        other.__dict__.pop("org_outcomes", None)
        other.outcomes = self.outcomes.unionByName(C.stage_outcomes(logged))
        return other

    # ---- staging
    @cached_property
    def organizations(self) -> DataFrame:
        return C.stage_organizations(self.tables.organizations)

    @cached_property
    def users(self) -> DataFrame:
        return C.stage_users(self.tables.users)

    @cached_property
    def projects(self) -> DataFrame:
        return C.stage_projects(self.tables.projects)

    @cached_property
    def workflows(self) -> DataFrame:
        return C.stage_workflows(self.tables.workflows)

    @cached_property
    def jobs(self) -> DataFrame:
        return C.stage_jobs(self.tables.jobs)

    @cached_property
    def pipelines(self) -> DataFrame:
        return C.stage_stored_pipelines(self.tables.pipelines)

    @cached_property
    def staged_events(self) -> DataFrame:
        """Deduplicated events, written once: every event job and the exact numbering read them."""
        return materialize(C.stage_stored_events(self.tables.product_events))

    @cached_property
    def outcomes(self) -> DataFrame:
        return C.stage_outcomes(self.tables.pqa_outcomes)

    @cached_property
    def weights(self) -> DataFrame:
        """The rulebook, held as a small local table once its size is checked."""
        return self.tables.signal_weights

    # ---- events
    @cached_property
    def flagged_events(self) -> DataFrame:
        return materialize(C.flag_events(self.staged_events, self.users, self.config), "flagged-events")

    @cached_property
    def clean_events(self) -> DataFrame:
        return C.clean_events(self.flagged_events)

    @cached_property
    def user_dimension(self) -> DataFrame:
        return C.user_dimension(self.users, self.organizations)

    # ---- scoring
    @cached_property
    def run_dates(self) -> DataFrame:
        return run_dates_frame(self.spark, self.config.run_dates, self.config.window_days)

    @cached_property
    def event_rules(self) -> DataFrame:
        return F.broadcast(B.event_rules(self.weights))

    @cached_property
    def signals(self) -> DataFrame:
        return F.broadcast(B.scoring_signals(self.weights, self.config))

    @cached_property
    def scored_events(self) -> DataFrame:
        return B.scored_events(self.clean_events, self.event_rules, self.run_dates, self.config)

    @cached_property
    def pipeline_counts(self) -> DataFrame:
        return materialize(B.window_pipelines(self.pipelines, self.run_dates, self.config), "pipeline-counts")

    @cached_property
    def user_scores(self) -> DataFrame:
        return materialize(B.user_scores(self.users, self.scored_events, self.run_dates, self.config), "user-scores")

    @cached_property
    def org_scores(self) -> DataFrame:
        return materialize(B.org_scores(self.organizations, self.users, self.pipeline_counts, self.scored_events,
                                        B.org_contacts(self.users, self.scored_events), self.weights,
                                        self.run_dates, self.config), "org-scores")

    @cached_property
    def signal_points(self) -> DataFrame:
        return B.signal_points(self.org_scores, self.scored_events, self.pipeline_counts, self.signals,
                               self.config)

    @cached_property
    def signal_reasons(self) -> DataFrame:
        return materialize(B.signal_reasons(self.signal_points, self.config), "signal-reasons")

    @cached_property
    def org_outcomes(self) -> DataFrame:
        return B.org_outcomes(self.org_scores, self.outcomes)

    @cached_property
    def user_behavior(self) -> DataFrame:
        return B.user_behavior(self.users, self.clean_events, self.config)

    @cached_property
    def org_behavior(self) -> DataFrame:
        return B.org_behavior(self.organizations, self.users, self.clean_events, self.config)

    @cached_property
    def latest_run_date(self) -> DataFrame:
        """One-row frame holding the latest run date that has organization scores."""
        return self.org_scores.agg(F.max("run_date").alias("latest_run_date"))
