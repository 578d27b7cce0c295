"""Named metrics over the marts: measures as Spark aggregate columns, grouped by dimensions.

Each view lists its measures (name -> aggregate column) and its dimensions; a
request picks measures and dimensions by name and gets a lazy grouped DataFrame.
Measures of a view are aggregated at that view's own grain, so a join to a parent
never repeats a child's rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.numeric import safe_ratio


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def org_measures() -> dict[str, Column]:
    return {
        "eligible_orgs": F.count(F.lit(1)).cast("long"),
        "pqa_count": _count_if(F.col("is_pqa")),
        "pqa_share": safe_ratio(_count_if(F.col("is_pqa")), F.count(F.lit(1))),
        "total_pipelines_run": F.sum("pipelines_run").cast("long"),
        "avg_usage_score": F.avg("usage_score"),
        "avg_buying_score": F.avg("buying_score"),
        "avg_intent_score": F.avg("intent_score"),
    }


def user_measures() -> dict[str, Column]:
    return {
        "user_count": F.count(F.lit(1)).cast("long"),
        "contact_count": _count_if(F.col("is_contact")),
        "avg_user_intent_score": F.avg("user_intent_score").cast("double"),
    }


def event_measures() -> dict[str, Column]:
    return {
        "event_count": F.count(F.lit(1)).cast("long"),
        "active_users": F.countDistinct("user_id").cast("long"),
        "active_orgs": F.countDistinct("organization_id").cast("long"),
    }


def reason_measures() -> dict[str, Column]:
    return {
        "signal_rows": F.count(F.lit(1)).cast("long"),
        "reason_count": _count_if(F.col("is_reason")),
        "pqa_reason_count": _count_if(F.col("is_reason") & F.col("is_pqa")),
    }


def outcome_measures() -> dict[str, Column]:
    meetings = _count_if(F.col("meeting_booked"))
    called = _count_if(F.col("was_called"))
    return {
        "scored_orgs": F.count(F.lit(1)).cast("long"),
        "pqa_orgs": _count_if(F.col("is_pqa")),
        "called_orgs": called,
        "called_pqas": _count_if(F.col("was_called") & F.col("is_pqa")),
        "reached_orgs": _count_if(F.col("was_reached")),
        "meetings_booked": meetings,
        "meeting_rate": safe_ratio(meetings, called),
    }


@dataclass(frozen=True)
class MetricView:
    """A mart seen as named measures and dimensions; ``times`` are the time dimensions."""

    name: str
    measures: Mapping[str, Column]
    dimensions: tuple[str, ...]
    times: tuple[str, ...]
    snapshot: bool


VIEW_DIMENSIONS = {
    "org_scores": ("organization_id", "run_date", "quadrant", "is_pqa", "plan_type", "contact_user_id", "n_users",
                   "pipelines_run", "usage_score", "buying_score", "intent_score", "usage_pct_rank",
                   "buying_pct_rank", "score_version"),
    "user_scores": ("user_id", "organization_id", "run_date", "user_usage_score", "user_buying_score",
                    "user_intent_score", "rank_in_org", "is_contact", "last_event_at"),
    "events": ("event_id", "user_id", "organization_id", "event_name", "event_timestamp",
               "organization_was_filled", "user_event_occurrence"),
    "signal_reasons": ("organization_id", "run_date", "signal", "family", "weight", "event_count", "points",
                       "pct_rank", "standout_rank", "is_reason", "reason_rank", "reason_text", "last_seen_at"),
    "outcomes": ("organization_id", "run_date", "plan_type", "quadrant", "is_pqa", "outcome", "was_called",
                 "meeting_booked", "outcome_logged_at_utc"),
}
VIEW_TIMES = {
    "org_scores": ("run_date",), "user_scores": ("run_date", "last_event_at"), "events": ("event_timestamp",),
    "signal_reasons": ("run_date", "last_seen_at"), "outcomes": ("run_date", "outcome_logged_at_utc"),
}


def views() -> dict[str, MetricView]:
    measures = {"org_scores": org_measures(), "user_scores": user_measures(), "events": event_measures(),
                "signal_reasons": reason_measures(), "outcomes": outcome_measures()}
    return {name: MetricView(name, measures[name], VIEW_DIMENSIONS[name], VIEW_TIMES[name], name != "events")
            for name in measures}


def aggregate(df: DataFrame, measures: Mapping[str, Column], names: Sequence[str], by: Sequence) -> DataFrame:
    """Group ``df`` by ``by`` and compute the named measures."""
    return df.groupBy(*by).agg(*[measures[n].alias(n) for n in names])


def org_metrics(scores: DataFrame, by: Sequence = ("run_date", "plan_type")) -> DataFrame:
    names = ["eligible_orgs", "pqa_count", "pqa_share", "total_pipelines_run", "avg_usage_score", "avg_buying_score"]
    return aggregate(scores, org_measures(), names, by)


def user_metrics(user_scores: DataFrame, by: Sequence = ("run_date",)) -> DataFrame:
    return aggregate(user_scores, user_measures(), ["user_count", "contact_count", "avg_user_intent_score"], by)


def event_metrics(clean: DataFrame, by: Sequence = ("event_name", "organization_was_filled")) -> DataFrame:
    return aggregate(clean, event_measures(), ["event_count", "active_users", "active_orgs"], by)


def reason_metrics(reasons: DataFrame, by: Sequence = ("run_date", "signal")) -> DataFrame:
    return aggregate(reasons, reason_measures(), ["signal_rows", "reason_count", "pqa_reason_count"], by)


def outcome_metrics(outcomes: DataFrame, by: Sequence = ("run_date", "quadrant")) -> DataFrame:
    names = ["scored_orgs", "pqa_orgs", "called_orgs", "called_pqas", "reached_orgs", "meetings_booked",
             "meeting_rate"]
    return aggregate(outcomes, outcome_measures(), names, by)


GRANULARITIES = ("day", "week", "month", "quarter", "year")


def time_bucket(ts: Column, granularity: str) -> Column:
    """First UTC day of the bucket holding ``ts``; weeks start on Monday."""
    if granularity not in GRANULARITIES:
        raise ValueError(f"unknown granularity {granularity!r}; use one of {', '.join(GRANULARITIES)}")
    return F.to_date(F.date_trunc(granularity, ts))


def metric_time_series(clean: DataFrame, granularity: str = "month") -> DataFrame:
    """Clean events per UTC calendar bucket: events, active users and organizations, ascending."""
    return (clean.groupBy(time_bucket(F.col("event_timestamp"), granularity).alias("bucket_start"))
            .agg(*[m.alias(n) for n, m in event_measures().items()]).orderBy("bucket_start"))


def approx_daily_active_users(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Daily events (exact) with HyperLogLog++ estimates of active users and organizations.

    ``relative_error`` is the sketch's standard error; 0.01 keeps every day well
    inside a 5% bound while each day's sketch stays a few kilobytes.
    """
    return clean.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("event_count"),
        F.approx_count_distinct("user_id", relative_error).cast("double").alias("active_users"),
        F.approx_count_distinct("organization_id", relative_error).cast("double").alias("active_orgs"),
    )


def pinned_snapshot_metrics(scores: DataFrame) -> DataFrame:
    """Organization measures by box, pinned to the latest run date."""
    latest = scores.agg(F.max("run_date").alias("_latest"))
    pinned = scores.join(F.broadcast(latest), F.col("run_date") == F.col("_latest"), "left_semi")
    return pinned.groupBy("quadrant", "run_date").agg(
        *[org_measures()[n].alias(n) for n in ("eligible_orgs", "pqa_count", "total_pipelines_run",
                                               "avg_intent_score")])


def user_metrics_by_org(user_scores: DataFrame, scores: DataFrame) -> DataFrame:
    """User measures grouped by the box and plan of each user's scored organization (many-to-one)."""
    parent = scores.select(F.col("organization_id").alias("_o_org"), F.col("run_date").alias("_o_date"),
                           "quadrant", "plan_type")
    j = user_scores.join(parent, (F.col("organization_id") == F.col("_o_org"))
                         & (F.col("run_date") == F.col("_o_date")), "left")
    return user_metrics(j, by=("run_date", "quadrant", "plan_type"))


def org_metrics_by_signal(scores: DataFrame, reasons: DataFrame) -> DataFrame:
    """Organization measures per reason signal, each organization counted once per group.

    Distinct (organization, run date, signal) pairs are formed first, so the join to
    the one-row-per-organization scores cannot repeat an organization.
    """
    groups = reasons.where(F.col("is_reason")).select("organization_id", "run_date", "signal").distinct()
    j = groups.join(scores, ["organization_id", "run_date"], "inner")
    return j.groupBy("run_date", "signal").agg(
        F.count(F.lit(1)).cast("long").alias("orgs"),
        _count_if(F.col("is_pqa")).alias("pqa_count"),
        F.sum("pipelines_run").cast("long").alias("total_pipelines_run"),
        F.avg("intent_score").alias("avg_intent_score"),
    )


# ---- named-metric requests

#: Views with several rows for an organization and run date, by which organizations can be grouped.
CHILD_VIEWS = ("user_scores", "signal_reasons", "outcomes")

FILTER_OPERATORS = ("equals", "notEquals", "contains", "gt", "gte", "lt", "lte", "set", "notSet",
                    "inDateRange", "beforeDate", "afterDate")


@dataclass(frozen=True)
class MetricFilter:
    """A typed filter on a dimension or a measure of the request (``view.member``)."""

    member: str
    operator: str
    values: tuple = ()


class MetricRequestError(ValueError):
    """A request names an unknown member, mixes views without a join, or misuses a member."""


def _split(member: str) -> tuple[str, str]:
    if "." not in member:
        raise MetricRequestError(f"member {member!r} must be written view.member")
    view, name = member.split(".", 1)
    return view, name


def _filter_expr(col: Column, f: MetricFilter) -> Column:
    op, vals = f.operator, list(f.values)
    if op not in FILTER_OPERATORS:
        raise MetricRequestError(f"unknown filter operator {op!r}")
    if op == "set":
        return col.isNotNull()
    if op == "notSet":
        return col.isNull()
    if not vals:
        raise MetricRequestError(f"filter {op} on {f.member} needs a value")
    if op == "equals":
        return col.isin(*vals)
    if op == "notEquals":
        return col.isNull() | ~col.isin(*vals)
    if op == "contains":
        cond = None
        for v in vals:
            part = F.lower(col.cast("string")).contains(str(v).lower())
            cond = part if cond is None else cond | part
        return cond
    if op in ("gt", "gte", "lt", "lte"):
        v = vals[0]
        return {"gt": col > v, "gte": col >= v, "lt": col < v, "lte": col <= v}[op]
    # whole days as bounds on the column itself, which reach the scan
    first, last = (dt.date.fromisoformat(str(x)[:10]) for x in (vals[0], vals[-1]))
    after_last = F.lit(last + dt.timedelta(1))
    if op == "inDateRange":
        return (col >= F.lit(first)) & (col < after_last)
    return col < F.lit(first) if op == "beforeDate" else col >= after_last


def metric_query(marts: Mapping[str, DataFrame], measures: Sequence[str], dimensions: Sequence[str] = (),
                 filters: Sequence[MetricFilter] = (), time_dimension: str | None = None,
                 granularity: str = "month", order: Sequence[tuple[str, bool]] = (), limit: int | None = None,
                 pin_latest: bool = True) -> DataFrame:
    """Answer a named-metric request over the marts.

    ``marts`` maps view name to its DataFrame (org_scores, user_scores, events,
    signal_reasons, outcomes). Measures must come from one view; dimensions may be
    that view's own or, for user_scores and signal_reasons, the parent org_scores
    view's (a many-to-one join on organization and run date). Measures of org_scores may
    be grouped and filtered by the members of one child view; each organization then counts once
    in every group that one of its child rows is in. Filters on measures apply to the groups, whether or
    not the measure is asked for. Snapshot views are pinned to the latest run date unless a run_date member is used anywhere.
    """
    catalogue = views()
    if not measures:
        raise MetricRequestError("a request needs at least one measure")
    owners = {_split(m)[0] for m in measures}
    if len(owners) != 1:
        raise MetricRequestError("measures must come from one view")
    view_name = owners.pop()
    if view_name not in catalogue:
        raise MetricRequestError(f"unknown view {view_name!r}")
    view = catalogue[view_name]
    for m in measures:
        if _split(m)[1] not in view.measures:
            raise MetricRequestError(f"unknown measure {m!r}")
    df = marts[view_name]
    parent_ok = view_name in ("user_scores", "signal_reasons")
    members = list(dimensions) + [f.member for f in filters] + ([time_dimension] if time_dimension else [])
    used_parent, child = False, None
    for member in members:
        v, name = _split(member)
        if v == view_name:
            if name not in view.dimensions and name not in view.measures:
                raise MetricRequestError(f"unknown member {member!r}")
        elif v == "org_scores" and parent_ok:
            if name not in catalogue["org_scores"].dimensions:
                raise MetricRequestError(f"unknown member {member!r}")
            used_parent = True
        elif view_name == "org_scores" and v in CHILD_VIEWS and child in (None, v):
            if name not in catalogue[v].dimensions:
                raise MetricRequestError(f"unknown member {member!r}")
            child = v
        else:
            raise MetricRequestError(f"member {member!r} cannot be combined with view {view_name!r}")
    if used_parent:
        parent = marts["org_scores"].select(*[F.col(c).alias(f"org_scores__{c}")
                                              for c in catalogue["org_scores"].dimensions])
        df = df.join(parent, (F.col("organization_id") == F.col("org_scores__organization_id"))
                     & (F.col("run_date") == F.col("org_scores__run_date")), "left")

    if child:
        own = [f for f in filters if _split(f.member)[0] == child]
        filters = [f for f in filters if f not in own]
        rows = marts[child]
        for f in own:
            rows = rows.where(_filter_expr(F.col(_split(f.member)[1]), f))
        used = {_split(m)[1] for m in [*dimensions, *([time_dimension] if time_dimension else [])] if _split(m)[0] == child}
        groups = rows.select(*[F.col(c).alias(f"{child}__{c}") for c in sorted(used | {"organization_id", "run_date"})]).distinct()
        df = df.join(groups, (F.col("organization_id") == F.col(f"{child}__organization_id")) & (F.col("run_date") == F.col(f"{child}__run_date")))

    def column_of(member: str) -> Column:
        v, name = _split(member)
        return F.col(name) if v == view_name else F.col(f"{v}__{name}")

    uses_run_date = any(_split(m)[1] == "run_date" for m in members)
    if pin_latest and view.snapshot and not uses_run_date:
        latest = marts["org_scores"].agg(F.max("run_date").alias("_latest"))
        df = df.join(F.broadcast(latest), F.col("run_date") == F.col("_latest"), "left_semi")

    measure_filters = []
    for f in filters:
        v, name = _split(f.member)
        if v == view_name and name in view.measures:
            measure_filters.append(f)
            continue
        df = df.where(_filter_expr(column_of(f.member), f))

    group_cols = []
    for d in dimensions:
        v, name = _split(d)
        if v == view_name and name in view.measures:
            raise MetricRequestError(f"{d!r} is a measure, not a dimension")
        group_cols.append(column_of(d).alias(d.replace(".", "__")))
    if time_dimension:
        v, name = _split(time_dimension)
        times = catalogue[v].times
        if name not in times:
            raise MetricRequestError(f"{time_dimension!r} is not a time dimension")
        group_cols.append(time_bucket(column_of(time_dimension), granularity)
                          .alias(time_dimension.replace(".", "__") + "__" + granularity))
    hidden = [f.member for f in measure_filters if f.member not in measures]
    out = df.groupBy(*group_cols).agg(*[view.measures[_split(m)[1]].alias(m.replace(".", "__")) for m in dict.fromkeys([*measures, *hidden])])
    for f in measure_filters:
        out = out.where(_filter_expr(F.col(f.member.replace(".", "__")), f))
    out = out.drop(*[m.replace(".", "__") for m in hidden])
    sort = [F.col(c.replace(".", "__")).asc_nulls_last() if asc else F.col(c.replace(".", "__")).desc_nulls_last()
            for c, asc in order]
    if time_dimension and not sort:
        sort = [F.col(time_dimension.replace(".", "__") + "__" + granularity).asc()]
    if sort:
        out = out.orderBy(*sort)
    if limit is not None:
        out = out.limit(limit)
    return out
