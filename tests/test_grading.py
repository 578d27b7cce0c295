"""Text rules and run grading on hand-written session lines (all content made up for the test)."""

import json

from pyspark.sql import functions as F

from signalyard.functions import text as X
from signalyard.functions.numeric import round_half_away


def test_claims_ignore_ids_timestamps_and_markers(spark):
    text = ("- 12 pipelines on 2026-08-31 for org_000000012 at 2026-08-17T16:20:17.000Z\n"
            "Score 8.5, total 1,234.5, short 08-31, item #42 and v2beta")
    row = spark.createDataFrame([(text,)], "t string").select(X.claims(F.col("t")).alias("c")).first()["c"]
    assert sorted(row["numbers"]) == ["12", "1234.5", "8.5"]
    assert row["dates"] == ["2026-08-31"]
    assert row["shorts"] == ["08-31"]


def test_openers_and_labels(spark):
    answer = 'Intro\nOpeners:\n\n- "What would make this quarter a success?"\n* Saw your pricing visit\n\nAfter'
    row = spark.createDataFrame([(answer,)], "a string").select(X.openers_in(F.col("a")).alias("o")).first()
    assert row["o"] == ["What would make this quarter a success?", "Saw your pricing visit"]
    labels = spark.createDataFrame([("Saw you on our pricing pages yesterday, $50 off Brightforge",)], "t string") \
        .select(X.labels(F.col("t"), "Brightforge").alias("l")).first()["l"]
    assert labels == ["mentions pricing", "mentions page visits", "contains a number", "contains a date", "money",
                      "banned name"]


def test_lists_with_tabs_quotes_and_no_list(spark):
    # Answers made up for the test.
    answers = ["Old opener\n- no\nOpeners\n\n\t- “How do your teams release?” or \"Too few\"\n\t2) Plain words\n\n- after a gap",
               "Openers:\nNo list here\n- late", "nothing", None]
    rows = spark.createDataFrame([(i, a) for i, a in enumerate(answers)], "i int, a string")
    found = {r["i"]: r["o"] for r in rows.select("i", X.openers_in(F.col("a")).alias("o")).collect()}
    assert found == {0: ["How do your teams release?", "Too few", "Plain words"], 1: [], 2: [], 3: []}


def test_a_missing_opener_has_no_labels(spark):
    assert spark.range(1).select(X.labels(F.lit(None).cast("string"), "Brightforge").alias("l")).first()["l"] == []


def test_result_leaves_at_any_depth(spark):
    results = ['{"a_90d": [1, {"b": "x \\"7\\": 2026-08-31"}], "c": true, "d": null, "e": -2.5e3}', "not JSON 5", '"12"', "3"]
    rows = spark.createDataFrame([(i, a) for i, a in enumerate(results)], "i int, t string")
    found = {r["i"]: (sorted(r["l"]["numbers"]), r["l"]["strings"]) for r in rows.select("i", X.result_leaves(F.col("t")).alias("l")).collect()}
    assert found == {0: ([-2500.0, 1.0, 90.0], ['x "7": 2026-08-31']), 1: ([], ["not JSON 5"]), 2: ([], ["12"]), 3: ([3.0], [])}


def test_rounding_follows_the_stored_value(spark):
    values = [2.025, 0.285, 0.5, 2.675, 1.125, -1.125, 7.0]
    got = [r[0] for r in spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").orderBy("i").select(round_half_away(F.col("v"), 2)).collect()]
    assert got == [2.02, 0.28, 0.5, 2.67, 1.13, -1.13, 7.0]


def _line(obj):
    return json.dumps(obj)
