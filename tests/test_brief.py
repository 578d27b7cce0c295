"""Brief texts, their run records and fact checks. All accounts, briefs and drafts here are made up for the tests."""

import csv
import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from signalyard.functions import text as X
from signalyard.sources import marts

D1, D2, D3 = dt.date(2026, 8, 10), dt.date(2026, 8, 17), dt.date(2026, 8, 24)
NO_SIZE = "No revenue, price or plan-history data exists, so accounts are not ranked by deal size."


def test_unproven_scores_are_recognised(spark):
    texts = {"The score is unvalidated: no calls yet.": True, "Scores rose. Unvalidated rumours say so.": False, "Score v0, unproven": True,
             "The score is good": False, "The list.\nIts scores are provisional.": True, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", X.calls_score_unproven(F.col("t"))).collect()
    assert dict(rows) == texts


def test_csv_survives_other_readers(spark, tmp_path):
    rows = [('Which "best" accounts,\nand why?', "a, b"), ("it\\'s \\ \"", None)]
    back = marts.publish_csv(spark.createDataFrame(rows, "question string, tools string"), str(tmp_path / "table"))
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    read = [row for f in glob.glob(f"{tmp_path}/table/*/*.csv") for row in list(csv.reader(open(f, newline="")))[1:]]
    assert sorted(read) == sorted([q, t or ""] for q, t in rows)
