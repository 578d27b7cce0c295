"""Rounding against exact decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from signalyard.functions.numeric import round_half_away, round_quotient


def test_quotients_round_on_their_exact_value(spark):
    pairs = spark.range(401).crossJoin(spark.range(1, 401).withColumnRenamed("id", "users"))
    rows = pairs.select("id", "users", round_quotient(F.col("id"), F.col("users"), 1).alias("r")).collect()
    assert all(r["r"] == (Fraction(20 * r["id"] + r["users"], 2 * r["users"]).__floor__()) / 10 for r in rows)
    found = {(r["id"], r["users"]): r["r"] for r in rows}
    assert (found[23, 20], found[91, 20], found[7, 20]) == (1.2, 4.6, 0.4)
    assert spark.range(1).select(round_quotient(F.lit(3), F.lit(0), 1)).first()[0] is None


def test_scores_round_on_their_stored_value(spark):
    rng = random.Random(1)
    values = [1.825, 0.075, 2.025, 1.125, -1.125, 0.0] + [-k / 200 for k in range(9)] + [n / d for n in range(1, 400, 7) for d in range(1, 400, 3)]
    values += [(2 * rng.randrange(10**8) + 1) / 200 for _ in range(5000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_half_away(F.col("v"), 2).alias("r")).collect()
    assert len(rows) == len(values)
    for r in rows:
        assert r["r"] == float(Decimal(r["v"]).quantize(Decimal("0.01"), ROUND_HALF_UP)), r["v"]
    assert [r["r"] for r in rows[:2]] == [1.82, 0.07]
