import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from signalyard.operators.ranking import min_ranks_exact, percent_ranks_exact, row_number_exact


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        group = "hot" if i % 3 else rnd.choice(["a", "b", None])
        value = rnd.choice([0.0, 0.0, 1.5, 2.0, None, rnd.random()])
        out.append((f"id{i:04d}", group, value, rnd.randint(0, 5)))
    return out


def test_row_number_matches_window(spark):
    df = spark.createDataFrame(_rows(), "id string, g string, v double, k int")
    mine = row_number_exact(df, ["g"], [("k", False), ("v", False, True), ("id", True)], "rn", ranges=5)
    ref = df.withColumn("rn2", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("k").desc(), F.col("v").desc_nulls_last(), "id")))
    j = mine.join(ref.select("id", "rn2"), "id")
    assert j.count() == df.count()
    assert j.where("rn != rn2").count() == 0


def test_percent_and_min_ranks_match_window(spark):
    df = spark.createDataFrame(_rows(), "id string, g string, v double, k int")
    mine = percent_ranks_exact(df, ["g"], {"pv": "v", "pk": "k"}, ranges=6)
    mine = min_ranks_exact(mine, ["g"], {"rv": "v"}, ranges=3)
    w = Window.partitionBy("g")
    ref = df.select("id", F.percent_rank().over(w.orderBy("v")).alias("pv2"),
                    F.percent_rank().over(w.orderBy("k")).alias("pk2"), F.rank().over(w.orderBy("v")).alias("rv2"))
    j = mine.join(ref, "id")
    assert j.count() == df.count()
    assert j.where("abs(pv - pv2) > 1e-12 or abs(pk - pk2) > 1e-12 or rv != rv2").count() == 0


def test_single_row_group_ranks_zero(spark):
    df = spark.createDataFrame([("x", "solo", 3.0)], "id string, g string, v double")
    row = percent_ranks_exact(df, ["g"], {"p": "v"}).first()
    assert row["p"] == 0.0
