"""Every stage of the corpus pipeline on odd documents. All texts here are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_words string, _words int, toxicity string, chosen boolean, row string, doc string, lang string, source string, n_chars int"
PASSAGE = "seven grey herons waited under the old iron bridge until the river had fallen by a full metre"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("riv", "sto", "lig", "mea", "gar") for b in ("er", "ne", "ht", "dow", "den", "ing", "ed")]
    prose = [" ".join(rng.choice(words) for _ in range(90)) + "." for _ in range(40)]
    texts = [*prose, prose[0], prose[1] + " more", prose[2] + " " + PASSAGE, None, "", "x", "$ # | " * 40, prose[3], prose[3]]
    rows = [(i if i != 44 else None, t, "mine", i, "mine", None, "mine", "mine", "en", None, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[5:6], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_documents_as_they_are(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    whole = Counter(map(tuple, docs.collect()))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        rows = Counter(map(tuple, out.collect()))
        assert not rows - whole
        kept[name] = Counter(r[0] for r in rows.elements())
    assert not {45, 46} & set(kept["quality rules"]) and set(range(40)) <= set(kept["quality rules"])
    assert not {40, 41, 47, 48} & set(kept["near copies"]) and kept["near copies"][5] == 1 and {0, 1, 3, 43} <= set(kept["near copies"])
    assert {r[0] for r in whole} - set(kept["benchmark decontamination"]) == {42}


def test_near_copies_do_not_depend_on_how_files_are_read(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    once = sorted(map(str, corpus_pipeline.drop_near_copies(spark, docs, folder).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    stage = corpus_pipeline.drop_near_copies(spark, docs.repartition(7), folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")  # after the rows were numbered, before they are looked up
    try:
        assert sorted(map(str, stage.collect())) == once
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_the_whole_pipeline(spark, folder, tmp_path):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert pieces and max(p["offset"] + p["length"] for p in pieces) <= 2048
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
