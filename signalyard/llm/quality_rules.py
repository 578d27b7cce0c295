"""Quality rules as a ledger: every rule is judged once, and policies are bit masks over the verdicts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

#: Each rule's failure, over the ledger's measurements. A rule keeps its bit for good: add new ones at the end.
RULES: Mapping[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 100 * n_dup_lines > 30 * n_lines",
    "long_words": "word_chars > 30 * n_words",
    "short_words": "word_chars < 2 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named version of the rules in force; older versions stay valid for ledgers already written."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << k for k, rule in enumerate(RULES) if rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
PROSE_1 = Policy("prose-1", tuple(RULES))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once; an expression used inside a lambda would run for every element."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur twice or more in the list.

    Windows are compared by 64-bit hashes, made of those of two halves each. Most texts have none twice, which a hash set shows in one
    pass; only the others sort their windows to find the places.
    """

    def joined(step: int) -> Callable[[Column], Column]:
        return lambda keys: F.transform(F.slice(keys, 1, F.size(keys) - step), lambda key, at: F.xxhash64(key, F.get(keys, at + step)))

    def repeated_places(ranked: Column) -> Column:
        same = F.filter(ranked, lambda x, j: F.get(ranked, j - 1)["key"].eqNullSafe(x["key"]) | F.get(ranked, j + 1)["key"].eqNullSafe(x["key"]))
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, j: F.coalesce(F.least(F.lit(WINDOW), F.get(places, j + 1) - p), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(keys: Column) -> Column:
        ranked = F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(
            _let(_let(ranked, repeated_places), covered))

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(
        _let(_let(_let(_let(F.transform(words, lambda w: F.xxhash64(w)), joined(1)), joined(2)), joined(4)), count))


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements and ``failed``, a bit for each rule that the text fails.

    Words are runs without ASCII white space. A null or empty text has zero for every measurement, and so fails
    only ``few_words``. Columns of ``docs`` with the names of measurements are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = docs.withColumns({
        "_words": F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
    }).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeat_words(F.col("_words")).cast("long"),
    }).drop("_words", "_lines")
    failed = F.lit(0)
    for k, failure in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(failure), F.lit(1 << k)).otherwise(F.lit(0)))
    return measured.withColumn("failed", failed.cast("long"))


def ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, the measurements and the failed rules, without the text."""
    return judged(docs.select("doc_id", "text")).drop("text")


def fails(policy: Policy) -> Column:
    """True for ledger rows that fail a rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) != 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: rule, n_failed, and n_only, the texts that only this rule rejects.

    Texts are first counted by their set of failed rules, so that any number of policies and ablations
    costs one pass over the ledger.
    """
    sets = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).agg(F.count("*").alias("n"))
    named = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << k).cast("long").alias("bit")) for k, r in enumerate(RULES) if r in policy.rules])
    return (sets.select("failed", "n", F.inline(named))
            .groupBy("rule").agg(
                F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
                F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only")))
