"""What written text states and how it is worded, as Spark columns.

White space, digits and word characters have their Unicode meaning throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The tokens of a text that hold digits, each kind before those that could match a part of it.
_DIGIT_TOKENS = (
    r"\d{4}-\d{2}-\d{2}T[\d:.]+Z?",  # a moment, which is no claim
    r"\b\d{4}-\d{2}-\d{2}\b",
    r"(?<![\d-])\d{2}-\d{2}(?![\d-])",
    r"\b[A-Za-z]+(?:_\d+\b|\d+[A-Za-z0-9_]*\b)|#\d+",  # an id
    r"^\s*(?:[-*+]|\d+[.)])\s",  # a list marker
    r"(?<![\w.])\d{1,3}(?:,\d{3})+(?:\.\d+)?(?!\w)",
    r"(?<![\w.,])\d+(?:\.\d+)?(?!\w)",
)

_MARKER = r"(?:[-*+]|\d+[.)])"
_LIST = rf"(?U)^\s*((?:[^\S\n]*{_MARKER}[^\S\n]+\S[^\n]*(?:\n|$))++)"
_QUOTE = "[\"“]([^\"“”]{6,})[\"”]"


def strip(text: Column) -> Column:
    """``text`` without white space of any kind at its ends."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def without_tagged_spans(text: Column) -> Column:
    """``text`` without spans from an opening tag to the next closing tag of the same name."""
    return F.regexp_replace(text, r"(?sU)<([A-Za-z][\w-]*)\b[^>]*>.*?</\1>", "")


def claims(text: Column) -> Column:
    """The distinct numbers, full dates and month-day dates (``shorts``) that a text states.

    The text is read once, token by token; the form of a token then tells its kind. Thousands separators are dropped.
    """
    tokens = F.regexp_extract_all(text, F.lit("(?mU)" + "|".join(_DIGIT_TOKENS)), 0)
    of_form = lambda form: F.array_distinct(F.filter(tokens, lambda t: t.rlike(rf"(?U)\A{form}\z")))
    plain = F.transform(of_form(r"\d[\d,.]*"), lambda t: F.replace(t, F.lit(","), F.lit("")))
    return F.struct(F.array_distinct(plain).alias("numbers"), of_form(r"\d{4}-\d{2}-\d{2}").alias("dates"), of_form(r"\d{2}-\d{2}").alias("shorts"))


def number_is_in(claim: Column, numbers: Column) -> Column:
    """Whether a stated number rounds one of ``numbers``: it lies within half a unit of its last place of it."""
    places = F.length(F.regexp_extract(claim, r"\.(\d+)$", 1))
    return F.exists(numbers, lambda n: F.abs(claim.cast("double") - n) <= 0.5 * F.pow(F.lit(10.0), -places) + 1e-9)


def unsupported(stated: Column, numbers: Column, dates: Column) -> Column:
    """The ``claims`` that the evidence does not hold: numbers by value, then full dates, then month-day dates."""
    wrong = F.filter(stated["numbers"], lambda n: ~number_is_in(n, numbers))
    by_value = F.transform(F.array_sort(F.transform(wrong, lambda n: F.struct(n.cast("double").alias("value"), n.alias("text")))), lambda n: n["text"])
    ends = F.transform(dates, lambda d: F.substring(d, 6, 5))
    return F.concat(by_value, F.array_sort(F.array_except(stated["dates"], dates)), F.array_sort(F.array_except(stated["shorts"], ends)))


def mentions(text: Column, words: Sequence[str] = (), starts: Sequence[str] = (), parts: Sequence[str] = ()) -> Column:
    """Whether ``text`` has one of the whole words, a word with one of the beginnings, or one of the parts, in any case."""
    forms = [rf"\b{w}\b" for w in words] + [rf"\b{s}" for s in starts] + list(parts)
    return text.rlike("(?iU)" + "|".join(forms))


#: Words for a score that no outcome has confirmed.
UNPROVEN = ["unvalidated", "unproven", "untested", "unconfirmed", "provisional"]


def calls_score_unproven(text: Column) -> Column:
    """Whether one sentence both speaks of a score and calls it unproven, so that readers do not take it as established."""
    return F.exists(F.split(text, r"[.!?]\s|\n"), lambda s: mentions(s, starts=["score"]) & mentions(s, words=UNPROVEN))


#: Wording that shows a customer that they were watched, or assumes what they need.
OPENER_RULES = {
    "mentions pricing": {"parts": ["pricing"]},
    "mentions page visits": {"words": ["page", "pages"], "starts": ["visit"]},
    "mentions what we watched": {"parts": ["looked at", "been on our"]},
    "mentions docs reading": {"words": ["doc", "docs"], "parts": ["documentation"]},
    "mentions activity": {"parts": ["pipeline", "invite", "parallel"]},
    "contains a number": {"parts": [r"\d"]},
    "contains a date": {
        "words": ["january", "february", "march", "april", "june", "july", "august", "september", "october", "november", "december"],
        "parts": ["yesterday", "last week", "last month"],
    },
    "assumes a need": {
        "starts": ["slow", "pain"],
        "parts": ["unclear", "struggl", "problem", "frustrat", "confus", "stuck", "bottleneck"],
    },
}
MONEY = {"parts": [r"[$€£]\s?\d", r"\b\d[\d,.]*\s?(?:usd|dollars|eur)\b"]}


def _labels(text: Column, rules: dict[str, dict]) -> Column:
    found = [F.when(mentions(text, **rule), F.lit(label)) for label, rule in rules.items()]
    return F.array_compact(F.array(*found))


def opener_flags(text: Column) -> Column:
    """The rules that an opener breaks; none for a null opener."""
    return _labels(text, OPENER_RULES)


def labels(text: Column, banned_name: str) -> Column:
    """As ``opener_flags``, with amounts of money and a product name that must not appear."""
    return _labels(text, OPENER_RULES | {"money": MONEY, "banned name": {"words": [banned_name]}})


def openers_in(answer: Column) -> Column:
    """The list that follows the last line with the word opener: each item's quoted sentences, or the item if it quotes none.

    Blank lines before the list are skipped; the list ends at the first line that is no item.
    """
    after = F.regexp_extract(F.coalesce(answer, F.lit("")), r"(?is)\A.*opener[^\n]*\n(.*)\z", 1)
    items = F.filter(F.split(F.regexp_extract(after, _LIST, 1), "\n"), lambda line: strip(line) != "")
    quotes = lambda item: F.regexp_extract_all(item, F.lit(_QUOTE), 1)
    return F.flatten(F.transform(items, lambda item: F.when(F.size(quotes(item)) > 0, quotes(item)).otherwise(
        F.array(strip(F.regexp_replace(item, rf"(?U)\A\s*{_MARKER}\s+", ""))))))


def result_leaves(result: Column) -> Column:
    """The numbers and strings at any depth of a tool result: struct of ``numbers`` and ``strings``.

    A result that is not JSON is one string. JSON is read as a flat row of tokens, for which its nesting does not matter: keys
    (which end in a colon), strings and numbers. The days in a key such as ``runs_90d`` are a number too.
    """
    json = F.to_json(F.try_parse_json(result))
    tokens = F.regexp_extract_all(json, F.lit(r'"(?:[^"\\]|\\.)*+":?|-?\d[\d.eE+-]*'), 0)
    days = F.transform(tokens, lambda t: F.regexp_extract(t, r'_(\d+)d":\z', 1))
    numbers = F.filter(F.concat(F.filter(tokens, lambda t: ~t.startswith('"')), days), lambda t: t != "")
    texts = F.transform(F.filter(tokens, lambda t: t.startswith('"') & ~t.endswith('":')),
                        lambda t: F.get_json_object(F.concat(F.lit("["), t, F.lit("]")), "$[0]"))
    return F.struct(F.coalesce(numbers.cast("array<double>"), F.array().cast("array<double>")).alias("numbers"),
                    F.when(json.isNull(), F.array(result)).otherwise(texts).alias("strings"))
