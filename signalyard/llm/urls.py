"""URL filter: many glob rules run at once as one bit-parallel automaton over each canonical URL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands between host and path in the canonical URL; no UTF-8 text holds this byte.
EDGE = 0xFF


@dataclass(frozen=True)
class UrlRule:
    """A glob over host and path: ``*`` is any run (within the host or within the path), ``?`` any byte.

    The host glob sees the host with a dot before it, so ``*.example.org`` is that host and all subdomains.
    """

    host: str
    path: str
    verdict: str
    name: str | None = None


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host with its subdomains and every path that starts with ``path``."""
    return UrlRule(f"*.{host}", f"{path}*", verdict, f"{host}{path}")


SITE_RULES = (
    site_rule("org", "/", "allow"),
    site_rule("example.org", "/es/", "block"),
    site_rule("example.org", "/en/1", "block"),
    site_rule("com", "/fr/", "allow"),
    site_rule("com", "/de/", "block"),
)

#: Judges what no site rule fits: link farms and machine pages that hold no prose.
COMMON_RULES = (
    UrlRule("*spam*", "*", "block"),
    UrlRule("*casino*", "*", "block"),
    UrlRule("*-bets*", "*", "block"),
    UrlRule("*", "*/wp-admin/*", "block"),
    UrlRule("*", "*/cgi-bin/*", "block"),
)


class GlobAutomaton:
    """All rules packed into the bits of a few 64-bit words, one bit per matched position of a rule.

    Each byte of a URL moves every rule with one shift and two masks: ``step`` has the bits
    that the byte may enter, ``stay`` those where a ``*`` absorbs it.
    """

    def __init__(self, rules: Sequence[UrlRule]):
        bits: list[tuple[np.ndarray, np.ndarray]] = []
        self.first, self.last = [], []
        host_bytes = np.arange(256) != EDGE
        for rule in rules:
            self.first.append(len(bits))
            bits.append((np.zeros(256, bool), np.zeros(256, bool)))
            for part, loop in ((rule.host.encode(), host_bytes), (None, None), (rule.path.encode(), host_bytes)):
                for c in [EDGE] if part is None else part:
                    if part is not None and c == ord("*"):
                        bits[-1] = (bits[-1][0], loop)
                    else:
                        enter = host_bytes.copy() if part is not None and c == ord("?") else np.arange(256) == c
                        bits.append((enter, np.zeros(256, bool)))
            self.last.append(len(bits) - 1)
        self.words = -(-max(1, len(bits)) // 64)
        self.step, self.stay = (self._pack([b[k] for b in bits]) for k in (0, 1))
        self.start = np.zeros(self.words, np.uint64)
        for b in self.first:
            self.start[b // 64] |= np.uint64(1 << b % 64)

    def _pack(self, rows: list[np.ndarray]) -> np.ndarray:
        table = np.zeros((256, self.words), np.uint64)
        for b, allowed in enumerate(rows):
            table[allowed, b // 64] |= np.uint64(1 << b % 64)
        return table

    def first_match(self, urls: Sequence[bytes]) -> np.ndarray:
        """For each URL the position of the first rule that fits it, or -1."""
        sizes = np.fromiter(map(len, urls), np.int64, len(urls))
        order = np.argsort(-sizes, kind="stable")
        data, begin = np.frombuffer(b"".join(urls), np.uint8), np.concatenate([[0], np.cumsum(sizes)])[:-1][order]
        state = np.tile(self.start, (len(urls), 1))
        live = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        for at, n in enumerate(live):  # the n longest URLs still have a byte here
            c, now = data[begin[:n] + at], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.step[c]) | (now & self.stay[c])
        found = np.full(len(urls), -1)
        for k in reversed(range(len(self.last))):
            b = self.last[k]
            found[order[(state[:, b // 64] >> np.uint64(b % 64)) & np.uint64(1) == 1]] = k
        return found


def filter_urls(pages: DataFrame, site_rules: Sequence[UrlRule] = SITE_RULES,
                common_rules: Sequence[UrlRule] = COMMON_RULES, default: str = "allow",
                url: str = "url") -> DataFrame:
    """``pages`` with host, path, the site rule that decided (or null) and the verdict.

    The longest fitting site rule wins; then the first fitting common rule; then ``default``.
    A null URL, or one without ``://``, has an empty host and path, which no site rule fits.
    Columns of ``pages`` with the new names are replaced; repeated rows are judged alike.
    """
    ranked = sorted(site_rules, key=lambda r: -len(r.name or "")) + list(common_rules)
    automaton = GlobAutomaton(ranked)

    @F.pandas_udf("int")
    def deciding(host: pd.Series, path: pd.Series) -> pd.Series:
        edge = bytes([EDGE])
        return pd.Series(automaton.first_match([b"." + h.encode() + edge + p.encode() for h, p in zip(host, path)]))

    text = F.coalesce(F.col(url), F.lit(""))
    named = pages.withColumns({
        "host": F.translate(F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase),
        "path": F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1),
    })
    rule = F.col("_rule") + 1
    return named.withColumn("_rule", deciding("host", "path")).withColumns({
        "rule": F.when(rule > 0, F.element_at(F.array(*[F.lit(r.name) for r in ranked]), rule)),
        "verdict": F.when(rule > 0, F.element_at(F.array(*[F.lit(r.verdict) for r in ranked]), rule)).otherwise(default),
    }).drop("_rule")
