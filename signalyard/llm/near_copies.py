"""Exact Jaccard join of documents on word n-grams, by vertical partitions of the n-gram order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.frames import materialize
from signalyard.llm.components import connected_components
from signalyard.llm.text import column_bytes, mix, text_blocks, windows, word_hashes

SHINGLE_WORDS = 5
#: Documents link when the percentage of shared n-grams in all their n-grams is at least this.
LEAST_PERCENT = 80
#: Fragments of the n-gram order in which the overlap of a pair is counted.
PAIR_FRAGMENTS = 4
#: N-grams that a task holds at once; the n-gram order is cut into as many fragments as that takes.
FRAGMENT_NGRAMS = 2_000_000
#: The share of the n-gram order that is looked at first. Sets with too many n-grams of their own there link with none and are left out.
FIRST_SHARE = 0.4
#: The sets that are left are marked in a table of bits that every task holds; a bit set for another set costs time only.
MARK_WORDS = 1 << 20
#: Bytes of text whose n-grams a task makes at once.
BLOCK_BYTES = 1 << 20
#: Lists of up to this many sets are compared pair by pair; eight times as many in each further round.
SHORT = 4
#: Rounds in which longer lists are split by what their sets differ in.
ROUNDS = 8

Batches = Iterator[pa.RecordBatch]
PACKED = "part int, nodes binary, sizes binary, {} binary, hashes binary"


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as hashes, the offsets of each text's, and a fingerprint of each set (0 if empty).

    A text with fewer words than an n-gram has its whole word sequence as the only one.
    """
    words, starts = word_hashes(data, offsets)
    sizes = np.diff(starts)
    grams = windows(words, SHINGLE_WORDS)
    sets = []
    for start, size in zip(starts.tolist(), sizes.tolist()):
        if size >= SHINGLE_WORDS:
            sets.append(np.unique(grams[start:start + size - SHINGLE_WORDS + 1]))
        else:
            sets.append(windows(words[start:start + size], size) if size else words[:0])
    ends = np.concatenate([[0], np.cumsum(list(map(len, sets)), dtype=np.int64)])
    hashes = np.concatenate(sets) if sets else words[:0]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return hashes, ends, mix(sums[ends[1:]] - sums[ends[:-1]])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _describe(batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = column_bytes(batch.column(2))
        for first, last in text_blocks(offsets, BLOCK_BYTES):
            _, ends, prints = shingle_sets(data, offsets[first:last + 1])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), batch.column(1).slice(first, last - first),
                                              pa.array(np.diff(ends)), _signed(prints)], ["row", "doc_id", "n", "node"])


def _needed(first: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of its ``first`` n-grams a set must have in common with others to link; 0 if it may have none."""
    before = np.concatenate([[0], np.cumsum(first)])[ends]
    return np.maximum(0, np.diff(before) - np.diff(ends) * (100 - LEAST_PERCENT) // 100)


def _cutter(fragments: int, marks: np.ndarray | None = None):
    """Cuts each text's n-grams into fragments by their hash: a row for each block of texts and fragment.

    Without ``marks`` the first share of the order goes out for all sets, as 32-bit hashes, with the number of n-grams that a set
    must have in common with others there. With them the whole order goes out for the marked sets and those that need none.
    """
    share = int(FIRST_SHARE * 2**32)
    span = share if marks is None else 2**32

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = column_bytes(batch.column(0))
            sent = np.zeros(0, np.uint64)
            for first, last in text_blocks(offsets, BLOCK_BYTES):
                hashes, ends, prints = shingle_sets(data, offsets[first:last + 1])
                once = np.zeros(last - first, bool)
                once[np.unique(prints, return_index=True)[1]] = True  # equal sets of a batch go out once
                once &= ~np.isin(prints, sent)
                sent = np.union1d(sent, prints)
                place = hashes >> np.uint64(32)
                needed, numbers = _needed(place < share, ends), np.diff(ends)
                if marks is None:
                    numbers = needed
                else:
                    bits = marks[(prints >> np.uint64(44)).astype(np.int64)] >> (prints >> np.uint64(38) & np.uint64(63))
                    once &= (needed == 0) | (bits & np.uint64(1) > 0)
                owner = np.repeat(np.arange(last - first), np.diff(ends))
                kept = once[owner] & (place < span)
                hashes, owner = hashes[kept], owner[kept]
                fragment = (place[kept] * np.uint64(fragments) // np.uint64(span)).astype(np.int64)
                order = np.argsort(fragment, kind="stable")
                hashes, owner, fragment = hashes[order], owner[order], fragment[order]
                new = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(fragment, prepend=-1))
                counts = np.diff(new, append=len(hashes)).astype(np.uint32)
                nodes, sizes = prints[owner[new]], numbers[owner[new]].astype(np.uint32)
                hashes = hashes.astype(np.uint32) if marks is None else hashes
                used, at = np.unique(fragment, return_index=True)
                run = np.searchsorted(new, at).tolist() + [len(new)]
                at = at.tolist() + [len(hashes)]
                pack = lambda values, cuts: pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pack(nodes, run), pack(sizes, run), pack(counts, run), pack(hashes, at)],
                                                 ["part", "nodes", "sizes", "counts", "hashes"])

    return cut


def _columns(batches: Batches, *kinds: type) -> list[np.ndarray]:
    """All rows' packed numbers, a long array for each column after the first."""
    parts: list[list[np.ndarray]] = [[np.zeros(0, kind)] for kind in kinds]
    for batch in batches:
        for kind, column, found in zip(kinds, batch.columns[1:], parts):
            found += [np.frombuffer(x, kind) for x in column.to_pylist()]
    return [np.concatenate(part) for part in parts]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins in sorted columns."""
    changed = np.zeros(max(0, len(columns[0]) - 1), bool)
    for column in columns:
        changed |= column[1:] != column[:-1]
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(columns[0])), bool), changed]))


def _shared(batches: Batches, kind: type) -> tuple[np.ndarray, ...]:
    """For one whole fragment: the sets and their numbers, and the n-grams that several sets have: hash, set (by place) and number of sets."""
    nodes, sizes, counts, hashes = _columns(batches, np.uint64, np.uint32, np.uint32, kind)
    known, at = np.unique(nodes, return_index=True)
    sizes = sizes[at]
    nodes = np.repeat(np.searchsorted(known, nodes).astype(np.uint32), counts)
    for twice in range(2):  # first by occurrences, which leaves few; then, without repeated sets, by sets
        order = np.argsort(hashes, kind="stable") if not twice else np.lexsort((nodes, hashes))
        hashes, nodes = hashes[order], nodes[order]
        if twice:
            own = _starts(hashes, nodes)
            hashes, nodes = hashes[own], nodes[own]
        new = _starts(hashes)
        frequency = np.repeat(np.diff(new, append=len(hashes)), np.diff(new, append=len(hashes)))
        kept = frequency > 1
        hashes, nodes, frequency = hashes[kept], nodes[kept], frequency[kept].astype(np.uint32)
    return known, sizes, hashes, nodes, frequency


def _count_shared(batches: Batches) -> Batches:
    """For one whole fragment: how many n-grams each set has in common with others, and how many it needs."""
    known, needed, _, nodes, _ = _shared(batches, np.uint32)
    some, shared = np.unique(nodes, return_counts=True)
    yield pa.RecordBatch.from_arrays([_signed(known[some]), pa.array(needed[some].astype(np.int64)), pa.array(shared)], ["node", "needed", "shared"])


def _marks(texts: DataFrame, fragments: int) -> np.ndarray:
    """Bits for the sets that may link, judged by the first share of the n-gram order.

    Two sets that link have at most a fifth of either apart, so a set with more n-grams of its own than that links with none.
    32-bit hashes may take different n-grams for the same, which only marks more sets.
    """
    counted = texts.mapInArrow(_cutter(fragments), PACKED.format("counts")).repartitionById(fragments, "part").mapInArrow(
        _count_shared, "node long, needed long, shared long")
    able = counted.groupBy("node").agg(F.sum("shared").alias("shared"), F.max("needed").alias("needed")).where("shared >= needed")
    words = able.groupBy(F.shiftrightunsigned("node", 44).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(shiftrightunsigned(node, 38) & 63)))").alias("bits")).toPandas()
    marks = np.zeros(MARK_WORDS, np.uint64)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return marks


def _sharer(groups: int):
    """For one whole fragment: the n-grams that several sets have, with their number of sets, packed by groups of sets."""

    def share(batches: Batches) -> Batches:
        known, sizes, hashes, nodes, frequency = _shared(batches, np.uint64)
        order = np.argsort(nodes, kind="stable")
        hashes, nodes, frequency = hashes[order], nodes[order], frequency[order]
        group = ((known[nodes] >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)
        new = _starts(group)
        for first, last in zip(new.tolist(), new.tolist()[1:] + [len(group)]):
            packed = (known[nodes[first:last]], sizes[nodes[first:last]], frequency[first:last], hashes[first:last])
            yield pa.RecordBatch.from_arrays([pa.array(group[first:first + 1]), *[pa.array([x.tobytes()], pa.binary()) for x in packed]],
                                             ["part", "nodes", "sizes", "frequencies", "hashes"])

    return share


def _able(batches: Batches) -> Batches:
    """For one whole group of sets: those with enough shared n-grams to link at all, their prefix and all shared n-grams by fragment."""
    nodes, sizes, frequency, hashes = _columns(batches, np.uint64, np.uint32, np.uint32, np.uint64)
    order = np.lexsort((hashes, frequency, nodes))  # the order of the prefix filter: by number of sets, then by hash
    nodes, sizes, hashes = nodes[order], sizes[order].astype(np.int64), hashes[order]
    new = _starts(nodes)
    shared = np.diff(new, append=len(nodes))
    able = np.flatnonzero(100 * shared >= LEAST_PERCENT * sizes[new])
    for some in np.array_split(able, len(able) // 1000 + 1):
        own, rare, ends = [hashes[:0]], [hashes[:0]], [np.zeros(1, np.int64)]
        for first, count in zip(new[some].tolist(), shared[some].tolist()):
            grams = hashes[first:first + count]
            # n-grams of one set only come first in the order, and take up places of the prefix
            rare.append(grams[:max(0, int(sizes[first]) * (100 - LEAST_PERCENT) // 100 + 1 - (int(sizes[first]) - count))])
            part = grams % np.uint64(PAIR_FRAGMENTS)
            own.append(grams[np.argsort(part, kind="stable")])
            ends.append(np.bincount(part.astype(np.int64), minlength=PAIR_FRAGMENTS))
        lists = lambda sizes, values: pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), values)
        yield pa.RecordBatch.from_arrays([
            _signed(nodes[new[some]]), pa.array(sizes[new[some]]), pa.array(shared[some]), lists(list(map(len, rare)), _signed(np.concatenate(rare))),
            lists([0] + [PAIR_FRAGMENTS] * len(some), lists(np.concatenate(ends), _signed(np.concatenate(own))))], ["node", "n", "s", "rare", "parts"])


def _links_of(measured: DataFrame) -> DataFrame:
    return measured.where(100 * F.col("overlap") >= LEAST_PERCENT * (F.col("n") + F.col("m") - F.col("overlap"))).select("a", "b")


def _sets_of(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets that are ``b`` of some pair, so that a join does not shuffle all others."""
    return sets.join(pairs.select(F.col("b").alias("node")).distinct(), "node", "left_semi")


def _measure(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The overlap of each pair (a, b, n, m). It is counted in each fragment of the n-gram order apart and summed per pair."""
    of = lambda side, some: some.select(F.col("node").alias(side), F.posexplode("parts").alias("fragment", f"{side}_hashes"))
    partial = pairs.join(of("a", sets), "a").join(of("b", _sets_of(pairs, sets)), ["b", "fragment"]).select(
        "a", "b", "n", "m", F.size(F.array_intersect("a_hashes", "b_hashes")).alias("overlap"))
    return partial.groupBy("a", "b", "n", "m").agg(F.sum("overlap").alias("overlap"))


def _differences(far: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For sets held against a hub (a, b, n, m, own, overlap): links that follow at once, and lists of differences for all others.

    Let a set lack l of the hub's m n-grams and have e besides, w = 5 l + 4 e, and let ``own`` n-grams of the hub be in no other set.
    Two sets have a Jaccard similarity of 0.8 exactly if 9 times their common differences, besides those ``own``, are at least
    w + w' - m - 9 own. So a set is near the hub if w <= m, and two near sets are connected. Where the bound is 0 or less, both link:
    the set nearest to the hub then connects all such pairs. Otherwise they share a difference among the first few of both, in any
    fixed order: "index" for the one with the smaller w, "probe" for the other, which cannot be near.
    """
    placed = far.withColumn("w", 5 * (F.col("m") - F.col("overlap")) + 4 * (F.col("n") - F.col("overlap")))
    nearest = placed.groupBy("b").agg(F.min(F.struct("w", "a")).alias("least"))
    at_once = placed.join(nearest, "b").where("a != least.a AND w + least.w <= m + 9 * own").select("a", F.col("least.a").alias("b"))
    flat = lambda side, some: some.select(F.col("node").alias(side), F.flatten("parts").alias(f"{side}_hashes"))
    both = placed.join(flat("a", sets), "a").join(flat("b", _sets_of(far, sets)), "b")
    keys = lambda x, y, kind: F.transform(F.array_sort(F.array_except(x, y)), lambda h: F.xxhash64("b", F.lit(kind), h))
    tokens = both.select("a", "n", "w", "m", "own", F.concat(keys("a_hashes", "b_hashes", 1), keys("b_hashes", "a_hashes", 2)).alias("tokens"))
    least = lambda bound, by: F.greatest(F.lit(1), F.ceil(bound / by))
    index = F.size("tokens") + 1 - least(F.col("w") + F.greatest(F.col("w") - F.col("m"), F.lit(1)) - 9 * F.col("own"), 9)
    probe = F.when(F.col("w") > F.col("m"), F.size("tokens") + 1 - least(F.col("w") - F.col("m") - 4 * F.col("own"), 5)).otherwise(0)
    cut = tokens.withColumns({"index": index, "probe": probe}).withColumn("tokens", F.slice("tokens", F.lit(1), F.greatest("index", "probe", F.lit(0)).cast("int")))
    return at_once, cut.select(F.col("a").alias("node"), "n", F.posexplode("tokens").alias("place", "key"), "index", "probe").select(
        "key", "node", "n", (F.col("place") < F.col("index")).alias("index"), (F.col("place") < F.col("probe")).alias("probe"))


def _merged(lists: DataFrame) -> DataFrame:
    """``lists`` with those of one hub as a single list where that takes fewer comparisons: key, node, n, index, probe.

    Lists of one hub mostly have the same sets, whose pairs would otherwise be formed in each of them.
    """
    flags = [F.bool_or(flag).alias(flag) for flag in ("index", "probe")]
    together = lists.groupBy("hub", "node", "n").agg(*flags, F.sum("size").alias("apart"))
    fewer = together.groupBy("hub").agg(F.count("*").alias("sets"), F.sum("apart").alias("apart")).where("sets * sets < apart").select("hub")
    rest = lists.join(fewer, "hub", "left_anti").select("key", "node", "n", "index", "probe")
    return together.join(fewer, "hub").select(F.xxhash64("hub").alias("key"), "node", "n", "index", "probe").unionByName(rest)


def _links(sets: DataFrame) -> DataFrame:
    """Links that connect exactly the sets that the similarity join connects: a, b.

    Two sets that link have an n-gram in common among the first of both (prefix filter), so the sets are listed by those. In a
    short list all are compared. In a long one each is held against one hub, a set with few n-grams of its own; sets
    that are not near the hub can only link with others that differ from it in the same way, so the next round lists the sets
    by their differences. Lists that have sets in common share a hub, so that a set is held against few of them. What is left after
    ROUNDS, which no data has yet needed, is compared pair by pair. Near copies share most of their first n-grams, which then list
    the same sets: of such equal lists one is kept.
    """
    own = sets.select("node", (F.col("n") - F.col("s")).alias("own"))
    lists = sets.select("node", "n", (F.col("n") - F.col("s")).alias("own"), F.posexplode("rare").alias("place", "key")).select(
        "key", "node", "n", (F.col("place") < F.floor(F.col("n") / 9) + 1 - F.col("own")).alias("index"), F.lit(True).alias("probe"))
    links = None
    for number in range(ROUNDS + 1):
        lists = materialize(lists.join(own, "node"), "lists")
        hubs = lists.groupBy("key").agg(F.count("*").alias("size"), F.min(F.struct("own", "node", "n")).alias("hub"),
                                        F.bool_or("index").alias("any_index"), F.bool_or("probe").alias("any_probe"),
                                        F.bit_xor(F.xxhash64("node", "index", "probe")).alias("members"))
        different = hubs.where("size > 1 AND any_index AND any_probe").groupBy("size", "hub", "members").agg(F.min("key").alias("key"))
        lists = materialize(lists.join(different.select("key", "size", "hub"), "key"), "lists")
        if lists.isEmpty():
            break
        most = SHORT * 8 ** number if number < ROUNDS else 2 ** 62
        short, long = materialize(_merged(lists.where(F.col("size") <= most)), "lists"), lists.where(F.col("size") > most)
        other = short.select("key", F.col("node").alias("b"), F.col("n").alias("m"), F.col("index").alias("index_b"), F.col("probe").alias("probe_b"))
        pairs = short.withColumnRenamed("node", "a").join(other, "key").where("a < b AND (index AND probe_b OR index_b AND probe)").select("a", "b", "n", "m")
        for _ in range(2):
            nearby = long.groupBy("node").agg(F.min("hub").alias("hub"))
            shared = long.drop("hub").join(nearby, "node").groupBy("key").agg(F.min("hub").alias("hub"))
            long = materialize(long.drop("hub").join(shared, "key"), "lists")
        long = long.where("node != hub.node").select(
            "key", F.col("node").alias("a"), F.col("hub.node").alias("b"), "n", F.col("hub.n").alias("m"), F.col("hub.own").alias("own"))
        pairs = materialize(pairs.unionByName(long.select("a", "b", "n", "m")).distinct(), "pairs")
        measured = materialize(_measure(pairs, sets), "overlaps")
        found = _links_of(measured)
        held = long.join(measured.select("a", "b", "overlap"), ["a", "b"])
        not_near = held.where(9 * F.col("overlap") < 4 * (F.col("n") + F.col("m"))).select("key").distinct()
        at_once, lists = _differences(materialize(held.join(not_near, "key").drop("key").distinct(), "held"), sets)
        found = found.unionByName(at_once)
        links = found if links is None else links.unionByName(found)
        lists = lists.groupBy("key", "node", "n").agg(F.bool_or("index").alias("index"), F.bool_or("probe").alias("probe"))
    return links if links is not None else sets.select(F.col("node").alias("a"), F.col("node").alias("b"))


def near_copy_groups(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """One row per row of ``docs`` (a stored table): row, doc_id, n_shingles, component_id, first_row.

    Documents link when their sets of distinct 5-word n-grams (A-Z lower-cased) have a Jaccard similarity of ``LEAST_PERCENT``
    or more; ``component_id`` is the smallest doc_id that links reach and ``first_row`` the row that bears it (the
    first such row if ids repeat). ``row`` is the given number of each row, or any number without one. Null and empty texts have no n-grams
    and link with nothing. Null ids come after all others.

    Documents with equal sets are one node, known by the set's 64-bit fingerprint, so copies never meet each other. A part of
    all n-grams is shuffled first; it tells which sets can link at all, and only their n-grams are then shuffled whole,
    packed by fragment of the n-gram order.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("binary")
    rows = materialize(docs.select((F.monotonically_increasing_id() if row is None else row).alias("row"), "doc_id", text)
                       .mapInArrow(_describe, "row long, doc_id long, n long, node long"), "shingle-counts")
    ngrams = rows.agg(F.sum("n")).first()[0] or 0
    fragments = lambda n: max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(n) // FRAGMENT_NGRAMS))
    marks, fragments = _marks(docs.select(text), fragments(FIRST_SHARE * ngrams)), fragments(ngrams)
    sets = materialize(docs.select(text).mapInArrow(_cutter(fragments, marks), PACKED.format("counts")).repartitionById(fragments, "part")
                       .mapInArrow(_sharer(fragments), PACKED.format("frequencies")).repartitionById(fragments, "part")
                       .mapInArrow(_able, "node long, n long, s long, rare array<long>, parts array<array<long>>"), "sets")
    groups = connected_components(_links(sets))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    firsts = rows.where("n > 0").groupBy("node").agg(first).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    of_group = firsts.groupBy("component").agg(F.min("first").alias("first"))
    named = materialize(firsts.select("node", "component").join(of_group, "component").select(
        "node", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("first_row")), "groups")
    alone = rows.where("n = 0").select("row", "doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"), F.col("row").alias("first_row"))
    return rows.where("n > 0").join(named, "node").select("row", "doc_id", F.col("n").alias("n_shingles"), "component_id", "first_row").unionByName(alone)
