"""A Merkle manifest of documents: every document's digest, its proof up to the root, and whether an altered copy is noticed."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.frames import materialize
from signalyard.operators.ranking import rows_below

#: So many consecutive nodes share a parent.
RUN = 3
#: Levels that a task builds or descends at once, over a block of RUN ** LEVELS consecutive nodes.
LEVELS = 6

#: A node's first and last leaf (counted in nodes of the block's lowest level) and its digest.
Node = tuple[int, int, str]
#: What stands left and right of a node under its parent, for each level from the node up to the root.
Path = list[tuple[str, str]]

_STEPS = "tree string, place long, before array<string>, after array<string>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def node_levels(digests: list[str], first: int, size: int, count: int = LEVELS) -> list[list[Node]]:
    """The nodes above a block of consecutive nodes, level by level, each with the interval that it covers.

    ``first`` is the block's place in a level of ``size`` nodes. The last level has one node: the root where the block is the
    whole level, else a node ``count`` levels above.
    """
    levels = [[(first + i, first + i, d) for i, d in enumerate(digests)]]
    while len(levels) <= count and (len(levels[-1]) > 1 or len(digests) < size):
        below = levels[-1]
        runs = [below[i:i + RUN] for i in range(0, len(below), RUN)]
        levels.append([(run[0][0], run[-1][1], digest("".join(d for _, _, d in run))) for run in runs])
    return levels


def paths(levels: list[list[Node]], above: Path) -> list[Path]:
    """The path of every node of the lowest level. Its siblings are what its parent's interval covers and its own does not."""
    known = [above]
    for parents, nodes in zip(levels[:0:-1], levels[-2::-1]):
        found, at = [], 0
        for (_, end, _), path in zip(parents, known):
            last = at
            while last < len(nodes) and nodes[last][1] <= end:
                last += 1
            run = [d for _, _, d in nodes[at:last]]
            found += [[("".join(run[:i]), "".join(run[i + 1:])), *path] for i in range(len(run))]
            at = last
        known = found
    return known


def fold(leaf: str, path: Path) -> str:
    """The root that a leaf and the siblings on its path give."""
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


def _top(block: pa.Table, count: int) -> pa.Table:
    block = block.sort_by("place")
    first, size = block["place"][0].as_py(), block["size"][0].as_py()
    levels = node_levels(block["digest"].to_pylist(), first, size, count)
    return pa.table({"tree": block["tree"][:1], "place": [first // RUN ** count], "size": [-(-size // RUN ** count)], "digest": [levels[-1][0][2]]})


def _paths(block: pa.Table, top: pa.Table, count: int) -> list[Path]:
    """The paths of a sorted block, given the one node that covers it with the path above."""
    levels = node_levels(block["digest"].to_pylist(), block["place"][0].as_py(), block["size"][0].as_py(), count)
    return paths(levels, list(zip(top["before"][0].as_py(), top["after"][0].as_py())))


def _steps(block: pa.Table, top: pa.Table, count: int) -> pa.Table:
    block = block.sort_by("place")
    found = _paths(block, top, count)
    return pa.table({"tree": block["tree"], "place": block["place"],
                     "before": pa.array([[b for b, _ in path] for path in found], pa.list_(pa.string())),
                     "after": pa.array([[a for _, a in path] for path in found], pa.list_(pa.string()))})


def _proofs(block: pa.Table, top: pa.Table, count: int) -> pa.Table:
    block = block.sort_by("place")
    found = _paths(block, top, count)
    held = [other or own for own, other in zip(block["digest"].to_pylist(), block["altered"].to_pylist())]
    return pa.table({"doc_id": block["doc_id"], "tree": block["tree"], "leaf": block["digest"],
                     "proof_sha256": [digest("".join(b + a for b, a in path)) for path in found],
                     "folded_root": [fold(leaf, path) for leaf, path in zip(held, found)]})


def grow(nodes: DataFrame, count: int) -> list[DataFrame]:
    """From the lowest nodes (tree, place, size, digest) of many trees, every ``count``-th level above, up to one node for each tree."""
    bands = [nodes]
    while not bands[1:] or bands[-1].agg(F.max("size")).first()[0] not in (None, 1):
        blocks = bands[-1].select("tree", "place", "size", "digest").groupBy("tree", F.floor(F.col("place") / RUN ** count).alias("block"))
        bands.append(materialize(blocks.applyInArrow(lambda block: _top(block, count), "tree string, place long, size long, digest string"), "nodes"))
    return bands


def descend(bands: list[DataFrame], above: DataFrame, count: int, last: Callable[[pa.Table, pa.Table, int], pa.Table], schema: str) -> DataFrame:
    """Carries the paths ``above`` each tree's root down to the lowest nodes, to which ``last`` is applied.

    A block of nodes meets only the node of the band above whose interval contains it.
    """
    for band in range(len(bands) - 2, -1, -1):
        blocks = bands[band].groupBy("tree", F.floor(F.col("place") / RUN ** count).alias("block"))
        met = blocks.cogroup(above.groupBy("tree", F.col("place").alias("block")))
        if band == 0:
            return met.applyInArrow(lambda block, top: last(block, top, count), schema)
        above = materialize(met.applyInArrow(lambda block, top: _steps(block, top, count), _STEPS), "paths")


def _leaf(text: Column) -> Column:
    fields = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")] + [text]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def prove_documents(docs: DataFrame, altered_text: Column, count: int = LEVELS) -> DataFrame:
    """One row per row of ``docs``: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    A leaf is the SHA-256 of a document's fields (doc_id, source, lang, n_chars, text; a null differs from every value, others
    are ignored). The leaves of a source by ascending doc_id (null first, then by leaf) form a tree with ``subroot`` on top, and
    the subroots by source (null first) one with ``root`` on top. ``altered_text`` is the text that the document is found
    to have now, or null where it is as it was: ``folded_root`` is the root that follows from it and the proof.

    Nodes carry the interval of leaves that they cover. A source of any size is cut into blocks of RUN ** ``count`` leaves,
    and only the tops of blocks go on to the next levels, so no task holds more than a block and the path above it.
    """
    leaves = materialize(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), _leaf(F.col("text")).alias("digest"),
        F.when(altered_text.isNotNull(), _leaf(altered_text)).alias("altered")), "leaves")
    bands = grow(materialize(rows_below(leaves, ["tree"], ["doc_id", "digest"], "place", "size"), "leaves"), count)
    subroots = materialize(rows_below(bands[-1].select(F.col("tree").alias("name"), "digest"), [], ["name"], "place", "size")
                           .withColumn("tree", F.lit("")), "subroots")
    upper = grow(subroots, count)
    nothing = F.array().cast("array<string>")
    top = upper[-1].select("tree", "place", nothing.alias("before"), nothing.alias("after"))
    above = descend(upper, top, count, _steps, _STEPS).drop("tree").join(subroots.select("place", F.col("name").alias("tree")), "place")
    above = materialize(above.select("tree", F.lit(0).cast("long").alias("place"), "before", "after"), "paths")
    proven = descend(bands, above, count, _proofs, "doc_id long, tree string, leaf string, proof_sha256 string, folded_root string")
    roots = subroots.select(F.col("name").alias("tree"), F.col("digest").alias("subroot")).join(upper[-1].select(F.col("digest").alias("root")))
    return proven.join(roots, "tree").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
