"""Merkle manifest: one digest that stands for a whole table, and a short proof for every row.

Each row is a leaf. The leaves of a group (a source, say) form a tree in order
of their key: three neighbours at a time become their joint digest, until one is
left, the group's subroot. The subroots form the last tree, whose top is the
root. A row's proof lists the digests beside its path to the root, so the row
can be checked later without reading any other.

A level is built by windows: lag and lead columns at fixed offsets, masked by a
node's slot and the length of its run, supply its siblings, and the first node of
each run hashes the parent. Nodes are numbered within their tree, and windows
span blocks of whole runs, so a group that holds most rows is split over tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacepark.llm.common import written

# Nodes that one window spans; a multiple of three.
BLOCK = 3**6
PROOF = "ARRAY<STRUCT<left: STRING, right: STRING>>"


def digest(*texts: Column | str) -> Column:
    """Lower-case hex SHA-256 of the texts one after another."""
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its text, or ``-`` for null.

    The lengths keep apart rows whose fields only read the same when joined.
    """

    def framed(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(framed, fields))


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: digest(s["left"], node, s["right"]))


def proof_digest(proof: Column | str) -> Column:
    """Digest of all siblings of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with their place in their tree and its size, without sorting a tree in one task."""
    in_order = leaves.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
    # The id numbers the rows of each part; its upper bits are the part.
    rows = written(in_order.withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("_at", 33)
    sizes = rows.groupBy("_tree", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("_tree")
    before = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_rows")
    parts = sizes.select("_tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("_size"))
    return (
        rows.withColumn("_part", part)
        .join(parts, ["_tree", "_part"])
        .withColumn("_place", F.col("_at") + F.col("_shift"))
        .drop("_at", "_part", "_shift")
    )


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the digests left and right of them in their run of three, as text."""
    slot = F.col("_place") % 3
    length = F.least(F.lit(3), F.col("_size") - F.col("_place") + slot)
    run = Window.partitionBy("_tree", F.floor(F.col("_place") / BLOCK)).orderBy("_place")

    def beside(offset: int) -> Column:
        """The digest ``offset`` places on, if it is in the run."""
        shifted = F.lag("_digest", -offset) if offset < 0 else F.lead("_digest", offset)
        return F.when((slot + offset >= 0) & (slot + offset < length), shifted.over(run)).otherwise("")

    return nodes.withColumns({"_left": F.concat(beside(-2), beside(-1)), "_right": F.concat(beside(1), beside(2))})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees with their siblings, level by level from the leaves up."""
    levels, nodes = [], leaves
    while not levels or not nodes.isEmpty():
        levels.append(written(_with_siblings(nodes), "manifest-level"))
        nodes = levels[-1].where("_size > 1 AND _place % 3 = 0").select(
            "_tree",
            F.floor(F.col("_place") / 3).alias("_place"),
            F.ceil(F.col("_size") / 3).alias("_size"),
            digest("_digest", "_right").alias("_digest"),
        )
    return levels


def _proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the top of their tree, its columns in ``tops``, and their proof.

    ``tops`` has a row per tree with the part of the proof above it (``_above``).
    Every level takes over what its parents know, so no tree is gathered in one place.
    """
    found: DataFrame | None = None
    above = [c for c in tops.columns if c not in ("_tree", "_above")]
    for level in reversed(levels):
        own = [c for c in level.columns if c not in ("_size", "_left", "_right")]
        done = level.where("_size = 1").join(tops, "_tree")
        here = done.select(*own, F.col("_digest").alias("_top"), *above, "_above")
        if found is not None:
            parents = found.select("_tree", F.col("_place").alias("_parent"), "_top", *above, "_above")
            siblings = F.array(F.struct(F.col("_left").alias("left"), F.col("_right").alias("right")))
            rest = level.where("_size > 1").withColumn("_parent", F.floor(F.col("_place") / 3)).join(parents, ["_tree", "_parent"])
            here = here.unionByName(rest.select(*own, "_top", *above, F.concat(siblings, "_above").alias("_above")))
        found = here
    return found


def build(docs: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "source", also: Mapping[str, Column] | None = None) -> DataFrame:
    """The manifest of ``docs``: one row per row with its key, leaf, subroot, root and proof.

    ``fields`` make the leaf. ``also`` names further columns to carry along, such
    as the leaf digest of a later copy of the row, for :func:`fold`.

    Groups are ordered by UTF-8 bytes, null first. Null fields are told from
    empty ones. Rows without a key come first in their group; rows that share a
    key are ordered by digest, and repeated rows have a leaf each. A single
    row has no siblings and is its group's subroot. An empty table gives no rows.
    """
    also = dict(also or {})
    leaves = docs.select(
        F.col(key).alias("_key"),
        # Text that orders null before the empty name, and never is null itself.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("_tree"),
        leaf_digest(fields).alias("_digest"),
        *[value.alias(f"_also_{name}") for name, value in also.items()],
    )
    levels = _levels(_numbered(written(leaves, "manifest-leaves"), ["_key", "_digest"]))
    subroots = [level.where("_size = 1").select(F.lit("").alias("_tree"), F.col("_tree").alias("_group"), "_digest") for level in levels]
    over_groups = subroots[0]
    for found in subroots[1:]:
        over_groups = over_groups.unionByName(found)
    top = docs.sparkSession.createDataFrame([("", [])], f"_tree STRING, _above {PROOF}")
    tops = _proofs(_levels(_numbered(over_groups, ["_group"])), top).select(
        F.col("_group").alias("_tree"), F.col("_top").alias("_root"), "_above"
    )
    return _proofs(levels, written(tops, "manifest-groups")).select(
        F.col("_key").alias(key), F.col("_digest").alias("leaf"), F.col("_top").alias("subroot"), F.col("_root").alias("root"),
        F.col("_above").alias("proof"), *[F.col(f"_also_{name}").alias(name) for name in also],
    )
