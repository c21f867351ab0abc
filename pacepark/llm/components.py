"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacepark.llm.common import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, root) for every id of ``edges`` (columns a and b) but the roots themselves.

    ``root`` is the smallest id of the component. Large-star and small-star steps
    alternate: each id hands its neighbours to the smallest one it knows, until
    every edge leads straight to a root. The edges never grow in number, and each
    step is written out, so a lost executor costs one step at most. Loops are
    ignored; no edges give no rows.
    """
    edges = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    state, previous = _state(edges), None
    while state != previous:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = written(
            both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
            "large-star",
        )
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        handed = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(handed.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "small-star")
        state, previous = _state(edges), state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
