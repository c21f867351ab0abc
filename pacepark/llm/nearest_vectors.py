"""Approximate nearest neighbours by cross-polytope hashing.

Fast Hadamard pseudo-rotations spread a vector over all axes; its bucket is the
signed axis it then lies nearest to. Each of several tables rotates differently.
A query looks into the buckets of the axes nearest to it, in every table, and
all vectors found there are compared exactly, in double precision.

How many buckets to look into is not guessed: for a sample of queries the true
neighbours are found by a full scan, and the number is the smallest that would
have found the share asked for.

Largest inner product is turned into smallest angle by one more coordinate that
gives all stored vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacepark.llm.common import Batches, written
from pacepark.sources.tables import read_table

TABLES = 4
RECALL = 0.97
SAMPLE = 128
BLOCK = 4096

VECTOR = "id LONG, vector ARRAY<DOUBLE>"
FOUND = "query_id LONG, vec_id LONG, score DOUBLE"


class CrossPolytope:
    """Signed axes nearest to vectors after ``TABLES`` pseudo-rotations."""

    def __init__(self, dimensions: int, longest: float, seed: int = 3):
        self.longest = longest
        self.axes = 1 << dimensions.bit_length()  # room for one more coordinate
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (TABLES, 3, self.axes))

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        """Stored vectors, brought to one length by a further coordinate."""
        squares = (vectors * vectors).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(0, self.longest**2 - squares))])

    def nearness(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Coordinates along all signed axes: first the positive ends, then the negative ones."""
        x = np.zeros((len(vectors), self.axes))
        x[:, : vectors.shape[1]] = vectors
        for signs in self.signs[table]:
            x *= signs
            half = 1
            while half < self.axes:
                pairs = x.reshape(len(x), -1, 2, half)
                x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
                half *= 2
        return np.hstack([x, -x])


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the vectors that can take part: finite, complete, and not all zero."""
    vector = F.col(vector_column).cast("array<double>")
    complete = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .where(complete.eqNullSafe(True) & F.exists("vector", lambda x: x != 0).eqNullSafe(True))
    )


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """For each query its ``k`` best of ``vectors``, which come in order of id; never itself."""
    rough = np.round(queries @ vectors.T, 12)
    rough[query_ids[:, None] == ids] = -np.inf
    order = np.argsort(-rough, axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(queries)), order.shape[1])
    column = order.ravel()
    real = rough[row, column] > -np.inf
    row, column = row[real], column[real]
    # Summed pair by pair, so that equal vectors score equally wherever they lie.
    scores = (queries[row] * vectors[column]).sum(axis=1)
    return pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(ids[column]), pa.array(scores)], ["query_id", "vec_id", "score"])


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best distinct matches of each query; ties to the smaller id."""
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def scan(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Exact matches of at most ``SAMPLE`` queries among all vectors."""
    rows = queries.limit(SAMPLE).collect()
    ids, wanted = np.array([r["id"] for r in rows]), np.array([r["vector"] for r in rows])

    def compare(batches: Batches) -> Batches:
        for batch in batches:
            if batch.num_rows:
                batch = batch.sort_by("id")
                yield best_matches(wanted, ids, matrix(batch.column("vector")), batch.column("id").to_numpy(), k)

    return best_of(vectors.mapInArrow(compare, FOUND), k)


def probes_needed(vectors: DataFrame, queries: DataFrame, hashing: CrossPolytope, k: int, recall: float) -> int:
    """Buckets per table that a query must look into to find this share of its true neighbours."""
    true = scan(vectors, queries.orderBy(F.xxhash64("id"), "id"), k)
    pairs = (
        true.join(vectors.withColumnRenamed("id", "vec_id"), "vec_id")
        .join(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("query")), "query_id")
        .select("vector", "query")
        .collect()
    )
    if not pairs:
        return 1
    stored, wanted = (np.array([p[c] for p in pairs]) for c in ("vector", "query"))
    needed = np.full(len(pairs), 2 * hashing.axes)
    for table in range(TABLES):
        bucket = hashing.nearness(hashing.stored(stored), table).argmax(axis=1)
        near = hashing.nearness(wanted, table)
        needed = np.minimum(needed, (near >= near[np.arange(len(near)), bucket][:, None]).sum(axis=1))
    return int(np.quantile(needed, recall, method="higher"))


def look_up(vectors: DataFrame, queries: DataFrame, hashing: CrossPolytope, probes: int, k: int) -> DataFrame:
    """Matches from the ``probes`` nearest buckets of each query in every table.

    Full buckets are split into blocks of about ``BLOCK`` vectors, each compared
    in a place of its own, so neither a bucket nor its queries gather in a task.
    """

    def place(count: int, stored: bool):
        def run(batches: Batches) -> Batches:
            for batch in batches:
                x = matrix(batch.column("vector")) if batch.num_rows else np.zeros((0, 1))
                for table in range(TABLES if len(x) else 0):
                    near = hashing.nearness(hashing.stored(x) if stored else x, table)
                    buckets = np.argpartition(-near, count - 1, axis=1)[:, :count] if count < near.shape[1] else np.tile(np.arange(near.shape[1]), (len(x), 1))
                    rows = batch.take(pa.array(np.repeat(np.arange(len(x)), count)))
                    yield rows.append_column("bucket", pa.array((buckets + table * near.shape[1]).ravel().astype(np.int32)))

        return run

    kept = vectors.mapInArrow(place(1, True), f"{VECTOR}, bucket INT")
    # One row per signed axis and table.
    blocks = kept.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    asked = queries.mapInArrow(place(probes, False), f"{VECTOR}, bucket INT")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    both = (
        kept.join(F.broadcast(blocks), "bucket")
        .select("bucket", block.alias("block"), F.lit(False).alias("asks"), "id", "vector")
        .unionByName(
            asked.join(F.broadcast(blocks), "bucket").select(
                "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks"), "id", "vector"
            )
        )
    )

    def compare(batches: Batches) -> Iterator[pa.RecordBatch]:
        now, ids, stored = None, np.zeros(0), np.zeros((0, 0))
        for (bucket, block, asks), batch in runs(batches, "bucket", "block", "asks"):
            x, batch_ids = matrix(batch.column("vector")), batch.column("id").to_numpy()
            if now != (bucket, block):
                now, ids, stored = (bucket, block), np.zeros(0, np.int64), np.zeros((0, x.shape[1]))
            if not asks:
                ids, stored = np.concatenate([ids, batch_ids]), np.vstack([stored, x])
            elif len(ids):
                for i in range(0, len(x), 1024):
                    yield best_matches(x[i : i + 1024], batch_ids[i : i + 1024], stored, ids, k)

    return both.repartition("bucket", "block").sortWithinPartitions("bucket", "block", "asks", "id").mapInArrow(compare, FOUND)


def runs(batches: Batches, *columns: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slices of sorted batches with equal values in ``columns``."""
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in columns), strict=True))
        for key, rows in groupby(range(len(keys)), keys.__getitem__):
            first, *rest = rows
            yield key, batch.slice(first, 1 + len(rest))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product for each query.

    Both inputs have id and vector, as ``usable`` gives them. A query is never
    its own neighbour. Where fewer than ``k`` candidates exist, all are
    returned: queries that came back short look into every bucket. Vectors of
    another length than most are left out; repeated ids count as one vector.
    """
    longest = vectors.groupBy(F.size("vector").alias("n")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square")
    )
    common = longest.orderBy(F.desc("rows"), F.desc("n")).first()
    if common is None:
        return best_of(vectors.sparkSession.createDataFrame([], FOUND), k)
    vectors, queries = (
        written(d.where(F.size("vector") == common["n"]).dropDuplicates(["id"]), "vectors") for d in (vectors, queries)
    )
    hashing = CrossPolytope(common["n"], common["square"] ** 0.5)
    probes = probes_needed(vectors, queries, hashing, k, recall)
    found = written(best_of(look_up(vectors, queries, hashing, probes, k), k), "neighbours")
    most = min(k, vectors.count() - 1)
    full = found.groupBy("query_id").count().where(F.col("count") >= most).select(F.col("query_id").alias("id"))
    short = written(queries.join(full, "id", "left_anti"), "short-queries") if most > 0 else queries.limit(0)
    if short.isEmpty():
        return found
    again = best_of(look_up(vectors, short, hashing, 2 * hashing.axes, k), k)
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(again)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    vectors = usable(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("id") % 20 == 0))
