"""N-gram Jaccard join: which texts share most of their word n-grams.

Texts with the same set of n-grams form one class, and only one representative
of each class goes on. MinHash bands bring similar representatives into common
buckets; their number follows from the recall asked for. Every pair in a bucket
is then compared on its full n-gram sets.

A group of n similar texts has n * n / 2 links, so links are counted where they
are found and never written out as pairs. Each row says how many links a text
has, and which texts hang together. A bucket with many members is cut into
parts, and each two parts are compared in a task of their own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacepark.llm.common import Batches, fewer_rows_at_once, word_hashes, written
from pacepark.llm.components import connected_components
from pacepark.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
ROWS_PER_BAND = 5
PART = 256
COLUMNS_AT_ONCE = 8192

_WORD = re.compile(r"\w+")
_ODD = 0x9E3779B97F4A7C15


def bands_for(similarity: float, recall: float, rows: int = ROWS_PER_BAND) -> int:
    """Bands of ``rows`` hashes so that a pair of this similarity shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def ngram_set(text: str | None, n: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the word n-grams of a text, in lower case and without punctuation.

    A text of fewer words is one n-gram; a text without words has none.
    """
    words = word_hashes([w.encode("utf-8", "surrogatepass") for w in _WORD.findall((text or "").lower())])
    if not len(words):
        return words
    n = min(n, len(words))
    with np.errstate(over="ignore"):
        grams = np.zeros(len(words) - n + 1, np.uint64)
        for i in range(n):
            grams = (grams ^ words[i : len(words) - n + 1 + i]) * np.uint64(_ODD)
            grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def set_digest(grams: np.ndarray, text: str | None) -> bytes:
    """Digest of an n-gram set; a text without words has no n-grams to share and stands for itself."""
    return xxhash.xxh3_128_digest(grams.tobytes() or (text or "").encode("utf-8", "surrogatepass"))


class MinHash:
    """Band hashes of n-gram sets."""

    def __init__(self, bands: int, rows: int = ROWS_PER_BAND):
        self.bands, self.rows = bands, rows
        self.factors = np.random.default_rng(5).integers(1, 2**63, bands * rows, np.uint64) | np.uint64(1)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        lowest = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        with np.errstate(over="ignore"):
            for start in range(0, len(grams), 1024):
                lowest = np.minimum(lowest, (grams[start : start + 1024, None] * self.factors).min(axis=0))
        rows = np.ascontiguousarray(lowest.reshape(self.bands, self.rows))
        return np.array([xxhash.xxh3_64_intdigest(r.tobytes(), band) for band, r in enumerate(rows)], np.uint64)


def signatures(docs: DataFrame, bands: int) -> DataFrame:
    """doc_id, digest of the n-gram set, and its band hashes (none for texts without words)."""

    def sign(batches: Batches) -> Batches:
        minhash = MinHash(bands)
        for batch in batches:
            digests, hashes = [], []
            for text in batch.column("text").to_pylist():
                grams = ngram_set(text)
                digests.append(set_digest(grams, text))
                hashes.append(minhash(grams).view(np.int64) if len(grams) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))],
                ["doc_id", "digest", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id LONG, digest BINARY, bands ARRAY<LONG>"
    )


def buckets_of(representatives: DataFrame) -> DataFrame:
    """(bucket, rep_id, members): who meets in which band bucket.

    Buckets with a single member are dropped, and so are all but one of the
    buckets with exactly the same members: two similar texts meet in most
    bands, and once is enough.
    """
    slots = representatives.select("rep_id", F.posexplode("bands").alias("band", "hash")).select(
        "rep_id", F.xxhash64("band", "hash").alias("bucket")
    )
    shared = (
        slots.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("rep_id")).alias("who"))
        .where("members > 1")
        .groupBy("members", "who")
        .agg(F.min("bucket").alias("bucket"))
    )
    return slots.join(shared.select("bucket", "members"), "bucket")


def similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Boolean matrix: which two sets have at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets], float)
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    common = np.zeros((len(sets), len(sets)))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, len(grams), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        holds = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        common += holds @ holds.T
    return common >= similarity * (sizes[:, None] + sizes - common) - 1e-9


def count_links(bucket: int, members: list[dict], similarity: float) -> Iterator[tuple[int, int, int]]:
    """(rep_id, root, links) for the members of one bucket part that have links.

    ``links`` counts the documents behind each similar representative, unless
    the two also meet in a bucket of lower number, where they are counted.
    ``root`` is the smallest id that hangs together with the member here.
    """
    ids = np.array([m["rep_id"] for m in members])
    part = np.array([m["part"] for m in members])
    copies = np.array([m["copies"] for m in members])
    linked = similar([np.frombuffer(m["grams"], np.uint64) for m in members], similarity)
    np.fill_diagonal(linked, False)
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(linked, root, root.max()).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    # Where two parts meet, pairs inside one part belong to another task.
    counted = linked & (part[:, None] != part) if members[0]["low"] != members[0]["high"] else linked
    earlier = sorted({b for m in members for b in m["buckets"] if b < bucket})
    if earlier:
        meets = np.array([np.isin(earlier, m["buckets"]) for m in members], np.float32)
        counted = counted & (meets @ meets.T == 0)
    links = counted @ copies
    for i in np.flatnonzero(linked.any(axis=1)).tolist():
        yield int(ids[i]), int(root[i]), int(links[i])


def linked_representatives(docs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """(rep_id, root, links), one row for each bucket part in which a representative has links."""
    met = buckets_of(classes.where("rep_id IS NOT NULL"))
    # A list per representative, no longer than the number of bands.
    per_rep = met.groupBy("rep_id").agg(F.collect_list(F.struct("bucket", "members")).alias("met"))
    wanted = per_rep.join(classes.select("rep_id", "digest", "copies"), "rep_id")

    def attach(batches: Batches) -> Batches:
        for batch in batches:
            keep, sets = [], []
            for text, digest in zip(batch.column("text").to_pylist(), batch.column("digest").to_pylist(), strict=True):
                grams = ngram_set(text)
                keep.append(set_digest(grams, text) == digest)
                sets.append(grams.tobytes())
            kept = batch.drop_columns(["text"]).append_column("grams", pa.array(sets, pa.large_binary()).cast(pa.binary()))
            yield kept.filter(pa.array(keep))

    texts = docs.select(F.col("doc_id").cast("long").alias("rep_id"), "text").join(wanted, "rep_id")
    schema = T.StructType([*(f for f in texts.schema if f.name != "text"), T.StructField("grams", T.BinaryType())])
    parts = F.ceil(F.col("at.members") / PART)
    own = F.pmod(F.xxhash64("rep_id"), parts).cast("int")
    other = F.sequence(F.lit(0), parts.cast("int") - 1)
    members = (
        texts.mapInArrow(lambda batches: attach(b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)), schema)
        .select("*", F.explode("met").alias("at"))
        .select("rep_id", "copies", "grams", F.col("met.bucket").alias("buckets"), F.col("at.bucket").alias("bucket"), own.alias("part"), F.explode(other).alias("other"))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("other")
    )
    task = ["bucket", "low", "high"]

    def compare(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (bucket, _, _), group in groupby(rows, itemgetter(*task)):
            found = list(count_links(bucket, list({m["rep_id"]: m for m in group}.values()), similarity))
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), ["rep_id", "root", "links"])

    with fewer_rows_at_once(docs.sparkSession, PART):
        return written(
            members.repartition(*task).sortWithinPartitions(*task).mapInArrow(compare, "rep_id LONG, root LONG, links LONG"),
            "links",
        )


def similar_groups(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Groups of texts that share most of their five-word sequences.

    Returns for each row doc_id, class_id (smallest id of all documents that
    hang together by links), same_id (smallest id with the same n-grams) and
    links (number of other documents with at least this similarity). A pair at
    exactly ``similarity`` is found with probability ``recall``, more similar
    ones more surely.

    Null and empty texts, and others without words, are similar only to texts
    spelled alike. Rows without an id have no class unless a row with an id has
    the same n-grams. An empty table gives an empty result.
    """
    bands = bands_for(similarity, recall)
    signed = written(signatures(docs, bands), "signatures")
    classes = written(
        signed.groupBy("digest").agg(
            F.min("doc_id").alias("rep_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")
        ),
        "ngram-classes",
    )
    found = linked_representatives(docs, classes, similarity)
    links = found.groupBy("rep_id").agg(F.sum("links").alias("linked"))
    roots = connected_components(found.select(F.col("rep_id").alias("a"), F.col("root").alias("b")))
    placed = (
        classes.select("digest", "rep_id", "copies")
        .join(links, "rep_id", "left")
        .join(roots.withColumnRenamed("id", "rep_id"), "rep_id", "left")
    )
    return signed.select("doc_id", "digest").join(placed, "digest").select(
        "doc_id",
        F.coalesce("root", "rep_id").alias("class_id"),
        F.col("rep_id").alias("same_id"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
