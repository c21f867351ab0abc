"""Exact de-duplication against a persistent digest index.

Two texts are equal when they match after all ASCII white space is deleted.
The index is a Parquet table with one row per distinct text, bucketed and
sorted by the text's SHA-256. A new batch is reduced to one row per digest,
anti-joined with the index by a sort-merge join that leaves the index where it
lies, and what is new is appended. Every later batch is then compared with all
earlier ones at the cost of shuffling only its own digests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacepark.llm.common import ASCII_SPACE, whole_text, written
from pacepark.session import new_work_dir
from pacepark.sources.tables import read_table

INDEX_COLUMNS = "digest STRING, keep_id BIGINT"

# Orders the rows of one text by length, then by lowest id, in one number: a
# hash aggregate can keep its maximum, while a struct would need sorted input.
_SPAN = "100000000000000000000"
_TOP = "9223372036854775807"


def open_index(spark: SparkSession, path: str, buckets: int = 64) -> str:
    """Name of a catalogue table over the digest index at ``path``, made if absent.

    ``path`` must be storage that all executors share. An index is always
    opened with the bucket count it was made with.
    """
    name = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({INDEX_COLUMNS}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, digest and length in code points of every text."""
    text = whole_text()
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(F.translate(text, ASCII_SPACE, ""), 256).alias("digest"),
        F.length(text).alias("n_chars"),
    )


def deduplicate(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """Say of every document which one stands for its text, and add new texts to the index.

    Returns doc_id, keep_id, group_size (rows of this batch with the text),
    kept and text_sha256. Of equal texts in a batch the longest original stays,
    then the smallest id; a text that the index already holds keeps its earlier
    document. Repeating a batch changes nothing, so a run that was stopped can
    simply be started again.

    Null text counts as empty; rows without an id rank behind all others and
    are kept only if no row with an id has their text; repeated rows come out as often
    as they come in; an empty batch gives an empty result.
    """
    spark = docs.sparkSession
    digests = written(text_digests(docs), "digests")
    rank = F.expr(
        f"CAST(n_chars AS DECIMAL(10,0)) * {_SPAN}BD"
        f" + coalesce({_TOP}BD - CAST(doc_id AS DECIMAL(19,0)) + 1BD, 0BD)"
    )
    best = F.expr(f"CASE WHEN best % {_SPAN}BD > 0 THEN CAST({_TOP}BD + 1BD - best % {_SPAN}BD AS BIGINT) END")
    texts = written(
        digests.groupBy("digest")
        .agg(F.max(rank).alias("best"), F.count("*").alias("group_size"))
        .select("digest", best.alias("keep_id"), "group_size"),
        "texts",
    )
    fresh = texts.hint("merge").join(spark.table(index), "digest", "left_anti")
    (
        fresh.select("digest", "keep_id")
        .repartition(buckets, "digest")
        .write.format("parquet")
        .bucketBy(buckets, "digest")
        .sortBy("digest")
        .mode("append")
        .saveAsTable(index)
    )
    known = texts.select("digest", "group_size").hint("merge").join(spark.table(index), "digest")
    return digests.join(known, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The documents that ``deduplicate`` keeps, with their own columns; a repeated row stays once."""
    gone = decided.where("NOT kept").select(F.col("doc_id").alias("gone_id"), F.col("text_sha256").alias("gone_text"))
    text = F.sha2(F.translate(whole_text(), ASCII_SPACE, ""), 256)
    return (
        docs.withColumn("digest_of_text", text)
        .join(gone.distinct(), F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("digest_of_text") == F.col("gone_text")), "left_anti")
        .dropDuplicates(["doc_id", "digest_of_text"])
        .select(docs.columns)
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of ``documents`` stands for each text, against a new index."""
    index = open_index(spark, f"{new_work_dir(spark, 'digest-index')}/index")
    return deduplicate(read_table(spark, tables_dir, "documents"), index)


DOCUMENT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, coalesce(text, '') AS t,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS h
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY h) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept,
       h AS text_sha256
FROM d WINDOW w AS (PARTITION BY h ORDER BY length(t) DESC, doc_id)
"""
