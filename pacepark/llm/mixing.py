"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. All documents of a source then have
the same expected number of copies: target over source size. The expected
copies are summed along the source in a fixed order, one random offset is added,
and a document is taken once for each whole number that the sum passes while it
goes over that document. Everything is a DataFrame expression.

The running sum needs only a document's position in its source, so no source
is ever gathered in one task: positions come from the counts of small strata
(source, size class, hash slice) plus a row number inside the stratum. Since
the order goes by size, every size class gives its share, and the words taken
stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacepark.llm.common import written
from pacepark.sources.tables import read_table

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MOST_REPEATS = 2.0


def word_count(column: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = BUDGET_SHARE,
    most: float = MOST_REPEATS,
) -> DataFrame:
    """Target words per source from (source, source_size), one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` of all words by weight. A target stops at ``most`` times its
    source's size; the excess goes to the others by weight until none is above.

    In order of size over weight the sources that stop come first. A source
    stops when the level that would satisfy it and all after it, without those
    before, is at least its own.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_level = Window.orderBy("level", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    ranked = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]), turn))
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("shared_level", F.col("left") / F.sum("weight").over(onward))
        .withColumn("stops", F.col("shared_level") >= F.col("level"))
    )
    open_level = F.max(F.when(~F.col("stops"), F.col("shared_level"))).over(everything)
    return ranked.select(
        "source",
        "source_size",
        F.when(F.col("stops"), F.col("most")).otherwise(F.col("weight") * open_level).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = BUDGET_SHARE,
    most: float = MOST_REPEATS,
    seed: int = 17,
    slices: int = 64,
    offsets: int = 32,
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns doc_id, source, size, source_size, target, copies and taken (copies
    times size). No document is taken more than ``most`` times, rounded up, and
    the same rows with the same seed always give the same mix. ``slices`` sets
    how finely one size class of a source is spread over tasks, ``offsets`` how
    many starting points of the sampling are compared.

    Null and empty texts have size 0 and are taken 0 words; null is a source of
    its own; repeated rows are separate documents; no rows give no rows.
    """
    key = F.xxhash64("doc_id", F.lit(seed))
    sized = written(
        docs.select("doc_id", "source", word_count().alias("size"))
        .withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
        .withColumn("slice", F.pmod(key, F.lit(slices)).cast("int")),
        "document-sizes",
    )
    stratum = ["source", "size_class", "slice"]
    counts = sized.groupBy(*stratum).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    along = Window.partitionBy("source").orderBy("size_class", "slice")
    starts = written(
        counts.withColumn(
            "start", F.coalesce(F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        ),
        "stratum-starts",
    )
    targets = source_targets(starts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    plan = (
        starts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(*[F.col(c).alias(f"at_{c}") for c in stratum], "start", "source_size", "target")
    )
    same = [F.col(c).eqNullSafe(F.col(f"at_{c}")) for c in stratum]
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = written(
        sized.withColumn("in_stratum", F.row_number().over(Window.partitionBy(*stratum).orderBy("size", "doc_id")))
        .join(plan, same[0] & same[1] & same[2])
        .select("doc_id", "source", "size", "source_size", "target", (F.col("start") + F.col("in_stratum")).alias("place"))
        .withColumn("rate", rate),
        "placed-documents",
    )
    # Equally spaced offsets from a random start, the same for every rerun. A
    # source with one very long document can land far from its target; the
    # offset that comes nearest is used.
    random_start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    tried = [(random_start + k) / offsets for k in range(offsets)]
    taken = [F.sum(copies_at(offset) * F.col("size")).alias(f"taken_{k}") for k, offset in enumerate(tried)]
    nearest = F.array_min(
        F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")), o.alias("offset")) for k, o in enumerate(tried)])
    )
    chosen = placed.groupBy("source", "target").agg(*taken).select(F.col("source").alias("of"), nearest["offset"].alias("offset"))
    return (
        placed.join(chosen, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", copies_at(F.col("offset")))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
    )


def copies_at(offset: Column) -> Column:
    """Whole numbers that the sum of expected copies passes while it goes over one document."""
    passed = F.floor(F.col("place") * F.col("rate") + offset) - F.floor((F.col("place") - 1) * F.col("rate") + offset)
    return F.when(F.col("size") > 0, passed).otherwise(0)


def repeated(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as often as ``mix`` takes it.

    Rows that share a doc_id are taken alike; rows without one are left out.
    """
    copies = mix.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("taken_copies"))
    return (
        docs.join(copies.where("taken_copies > 0"), F.col("doc_id") == F.col("taken_id"))
        .withColumn("taken_copies", F.explode(F.sequence(F.lit(1), F.col("taken_copies"))))
        .select(*[docs[c] for c in docs.columns])
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all ``documents``: words that it takes of each."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
