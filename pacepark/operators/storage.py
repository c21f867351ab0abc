"""Writing tables: append, whole overwrite, slice replacement and keyed upsert.

Tables are folders of zstd Parquet files laid out by ``run_date``
(``{path}/run_date=YYYY-MM-DD/part-*.parquet``), so reads of one run date
prune to one folder. Reading uses ``mergeSchema`` so that files written
before a column was added read it as NULL: that is how columns are added
without rewriting old data.

The upsert is for a single writer. It stages the new contents of every
affected partition under a fresh folder, then moves the finished folders in.
The moves are listed in a note beside the table first, so that after a stop
the next writer completes them. Partitions that were replaced move to the
staging folder; nothing is deleted. There is no transaction log: a reader
during the swap can miss a partition.

An upsert rewrites whole partitions. Where many small merges follow each other
and each touches most partitions, they are laid beside the table instead
(:func:`put_change`), so each costs what its own rows cost. Readers see them at
once through :func:`read_current`; :func:`fold_changes` upserts them all in one go.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacepark.operators.cleanse import latest_per_key

PARTITION = "run_date"
# Folder name Spark gives the partition of NULL values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
COMPRESSION = "zstd"
# Column that names the change a row came with; NULL for rows of the table itself.
CHANGE = "change"


class DuplicateKeyError(ValueError):
    """The source of an upsert holds a key more than once."""


def read(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A written table, with columns added over time read as NULL in old files."""
    if schema:
        return spark.read.schema(schema).parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the constructor of its paths."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return at(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    files, at = _file_system(spark, path)
    return files.exists(at(path))


def is_folder(spark: SparkSession, path: str) -> bool:
    files, at = _file_system(spark, path)
    return files.exists(at(path)) and files.getFileStatus(at(path)).isDirectory()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; ``target`` must not exist yet, its parent must."""
    files, at = _file_system(spark, source)
    if not files.rename(at(source), at(target)):
        raise OSError(f"cannot move {source} to {target}")


def note(spark: SparkSession, folder: str, name: str) -> None:
    """Leave an empty file ``name`` in ``folder``, as a sign that a step is done."""
    files, at = _file_system(spark, folder)
    files.create(at(f"{folder}/{name}")).close()


def notes(spark: SparkSession, folder: str) -> set[str]:
    """Names of the files that :func:`note` left in ``folder``."""
    files, at = _file_system(spark, folder)
    return {f.getPath().getName() for f in files.listStatus(at(folder))} if files.exists(at(folder)) else set()


def swap_in(spark: SparkSession, path: str, staged: str, folders: Iterable[str] = ("",)) -> None:
    """Put ``folders`` of ``staged`` in place of those of the table at ``path``.

    A folder that ``staged`` lacks leaves the table; the empty name stands for
    the whole table. Once the note beside the table is written, the swap is
    completed even if this job stops: by the next writer's :func:`finish_swap`.
    """
    files, at = _file_system(spark, path)
    new = [f for f in folders if files.exists(at(f"{staged}/{f}"))]
    plan = {
        "staged": staged,
        "replaced": f"{staged}-replaced-{uuid.uuid4().hex[:8]}",
        "new": new,
        "gone": sorted(set(folders) - set(new)),
    }
    draft = f"{plan['replaced']}/plan.json"
    out = files.create(at(draft))
    out.write(json.dumps(plan).encode())
    out.close()
    move(spark, draft, _swap_note(path))
    finish_swap(spark, path)


def _swap_note(path: str) -> str:
    return f"{path.rstrip('/')}.swap.json"


def finish_swap(spark: SparkSession, path: str) -> None:
    """Complete the swap that a stopped job left at ``path``, if there is one."""
    note = _swap_note(path)
    if not exists(spark, note):
        return
    files, at = _file_system(spark, note)
    stream = files.open(at(note))
    plan = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    stream.close()
    whole = plan["new"] == [""]
    for folder in (path, f"{plan['replaced']}/table"):
        files.mkdirs(at(folder).getParent() if whole else at(folder))
    for folder in plan["new"] + plan["gone"]:
        staged, stored, replaced = (f"{root}/{folder}" for root in (plan["staged"], path, f"{plan['replaced']}/table"))
        arrives = exists(spark, staged)
        # A new folder that is no longer staged has been moved in already.
        if exists(spark, stored) and (arrives or folder in plan["gone"]):
            move(spark, stored, replaced)
        if arrives:
            move(spark, staged, stored)
    move(spark, note, f"{plan['replaced']}/done.json")


def append(df: DataFrame, path: str, partition_by: Sequence[str] = (PARTITION,)) -> None:
    """Append rows; a rerun of the same batch appends again."""
    writer = df.write.mode("append").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a whole table."""
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def clustered(df: DataFrame, by: str = PARTITION, sort: Sequence[str] = ()) -> DataFrame:
    """Rows grouped so each partition folder gets few, sorted files.

    A partition value with many rows is split over tasks, and so over files.
    """
    out = df.hint("rebalance", by)
    return out.sortWithinPartitions(by, *sort) if sort else out


def partition_path(path: str, day: dt.date | str, column: str = PARTITION) -> str:
    return f"{path.rstrip('/')}/{column}={day}"


def replace_slice(df: DataFrame, path: str, day: dt.date, column: str = PARTITION) -> None:
    """Replace one partition with ``df``; an empty ``df`` leaves it empty.

    Rows of any other partition value are refused.
    """
    day_value = F.lit(day).cast("date")
    other = df.where(~F.col(column).eqNullSafe(day_value)).limit(1).count()
    if other:
        raise ValueError(f"rows outside {column}={day} cannot replace that slice")
    df.drop(column).write.mode("overwrite").option("compression", COMPRESSION).parquet(
        partition_path(path, day, column)
    )


def empty_partitions(spark: SparkSession, path: str, values, schema, column: str = PARTITION) -> None:
    """Overwrite each listed partition with no rows.

    Each is a small write job; they are submitted together from a few
    threads so their scheduling overhead overlaps.
    """
    values = list(values)
    if not values:
        return
    empty = spark.createDataFrame([], schema)

    def clear(value) -> None:
        empty.write.mode("overwrite").option("compression", COMPRESSION).parquet(
            partition_path(path, value, column)
        )

    with ThreadPoolExecutor(max_workers=min(16, len(values))) as pool:
        list(pool.map(clear, values))


def add_missing_columns(df: DataFrame, schema_df: DataFrame) -> DataFrame:
    """``df`` with NULL columns for every column of ``schema_df`` it lacks."""
    have = set(df.columns)
    extra = [F.lit(None).cast(t).alias(n) for n, t in schema_df.dtypes if n not in have]
    return df.select("*", *extra)


def reject_duplicate_keys(source: DataFrame, key: Sequence[str]) -> None:
    dup = source.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"source holds key {tuple(dup[0][k] for k in key)} more than once")


def merge_upsert(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    staging: str,
    key: Sequence[str] = ("id",),
    keep_on_update: Iterable[str] = (),
    column: str = PARTITION,
    stored: DataFrame | None = None,
) -> list[dt.date | None]:
    """Upsert ``source`` into the table at ``path`` by ``key``; never delete.

    Rows whose key is in ``source`` take the source's columns; the columns in
    ``keep_on_update`` that the source lacks keep their stored value on
    update and are NULL on insert. Columns only the source has are added
    (old rows read NULL). Only partitions holding an updated key or a
    source row are rewritten. Returns the rewritten partition values.

    With ``stored``, the rows to update lie there instead and stay as they
    are: ``path`` gets only the rewritten partitions (see :func:`overlaid`).
    """
    key = list(key)
    finish_swap(spark, path)
    # The source is read several times below: write it once so its plan
    # (parsing, ranking, model calls) is never evaluated twice.
    overwrite(source, f"{staging}/source")
    source = spark.read.schema(source.schema).parquet(f"{staging}/source")
    reject_duplicate_keys(source, key)
    target = read(spark, path) if stored is None else stored
    kept_cols = [c for c in keep_on_update if c not in source.columns and c in target.columns]
    hits = target.select(*key, column, *kept_cols).join(source.select(*key), key, "left_semi")
    values = {r[0] for r in hits.select(column).union(source.select(column)).distinct().collect()}
    if not values:
        return []
    untouched = target.where(in_partitions(column, values)).join(source.select(*key), key, "left_anti")
    if kept_cols:
        source = source.join(hits.select(*key, *kept_cols), key, "left")
    new_rows = untouched.unionByName(source, allowMissingColumns=True)
    staged = f"{staging}/partitions"
    overwrite(clustered(new_rows, column), staged, partition_by=[column])
    folders = [f"{column}={NULL_PARTITION if v is None else v}" for v in values]
    swap_in(spark, path, staged, folders if exists(spark, path) else [""])
    return sorted(values, key=str)


def put_change(rows: DataFrame, path: str, name: str) -> None:
    """Lay ``rows`` beside the table at ``path`` as its change ``name``; the table itself stays as it is.

    Putting a change again replaces it, so a merge that stopped can be repeated.
    """
    overwrite(rows, f"{path}.changes/{CHANGE}={name}")


def open_changes(spark: SparkSession, path: str) -> list[str]:
    """Names of the changes that the table at ``path`` doesn't hold yet."""
    put = {n.removeprefix(f"{CHANGE}=") for n in notes(spark, f"{path}.changes")}
    return sorted(put - notes(spark, f"{path}.folded"))


def read_changes(spark: SparkSession, path: str, names: Sequence[str], schema: StructType) -> DataFrame:
    """Rows of the changes ``names``, with the name in column ``change``."""
    folder = f"{path}.changes"
    return (
        spark.read.schema(StructType([*schema]).add(CHANGE, "string")).option("basePath", folder)
        .parquet(*[f"{folder}/{CHANGE}={n}" for n in names])
    )


def read_current(spark: SparkSession, path: str, schema: StructType, order: Sequence[Column], key: str = "id") -> DataFrame:
    """The table at ``path`` with its open changes: of each key the first row under ``order``.

    ``order`` may use the column ``change``.
    """
    names = open_changes(spark, path)
    parts = [read_changes(spark, path, names, schema)] if names else []
    if exists(spark, path):
        parts.append(read(spark, path, schema).withColumn(CHANGE, F.lit(None).cast("string")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_per_key(rows, [key], order).drop(CHANGE)


def fold_changes(spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], object]) -> None:
    """Hand the rows of all open changes to ``merge``, which puts them into the table, and close the changes.

    After a stop the same changes come again, so ``merge`` must bear repetition.
    """
    names = open_changes(spark, path)
    if names:
        merge(read_changes(spark, path, names, schema))
        for name in names:
            note(spark, f"{path}.folded", name)


def in_partitions(column: str, values: Iterable) -> Column:
    """Whether ``column`` is one of ``values``, where None stands for NULL."""
    known = [v for v in values if v is not None]
    return F.coalesce(F.col(column).isin(known), F.lit(None in values))


def overlaid(spark: SparkSession, stored: DataFrame, path: str, values: Sequence, column: str = PARTITION) -> DataFrame:
    """``stored`` with its partitions ``values`` as an upsert wrote them to ``path``."""
    if not values:
        return stored
    return stored.where(~in_partitions(column, values)).unionByName(read(spark, path), allowMissingColumns=True)


def update_by_key(target: DataFrame, updates: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``target`` with ``columns`` taken from ``updates`` where the key matches; no inserts."""
    marked = updates.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    joined = target.join(marked, list(key), "left")
    out: list[Column] = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
