"""Token ids as binary shards in training order.

Texts are tokenised, parted by an end token, and packed into sequences of fixed
length. A keyed Feistel permutation gives every sequence a place in one global
random order: it is a bijection on the numbers from 0 up, and numbers that fall
outside the range are permuted again until they fall inside. No list of places is ever
held or sorted, and the order is the same in every run with the same key.

Each shard holds a range of places. All records have the same size, so a reader
finds any place by arithmetic, reads on sequentially, and resumes anywhere.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacepark.llm.common import Batches, shared_files, shuffles_dropped, written
from pacepark.session import new_work_dir
from pacepark.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH = 1024
PER_SHARD = 8192
# Rounds in which shards are written. Only the sequences of one round lie in a shuffle at a time.
ROUNDS = 2
TOKEN = np.dtype("<u2")


class Permutation:
    """A keyed random order of the numbers below ``size``."""

    def __init__(self, size: int, key: int, rounds: int = 6):
        self.size = np.uint64(size)
        self.bits = np.uint64(max(1, (max(size, 2) - 1).bit_length() + 1) // 2)
        self.mask = (np.uint64(1) << self.bits) - np.uint64(1)
        self.keys = np.random.default_rng(key).integers(0, 2**64, rounds, np.uint64, endpoint=False)

    def _once(self, numbers: np.ndarray) -> np.ndarray:
        left, right = numbers >> self.bits, numbers & self.mask
        with np.errstate(over="ignore"):
            for key in self.keys:
                mixed = (right + key) * np.uint64(0xBF58476D1CE4E5B9)
                mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
                left, right = right, left ^ (mixed >> np.uint64(40)) & self.mask
        return left << self.bits | right

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each number."""
        places = self._once(np.asarray(numbers, np.uint64))
        while (outside := places >= self.size).any():
            places[outside] = self._once(places[outside])
        return places.astype(np.int64)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def pack(docs: DataFrame, ranks_path: str, length: int = LENGTH) -> DataFrame:
    """(part, number, n_tokens, doc_ids, tokens): texts of each partition packed into sequences.

    Only the last sequence of a partition may be short; end tokens fill it up.
    Null and empty texts leave one end token.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Batches) -> Batches:
        import tiktoken

        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        end, part, number = len(ranks.value), TaskContext.get().partitionId(), 0
        pending, ids = np.zeros(0, TOKEN), np.zeros(0, np.int64)

        def sequences(count: int) -> pa.RecordBatch:
            used = min(len(pending), count * length)
            tokens = np.full(count * length, end, TOKEN)
            tokens[:used] = pending[:used]
            rows = range(0, count * length, length)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * count, pa.int32()),
                    pa.array(range(number, number + count), pa.int64()),
                    pa.array([min(length, used - i) for i in rows], pa.int32()),
                    pa.array([list(dict.fromkeys(ids[i : min(used, i + length)].tolist())) for i in rows], pa.list_(pa.int64())),
                    pa.array([tokens[i : i + length].tobytes() for i in rows], pa.binary()),
                ],
                ["part", "number", "n_tokens", "doc_ids", "tokens"],
            )

        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows = batch.slice(i, 256)
                found = [np.array([*coder.encode_ordinary(t or ""), end], TOKEN) for t in rows.column("text").to_pylist()]
                pending = np.concatenate([pending, *found])
                ids = np.concatenate([ids, np.repeat(rows.column("doc_id").fill_null(-1).to_numpy(), [len(f) for f in found])])
                if full := len(pending) // length:
                    yield sequences(full)
                    number += full
                    pending, ids = pending[full * length :], ids[full * length :]
        if len(pending):
            yield sequences(1)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "part INT, number LONG, n_tokens INT, doc_ids ARRAY<LONG>, tokens BINARY"
    )


def write_shards(docs: DataFrame, folder: str, ranks_path: str, key: int = 0, length: int = LENGTH, per_shard: int = PER_SHARD) -> DataFrame:
    """Write all texts of ``docs`` as shards of 16-bit token ids under ``folder``.

    Returns one row per sequence: place in the training order, shard file, byte
    offset in it, n_tokens (the rest of the record is filling) and doc_ids (-1
    for rows without an id). ``folder`` is any location that pyarrow can write
    to. A shard appears under its name only when complete, so a repeated task
    replaces it with the same bytes. An empty table writes nothing.
    """
    packed = written(pack(docs, ranks_path, length), "packed-tokens")
    # One number per input partition: how many sequences come before its own.
    sizes = {r["part"]: r["count"] for r in packed.groupBy("part").count().collect()}
    ahead = np.cumsum([0, *(sizes.get(part, 0) for part in range(max(sizes, default=0) + 1))])
    order = Permutation(int(ahead[-1]), key)

    def place(batches: Batches, first: int, end: int) -> Batches:
        """The sequences that belong into shards from ``first`` up to ``end``."""
        for batch in batches:
            places = order(ahead[batch.column("part").to_numpy()] + batch.column("number").to_numpy())
            shards = places // per_shard
            placed = batch.drop_columns(["part", "number"]).append_column("place", pa.array(places)).append_column("shard", pa.array(shards))
            yield placed.filter(pa.array((first <= shards) & (shards < end)))

    def write(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = ((batch, i, shard) for batch in batches for i, shard in enumerate(batch.column("shard").to_pylist()))
        files, root = shared_files(folder)
        files.create_dir(root)
        for shard, members in groupby(rows, itemgetter(2)):
            name = f"shard-{shard:06d}.bin"
            unfinished = f"{root}/.{name}.{uuid.uuid4().hex}"
            done: list[tuple] = []
            with files.open_output_stream(unfinished) as out:
                for batch, i, _ in members:
                    out.write(batch.column("tokens")[i].as_buffer())
                    at = len(done) * length * TOKEN.itemsize
                    done.append((batch.column("place")[i].as_py(), name, at, batch.column("n_tokens")[i].as_py(), batch.column("doc_ids")[i].as_py()))
            files.move(unfinished, f"{root}/{name}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*done, strict=True), (pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.list_(pa.int64())), strict=True)],
                ["place", "shard", "offset", "n_tokens", "doc_ids"],
            )

    def write_round(first: int, end: int) -> DataFrame:
        placed = packed.mapInArrow(
            lambda batches: place(batches, first, end), "n_tokens INT, doc_ids ARRAY<LONG>, tokens BINARY, place LONG, shard LONG"
        )
        manifest = placed.repartition("shard").sortWithinPartitions("shard", "place").mapInArrow(
            write, "place LONG, shard STRING, offset LONG, n_tokens INT, doc_ids ARRAY<LONG>"
        )
        return written(manifest, "shard-manifest")

    n_shards = -(-int(ahead[-1]) // per_shard)
    at_once = max(1, -(-n_shards // ROUNDS))
    with shuffles_dropped(docs.sparkSession):
        return reduce(DataFrame.unionAll, [write_round(i, i + at_once) for i in range(0, max(1, n_shards), at_once)])


def read_sequences(folder: str, first: int, count: int, length: int = LENGTH, per_shard: int = PER_SHARD) -> np.ndarray:
    """``count`` sequences of the training order from place ``first`` on, as rows of token ids."""
    files, root = shared_files(folder)
    size, found = length * TOKEN.itemsize, []
    while count > 0:
        shard, at = divmod(first, per_shard)
        n = min(count, per_shard - at)
        with files.open_input_file(f"{root}/shard-{shard:06d}.bin") as file:
            found.append(np.frombuffer(file.read_at(n * size, at * size), TOKEN).reshape(-1, length))
        first, count = first + n, count - n
    return np.concatenate(found) if found else np.zeros((0, length), TOKEN)


def document_shards(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Where every sequence of ``documents`` lies in newly written shards."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return write_shards(read_table(spark, tables_dir, "documents"), f"{new_work_dir(spark, 'token-shards')}/shards", path)
