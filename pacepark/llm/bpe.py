"""Byte-pair encoding and decoding with a published word-level vocabulary.

A word is merged with a segment tree over the ranks of its adjacent pairs. The
root holds the leftmost pair of lowest rank; merging it changes at most three
leaves, each in logarithmic time, until no pair can be merged. A word of n
symbols so takes O(n log n), however long it is.

Texts are encoded whole in Arrow batches. Words repeat, so each worker keeps the
codes of the words it has met, up to a fixed number.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacepark.llm.common import add_columns, map_batches, whole_text
from pacepark.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
WORDS_KEPT = 600_000
NO_MERGE = sys.maxsize
ID_BITS = 32


@dataclass(frozen=True)
class Vocabulary:
    """What a vocabulary file says, in token ids.

    ``ranks`` gives the rank of a pair, keyed by left id << ID_BITS | right id;
    ``merged`` the id that each rank makes. ``inner`` and ``final`` are the ids
    of a byte inside a word and at its end.
    """

    tokens: dict[int, str]
    ranks: dict[int, int]
    merged: list[int]
    inner: list[int]
    final: list[int]
    split: str
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file of the kind that ends words with a suffix and lower-cases text."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    model = found["model"]
    ids = model["vocab"]
    special = {token["content"]: token["id"] for token in found["added_tokens"]}
    return Vocabulary(
        tokens={i: token for token, i in {**ids, **special}.items()},
        ranks={ids[left] << ID_BITS | ids[right]: rank for rank, (left, right) in enumerate(model["merges"])},
        merged=[ids[left + right] for left, right in model["merges"]],
        inner=[ids[symbol] for symbol in byte_symbols()],
        final=[ids[symbol + model["end_of_word_suffix"]] for symbol in byte_symbols()],
        split=next(p["pattern"]["Regex"] for p in found["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"),
        special=special,
    )


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte.

    Bytes that print stand for themselves; the others take the characters from
    U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(shifted)) for b in range(256)]


def merge_symbols(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merge the leftmost lowest-ranked pair of token ids until none is left."""
    n = len(symbols)
    if n < 2:
        return symbols
    symbols = list(symbols)
    leaves = 1 << (n - 1).bit_length()
    # A node holds rank * leaves + position, so its minimum is also leftmost.
    tree = [NO_MERGE] * (2 * leaves)
    for i in range(n - 1):
        rank = ranks.get(symbols[i] << ID_BITS | symbols[i + 1])
        if rank is not None:
            tree[leaves + i] = rank * leaves + i
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after = list(range(1, n + 1))
    before = list(range(-1, n))
    while tree[1] != NO_MERGE:
        rank, i = divmod(tree[1], leaves)
        symbols[i] = made = merged[rank]
        gone = after[i]
        following, previous = after[gone], before[i]
        after[i] = following
        before[following] = i
        changed = [(gone, None)]
        changed.append((i, ranks.get(made << ID_BITS | symbols[following]) if following < n else None))
        if previous >= 0:
            changed.append((previous, ranks.get(symbols[previous] << ID_BITS | made)))
        for leaf, rank in changed:
            node = leaves + leaf
            value = NO_MERGE if rank is None else rank * leaves + leaf
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                beside = tree[node ^ 1]
                if beside < value:
                    value = beside
                node >>= 1
    i, left = 0, []
    while i < n:
        left.append(symbols[i])
        i = after[i]
    return left


class Codes(dict):
    """Token ids, as int32 bytes, of runs between white space; worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.words = regex.compile(vocabulary.split)

    def __missing__(self, run: str) -> bytes:
        v, ids = self.vocabulary, []
        for word in self.words.findall(run):
            symbols = list(map(v.inner.__getitem__, data := word.encode("utf-8")))
            symbols[-1] = v.final[data[-1]]
            ids += merge_symbols(symbols, v.ranks, v.merged)
        self[run] = code = array("i", ids).tobytes()
        return code


class Encoder:
    """Encodes whole texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.codes = Codes(vocabulary)
        self.special = {s: np.int32(i).tobytes() for s, i in vocabulary.special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as int32 bytes."""
        if len(self.codes) > WORDS_KEPT:
            self.codes.clear()
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self.encode_plain(text)
        parts = self.special_pattern.split(text)
        return b"".join(self.special[p] if i % 2 else self.encode_plain(p) for i, p in enumerate(parts))

    def encode_plain(self, text: str) -> bytes:
        # Letters are lower-cased one by one: a sigma that ends a word has no form of its own.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split() also parts at \x1c-\x1f, which are no white space here.
        runs = text.split() if not re.search("[\x1c-\x1f]", text) else regex.findall(r"\P{White_Space}+", text)
        return b"".join(map(self.codes.__getitem__, runs))


def count_up(sizes: pa.Array) -> pa.Array:
    """Offsets of lists with the given sizes; a null list is empty."""
    return pa.array(np.cumsum([0, *sizes.fill_null(0).to_pylist()], dtype=np.int32))


def _on_workers(spark: SparkSession, path: str):
    """The vocabulary at ``path``, read here once and sent to the workers; its size is fixed by the file."""
    return spark.sparkContext.broadcast(read_vocabulary(path))


def encode_documents(docs: DataFrame, path: str, column: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of a text column, as an array column.

    ``path`` names the vocabulary file on the driver. The ids are those of the
    whole text without added start or end tokens. Null and empty texts have an
    empty array; an existing column named ``into`` is replaced.
    """
    shared = _on_workers(docs.sparkSession, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            codes = [encoder.encode(text or "") for text in batch.column(column).to_pylist()]
            sizes = pa.array([len(code) // 4 for code in codes], pa.int32())
            ids = pa.ListArray.from_arrays(count_up(sizes), pa.array(np.frombuffer(b"".join(codes), np.int32)))
            yield add_columns(batch, {into: ids})

    return map_batches(docs, encode, T.StructField(into, T.ArrayType(T.IntegerType())))


def decode_documents(docs: DataFrame, path: str, column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text that an array column of token ids stands for; null ids give an empty text."""
    shared = _on_workers(docs.sparkSession, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value.tokens
        names = pa.array([tokens.get(i) for i in range(max(tokens) + 1)])
        for batch in batches:
            ids = batch.column(column)
            spelled = pa.ListArray.from_arrays(count_up(pc.list_value_length(ids)), names.take(ids.flatten()))
            yield add_columns(batch, {into: pc.binary_join(spelled, " ")})

    return map_batches(docs, decode, T.StructField(into, T.StringType()))


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of the token ids of every document, and of the text they decode to."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", whole_text().alias("text"))
    coded = decode_documents(encode_documents(docs, path).drop("text"), path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
