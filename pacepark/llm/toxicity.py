"""Toxicity scores from the nearest labelled examples.

A text is compared with labelled examples by the cosine of TF-IDF vectors over
all their terms: words and word beginnings (insults take endings). Terms that
tell toxic examples from others weigh more, the surer the more; the rest still
count, so a near copy of an example is found whatever its words are.

Neighbours are exact. The index lies in blocks of similar examples. Each block has a
table of the weights of its commonest terms and knows the largest weight of each;
all rarer terms are in one inverted index. The maxima bound the cosine that a text
can reach in a block, so a text is compared with the most promising blocks first,
and with no block that can't hold one of its nearest examples.

The neighbours vote by nearness, and a rising curve
fitted to the examples' own votes turns the vote into a probability. The ids of
the nearest examples come along as evidence.

Only the examples are held in memory, ``MAX_EXAMPLES`` at most, by the workers that
compare texts with them; every text is read whole.
"""

from __future__ import annotations

import math
import pickle
import re
import uuid
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacepark.llm.common import (
    ROWS_AT_ONCE,
    Batches,
    add_columns,
    fewer_rows_at_once,
    id_remainder,
    map_batches,
    shared_files,
    word_hashes,
    written,
)
from pacepark.session import new_work_dir
from pacepark.sources.tables import read_table

MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
# Examples in a block, and groups of similar examples that blocks are cut from.
BLOCK = 256
GROUPS = 64
# How many of the most promising blocks are read to see what the others must reach.
FIRST = 2
# Terms of a block whose weights are kept in a table.
COMMON = 2_048
# Terms that more examples than this have say which examples are similar.
FEW = 32
# Texts compared at once.
AT_ONCE = 512
# Words whose terms are remembered.
MAX_WORDS = 200_000
BEGINNINGS = range(3, 8)
THRESHOLD = 0.3
# How much more a term weighs for each standard deviation by which it tells toxic examples.
TELLING = 3
# Cosines are equal if they agree to so many digits.
DIGITS = 6

_WORD = re.compile(r"\w+")


# Terms by number in ascending order, and a value for each.
Vector = tuple[np.ndarray, np.ndarray]


def word_terms(word: str) -> list[str]:
    """A word itself, marked by a final space, and its beginnings."""
    return [word + " ", *(word[:k] for k in BEGINNINGS if len(word) > k)]


def count_words(text: str | None) -> Counter:
    return Counter(_WORD.findall((text or "").lower()))


def term_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each term, which stands for it everywhere."""
    return word_hashes([w.encode("utf-8", "surrogatepass") for w in words]).view(np.int64)


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class TermCounts:
    """Counts the terms of a text by place in ``terms``, the known terms' hashes in order; all others get negative numbers."""

    NONE = np.iinfo(np.int64).min  # fills the rows of words with fewer terms

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self.numbers = WordNumbers()
        self.of_words = np.full((1 << 14, 1 + len(BEGINNINGS)), self.NONE)

    def learn(self, words: list[str]) -> None:
        """Find the terms of the words that were numbered last."""
        while len(self.of_words) < len(self.numbers):
            self.of_words = np.concatenate([self.of_words, np.full_like(self.of_words, self.NONE)])
        terms = [word_terms(word) for word in words]
        hashes = term_hashes([t for of_word in terms for t in of_word])
        places = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        sizes = np.fromiter(map(len, terms), np.int64, len(terms))
        rows = np.full((len(words), self.of_words.shape[1]), self.NONE)
        rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.where(self.terms[places] == hashes, places, -1 - (hashes & np.iinfo(np.int64).max >> 1))
        self.of_words[len(self.numbers) - len(words) : len(self.numbers)] = rows

    def __call__(self, text: str | None) -> Vector:
        """The text's terms and how often each occurs."""
        words = _WORD.findall((text or "").lower())
        if not words or not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0)
        if len(self.numbers) > MAX_WORDS:
            self.numbers.clear()
        before = len(self.numbers)
        numbers, times = np.unique(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)), return_counts=True)
        if len(self.numbers) > before:
            self.learn(list(islice(reversed(self.numbers), len(self.numbers) - before))[::-1])
        found = self.of_words[numbers].ravel()
        order = np.argsort(found)
        found = found[order]
        first = np.flatnonzero(np.diff(found, prepend=self.NONE))
        return found[first], np.add.reduceat(np.repeat(times, self.of_words.shape[1])[order], first).astype(float)


class Neighbours:
    """Exact nearest examples by cosine, from a block-max inverted index.

    Every ``BLOCK`` examples in a row are a block. The weights of a block's ``COMMON``
    commonest terms (``commonest``) fill a table, as most texts like its examples have
    many of them. Most cells of a table are empty, so only the others are kept, and a table
    is filled when texts are compared with it. All other weights are postings in order of terms, then examples; those
    of a term begin at its place in ``starts``. The weights make each example a vector of length 1.

    An index travels in its smallest form: tables and postings are made where they are
    first used, and take the place of what they are made from.
    """

    def __init__(self, n_terms: int, n_examples: int):
        self.n_examples = n_examples
        self.commonest: list[np.ndarray] = []
        self.starts = np.zeros(n_terms + 1, np.int64)
        # By example: how many of its terms are in the table, and their columns and weights.
        self.in_table = np.zeros(n_examples, np.int64)
        self.cells: tuple[np.ndarray, np.ndarray] | None = None
        # By term: examples and weights.
        self.others: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def of(cls, vectors: list[Vector], sizes: np.ndarray, n_examples: int) -> Neighbours:
        """An index of ``vectors`` over as many terms as there are ``sizes``."""
        index = cls(len(sizes), n_examples)
        for i in range(0, n_examples, BLOCK):
            terms, counts = np.unique(np.concatenate([t for t, _ in vectors[i : i + BLOCK]]).astype(np.int64), return_counts=True)
            most = np.argsort(-counts, kind="stable")
            index.commonest.append(np.sort(terms[most[:COMMON]]))
            index.starts[terms[most[COMMON:]] + 1] += counts[most[COMMON:]]
        index.starts = np.cumsum(index.starts)
        n_others = index.starts[-1]
        n_cells = sum(len(t) for t, _ in vectors) - n_others
        examples, values = index.others = np.zeros(n_others, np.min_scalar_type(n_examples)), np.zeros(n_others, np.float32)
        columns, weights = index.cells = np.zeros(n_cells, np.uint16), np.zeros(n_cells, np.float32)
        # Each weight goes straight to its place, so nothing is sorted or held twice.
        free, end = index.starts[:-1].copy(), 0
        for example, (terms, vector) in enumerate(vectors):
            if example % BLOCK == 0:
                common = index.commonest[example // BLOCK]
                column = np.full(len(sizes), -1, np.int32)
                column[common] = np.arange(len(common))
            place = column[terms]
            inside = place >= 0
            index.in_table[example] = inside.sum()
            begin, end = end, end + index.in_table[example]
            columns[begin:end], weights[begin:end] = place[inside], vector[inside]
            rest = terms[~inside]
            examples[free[rest]], values[free[rest]] = example, vector[~inside]
            free[rest] += 1
        return index

    @cached_property
    def tables(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """By block: where its table has weights (a row for each common term, a column for each example), and these weights."""
        columns, weights = self.cells
        cells, tables, end = np.empty(len(columns), np.int32), [], 0
        for i in range(0, self.n_examples, BLOCK):
            sizes = self.in_table[i : i + BLOCK]
            begin, end = end, end + sizes.sum()
            found = columns[begin:end].astype(np.int32) * BLOCK + np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            # Row by row, as that is the quickest way to fill a table.
            order = np.argsort(found)
            cells[begin:end], weights[begin:end] = found[order], weights[begin:end][order]
            tables.append((cells[begin:end], weights[begin:end]))
        self.cells = None
        return tables

    @cached_property
    def space(self) -> np.ndarray:
        """Room for one table, used again for each."""
        return np.empty((COMMON, BLOCK), np.float32)

    def table(self, block: int) -> np.ndarray:
        """Weights by common term of the block and example in it, until the next table is asked for."""
        table = self.space[: len(self.commonest[block])]
        table.fill(0)
        cells, weights = self.tables[block]
        table.ravel()[cells.astype(np.intp)] = weights
        return table

    @cached_property
    def postings(self) -> np.ndarray:
        """Example and weight of each posting in 32 bits each, so that one look finds both."""
        postings = np.zeros((len(self.others[0]), 2), np.uint32)
        postings[:, 0], postings[:, 1] = self.others[0], self.others[1].view(np.uint32)
        self.others = None
        return postings.view(np.uint64)[:, 0]

    @cached_property
    def column(self) -> np.ndarray:
        """A number for each term that is common in any block; -1 for others."""
        column = np.full(len(self.starts) - 1, -1, np.int32)
        terms = np.unique(np.concatenate(self.commonest)) if self.commonest else []
        column[terms] = np.arange(len(terms))
        return column

    @cached_property
    def maxima(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By common term and block: the largest weight in the block's table, and whether it is there; by block the greatest length of an example's part in the table."""
        largest = np.zeros((self.column.max(initial=-1) + 1, len(self.commonest)), np.float32)
        inside, longest = np.zeros_like(largest), np.zeros(len(self.commonest), np.float32)
        for block, terms in enumerate(self.commonest):
            table = self.table(block)
            largest[self.column[terms], block] = table.max(axis=1, initial=0)
            inside[self.column[terms], block] = 1
            longest[block] = np.sqrt(np.einsum("ij,ij->j", table, table).max(initial=0))
        return largest, inside, longest

    def gathered(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum by example of the postings of ``terms``, each times its weight."""
        starts = self.starts[terms]
        sizes = self.starts[terms + 1] - starts
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        found = self.postings.take(at, mode="clip") if len(at) else np.zeros(0, np.uint64)
        values = found.view(np.float32)[1::2] * np.repeat(weights, sizes)
        found &= np.uint64(0xFFFFFFFF)
        return np.bincount(found.view(np.int64), values, len(self.commonest) * BLOCK)

    def compare(self, vectors: list[Vector], k: int, own: np.ndarray) -> np.ndarray:
        """Cosines of vectors and examples, right for all that are among a vector's ``k`` highest; no other is higher.

        A vector's example in ``own`` (-1 for none) has cosine 0, as have the blocks that weren't read.
        """
        largest, inside, longest = self.maxima
        n_blocks = len(self.commonest)
        scores = np.zeros((len(vectors), n_blocks, BLOCK), np.float32)
        common = np.zeros((len(vectors), len(largest)), np.float32)
        for i, (terms, values) in enumerate(vectors):
            values = values.astype(np.float32)
            columns = self.column[terms]
            common[i, columns[columns >= 0]] = values[columns >= 0]
            scores[i] = self.gathered(terms, values).reshape(-1, BLOCK)
        # What a block's table can add: no more than its maxima, and no more than the lengths allow.
        bounds = np.minimum(common @ largest, np.sqrt(np.square(common) @ inside) * longest) + scores.max(axis=2, initial=0)
        # Sums in another order differ in their last digits.
        bounds += 2 * 10.0**-DIGITS
        read = np.zeros(bounds.shape, bool)
        least = np.zeros(len(vectors), np.float32)
        held = np.flatnonzero(own >= 0)
        for most in (FIRST, n_blocks):
            chosen = ~read & (bounds >= least[:, None])
            if most < n_blocks:
                chosen &= bounds >= np.partition(bounds, -most, axis=1)[:, [-most]]
            for block in np.flatnonzero(chosen.any(axis=0)).tolist():
                rows, columns = np.flatnonzero(chosen[:, block]), self.column[self.commonest[block]]
                # Text by text, as the weights of one text fit the processor's cache.
                asked = np.empty((len(rows), len(columns)), np.float32)
                for row, i in zip(asked, rows.tolist(), strict=True):
                    common[i].take(columns, out=row, mode="clip")
                scores[rows, block] += asked @ self.table(block)
            read |= chosen
            scores[held, own[held] // BLOCK, own[held] % BLOCK] = 0
            for i in range(len(vectors)) if most < n_blocks else ():
                known = scores[i, read[i]].ravel()
                least[i] = np.partition(known, -k)[-k] if len(known) > k else 0
        scores[~read] = 0
        return scores.reshape(len(vectors), -1)[:, : self.n_examples]

    def nearest_of_each(self, vectors: list[Vector], k: int, leave_out: list[int] | None = None) -> list[list[tuple[float, int]]]:
        """For each vector the ``k`` examples of highest cosine above 0, best first; of equal ones, the earlier.

        ``leave_out`` has an example for each vector that doesn't count for it, or -1.
        """
        found = []
        for i in range(0, len(vectors), AT_ONCE):
            part = vectors[i : i + AT_ONCE]
            own = np.array(leave_out[i : i + AT_ONCE] if leave_out else [-1] * len(part))
            for row in self.compare(part, k, own):
                # The k-th highest of some examples' cosines: none of the k nearest is lower.
                heads = row[: len(row) // 16 * 16].reshape(16, -1).max(axis=0, initial=0)
                least = np.partition(heads, -k)[-k] if len(heads) > k else 0
                near = np.flatnonzero(row > max(0, least - 2 * 10.0**-DIGITS))
                near_scores = np.round(row[near], DIGITS)
                best = np.argsort(-near_scores, kind="stable")[:k]
                found.append([(score, example) for score, example in zip(near_scores[best].tolist(), near[best].tolist(), strict=True) if score > 0])
        return found

    def nearest(self, terms: np.ndarray, values: np.ndarray, k: int) -> list[tuple[float, int]]:
        return self.nearest_of_each([(terms, values)], k)[0]


def similar_together(vectors: list[Vector], sizes: np.ndarray) -> np.ndarray:
    """An order of examples in which similar ones lie together, so that few blocks hold what a text is like.

    Each example joins the most similar of ``GROUPS`` examples, spread evenly over
    all, by the terms that more than ``FEW`` examples have (``sizes``).
    """
    centres = np.unique(np.linspace(0, len(vectors) - 1, min(GROUPS, len(vectors))).astype(int))
    # The first row is that of all other terms.
    row = np.where(sizes > FEW, np.cumsum(sizes > FEW), 0)
    table = np.zeros((row.max(initial=0) + 1, len(centres)), np.float32)
    for column, centre in enumerate(centres):
        terms, weights = vectors[centre]
        table[row[terms], column] = weights
    table[0] = 0
    # Groups come in an order in which each follows the most similar one before it, as far as any is left.
    alike = table.T @ table
    rank, last = np.full(len(centres) + 1, -1), 0
    for i in range(len(centres)):
        rank[last] = i
        last = int(np.where(rank[:-1] < 0, alike[last], -1).argmax())
    groups = [rank[int((weights @ table[row[terms]]).argmax()) if len(terms) else -1] for terms, weights in vectors]
    return np.argsort(groups, kind="stable")


@dataclass
class Examples:
    """Labelled examples and their terms."""

    terms: np.ndarray
    weights: np.ndarray
    ids: list[int]
    # The example that each labelled document went into.
    places: dict[int, int]
    toxic: np.ndarray
    index: Neighbours
    unmatched: float

    @cached_property
    def counts(self) -> TermCounts:
        """Kept with the examples, so that every task of a worker knows the words of those before it."""
        return TermCounts(self.terms)


@dataclass
class ToxicityModel:
    """Where the examples lie in the shared work area, and the curve from votes to probabilities.

    Workers read the examples when they first need them; the session's driver never holds them.
    """

    path: str
    votes: np.ndarray
    chances: np.ndarray

    @cached_property
    def examples(self) -> Examples:
        files, path = shared_files(self.path)
        with files.open_input_file(path) as file:
            return pickle.load(file)


class Judge:
    """Gives the probability that texts are toxic, and the nearest examples' ids."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __call__(self, texts: list[str | None], doc_ids: list[int | None] | None = None) -> list[tuple[float, list[int]]]:
        """With ``doc_ids``, no document is judged by its own label."""
        model = self.model.examples
        found: list[tuple[float, list[int]]] = [(model.unmatched, [])] * len(texts)
        counts = {i: c for i, c in enumerate(map(model.counts, texts)) if len(c[0])}
        own = [model.places.get(doc_ids[i], -1) for i in counts] if doc_ids else None
        near_each = model.index.nearest_of_each([tfidf(c, model.weights) for c in counts.values()], NEIGHBOURS, own)
        for i, near in zip(counts, near_each, strict=True):
            if near:
                chance = np.interp(vote(near, model.toxic, model.unmatched), self.model.votes, self.model.chances)
                found[i] = float(chance), [model.ids[example] for _, example in near]
        return found


def tfidf(counts: Vector, weights: np.ndarray) -> Vector:
    """Known terms and their weights, scaled so that all terms of the text have length 1.

    The last of ``weights`` is that of a term no example has. Such terms match
    nothing, but a text that has many of them is less like any example.
    """
    terms = np.maximum(counts[0], -1)
    values = (1 + np.log(counts[1])) * weights[terms]
    known = terms >= 0
    return terms[known], values[known] / math.sqrt(float(values @ values))


def vote(near: list[tuple[float, int]], toxic: np.ndarray, prior: float) -> float:
    """Share of toxic neighbours, each weighing 1 / distance above that of a stranger; one half-near neighbour votes the prior."""
    weights = np.array([1 / (1.05 - score) - 1 / 1.05 for score, _ in near])
    labels = toxic[[example for _, example in near]]
    return float((weights @ labels + prior) / (weights.sum() + 1))


def rising_curve(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing chances by vote that fit the labels best (pooled adjacent violators).

    A clean case with vote 0 and a toxic one with vote 1 are added: without
    examples to say otherwise, the chance is the vote.
    """
    pools: list[list[float]] = []
    for x, y in sorted([(0.0, 0.0), (1.0, 1.0), *zip(votes.tolist(), labels.tolist(), strict=True)]):
        pools.append([x, y, 1.0])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            x1, y1, n1 = pools.pop()
            x0, y0, n0 = pools.pop()
            pools.append([(x0 * n0 + x1 * n1) / (n0 + n1), y0 + y1, n0 + n1])
    # One more case, as toxic as its vote says, keeps small pools from certainty.
    chances = np.array([(y + x) / (n + 1) for x, y, n in pools])
    return np.array([p[0] for p in pools]), np.maximum.accumulate(chances)


def stored(examples: Examples, folder: str) -> str:
    """Write ``examples`` to a new file in ``folder``; returns its path."""
    path = f"{folder}/examples-{uuid.uuid4().hex}"
    files, at = shared_files(path)
    with files.open_output_stream(at) as file:
        pickle.dump(examples, file, pickle.HIGHEST_PROTOCOL)
    return path


def labelled_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """doc_ids, text and label (0 or 1) of at most ``max_examples`` labelled rows, chosen by a hash of the id.

    Copies of a text count as one example, toxic if any of them is: a toxic text
    that was copied often would make all its words tell.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max("toxic").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_examples)
    )
    # A bounded number of pairs of numbers, so it can go to every task.
    return (
        docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
        .groupBy("text")
        .agg(F.array_sort(F.collect_set("doc_id")).alias("doc_ids"), F.max("label").alias("label"))
        .select(F.col("doc_ids")[0].alias("doc_id"), "doc_ids", "text", "label")
    )


def count_terms(examples: DataFrame) -> pa.Table:
    """(term, clean, toxic): in how many clean and toxic examples each term stands, in order of terms."""

    def flush(seen: dict[int, Counter]) -> pa.RecordBatch:
        terms = list(seen[0] | seen[1])
        clean, toxic = (pa.array([seen[label][t] for t in terms], pa.int64()) for label in (0, 1))
        return pa.RecordBatch.from_pydict({"term": pa.array(term_hashes(terms)), "clean": clean, "toxic": toxic})

    def count(batches: Batches) -> Batches:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                seen[label].update({t for word in count_words(text) for t in word_terms(word)})
                if len(seen[0]) + len(seen[1]) > 400_000:
                    yield flush(seen)
                    seen = {0: Counter(), 1: Counter()}
        yield flush(seen)

    return (
        examples.select("text", "label")
        .mapInArrow(count, "term LONG, clean LONG, toxic LONG")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .orderBy("term")
        .toArrow()
    )


def term_weights(clean: np.ndarray, toxic: np.ndarray, n_clean: int, n_toxic: int) -> np.ndarray:
    """Inverse document frequency, raised for terms whose share of toxic examples chance doesn't explain.

    The bar for the log-likelihood ratio rises with the number of terms tried,
    so that about one of them passes by luck. One more weight at the end is that of
    a term no example has.
    """

    def part(n: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1) / np.maximum(expected, 1e-9))

    n, share, both = n_clean + n_toxic, n_toxic / (n_clean + n_toxic), clean + toxic
    ratio = 2 * (
        part(toxic, both * share)
        + part(clean, both * (1 - share))
        + part(n_toxic - toxic, (n - both) * share)
        + part(n_clean - clean, (n - both) * (1 - share))
    )
    tells = ratio > 2 * math.log(max(2, len(both)))
    weights = (np.log((n + 1) / both) + 1) * np.where(tells, 1 + TELLING * np.sqrt(np.maximum(ratio, 0)), 1)
    return np.append(weights, np.log(n + 1) + 1)


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learn from the labelled rows of ``docs``, at most ``max_examples`` of them.

    Without toxic or without clean examples nothing can be told apart, and
    every text scores the share of toxic examples (0 if there are none at all).
    """
    examples = written(labelled_examples(docs, labels, max_examples), "toxicity-examples")
    totals = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    share = toxic / max(1, clean + toxic)
    folder = new_work_dir(examples.sparkSession, "toxicity-model")
    if not clean or not toxic:
        nothing = Examples(np.zeros(0, np.int64), np.zeros(0), [], {}, np.zeros(0), Neighbours.of([], np.zeros(0, int), 0), share)
        return ToxicityModel(stored(nothing, folder), np.zeros(1), np.full(1, share))
    counted = count_terms(examples)
    terms = counted["term"].to_numpy()
    weights = term_weights(counted["clean"].to_numpy(), counted["toxic"].to_numpy(), clean, toxic).astype(np.float32)
    sizes = (counted["clean"].to_numpy() + counted["toxic"].to_numpy()).astype(np.int32)
    del counted
    spark = examples.sparkSession
    known = spark.sparkContext.broadcast((terms, weights, sizes))

    def find(batches: Batches) -> Batches:
        terms, weights, _ = known.value
        counts = TermCounts(terms)
        for batch in batches:
            found = [tfidf(c, weights) if len(c[0]) else (np.zeros(0), np.zeros(0)) for c in map(counts, batch.column("text").to_pylist())]
            packed = {name: pa.array([v[i].astype(kind).tobytes() for v in found], pa.binary()) for i, (name, kind) in enumerate([("terms", np.int32), ("weights", np.float32)])}
            yield add_columns(batch.drop_columns(["text"]), packed)

    def build(batches: Batches) -> Batches:
        terms, weights, sizes = known.value
        found = pa.Table.from_batches(batches)
        vectors = [
            (np.frombuffer(t.as_buffer(), np.int32), np.frombuffer(w.as_buffer(), np.float32))
            for t, w in zip(found["terms"], found["weights"], strict=True)
        ]
        ids, copies, labels_of = found["doc_id"].to_pylist(), found["doc_ids"].to_pylist(), found["label"].to_numpy().astype(float)
        # In order of ids, so that the same examples always make the same model.
        by_id = sorted(range(len(ids)), key=lambda i: (ids[i], len(vectors[i][0])))
        order = [by_id[i] for i in similar_together([vectors[i] for i in by_id], sizes)]
        ids, labels_of, vectors = [ids[i] for i in order], labels_of[order], [vectors[i] for i in order]
        places = {doc_id: place for place, i in enumerate(order) for doc_id in copies[i]}
        with_terms = np.array([len(terms) > 0 for terms, _ in vectors])
        unmatched = (toxic - labels_of[with_terms].sum() + share) / ((~with_terms).sum() + 1)
        index = Neighbours.of(vectors, sizes, len(ids))
        path = stored(Examples(terms, weights, ids, places, labels_of, index, unmatched), folder)
        yield pa.RecordBatch.from_pydict({"path": [path]})

    columns = "doc_id LONG, doc_ids ARRAY<LONG>, label INT, terms BINARY, weights BINARY"
    rows = examples.select("doc_id", "doc_ids", F.col("label").cast("int"), "text")
    with fewer_rows_at_once(spark, ROWS_AT_ONCE):
        # One task, as the examples are few whatever the size of the corpus.
        path = rows.mapInArrow(find, columns).repartition(1).mapInArrow(build, "path STRING").first()["path"]
    known.destroy()
    model = ToxicityModel(path, np.zeros(1), np.zeros(1))

    def votes_of(batches: Batches) -> Batches:
        known = shared.value.examples
        for batch in batches:
            each = [(label, known.places[doc_id], tfidf(c, known.weights)) for doc_id, label, c in zip(batch.column("doc_id").to_pylist(), batch.column("label").to_pylist(), map(known.counts, batch.column("text").to_pylist()), strict=True) if len(c[0])]
            near = known.index.nearest_of_each([v for _, _, v in each], NEIGHBOURS, [place for _, place, _ in each])
            votes = [(float(label), vote(n, known.toxic, known.unmatched)) for (label, _, _), n in zip(each, near, strict=True) if n]
            yield pa.RecordBatch.from_arrays([pa.array([v[i] for v in votes], pa.float64()) for i in (0, 1)], ["label", "vote"])

    # Each example is scored by the others, so the curve sees votes like those of new texts.
    shared = spark.sparkContext.broadcast(model)
    voted = examples.select("doc_id", "label", "text").mapInArrow(votes_of, "label DOUBLE, vote DOUBLE").toArrow()
    shared.destroy()
    return ToxicityModel(path, *rising_curve(voted["vote"].to_numpy(), voted["label"].to_numpy()))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with toxicity (0 to 1) and toxicity_evidence, the ids of the nearest labelled examples.

    A document that is among the examples is scored by the others, never by its
    own label. Texts without any term of an example, null and empty ones among them, score the
    share of toxic examples among such texts and have no evidence. Repeated
    texts score alike. Existing columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Batches) -> Batches:
        judge = Judge(shared.value)
        for batch in batches:
            found = judge(batch.column("text").to_pylist(), batch.column("doc_id").to_pylist())
            chances = pa.array([chance for chance, _ in found], pa.float64())
            evidence = pa.array([ids for _, ids in found], pa.list_(pa.int64()))
            yield add_columns(batch, {"toxicity": chances, "toxicity_evidence": evidence})

    return map_batches(
        docs, score, T.StructField("toxicity", T.DoubleType()), T.StructField("toxicity_evidence", T.ArrayType(T.LongType()))
    )


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that don't score ``threshold`` or more on evidence, with their own columns.

    A text that was itself labelled toxic counts as evidence, so it goes with its
    copies. Without a known term there is nothing to hold against a text, so it
    stays, however large the share of toxic examples is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Batches) -> Batches:
        judge = Judge(shared.value)
        for batch in batches:
            found = judge(batch.column("text").to_pylist())
            yield batch.filter(pa.array([chance < threshold or not evidence for chance, evidence in found], pa.bool_()))

    return map_batches(docs, keep)


def learnt_from_labels(spark: SparkSession, tables_dir: str, docs: DataFrame) -> ToxicityModel:
    """A model from the labelled rows of ``docs`` that are not held out (crc32 of the id modulo 4 is 2)."""
    labels = read_table(spark, tables_dir, "labels").where(id_remainder("doc_id", 4) != 2)
    return train(docs.select("doc_id", "text"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with its nearest labelled examples."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, learnt_from_labels(spark, tables_dir, docs)).select(
        "doc_id",
        (id_remainder("doc_id", 4) == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        F.col("toxicity_evidence").alias("evidence"),
    )
