"""Scoring texts with a hidden Markov language model.

A text is a walk over a few latent states (they come to stand for languages and
styles); each state has its own word frequencies. Baum-Welch counts are summed
over all partitions of the training texts, and the scaled forward recursion gives
a text's exact likelihood.

A state can't keep a frequency for every word of a growing corpus. So frequent
words have places of their own (each is at least 1 / ``FREQUENT`` of all words,
so there are no more than that), and all others share places by their last
letters. Which word of a shared place it is does not depend on the state and is
scored by exact corpus counts, joined in by word. The product is a proper probability over the known words and
one unknown word per place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacepark.llm.common import Batches, id_remainder, written
from pacepark.sources.tables import read_table

STATES = 6
FREQUENT = 1 << 19
SHARED = 1 << 12
# Training ends after so many rounds, once one gains less than this (natural log) per word.
LEAST_ROUNDS = 12
SETTLED = 1e-3
WINDOW = 128
WINDOWS_AT_ONCE = 4096
# Words below this count say little of their own, however small the corpus.
LEAST_COUNT = 5

# A text's places are stored as the bytes of such numbers: every round reads them, and bytes are read as they are.
PLACE = np.dtype("<i4")

END = b"\n"  # no word holds white space
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def tokens_of(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z only), then one end."""
    return [*(text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split(), END]


class Places(dict):
    """Place of each word: its own if it is frequent, else one shared by last letters."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word.rstrip(b".,;:!?\"')*&%$#|")[-4:]) % SHARED


@dataclass
class StateModel:
    """Start, transition and place probabilities of the latent states."""

    start: np.ndarray
    step: np.ndarray
    place: np.ndarray  # places by states

    @cached_property
    def by_state(self) -> np.ndarray:
        """The places' probabilities with a row for each state, as long rows are quick to work on."""
        return np.ascontiguousarray(self.place.T)

    def single(self) -> StateModel:
        """The same model in single precision, which is quicker to count with and exact enough for that."""
        return StateModel(*(part.astype(np.float32) for part in (self.start, self.step, self.place)))

    @classmethod
    def from_counts(cls, start: np.ndarray, step: np.ndarray, place: np.ndarray) -> StateModel:
        """Relative frequencies; each state also has a word per place from the states' average."""
        average = place.sum(axis=1, keepdims=True) + 0.5
        place = place + len(place) * average / average.sum()
        start, step = start + 0.1, step + 0.1
        return cls(start / start.sum(), step / step.sum(axis=1, keepdims=True), place / place.sum(axis=0))

    @classmethod
    def unlike_states(cls, totals: np.ndarray) -> StateModel:
        """A first guess from the words' totals: states that last, each with other favourites."""
        favour = np.random.default_rng(11).gamma(1.0, 1.0, (len(totals), STATES))
        return cls.from_counts(np.ones(STATES), np.ones((STATES, STATES)) + 30 * np.eye(STATES), totals[:, None] * favour)


def walk(model: StateModel, places: np.ndarray, starts: np.ndarray, sizes: np.ndarray, before: np.ndarray | None = None, words: list[np.ndarray] | None = None):
    """Scaled forward recursion over many sequences side by side, the longest first.

    Yields for every position the state probabilities of the sequences that
    reach it, given their words so far, with a row for each state, and the
    probability of the word there. The words' probabilities in each state are added to ``words``.
    """
    longest_first = -sizes
    states = np.broadcast_to((model.start if before is None else before).T.reshape(STATES, -1), (STATES, len(sizes)))
    onward, ones = np.ascontiguousarray(model.step.T), np.ones(STATES, model.step.dtype)
    for t in range(int(sizes[0]) if len(sizes) else 0):
        live = np.searchsorted(longest_first, -t)
        states = onward @ states[:, :live] if t else states[:, :live].copy()
        here = model.by_state.take(places[starts[:live] + t], axis=1)
        states *= here
        if words is not None:
            words.append(here)
        chance = ones @ states
        states /= chance
        yield states, chance


def expected_counts(model: StateModel, places: np.ndarray, starts: np.ndarray, sizes: np.ndarray, first: np.ndarray, likelihoods: list[float] | None = None):
    """Baum-Welch counts of starts, steps and places over windows of texts, the longest first.

    Windows that don't begin a text start from the states' overall shares. Their
    log likelihood under ``model`` is added to ``likelihoods``.
    """
    usual = np.linalg.matrix_power(model.step, 64)[0]
    words: list[np.ndarray] = []
    ahead = list(walk(model, places, starts, sizes, np.where(first[:, None], model.start, usual), words))
    if likelihoods is not None:
        likelihoods.append(sum(float(np.log(chance).sum(dtype=float)) for _, chance in ahead))
    step, weights = np.zeros((STATES, STATES)), np.empty((STATES, int(sizes.sum())), model.step.dtype)
    at, done = np.empty(weights.shape[1], np.int64), 0
    back = np.ones((STATES, len(sizes)), model.step.dtype)  # sequences that end later than others have their own value, all others 1
    for t in range(len(ahead) - 1, -1, -1):
        states, chance = ahead[t]
        live = len(chance)
        at[done : done + live] = places[starts[:live] + t]
        posterior = np.multiply(states, back[:, :live], out=weights[:, done : done + live])
        done += live
        if t:
            onward = words.pop()
            onward *= back[:, :live]
            onward /= chance
            step += ahead[t - 1][0][:, :live] @ onward.T
            np.matmul(model.step, onward, out=back[:, :live])
    place = np.column_stack([np.bincount(at, of_state, len(model.place)) for of_state in weights])
    return posterior[:, first].sum(axis=1, dtype=float), step * model.step, place


def flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places of a batch of texts in a row, and where each text starts and how long it is."""
    column = batch.column("places")
    _, ends, places = column.buffers()
    if not len(column) or places is None:
        return np.zeros(0, PLACE), np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1]
    sizes = np.diff(ends).astype(np.int64) // PLACE.itemsize
    return np.frombuffer(places, np.uint8)[ends[0] : ends[-1]].view(PLACE), np.cumsum(sizes) - sizes, sizes


def lists_of(parts: list, values: pa.Array | np.ndarray) -> pa.ListArray:
    """``values`` as a list for each of ``parts``, as long as that."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)], dtype=np.int32)), pa.array(values))


def windows(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut texts into windows; yields starts, sizes and whether a text begins there, the longest first."""
    per_text = -(-sizes // WINDOW)
    number = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begin = np.repeat(starts, per_text) + WINDOW * number
    length = np.minimum(WINDOW, np.repeat(sizes, per_text) - WINDOW * number)
    order = np.argsort(-length, kind="stable")
    for i in range(0, len(order), WINDOWS_AT_ONCE):
        part = order[i : i + WINDOWS_AT_ONCE]
        yield begin[part], length[part], number[part] == 0


def train_once(texts: DataFrame, model: StateModel) -> tuple[StateModel, float]:
    """One round of Baum-Welch over all ``texts`` (column places), counted where they lie.

    Returns the new model and the log likelihood of the texts under the old one.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model.single())
    columns = [f"s{s}" for s in range(STATES)]

    def count(batches: Batches) -> Batches:
        model = shared.value
        total = np.zeros((1 + STATES + len(model.place) + 1, STATES))
        likelihoods: list[float] = []
        for batch in batches:
            places, starts, sizes = flat(batch)
            for part in windows(starts, sizes):
                start, step, place = expected_counts(model, places, *part, likelihoods)
                total[0] += start
                total[1 : 1 + STATES] += step
                total[1 + STATES : -1] += place
        total[-1, 0] = sum(likelihoods)
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, s]) for s in range(STATES))], ["row", *columns])

    sums = (
        texts.select("places")
        .mapInArrow(count, "row LONG, " + ", ".join(f"{c} DOUBLE" for c in columns))
        .groupBy("row")
        .agg(*[F.sum(c).alias(c) for c in columns])
        .toPandas()  # a row per place and state, whatever the size of the corpus
    )
    total = np.zeros((1 + STATES + len(model.place) + 1, STATES))
    total[sums["row"].to_numpy(int)] = sums[columns].to_numpy()
    return StateModel.from_counts(total[0], total[1 : 1 + STATES], total[1 + STATES : -1]), float(total[-1, 0])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, place, n): how often each token occurs, with the place it would share."""

    def flush(seen: Counter) -> pa.RecordBatch:
        places = Places()
        words = [pa.array(list(seen), pa.binary()), pa.array([places[w] for w in seen], pa.int32()), pa.array(list(seen.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(words, ["word", "place", "n"])

    def count(batches: Batches) -> Batches:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(tokens_of(text.as_py()))
                if len(seen) > 400_000:
                    yield flush(seen)
                    seen = Counter()
        yield flush(seen)

    return docs.select("text").mapInArrow(count, "word BINARY, place INT, n LONG").groupBy("word", "place").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text, learn) with ``learn`` and score every text.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-one word
    frequencies) and score (the model), both log10 probabilities of the text.
    Tokens are words in lower case and one end per text, so a null or empty text
    is one token. Repeated rows score alike, and rows that share an id or have none
    are scored each by its own text. With nothing to learn from, all words are
    unknown.
    """
    spark = docs.sparkSession
    counts = written(word_counts(docs.where("learn")), "word-counts")
    n_train, n_words = (int(v or 0) for v in counts.agg(F.sum("n"), F.count("*")).first())
    own = (F.col("n") * FREQUENT >= n_train) & (F.col("n") >= LEAST_COUNT)
    # Each of these is at least 1 / FREQUENT of all tokens, so there are no more than FREQUENT.
    frequent = [(bytes(r["word"]), r["n"]) for r in counts.where(own).orderBy("word").collect()]
    rare = counts.where(~own)
    once, twice = (int(v or 0) for v in rare.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    discount = once / (once + 2 * twice) if twice else 0.5
    shared_places = {r["place"]: (r["n"], r["words"]) for r in rare.groupBy("place").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    totals = np.array([shared_places.get(p, (0, 0))[0] for p in range(SHARED)] + [n for _, n in frequent], float)
    known = spark.sparkContext.broadcast((Places((w, SHARED + i) for i, (w, _) in enumerate(frequent)), totals))
    all_tokens = float(n_train + n_words + 1)

    def encode(batches: Batches) -> Batches:
        places, totals = known.value
        base = np.log10((totals + 1) / all_tokens)
        base[:SHARED] = 0
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                tokens = list(map(tokens_of, part.column("text").to_pylist()))
                found = [np.fromiter(map(places.__getitem__, words), PLACE, len(words)) for words in tokens]
                own = [(float(base[f].sum()), int((f >= SHARED).sum())) for f in found]
                rare = [Counter(compress(words, (f < SHARED).tolist())) for words, f in zip(tokens, found, strict=True)]
                rare_words = [word for of_text in rare for word in of_text]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([f.tobytes() for f in found], pa.binary()),
                        *(pa.array(c) for c in zip(*own, strict=True)),
                        lists_of(rare, pa.array(rare_words, pa.binary())),
                        lists_of(rare, pa.array([places[word] for word in rare_words], pa.int32())),
                        lists_of(rare, pa.array([n for of_text in rare for n in of_text.values()], pa.int32())),
                        part.column("learn"),
                    ],
                    ["doc_id", "places", "own_base", "own_known", "word", "place", "n", "learn"],
                )

    # Rare words are joined to their counts later, by a number for each stored row: ids may repeat.
    encoded = "doc_id LONG, places BINARY, own_base DOUBLE, own_known LONG, word ARRAY<BINARY>, place ARRAY<INT>, n ARRAY<INT>, learn BOOLEAN"
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    texts = written(docs.mapInArrow(encode, encoded).withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    model = StateModel.unlike_states(totals)
    learnt = texts.where("learn")
    done, before, likelihood = 0, -np.inf, 0.0
    while done < LEAST_ROUNDS or likelihood - before > SETTLED * n_train:
        before = likelihood if done else -np.inf
        model, likelihood = train_once(learnt, model)
        done += 1
    trained = spark.sparkContext.broadcast(model)

    def forward(batches: Batches) -> Batches:
        for batch in batches:
            places, starts, sizes = flat(batch)
            order = np.argsort(-sizes, kind="stable")
            scores = np.zeros(len(sizes))
            for _, chance in walk(trained.value, places, starts[order], sizes[order]):
                scores[: len(chance)] += np.log10(chance)
            result = np.empty(len(sizes))
            result[order] = scores
            yield batch.drop_columns(["places"]).append_column("n_tokens", pa.array(sizes.astype(np.int64))).append_column("states", pa.array(result))

    # Within a shared place: counts less a discount, which goes to the words never seen.
    in_place = spark.createDataFrame([(p, float(n), float(w)) for p, (n, w) in shared_places.items()], "place INT, place_n DOUBLE, place_words DOUBLE")
    seen = F.coalesce(F.col("count"), F.lit(0))
    share = (
        F.when(F.col("place_n").isNull(), 0.0)
        .when(seen > 0, F.log10((seen - discount) / F.col("place_n")))
        .otherwise(F.log10(discount * F.col("place_words") / F.col("place_n")))
    )
    rare_scores = (
        texts.select(F.col("row").alias("of"), F.inline(F.arrays_zip("word", "place", "n")))
        .join(rare.select("word", F.col("n").alias("count")), "word", "left")
        .join(F.broadcast(in_place), "place", "left")  # SHARED rows at most
        .groupBy("of")
        .agg(
            F.sum(F.col("n") * F.log10((seen + 1) / all_tokens)).alias("rare_base"),
            F.sum(F.col("n") * share).alias("rare_share"),
            F.sum(F.when(seen > 0, F.col("n")).otherwise(0)).alias("rare_known"),
        )
    )
    scored = texts.select("row", "doc_id", "places", "own_base", "own_known").mapInArrow(
        forward, "row LONG, doc_id LONG, own_base DOUBLE, own_known LONG, n_tokens LONG, states DOUBLE"
    )
    # Texts without rare words have no row there.
    return scored.join(rare_scores, F.col("row") == F.col("of"), "left").select(
        "doc_id",
        "n_tokens",
        (F.col("own_known") + F.coalesce("rare_known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("own_base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("states") + F.coalesce("rare_share", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh (crc32 of the id modulo 7 is 2) is not learnt from."""
    held_out = id_remainder("doc_id", 7) == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    return score_texts(docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
