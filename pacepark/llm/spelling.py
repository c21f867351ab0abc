"""Groups of words that are spelling variants: one letter added, left out or replaced.

The words of a corpus form a trie, kept as a distributed table of edges. Pairs of
trie nodes whose beginnings differ by one edit are a frontier of states, which is
joined with the edges level by level: both sides take the same next letter until
both end as words. A state stands for all words that begin alike, so common
beginnings are walked once and not once per word.

An edge knows which endings lie behind it, as bits of their hashes. States whose
sides share no ending can't become neighbours and are left out at once.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacepark.llm.common import Batches, written
from pacepark.operators.storage import clustered

SHORTEST = 7
LEAST = 2
# How many times as common a word must be to be the form of its neighbour.
TIMES = 10
# Longest word in the trie, which has a level per letter. Longer words are compared by halves.
DEPTH = 40
LETTERS = "A-Za-zÀ-ÿ"
# Words held back by a task before it hands on their counts.
_AT_ONCE = 500_000

_SHARED = "(l.is_word AND r.is_word) OR (l.endings & r.endings) <> 0"


def word_counts(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """(word, n): runs of at least ``shortest`` letters in all texts that occur ``least`` times or more.

    Only A-Z are lower-cased. Null texts have no words.
    """
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def flush(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

    def count(batches: Batches) -> Batches:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    # Bytes have lower case for ASCII alone.
                    seen.update(run.findall(text.as_buffer().to_pybytes().lower().decode("utf-8", "replace")))
                    if len(seen) > _AT_ONCE:
                        yield flush(seen)
                        seen = Counter()
        yield flush(seen)

    counted = docs.select("text").mapInArrow(count, "word STRING, n LONG")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def trie_edges(words: DataFrame) -> DataFrame:
    """Edges of the trie of ``words``: node, letter, child, is_word and endings, by depth of the child.

    Nodes are the beginnings they stand for. ``endings`` has a bit for each
    non-empty rest of a word behind the child. The root is the child of an edge
    at depth 0, behind which every ending may lie.
    """
    steps = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("depth")).selectExpr(
        "depth", "substring(word, 1, depth - 1) AS node", "substring(word, depth, 1) AS letter", "substring(word, depth + 1) AS rest"
    )
    bit = F.expr("IF(rest = '', 0L, shiftleft(1L, CAST(pmod(xxhash64(rest), 64) AS INT)))")
    edges = steps.groupBy("depth", "node", "letter").agg(F.max(F.col("rest") == "").alias("is_word"), F.bit_or(bit).alias("endings")).select(
        "depth", "node", "letter", F.concat("node", "letter").alias("child"), "is_word", "endings"
    )
    return edges.unionByName(words.sparkSession.createDataFrame([(0, None, None, "", False, -1)], edges.schema))


def _first_edits(edges: DataFrame) -> DataFrame:
    """States (a, b, both_end) right after their one edit: a letter replaced, or one more in ``a``."""
    pair = ["l.child AS a", "r.child AS b", "l.is_word AND r.is_word AS both_end", "r.depth AS depth"]
    left, right = edges.alias("l"), edges.alias("r")
    replaced = left.join(right, F.expr(f"l.depth = r.depth AND l.node = r.node AND l.letter < r.letter AND ({_SHARED})"))
    added = left.join(right, F.expr(f"l.depth = r.depth + 1 AND l.node = r.child AND ({_SHARED})"))
    return replaced.selectExpr(*pair).unionByName(added.selectExpr(*pair))


def _trie_pairs(words: DataFrame) -> DataFrame:
    """(a, b) for all words of the trie that differ by one edit, each pair once."""
    spark = words.sparkSession

    def by_depth(df: DataFrame, name: str) -> DataFrame:
        return written(clustered(df, "depth"), name, partition_by=["depth"])

    edges = by_depth(trie_edges(words), "trie-edges")
    fresh = by_depth(_first_edits(edges), "first-edits")
    deepest = edges.agg(F.max("depth")).first()[0]
    frontier, found = None, [fresh.where("both_end").select("a", "b")]
    for depth in range(deepest):
        states = fresh.where(F.col("depth") == depth).select("a", "b")
        if frontier is not None:
            states = states.unionByName(frontier.select("a", "b"))
        # The side with a letter more is a level deeper.
        left, right = (edges.where(F.col("depth").isin(depths)) for depths in ([depth + 1, depth + 2], [depth + 1]))
        taken = (
            states.join(left.alias("l"), F.col("a") == F.col("l.node"))
            .join(right.alias("r"), F.expr(f"b = r.node AND l.letter = r.letter AND ({_SHARED})"))
            .selectExpr("l.child AS a", "r.child AS b", "l.is_word AND r.is_word AS both_end")
            # In "hello" either l may be the one that "helo" lacks: only the last of a run counts.
            .where("NOT startswith(a, b)")
        )
        frontier = written(taken, "trie-states")
        found.append(frontier.where("both_end").select("a", "b"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs


def _long_pairs(words: DataFrame) -> DataFrame:
    """(a, b) for all pairs of words longer than ``DEPTH`` letters, or of one such and one of that length, that differ by one edit.

    One edit leaves either the first or the second half of the shorter word as it is,
    so only words that share a half meet. Each word offers the halves it has in a
    pair with a word of its own length or one letter longer, and with one a letter shorter.
    """
    length = F.length("word")
    halves = (
        words.where(length >= DEPTH)
        .select("word", F.explode(F.array(length, length - 1)).alias("shorter"))
        .selectExpr("word", "shorter", "stack(2, 1, left(word, shorter div 2), 2, right(word, shorter - shorter div 2)) AS (side, half)")
        .selectExpr("word", "shorter", "side", "xxhash64(half) AS half")
    )
    same = F.expr("l.shorter = r.shorter AND l.side = r.side AND l.half = r.half AND l.word < r.word")
    near = F.expr(f"greatest(length(l.word), length(r.word)) > {DEPTH} AND levenshtein(l.word, r.word, 1) = 1")
    return halves.alias("l").join(halves.alias("r"), same).where(near).selectExpr("l.word AS a", "r.word AS b").distinct()


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near) for every word and each other word one edit away."""
    short = words.where(F.length("word") <= DEPTH).select("word")
    pairs = _trie_pairs(short).unionByName(_long_pairs(words))
    return pairs.selectExpr("stack(2, a, b, b, a) AS (word, near)")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last of the forms that follow from each word of ``forms`` (word, form).

    Every round doubles the steps taken. A form is at least ``TIMES`` times as
    common as its word, so there are few steps and no circles.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def variants(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST, times: int = TIMES) -> DataFrame:
    """Every word of ``docs`` with the spelling it is a variant of.

    Words are runs of at least ``shortest`` letters that occur ``least`` times or
    more. Two are near if one letter added, left out or replaced turns one into
    the other. Returns word, n, n_near (near words), form (the commonest near
    word, of equally common ones the first by code points, if it is at least
    ``times`` times as common; else null), form_n, and root (the last of the forms that follow, or the word).

    Null and empty texts have no words, repeated rows count again, words of any
    length are compared, and an empty table gives no rows. Other columns play no part.
    """
    words = written(word_counts(docs, shortest, least), "word-counts")
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    found = written(
        words.join(best, "word", "left").select(
            "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
