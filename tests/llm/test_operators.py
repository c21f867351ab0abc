"""Corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for these tests; the insults stand for toxic text.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import pickle
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tests.conftest import duck, rows_of_duck, rows_of_spark

from pacepark.llm import (
    bpe,
    exact_dedup,
    hidden_markov,
    jaccard_join,
    licences,
    main_text,
    mixing,
    nearest_vectors,
    token_shards,
    toxicity,
)
from pacepark.llm.components import connected_components
from pacepark.session import new_work_dir

DOCS = "doc_id long, text string, source string, digest string, size int, toxicity double"
WORDS = [f"w{i}" for i in range(400)]


def words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, ties, and columns named like the operators' own."""
    long = " ".join(words(1, 30_000))
    texts = [None, "", " \t\n", "a b", "ab", "a  b", long, long, "x" * 50_000, "?!", " ".join(words(2, 60))]
    rows = [(i, t, ["s1", None, "s2"][i % 3], "own", 1, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS)


def test_exact_copies_match_sql(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    want = rows_of_duck(duck(tables), exact_dedup.DOCUMENT_COPIES_SQL)
    assert rows_of_spark(exact_dedup.document_copies(spark, tables)) == want


def test_index_remembers_earlier_batches(spark, odd_docs):
    index = exact_dedup.open_index(spark, f"{new_work_dir(spark, 'index')}/index", 4)
    first = {r.doc_id: r for r in exact_dedup.deduplicate(odd_docs, index, 4).collect()}
    assert first[5].keep_id == first[3].keep_id == first[4].keep_id == 5  # the longest original
    assert first[0].keep_id == first[1].keep_id == 2
    assert rows_of_spark(exact_dedup.deduplicate(odd_docs, index, 4)) == rows_of_spark(
        spark.createDataFrame(exact_dedup.deduplicate(odd_docs, index, 4).collect())
    )
    later = spark.createDataFrame([(99, "a\nb", None, None, 1, 0.0), (98, "new", None, None, 1, 0.0)], DOCS)
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, index, 4).collect()} == {(99, 5, False), (98, 98, True)}


def test_mix_reaches_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), (F.col("id") % 37).cast("int")).alias("text"),
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 10)).alias("source"),
    )
    found = mixing.mix_sources(docs).toPandas()
    by = found.groupby("source", dropna=False).agg(size=("size", "sum"), of=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by["of"]).all() and abs(by.target.sum() / by["size"].sum() - 1.5) < 1e-9
    assert (by.target <= 2 * by["size"] + 1e-6).all() and (abs(by.taken - by.target) <= 40).all()
    assert (found.taken <= 2 * found["size"]).all()
    assert rows_of_spark(mixing.mix_sources(docs)) == rows_of_spark(mixing.mix_sources(docs.repartition(7)))


def test_bpe_equals_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY)
    library, own = tokenizers.Tokenizer.from_file(path), bpe.Encoder(bpe.read_vocabulary(path))
    texts = ["", "It's   ΑΣ, I'M 42!!", "<|endoftext|>a<|startoftext|>", "é \x1c\x85 b", "a" * 20_000, "naïve 東京 🙂", " ".join(words(5, 300))]
    for text in texts:
        assert np.frombuffer(own.encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_bpe_decodes_whole_documents(spark, odd_docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY)
    library = tokenizers.Tokenizer.from_file(path)
    for row in bpe.decode_documents(bpe.encode_documents(odd_docs, path), path).collect():
        assert row.decoded == library.decode(library.encode(row.text or "", add_special_tokens=False).ids, skip_special_tokens=False)


def test_toxicity_on_unseen_texts(spark):
    def text(i: int) -> str:
        return " ".join([*words(i, 40), *(["you", "blockhead"] if i % 4 == 0 else [])])

    docs = spark.createDataFrame([(i, text(i)) for i in range(800)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r.toxicity for r in toxicity.score_texts(docs, model).collect()}
    assert all((found[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(400, 800))
    assert found[900] == found[901] < toxicity.THRESHOLD
    assert toxicity.without_toxic(docs, model).count() == 602
    nothing = toxicity.train(docs, labels.limit(0))
    assert {r.toxicity for r in toxicity.score_texts(docs, nothing).collect()} == {0.0}


def test_toxicity_when_most_examples_are_toxic(spark):
    def text(i: int) -> str:
        return " ".join([*words(i, 40), *(["you", "blockhead"] if i % 4 else [])])

    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, toxic int")
    kept = toxicity.without_toxic(docs, toxicity.train(docs, labels))
    assert {r.doc_id for r in kept.where("doc_id >= 400").collect()} == set(range(400, 600, 4))


def test_near_copy_of_a_toxic_example_without_usual_insults(spark):
    texts = [" ".join([*words(i, 40), *(["you", "blockhead"] if i % 4 == 0 else [])]) for i in range(400)]
    rare = " ".join(f"rare{i}" for i in range(40))
    docs = spark.createDataFrame([*enumerate(texts), (500, rare), (501, rare + " indeed")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(400)), (500, 1)], "doc_id long, toxic int")
    found = toxicity.score_texts(docs.where("doc_id = 501"), toxicity.train(docs, labels)).first()
    assert found.toxicity_evidence[0] == 500 and found.toxicity >= toxicity.THRESHOLD


def test_own_labels_and_common_words_say_nothing(spark):
    docs = spark.createDataFrame([(i, " ".join(words(i, 40))) for i in range(60)], "doc_id long, text string")
    scores = []
    for odd in (0, 1):  # the label of document 7 changes, its score doesn't
        labels = spark.createDataFrame([(i, int(i % 5 == 0) if i != 7 else odd) for i in range(60)], "doc_id long, toxic int")
        found = toxicity.score_texts(docs, toxicity.train(docs, labels)).where("doc_id = 7").first()
        assert 7 not in found.toxicity_evidence
        scores.append(found.toxicity)
    assert abs(scores[0] - scores[1]) < 0.1
    few = spark.createDataFrame([(1, "you are the worst and it is plain"), (2, ""), (3, "the garden is lovely today")], "doc_id long, text string")
    model = toxicity.train(few, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int"))
    assert toxicity.score_texts(few, model).where("doc_id = 3").first().toxicity < 0.4


def test_block_search_is_exact():
    rng = np.random.default_rng(4)
    rows = rng.random((700, 30)) * (rng.random((700, 30)) < 0.2) + 1e-3
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    index = toxicity.Neighbours.of([(np.arange(30), r) for r in rows], np.full(30, len(rows)), len(rows))
    for query in rows[:20]:
        got = [score for score, _ in index.nearest(np.arange(30), query, 10)]
        assert np.allclose(got, np.sort(rows @ query)[::-1][:10])


def test_blocks_that_cannot_matter_are_skipped(monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON", 100)
    rng = np.random.default_rng(5)
    # Twenty groups with terms of their own; all share some light terms, and each vector has rare ones.
    vectors = []
    for i in range(3000):
        parts = [rng.integers(0, 50, 5), 50 + 60 * (i % 20) + rng.integers(0, 60, 40), rng.integers(1250, 60_050, 3)]
        terms = np.unique(np.concatenate(parts))
        weights = (rng.random(len(terms)) + 0.1) * np.where(terms < 50, 0.1, 1)
        vectors.append((terms, weights / np.linalg.norm(weights)))
    sizes = np.bincount(np.concatenate([t for t, _ in vectors]), minlength=60_050)
    order = toxicity.similar_together(vectors, sizes)
    assert sorted(order) == list(range(3000))
    vectors = [vectors[i] for i in order]
    index = toxicity.Neighbours.of(vectors, sizes, 3000)
    dense = np.zeros((3000, 60_050), np.float32)
    for row, (terms, weights) in zip(dense, vectors, strict=True):
        row[terms] = weights
    asked = list(range(0, 3000, 61))
    want = dense[asked] @ dense.T
    want[np.arange(len(asked)), asked] = 0
    for row, found in zip(want, index.nearest_of_each([vectors[i] for i in asked], 10, asked), strict=True):
        assert np.allclose([score for score, _ in found], np.sort(row)[::-1][:10], atol=2e-6)
        assert np.allclose([score for score, _ in found], row[[i for _, i in found]], atol=2e-6)
    # Most blocks were never read: they lack what their common terms would add.
    assert (index.compare([vectors[i] for i in asked], 10, np.array(asked)) > 0).mean() < 0.5 * (want > 0).mean()


def test_each_block_keeps_its_own_common_terms(monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON", 50)
    rng = np.random.default_rng(6)
    # Four languages without a common word, one block each.
    vectors = [(np.sort(50 * (i // toxicity.BLOCK) + rng.choice(50, 20, replace=False)), np.full(20, 20**-0.5)) for i in range(4 * toxicity.BLOCK)]
    index = toxicity.Neighbours.of(vectors, np.full(200, 1), len(vectors))
    assert [terms.tolist() for terms in index.commonest] == [list(range(i, i + 50)) for i in range(0, 200, 50)]
    assert len(index.postings) == 0
    found = index.compare(vectors[:5], 3, np.full(5, -1))
    assert np.allclose(found[range(5), range(5)], 1) and not found[:, toxicity.BLOCK :].any()
    assert index.cells is None  # held once, in the tables


def test_tables_keep_only_the_weights_there_are():
    rng = np.random.default_rng(12)
    # Each example has 20 of the 2,000 terms of its block.
    vectors = [(np.sort(rng.choice(2000, 20, replace=False)), np.full(20, 20**-0.5)) for _ in range(2 * toxicity.BLOCK)]
    index = toxicity.Neighbours.of(vectors, np.full(2000, 1), len(vectors))
    assert all(index.nearest(*vectors[i], 1) == [(1, i)] for i in (0, 300))
    assert sum(part.nbytes for table in index.tables for part in table) == 8 * 20 * len(vectors)


def test_only_workers_hold_the_examples(spark):
    docs = spark.createDataFrame([(i, " ".join(words(i, 200))) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert len(pickle.dumps(model)) < 20_000 < len(pickle.dumps(model.examples))
    assert sorted(model.examples.ids) == list(range(200))


def test_terms_are_counted_alike_when_words_are_forgotten(monkeypatch):
    terms = np.sort(toxicity.term_hashes(sorted({t for w in WORDS[:200] for t in toxicity.word_terms(w)})))
    texts = [" ".join(words(i, 80)) for i in range(30)]
    want = list(map(toxicity.TermCounts(terms), texts))
    monkeypatch.setattr(toxicity, "MAX_WORDS", 100)
    for text, (found, times), again in zip(texts, want, map(toxicity.TermCounts(terms), texts), strict=True):
        counts = Counter(t for w in text.split() for t in toxicity.word_terms(w))
        hashes = toxicity.term_hashes(list(counts)).tolist()
        known = {h: n for h, n in zip(hashes, counts.values(), strict=True) if h in set(terms.tolist())}
        assert dict(zip(terms[found[found >= 0]].tolist(), times[found >= 0].tolist(), strict=True)) == known
        assert times.sum() == sum(counts.values()) and len(times) == len(counts)
        assert np.array_equal(found, again[0]) and np.array_equal(times, again[1])


def test_similar_groups_match_brute_force(spark, odd_docs):
    rows = {r.doc_id: r.text for r in odd_docs.dropDuplicates(["doc_id"]).collect()}
    for group in range(6):
        base = words(100 + group, 150)
        for i in range(12):
            changed = list(base)
            for at in random.Random(group * 99 + i).sample(range(150), i % 4):
                changed[at] = "changed"
            rows[1000 + group * 20 + i] = " ".join(changed)
    sets = {i: set(jaccard_join.ngram_set(t).tolist()) or {t or ""} for i, t in rows.items()}
    links = {i: [j for j in rows if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in rows}
    found = {r.doc_id: r for r in jaccard_join.similar_groups(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    assert {i: r.links for i, r in found.items()} == {i: len(j) for i, j in links.items()}
    assert all(found[i].class_id == found[j].class_id for i in rows for j in links[i])


def test_parts_of_a_large_bucket_count_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART", 8)
    base = words(7, 300)
    rows = [(i, " ".join([*base[:i], "new", *base[i:]])) for i in range(40)]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.links) for r in found} == {(0, 39)}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 50)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.id: r.root for r in connected_components(edges).collect()} == {**dict.fromkeys(range(1, 51), 0), 101: 100}


def test_nearest_vectors_recall(spark):
    x = np.random.default_rng(8).normal(size=(600, 24)) * np.random.default_rng(9).uniform(0.5, 2, (600, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [0.0] * 24), (702, [float("nan")] * 24), (703, [1.0, None])]
    vectors = nearest_vectors.usable(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    found = nearest_vectors.nearest(vectors, vectors.where("id % 20 = 0"), 10).toPandas()
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(v in set(np.argsort(-scores[q])[:10]) for q, v in zip(found.query_id, found.vec_id, strict=True))
    assert len(found) == 300 and hits >= 270
    assert np.allclose(found.score, scores[found.query_id, found.vec_id])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("plain &amp; simple", "plain & simple"),
        ("<body><nav><a>Menu</a></nav><article><h1>Title</h1><p>One<br>line<p><b>Two</article><footer>f</footer>", "Title\n\nOne line\n\nTwo"),
        ("<div class='cookie-notice'>ok?</div><div><h1>T</h1><div><p>A long text.<p>More text.</div></div><div id=comments><p>nice</div>", "T\n\nA long text.\n\nMore text."),
        ("<div>" * 3000 + "deep", "deep"),
        ("<form id=aspnetForm><div class=menu><a>M</a></div><article><h1>T</h1><p>Text.</article></form>", "T\n\nText."),
        ("<div class=page-with-sidebar><h1>T</h1><p>A long text.<p>More text.<div class=sidebar>Ad</div></div>", "T\n\nA long text.\n\nMore text."),
        ("<div class=sidebar-right><main><p>Short.</main></div><div id=comments><p>A much longer comment.</div>", "Short."),
        ("<div><h1>T</h1><p>Short text.</div><div id=comments><p>A comment that is longer than the text.</div>", "T\n\nShort text."),
        ("<article><p>A long text.<nav><a>Menu</a></nav><ul class=menu><li><a>Home</a></ul><ul><li><a>Source 1</a><li><a>Source 2</a></ul></article>", "A long text.\n\nSource 1\n\nSource 2"),
        ("<article><h1>T</h1><section id=discussion><h2 id=discussion-2>Discussion</h2><p>We saw it.</section></article>", "T\n\nDiscussion\n\nWe saw it."),
        ("<article><h2 id='search-algorithms'>Search</h2><p>Our <span class=share>market share</span> grew.</article>", "Search\n\nOur market share grew."),
        ("<article><p title='The hidden cost of it'>Costs.<p hidden>no<p style='display: none'>no</article>", "Costs."),
        ("<main><h1>Title</h1><p>By A.</p><article><p>A long text.<p>More text.</article><ul><li><a>Next story</a></ul></main>", "Title\n\nBy A.\n\nA long text.\n\nMore text."),
        ("<div><h1>T</h1><p>A long text.<div id=related-work><h2>Related work</h2><p>Others did it, too.</div><h2>Sources</h2><ul><li><a>One</a><li><a>Two</a></ul></div>", "T\n\nA long text.\n\nRelated work\n\nOthers did it, too.\n\nSources\n\nOne\n\nTwo"),
        ("<article class='post comments-open'><p>A text.<section id=discussion><h2>Discussion</h2><div class=comment><p>Nice.</div></section><div id=related><h3>More</h3><a>Other story</a></div></article>", "A text."),
        ("<main><article><p>A text.</article><article class=comment><p>A longer comment on it.</article></main>", "A text."),
        ("<div class=article-header><h1>T</h1></div><div class=body><p>A text.<p>More text.<p class=ad>Buy!</div><div id=site-footer><p>Imprint</div>", "T\n\nA text.\n\nMore text."),
        ("<main><script>var a='</p>';</script><style>p{}</style><p>x</main><aside>y</aside>", "x"),
    ],
)
def test_main_text(page, text):
    assert main_text.main_text(page) == text


def test_main_text_of_odd_rows(spark):
    page = "<article><p>A text.</article>"
    pages = spark.createDataFrame([(1, None, "own"), (2, page, "own"), (2, page, "own"), (3, "<p>" + "word " * 200_000, "own")], "page_id int, html string, text string")
    found = main_text.extract_text(pages).orderBy("page_id").collect()
    assert [r.text for r in found] == ["", "A text.", "A text.", ("word " * 200_000).strip()]
    assert main_text.extract_text(pages.limit(0)).count() == 0


def test_forward_equals_sum_over_all_paths():
    rng = np.random.default_rng(6)
    k = hidden_markov.STATES
    model = hidden_markov.StateModel.from_counts(rng.random(k) * 9, rng.random((k, k)) * 9, rng.random((7, k)) * 50)
    places = np.array([3, 1, 6, 2])
    want = sum(
        model.start[p[0]] * model.place[3, p[0]] * np.prod([model.step[a, b] * model.place[x, b] for a, b, x in zip(p, p[1:], places[1:], strict=False)])
        for p in itertools.product(range(k), repeat=4)
    )
    got = np.prod([chance[0] for _, chance in hidden_markov.walk(model, places, np.array([0]), np.array([4]))])
    assert np.isclose(got, want)
    start, step, place = hidden_markov.expected_counts(model, places, np.array([0]), np.array([4]), np.array([True]))
    assert np.isclose(start.sum(), 1) and np.isclose(step.sum(), 3) and np.isclose(place.sum(), 4)


def test_expected_counts_equal_sums_over_all_paths():
    rng = np.random.default_rng(13)
    k = hidden_markov.STATES
    model = hidden_markov.StateModel.from_counts(rng.random(k) * 9, rng.random((k, k)) * 9, rng.random((7, k)) * 50)
    texts = [[3, 1, 6], [2, 2], [5]]
    want = np.zeros(k), np.zeros((k, k)), np.zeros((7, k))
    for text in texts:
        paths = list(itertools.product(range(k), repeat=len(text)))
        chances = np.array([model.start[p[0]] * np.prod(model.place[text, p]) * np.prod(model.step[p[:-1], p[1:]]) for p in paths])
        for path, share in zip(paths, chances / chances.sum(), strict=True):
            want[0][path[0]] += share
            np.add.at(want[1], (path[:-1], path[1:]), share)
            np.add.at(want[2], (text, path), share)
    # As they are stored and read in every round, here from the middle of a batch.
    stored = pa.array([np.array(t, hidden_markov.PLACE).tobytes() for t in [[4] * 9, *texts, [0]]], pa.binary())
    places, starts, sizes = hidden_markov.flat(pa.RecordBatch.from_arrays([stored], ["places"]).slice(1, 3))
    assert sizes.tolist() == [3, 2, 1] and places.tolist() == [3, 1, 6, 2, 2, 5]
    (part,) = hidden_markov.windows(starts, sizes)
    for found, expected in zip(hidden_markov.expected_counts(model, places, *part), want, strict=True):
        assert np.allclose(found, expected)


def test_single_precision_counts_like_double():
    rng = np.random.default_rng(5)
    model = hidden_markov.StateModel.unlike_states(rng.pareto(1.0, 3000) * 100 + 1)
    sizes = np.sort(rng.integers(1, hidden_markov.WINDOW, 200))[::-1]
    part = rng.integers(0, 3000, sizes.sum()), np.cumsum(sizes) - sizes, sizes
    assert all(states.dtype == chance.dtype == np.float32 for states, chance in hidden_markov.walk(model.single(), *part))
    likelihoods: list[float] = []
    counts = [hidden_markov.expected_counts(m, *part, sizes % 2 == 0, likelihoods) for m in (model, model.single())]
    for double, single in zip(*counts, strict=True):
        np.testing.assert_allclose(single, double, rtol=1e-4, atol=1e-5)
    assert likelihoods[1] == pytest.approx(likelihoods[0], rel=1e-6)


def test_language_model_beats_word_frequencies(spark, data_root):
    found = hidden_markov.document_scores(spark, os.path.join(data_root, "sf0.01")).where("held_out").toPandas()
    assert (found.score > found.base_score).mean() > 0.95


def test_counts_and_base_scores_match_brute_force(spark):
    texts = [None, "", " \t", "A b a", "a b", "new words only", "b " * 3000, "b"]
    rows = [(i, t, i != 5) for i, t in enumerate(texts)] + [(7, "other new text", False), (None, "a", True), (7, "b", True)]
    counts = Counter(w for _, t, learn in rows if learn for w in [*(t or "").lower().split(), "\n"])
    total = sum(counts.values())
    want = []
    for i, text, _ in rows:
        tokens = [*(text or "").lower().split(), "\n"]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        want.append((i or -1, len(tokens), sum(w in counts for w in tokens), total, round(base, 6)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = hidden_markov.score_texts(docs).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == sorted(want)
    assert all(np.isfinite(r.score) and r.score < 0 for r in found)
    assert hidden_markov.score_texts(docs.limit(0)).count() == 0


def test_every_round_learns_from_all_texts(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(hidden_markov, "train_once", lambda texts, model: (sizes.append(texts.count()) or model, 0.0))
    hidden_markov.score_texts(spark.range(4500).selectExpr("id AS doc_id", "'a b' AS text", "true AS learn"))
    assert set(sizes) == {4500}


def test_token_shards_round_trip(spark, odd_docs):
    tiktoken = pytest.importorskip("tiktoken")
    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.RANKS_FILE), f"{new_work_dir(spark, 'shards')}/out"
    found = token_shards.write_shards(odd_docs.coalesce(1), folder, path, key=3, length=64, per_shard=50).orderBy("place").toPandas()
    assert found.place.tolist() == list(range(len(found)))
    order = token_shards.Permutation(len(found), 3)(np.arange(len(found)))
    rows = token_shards.read_sequences(folder, 0, len(found), 64, 50)[order]
    tokens = np.concatenate([r[:n] for r, n in zip(rows, found.n_tokens.to_numpy()[order], strict=True)])
    coder = tiktoken.Encoding("t", pat_str=token_shards.SPLIT, mergeable_ranks=token_shards.read_ranks(path), special_tokens={})
    texts = [coder.decode(part[:-1].tolist()) for part in np.split(tokens, np.flatnonzero(tokens == 50256) + 1)[:-1]]
    assert sorted(texts) == sorted(r.text or "" for r in odd_docs.collect())
    assert (token_shards.read_sequences(folder, 45, 10, 64, 50) == token_shards.read_sequences(folder, 0, 55, 64, 50)[45:]).all()


def test_shuffled_sequences_are_dropped_between_rounds(spark, odd_docs, tmp_path):
    pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.RANKS_FILE)
    left = Path(spark._jvm.java.lang.System.getProperty("java.io.tmpdir"))

    def shuffled() -> set[Path]:
        return set(left.glob("blockmgr-*/*/shuffle_*.data"))

    before = shuffled()
    found = token_shards.write_shards(odd_docs, f"{tmp_path}/out", path, length=64, per_shard=50)
    assert found.count() == found.select("place").distinct().count() > 50 * token_shards.ROUNDS
    assert sum(f.stat().st_size for f in shuffled() - before if f.exists()) < 0.1 * sum(f.stat().st_size for f in (tmp_path / "out").iterdir())


def test_licence_notices(spark):
    model = licences.train([" ".join(words(i, 30)) for i in range(300)])
    texts = ["Released under the MIT License.", None, "", "He lost his driving licence.", " ".join(words(3, 900)) + "\nLicensed under the Apache License, Version 2.0.\nmore"]
    found = licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).where("confirmed").collect()
    assert {(r.doc_id, r.family) for r in found} == {(0, "MIT"), (4, "Apache")}
    assert all(texts[r.doc_id][r.start : r.end] == r.passage for r in found)


def test_wrapped_and_short_licence_notices():
    model = licences.train([" ".join(words(i, 30)) for i in range(300)])
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software."""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    for text, family in ((mit, "MIT"), (gpl, "GPL"), ("Distributed under GPLv3", "GPL")):
        found = list(model.find(f"Some title\n\n{text}\n\nmore"))
        assert [(start, end, name) for start, end, name, *_ in found] == [(12, 12 + len(text), family)]
        assert found[0][-1] >= licences.CONFIRMED


def test_families_that_share_words():
    model = licences.train([" ".join(words(i, 30)) for i in range(300)])
    header = """This {} is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    texts = {
        header.format("program", ""): "GPL",
        header.format("library", "Lesser "): "LGPL",
        header.format("program", "Lesser "): "LGPL",
        header.format("program", "Affero "): "AGPL",
        "Text is available under the Creative Commons Attribution-ShareAlike License": "CC-BY-SA",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY",
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-only": "GPL",
        "# SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL",
        "SPDX-License-Identifier: Apache-2.0": "Apache",
    }
    assert {text: [family for _, _, family, *_ in model.find(text)] for text in texts} == {text: [family] for text, family in texts.items()}


def test_notices_of_unlisted_licences():
    model = licences.train([" ".join(words(i, 30)) for i in range(300)])
    texts = {
        "Licensed under the Artistic License.": ["unknown"],
        "Made available under the terms of the Eclipse Public License 2.0": ["unknown"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.": ["unknown"],
        "Released under the MIT License.": ["MIT"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL"],
        "He lost his driving licence.": [],
    }
    assert {text: [family for _, _, family, *_ in model.find(text)] for text in texts} == texts


def test_digests_of_document_tokens(spark, data_root):
    row = bpe.document_tokens(spark, os.path.join(data_root, "odd" if os.path.isdir(os.path.join(data_root, "odd")) else "sf0.001")).where("n_tokens = 0").first()
    assert row is None or row.ids_sha256 == hashlib.sha256(b"").hexdigest()
