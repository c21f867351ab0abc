"""Merkle manifests, web archives and spelling variants against brute force and round trips.

All texts are made up for these tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F
from tests.llm.test_operators import odd_docs

from pacepark.llm import manifest, spelling, warc
from pacepark.session import new_work_dir

__all__ = ["odd_docs"]


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_manifest_of_odd_rows(spark, odd_docs):
    fields = ["doc_id", "text", "source"]
    found = manifest.build(odd_docs, fields, also={"digest": F.col("digest")}).collect()
    rows = odd_docs.collect()
    leaves = {s: sorted((r.doc_id, sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.text, r.source)))) for r in rows if r.source == s) for s in (None, "s1", "s2")}
    subroots = [top([leaf for _, leaf in of]) for of in leaves.values()]
    assert {(r.subroot, r.root, r.digest) for r in found} == {(s, top(subroots), "own") for s in subroots}
    assert sorted((r.doc_id, r.leaf) for r in found) == sorted(itertools.chain(*leaves.values()))
    assert manifest.build(odd_docs.limit(0), fields).count() == 0


@pytest.mark.parametrize("rows", [1, 3, 4, 28])
def test_proofs_lead_to_the_root_unless_a_row_changed(spark, rows, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK", 9)
    docs = spark.range(rows).selectExpr("id AS doc_id", "'s' AS source", "repeat('a', cast(id AS int)) AS text")
    found = manifest.build(docs, ["text"], also={"changed": manifest.leaf_digest([F.concat("text", F.lit("b"))])})
    checked = found.select("root", manifest.fold("leaf", "proof").alias("same"), manifest.fold("changed", "proof").alias("other")).collect()
    assert len(checked) == rows and all(r.same == r.root != r.other for r in checked)


PAGES = "key long, url string, payload binary"


def test_archives_give_back_every_payload(spark):
    long = random.Random(2).randbytes(70_000)
    payloads = {1: b"", 2: None, 3: long, 4: b"WARC/1.1\r\n\r\n", 5: long, 6: "é\r\n".encode(), 7: long + b"!", None: long}
    made = [(k, f"https://example.org/{k} \r\nX: y", None if p is None else bytearray(p)) for k, p in payloads.items()]
    folder = f"{new_work_dir(spark, 'warc')}/out"
    entries = warc.write_archives(spark.createDataFrame([*made, made[2]], PAGES), folder, chunk_bytes=1000).collect()
    chunks = warc.read_archives(spark, folder, chunk_bytes=999).collect()
    assert all(len(c.data) <= 999 for c in chunks)
    read: dict = {}
    for c in sorted(chunks, key=lambda c: c.chunk):
        read.setdefault(c.record_id, {}).setdefault(c.chunk, c)
    assert len(entries) == 9 and len(read) == 8
    for key, payload in payloads.items():
        parts = list(read[f"urn:page:{'' if key is None else key}"].values())
        last, whole = parts[-1], payload or b""
        assert last.is_last and last.declared_bytes == len(whole)
        assert last.declared_digest == base64.b32encode(hashlib.sha1(whole).digest()).decode()
        if key in (2, 5):
            assert (last.record_type, last.refers_to, last.bytes_so_far) == ("revisit", f"urn:page:{1 if key == 2 else 3}", 0)
        else:
            assert b"".join(p.data for p in parts) == whole
            assert (last.record_type, last.bytes_so_far, last.digest_so_far) == ("response", len(whole), last.declared_digest)
    entry = next(e for e in entries if e.record_id == "urn:page:6")
    with open(os.path.join(folder, entry.archive), "rb") as file:
        file.seek(entry.offset)
        assert gzip.decompress(file.read(entry.length)).endswith("\r\n\r\né\r\n\r\n\r\n".encode())


def test_archives_of_nothing_and_of_small_payloads(spark):
    folder = f"{new_work_dir(spark, 'warc')}/out"
    pages = spark.createDataFrame([(2, None, bytearray(b"ab")), (1, "u", bytearray(b"ab")), (3, "u", bytearray(b"abc")), (4, "u", bytearray(b"abc"))], PAGES)
    assert warc.write_archives(pages.limit(0), folder).count() == 0 == warc.read_archives(spark, folder).count()
    kinds = {e.record_id[-1]: e.record_type for e in warc.write_archives(pages, folder, least_bytes=3).collect()}
    assert kinds == {"1": "response", "2": "response", "3": "response", "4": "revisit"}


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(b))
    return a != b and len(a) - len(b) < 2 and a[same + 1 :] == b[same + (len(a) == len(b)) :]


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "DEPTH", 8)
    rng = random.Random(4)
    words = {"".join(rng.choices("aabé", k=rng.choice([1, 2, 3, 4, 5, 6]))) for _ in range(400)}
    for length in (6, 7, 8, 9, 10, 300):
        base = "".join(rng.choices("ab", k=length))
        words |= {base, base + "a", base[1:], base[:4] + "c" + base[5:], base[:2] + "é" + base[2:], "a" * length}
    found = spelling.neighbours(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    want = {(a, b) for a in words for b in words if one_edit(a, b)}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_variants_follow_commoner_forms(spark, odd_docs):
    texts = ["Example " * 300, "exampel exampl " * 2, "exampl " * 20, "examplé " * 20, "Éxamples Éxamples éxamples once-only", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.word: tuple(r)[1:] for r in spelling.variants(docs, shortest=6).collect()}
    assert found == {
        "example": (None, "example", 300, 2, None), "examplé": ("example", "example", 20, 2, 300),
        "exampl": ("example", "example", 22, 3, 300), "exampel": ("exampl", "example", 2, 1, 22), "Éxamples": (None, "Éxamples", 2, 0, None),
    }
    assert [r.word for r in spelling.variants(odd_docs, shortest=6).collect()] == []
    assert spelling.variants(docs.limit(0)).count() == 0
