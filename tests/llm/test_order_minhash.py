from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.order_minhash import _FACTORS, _mixed, fingerprint, fingerprints, likeness, numbered_shingles
from tests.llm.conftest import sentence


def alike(a: str | None, b: str | None) -> float:
    return float((np.frombuffer(fingerprint(a), ">u2") == np.frombuffer(fingerprint(b), ">u2")).mean())


def plain_fingerprint(text: str, size: int = 8, sketches: int = 64, tuple_size: int = 2) -> bytes:
    """The same sketches from sorted lists; shingle hashes are taken as given."""
    hashes = [int(h) for h in numbered_shingles(text, size)]
    out = b""
    for factor in _FACTORS[:sketches]:
        chosen = sorted((h * int(factor) % 2**32, place) for place, h in enumerate(hashes))[:tuple_size]
        digest = np.ones(1, np.uint64)
        for value, _ in sorted(chosen, key=lambda pair: pair[1]):
            digest = _mixed((digest << np.uint64(32)) + np.uint64(value))
        out += (int(digest[0]) >> 48).to_bytes(2, "big")
    return out


def test_sketches_match_brute_force():
    for text in ("a", "ab", "eightchr", "ninechars", "aaaaaaaaaaaaaaaaaaaa", sentence(1, 40), sentence(2, 4000)):
        assert fingerprint(text) == plain_fingerprint(text)


def test_equal_shingles_are_told_apart_by_their_number():
    text = "abcabcabcXabcabc"
    shingles = [text[i : i + 3] for i in range(len(text) - 2)]
    numbered = [(s, shingles[:i].count(s)) for i, s in enumerate(shingles)]
    hashes = numbered_shingles(text, 3).tolist()
    assert len(set(hashes)) == len(set(numbered)) == len(hashes)
    # A number depends only on what came before, so a longer text keeps the hashes.
    assert numbered_shingles(text + text, 3).tolist()[: len(hashes)] == hashes
    assert len(set(numbered_shingles("a" * 50, 3).tolist())) == 48


def test_likeness_falls_with_edits_and_with_moved_passages():
    draw = random.Random(4)
    words = sentence(3, 600).split()
    for changed, low, high in ((0, 1, 1), (6, 0.6, 1), (60, 0.1, 0.7), (600, 0, 0.1)):
        edited = list(words)
        for at in draw.sample(range(600), changed):
            edited[at] = "".join(draw.choices("vwxyz", k=6))
        assert low <= alike(" ".join(words), " ".join(edited)) <= high
    # The same shingles, but paragraphs in reverse order.
    paragraphs = [" ".join(words[i : i + 20]) for i in range(0, 600, 20)]
    assert alike("\n".join(paragraphs), "\n".join(paragraphs[::-1])) < 0.65


def test_every_document_gets_a_fingerprint(docs, no_docs):
    rows = fingerprints(docs.withColumn("copy", F.upper("text")), {"text": "fingerprint", "copy": "other"}).select("*", likeness(F.col("fingerprint"), F.col("other")).alias("like")).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == docs.count() and {"lang", "shard", "epoch"} <= set(rows[0].asDict())
    for r in rows:
        text = texts[r.doc_id] or ""
        assert bytes(r.fingerprint) == fingerprint(text) and bytes(r.other) == fingerprint(text.upper())
        assert r.like == alike(text, text.upper())
    assert alike(None, "") == 1 and alike("", "a") < 0.1
    assert fingerprints(no_docs, {"text": "fingerprint"}).collect() == []
