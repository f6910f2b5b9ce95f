from __future__ import annotations

import random

import pytest

from ledgerline.llm.periodic_runs import collapsed, find_runs, periodic_runs


def plain_runs(words, least: int) -> list[tuple[int, int, int]]:
    """Every run by trying all periods and starts."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, 2 * period) and end > start:
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_match_brute_force(least):
    draw = random.Random(least)
    for letters in (1, 2, 3, 6):
        for size in (0, 1, 2, 7, 12, 13, 40, 150):
            for _ in range(12):
                words = draw.choices("abcdef"[:letters], k=size)
                if draw.random() < 0.5 and size > 20:
                    at, period = draw.randrange(size), draw.randint(1, 9)
                    words = words[:at] + [words[(at + i % period) % size] for i in range(size - at)]
                assert periodic_runs(words, least) == plain_runs(words, least), words


def test_a_repeated_phrase_is_kept_once():
    words = "so it goes " * 5 + "until the end"
    assert periodic_runs(words.split()) == [(0, 15, 3)]
    assert collapsed(words.split(), [(0, 15, 3)]) == "so it goes until the end".split()
    # Overlapping runs drop every word that any of them repeats.
    assert collapsed(list("abababcbcbc"), [(0, 6, 2), (5, 6, 2)]) == list("abc")


def test_every_document_gets_its_runs(docs):
    rows = sorted(((r.text or "").encode() for r in docs.select("text").collect()))
    found = find_runs(docs)
    assert found.columns == ["doc_id", "runs", "collapsed"]
    got = found.collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r.doc_id) for r in docs.select("doc_id").collect())
    by_id = {r.doc_id: r for r in docs.select("doc_id", "text").collect()}
    for r in got:
        words = (by_id[r.doc_id].text or "").encode().split()
        assert len(words) > 5000 or [tuple(x) for x in r.runs] == plain_runs(words, 12)
        assert r.runs or r.collapsed.encode() == b" ".join(words)
    assert any(r.runs for r in got) and len(rows) == len(got)


def test_a_long_text_of_one_word(spark):
    one = spark.createDataFrame([(1, "again " * 100_000)], "doc_id bigint, text string")
    assert find_runs(one).collect() == [(1, [(0, 100_000, 1)], "again")]


def test_no_documents(no_docs):
    assert find_runs(no_docs).collect() == []
