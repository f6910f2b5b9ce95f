"""Operators over documents, each against a plain version or a law its result keeps."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import ngram_model
from ledgerline.llm.cuckoo import CuckooFilter
from ledgerline.llm.decontamination import contained_items
from ledgerline.llm.licenses import license_statements
from ledgerline.llm.line_dedup import LineIndex, deduplicate_lines
from ledgerline.llm.mixing import mix_sources, temperature_weights
from ledgerline.llm.ngram_model import train as train_ngrams
from ledgerline.llm.quality import quality_verdicts
from ledgerline.llm.sharding import shard_by_bytes
from ledgerline.llm.token_counts import pieces, token_counts
from ledgerline.llm.toxicity import BlockMaxIndex, toxicity_scores
from ledgerline.llm.toxicity import train as train_toxicity
from tests.llm.conftest import sentence
from tests.llm.test_simhash import LOWER

SPACE = " \t\n\r\x0b\x0c"


def plain_clean(rows) -> dict:
    """Lines of each document after removing those that a smaller id holds."""
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for doc_id, text in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc_id)
    stays = lambda doc_id, line: doc_id is None or len(key(line)) < 10 or min(holders[key(line)]) == doc_id
    return {doc_id: "\n".join(line for line in (text or "").split("\n") if stays(doc_id, line)) for doc_id, text in rows}


def test_line_dedup_matches_plain_version(docs, no_docs):
    want = plain_clean([(r.doc_id, r.text) for r in docs.collect()])
    found = deduplicate_lines(docs).collect()
    assert len(found) == docs.count()
    assert all(r.text == want[r.doc_id] for r in found)
    assert sum(r.n_dropped for r in found) > 0
    assert deduplicate_lines(no_docs).collect() == []


def test_removed_documents_give_their_lines_back(spark, docs, scratch):
    index = LineIndex(spark, scratch)
    some = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    index.add(some.where("doc_id % 2 = 1"))
    index.add(some.where("doc_id % 2 = 0"))
    index.remove(some.where("doc_id in (0, 9)"))
    left = some.where("doc_id not in (0, 9)")
    want = plain_clean([(r.doc_id, r.text) for r in left.collect()])
    assert {r.doc_id: r.text for r in index.clean(left).collect()} == want
    index.add(some.where("doc_id in (0, 9)"))
    want = plain_clean([(r.doc_id, r.text) for r in some.collect()])
    assert {r.doc_id: r.text for r in index.clean(some).collect()} == want


def test_cuckoo_filter_keeps_what_was_not_removed():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(20_000)]
    own = CuckooFilter(len(keys))
    own.insert(keys[:10_000])
    assert own.has(keys[:10_000]).all() and own.has(keys[10_000:]).mean() < 0.01
    own.remove(keys[:5_000])
    own = CuckooFilter(table=own.to_bytes())
    assert own.has(keys[5_000:10_000]).all() and own.has(keys[:5_000]).mean() < 0.01


def test_token_counts_match_the_tokenizer(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = Counter((r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False))) for r in docs.collect())
    found = token_counts(docs, path).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == want
    assert all(r.over_limit == (r.n_tokens > 1024) for r in found)
    assert token_counts(no_docs, path).collect() == []


def test_token_counts_of_texts_with_odd_spaces(spark, capsys):
    # Made-up texts: spaces at the ends and beside other white space, a special string, nulls and repeated rows.
    texts = [" a", "a ", " ", "  ", "  a b", "a  b c", "a \n b\n\nc d", "a\xa0 b", "no_space", "", None, "to <|endoftext|> end", "a b", "a b"]
    docs = spark.createDataFrame([(i // 2 or None, text) for i, text in enumerate(texts)], "doc_id int, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    counts = token_counts(docs, path)
    want = Counter((r.doc_id, len(tokenizer.encode(r.text or "", add_special_tokens=False))) for r in docs.collect())
    assert Counter((r.doc_id, r.n_tokens) for r in counts.collect()) == want
    assert pieces("a b b") == ("a", ["b", "b"]) and pieces("  a b ") == ("  a", ["b", ""])
    counts.explain()
    assert "MapInPandas" not in capsys.readouterr().out


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_have_equal_bytes_and_gapless_slots(docs, shards):
    found = shard_by_bytes(docs, shards).collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in docs.collect())
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        assert r.size == len((r.text or "").encode()) + 1
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r.size for r in found)
    assert all(abs(sizes[s] - sum(sizes.values()) / shards) <= largest for s in range(shards))


def test_frequent_key_spreads_over_shards(spark, no_docs):
    same_id = spark.createDataFrame([(5, sentence(i, 20)) for i in range(400)], "doc_id bigint, text string")
    sizes = [r["sum(size)"] for r in shard_by_bytes(same_id, 4).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 4 and max(sizes) < 1.05 * min(sizes)
    assert shard_by_bytes(no_docs).collect() == []


def test_quality_measures_and_verdicts(docs, no_docs):
    found = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    for r in docs.collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        own = found[r.doc_id]
        assert (own.n_words, own.word_chars, own.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (own.n_dup_lines, own.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert own.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert not any(r.kept and r.base_failed for r in found.values())
    assert found[20].kept and not found[12].kept and not found[4].kept
    assert quality_verdicts(no_docs).collect() == []


def test_ngram_probabilities_sum_to_one_and_know_the_language(docs):
    import numpy as np

    model = train_ngrams(docs)
    for context in (" kal", "zzzz", "ren "):
        start = sum(ord(c) << 12 * (4 - i) for i, c in enumerate(context))
        assert model.probability(np.arange(start, start + 4096, dtype=np.uint64)).sum() == pytest.approx(1, abs=0.02)
    assert model.log_perplexity(sentence(999, 50)) < model.log_perplexity("XJ9# QQQ zw{} ~~" * 10) / 2


def test_rare_ngrams_count_wherever_they_are_looked_up(docs, monkeypatch):
    want = {(r.doc_id, r.log_perplexity, r.kept) for r in quality_verdicts(docs).collect()}
    # So large a share leaves nearly all n-grams to the table, as a very large corpus would.
    monkeypatch.setattr(ngram_model, "HELD_SHARE", 2**-9)
    assert {(r.doc_id, r.log_perplexity, r.kept) for r in quality_verdicts(docs).collect()} == want


def test_contained_items(spark, docs, no_docs):
    item = sentence(7, 30)
    almost = " ".join(item.split()[:26])
    half = " ".join(item.split()[:15])
    texts = [(1, f"{sentence(8, 5000)} {item.upper()} {sentence(9, 50)}"), (2, f"x\n{almost}\ty"), (3, half), (4, None), (5, ""), (None, item), (1, "again")]
    items = spark.createDataFrame([(10, item), (11, "too short"), (12, None), (13, sentence(10, 20)), (10, item)], "item_id bigint, text string")
    found = contained_items(spark.createDataFrame(texts, "doc_id bigint, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, round(r.containment, 3)) for r in found) == [(1, 10, 1.0), (2, 10, round(22 / 26, 3))]
    assert contained_items(docs, items.limit(0)).collect() == contained_items(no_docs, items).collect() == []


def test_items_of_any_length_match_a_plain_search(spark):
    draw = random.Random(8)
    texts = [draw.choices(["one", "two", "three", "four"], k=draw.randint(0, 60)) for _ in range(40)]
    items = [draw.choices(["one", "two", "three", "four"], k=n) if n % 3 else texts[n][: n + 1] for n in range(1, 21)]

    def cut(listed: list[str], size: int) -> set[tuple]:
        return {tuple(listed[i : i + size]) for i in range(len(listed) - size + 1)}

    want = set()
    for number, item in enumerate(items):
        size = min(5, len(item))
        wanted = cut(item, size) if item else set()
        want |= {(i, number) for i, text in enumerate(texts) if wanted and len(wanted & cut(text, size)) >= 0.8 * len(wanted) - 1e-9}
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = contained_items(rows, spark.createDataFrame([(n, "\t".join(t).upper()) for n, t in enumerate(items)], "item_id bigint, text string")).collect()
    assert len(found) == len(want) and {(r.doc_id, r.item_id) for r in found} == want
    assert {len(items[n]) for _, n in want} >= {1, 2, 4}


def test_block_max_search_is_exact():
    import numpy as np

    random = np.random.default_rng(3)
    vectors = []
    for _ in range(700):
        terms = tuple(sorted(random.choice(40, random.integers(0, 6), replace=False).tolist()))
        weights = random.random(len(terms)) + 0.1
        vectors.append((terms, weights / np.linalg.norm(weights) if terms else weights))
    dense = np.zeros((700, 40))
    for i, (terms, weights) in enumerate(vectors):
        dense[i, list(terms)] = weights
    index = BlockMaxIndex(vectors)
    for i in range(0, 700, 23):
        best = np.sort(dense @ dense[i])[::-1][:15]
        assert np.allclose(index.nearest(*vectors[i])[1], best[best > 0])


def test_toxicity_is_learnt_from_examples(spark, no_docs):
    # The insult "grobian" is made up to stand for toxic words.
    texts = [(i, f"{sentence(i, 40)}{' Grobian,' if i % 4 == 0 else ''} {sentence(i + 5000, 20)}") for i in range(400)]
    table = spark.createDataFrame([*texts, (900, None), (901, ""), (None, "grobian")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(300, None), (None, 1)], "doc_id bigint, toxic int")
    model = train_toxicity(table, labels)
    scores = {r.doc_id: r for r in toxicity_scores(table, model).collect()}
    assert len(scores) == 403
    assert all((scores[i].score >= 0.7) == (i % 4 == 0) for i in range(400))
    assert scores[None].score >= 0.7 and scores[900].score == scores[901].score < 0.2
    assert "grobian" in scores[200].terms and scores[200].nearest
    assert toxicity_scores(no_docs, train_toxicity(no_docs, labels)).collect() == []


def test_only_near_copies_of_one_label_are_merged(spark):
    # Made-up texts; all share the words with the smallest hashes of the first.
    base = sentence(1, 60)
    hashes = spark.createDataFrame([(w,) for w in set(base.split())], "w string").selectExpr("w", "xxhash64(w) h").orderBy("h").limit(3)
    shared = " ".join(r.w for r in hashes.collect())
    fits = f"{shared} {' '.join(w for w in base.split() if w not in shared.split())}"
    words = fits.split()
    texts = [(1, fits, 0), (2, fits, 1), (3, f"{fits} {words[-1]}", 0), (4, " ".join(words[:12]), 0), (5, " ".join(words[:3] + words[30:45]), 1)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    assert sorted(train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")).ids) == [1, 2, 4, 5]


def test_weights_meet_their_targets():
    _, weights, repeats = temperature_weights([1000, 100, 10], max_repeats=3)
    assert max(repeats) == pytest.approx(3, abs=1e-3) and min(repeats) == pytest.approx(1) and weights == sorted(weights, reverse=True)
    exponent, weights, _ = temperature_weights([1000, 100, 10], min_entropy=0.9)
    assert 0 < exponent < 1 and weights[0] < 1000 / 1110
    assert temperature_weights([5, 5])[0] == pytest.approx(0) and temperature_weights([]) == (1.0, [], [])


def test_many_sources_are_weighted_quickly():
    exponent, weights, repeats = temperature_weights(list(range(1, 100_001)))
    assert 0 < exponent < 1 and abs(sum(weights) - 1) < 1e-9 and max(repeats) <= 2 + 1e-6


def test_columns_named_like_helpers_stay(spark):
    rows = spark.createDataFrame([(1, "a b", "x", 7), (2, "c", "y", 8)], "doc_id bigint, text string, source string, passes int")
    assert {(r.doc_id, r.passes) for r in mix_sources(rows.withColumn("plan_source", F.lit(1))).collect()} == {(1, 7), (2, 8)}


def test_mixture_repeats_small_sources_and_loses_nothing(spark, docs, no_docs):
    texts = [(i, sentence(i, 50), "large" if i < 900 else None) for i in range(1000)]
    mixed = mix_sources(spark.createDataFrame(texts, "doc_id bigint, text string, source string"), max_repeats=1.5).collect()
    counts = Counter(r.doc_id for r in mixed)
    assert set(counts) == set(range(1000)) and all(counts[i] == 1 for i in range(900))
    assert 148 <= sum(counts[i] for i in range(900, 1000)) <= 150
    assert {r.doc_id for r in mix_sources(docs).collect()} == {r.doc_id for r in docs.collect()}
    assert mix_sources(no_docs).collect() == []


def test_license_statements(spark, docs, no_docs):
    texts = [
        (1, f"{sentence(1, 40)}\nLicensed under the Apache License, Version 2.0."),
        (2, f"Released under the MIT License. {sentence(2, 5)}\n{sentence(3, 40)}"),
        (3, "The general public was under the terms of the weather"),
        (4, "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
        (5, None),
        (6, ""),
    ]
    found = license_statements(spark.createDataFrame(texts, "doc_id bigint, text string").union(docs.where("doc_id > 19").select("doc_id", "text"))).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found if r.family != "unknown"} >= {(1, 1, "Apache-2.0"), (2, 0, "MIT")}
    assert {r.doc_id for r in found} <= {1, 2, 4}
    assert license_statements(no_docs).collect() == []


def test_wrapped_license_notices(spark):
    gpl = [
        "This program is free software: you can redistribute it and/or modify",
        "it under the terms of the GNU General Public License as published by",
        "the Free Software Foundation, either version 3 of the License, or",
        "(at your option) any later version.",
    ]
    bsd = [
        "Redistribution and use in source and binary forms, with or without",
        "modification, are permitted provided that the following conditions",
        "are met:",
    ]
    texts = [
        (1, "\n".join(["/*", " * A tool.", " *", *(f" * {line}" for line in gpl), " */", "int x;"])),
        (2, "\n".join(["Copyright the authors", "", *bsd])),
        (3, "\n".join(f"// {line}" for line in gpl)),
        (4, f"{sentence(1, 3000)} {' '.join(bsd)} {sentence(2, 3000)}"),
    ]
    found = license_statements(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found if r.family != "unknown"} == {(1, 3, "GPL"), (2, 2, "BSD"), (3, 0, "GPL"), (4, 0, "BSD")}
