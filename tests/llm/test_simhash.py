from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from ledgerline.llm.components import connected_components
from ledgerline.llm.simhash import fingerprint, near_duplicates, near_fingerprints

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(nodes: list[int], linked) -> dict[int, int]:
    """Smallest reachable node of every node, by brute force."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprints_and_groups_match_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows if r.doc_id is not None}
    assert all(fingerprint(r.text) == plain_fingerprint(r.text) for r in rows)
    root = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id == 0
        else:
            assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", root[r.doc_id])


@pytest.mark.parametrize("max_bits", range(6))
def test_every_near_pair_is_found_once(spark, max_bits):
    random = np.random.default_rng(max_bits)
    base = random.integers(-(2**63), 2**63 - 1, 12)
    flipped = [int(b) for b in base] + [int(b ^ np.bitwise_or.reduce(np.int64(1) << random.choice(64, k, replace=False).astype(np.int64))) for b in base for k in range(1, 8)]
    prints = sorted(set(flipped))
    want = sorted((a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    assert sorted(map(tuple, near_fingerprints(table, max_bits).collect())) == want


def test_neighbourhoods_of_fingerprints_are_not_broadcast(spark, capsys):
    near_fingerprints(spark.range(100).withColumnRenamed("id", "fingerprint")).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_tables_of_documents_are_not_broadcast(docs, capsys):
    near_duplicates(docs).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") >= 3 and "Broadcast" not in plan


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(205, 203), (203, 205), (7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 130), 100), 205: 203}


def test_no_documents(no_docs):
    assert near_duplicates(no_docs).collect() == []
