"""Stretches of text that repeat themselves over and over, found exactly and whole."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.common import bound_batches

MIN_RUN_WORDS = 12

Run = tuple[int, int, int]

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def numbered(words: Sequence) -> np.ndarray:
    """Every word as a number, equal words as equal ones."""
    numbers = defaultdict(count().__next__)
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def repeats(codes: np.ndarray, width: int) -> bool:
    """False only if no ``width`` codes in a row occur twice; hashes that collide merely cost time."""
    if len(codes) <= width:
        return False
    hashes = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(hashes)].astype(np.uint64)
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def suffix_links(codes: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Neighbours in suffix order with at least ``least`` codes in common: ``(common, a, b)``, longest first.

    Suffixes are ranked by their first 1, 2, 4, ... codes until all differ.
    The ranks of every width then give the common prefixes without comparing
    codes one by one.
    """
    n = len(codes)
    ranks, width = [np.append(codes, -1)], 1
    while True:
        last = ranks[-1]
        beyond = np.full(n, -1, np.int64)
        beyond[: max(0, n - width)] = last[width:n]
        values, ranked = np.unique(last[:n] * (n + 1) + beyond + 1, return_inverse=True)
        ranks.append(np.append(ranked, -1))
        width *= 2
        if len(values) == n:
            break
    order = np.argsort(ranks.pop()[:n])
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step = (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
        common += step
        a += step
        b += step
    linked = np.flatnonzero(common >= least)
    linked = linked[np.argsort(-common[linked], kind="stable")]
    yield from zip(common[linked].tolist(), order[linked].tolist(), order[linked + 1].tolist())


def periodic_runs(words: Sequence, min_words: int = MIN_RUN_WORDS) -> list[Run]:
    """All runs of a word sequence as ``(start, length, period)``, by start, then period.

    A run is a stretch of at least ``min_words`` words and two periods that no
    neighbouring word extends; its period is the smallest one.

    Suffixes are united into classes by decreasing common prefix, as Kruskal's
    algorithm unites nodes. A class is an ordered set of positions, and the
    smaller one moves into the larger. Two positions that become neighbours
    there, no further apart than their common prefix is long, start a stretch
    that repeats at that distance. A run shares at least half of ``min_words``
    with itself one period on, so shorter prefixes are never looked at, and
    texts without such repeats are done after one pass.
    """
    least = (min_words + 1) // 2
    codes = numbered(words)
    if not repeats(codes, least):
        return []
    plain = codes.tolist()
    classes: dict[int, list[int]] = {}
    periods: dict[tuple[int, int], int] = {}
    for common, a, b in suffix_links(codes, least):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        if len(large) == 1:
            classes[large[0]] = large
        moved = None
        for position in small:
            at = bisect_left(large, position)
            # Positions that moved together were neighbours before.
            before = [(large[at - 1], position)] if at and large[at - 1] != moved else []
            after = [(position, large[at])] if at < len(large) else []
            large.insert(at, position)
            classes[position] = large
            moved = position
            for first, second in before + after:
                period = second - first
                # Only the leftmost start counts; the others lie inside the same run.
                if period <= common and period + common >= min_words and (first == 0 or plain[first - 1] != plain[second - 1]):
                    stretch = (first, period + common)
                    periods[stretch] = min(period, periods.get(stretch, period))
    return sorted((start, length, period) for (start, length), period in periods.items())


def collapsed(words: Sequence, runs: list[Run]) -> Sequence:
    """The words without those that lie in a run after its first period."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def find_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """The runs of every document and its text with each run cut down to one period.

    Returns ``(doc_id, runs, collapsed)`` for every row of ``docs``: ``runs`` as
    an array of ``start, length, period`` in words, counted from 0, and the
    remaining words joined by single spaces. Words are separated by ASCII white
    space and compared exactly. Null, empty and blank texts have no runs and an
    empty ``collapsed``; other columns of ``docs`` are ignored, null and repeated
    ids keep their rows, and an empty table gives an empty table. A text is
    handled by one task, which holds some 20 numbers per word.
    """
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, kept = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                runs = periodic_runs(words, min_words)
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                kept.append(b" ".join(collapsed(words, runs)).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, _RUNS), pa.array(kept, pa.string())], names=["doc_id", "runs", "collapsed"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
