"""Document fingerprints that tell small edits from reordered text, by Order MinHash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import bound_batches

SHINGLE_CHARS = 8
SKETCHES = 64
TUPLE_SIZE = 2

# Shingles whose hashes are looked at together; bounds the memory of long texts.
STRETCH = 8192


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# One odd factor per sketch puts the same hashes into another order.
_FACTORS = (_mixed(np.arange(1, 1025, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def numbered_shingles(text: str, size: int = SHINGLE_CHARS) -> np.ndarray:
    """32-bit hashes of all substrings of ``size`` characters, each with the number of times it came before.

    A shorter text is one shingle; an empty one has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if not len(codes):
        return np.empty(0, np.uint32)
    size = min(size, len(codes))
    count = len(codes) - size + 1
    hashes = codes[:count].copy()
    for i in range(1, size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += codes[i : i + count]
    hashes = _mixed(hashes)
    # Places fill the lowest bits, so one plain sort brings equal shingles together in text order.
    low = np.uint64((1 << count.bit_length()) - 1)
    ranked = np.sort(hashes & ~low | np.arange(count, dtype=np.uint64))
    again = np.flatnonzero((ranked[1:] ^ ranked[:-1]) <= low) + 1
    if len(again):
        # Within a stretch of equal shingles, each comes once more than the one before.
        stretch = np.cumsum(np.append(True, np.diff(again) > 1)) - 1
        starts = again[np.append(True, np.diff(again) > 1)]
        seen = again - starts[stretch] + 1
        places = (ranked[again] & low).astype(np.int64)
        hashes[places] = _mixed(hashes[places] + seen.astype(np.uint64))
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _smallest(shingles: np.ndarray, factors: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """For every factor, the ``wanted`` smallest products and their places."""
    rows = np.arange(len(factors))
    values, places = [], []
    for start in range(0, len(shingles), STRETCH):
        products = shingles[None, start : start + STRETCH] * factors[:, None]
        for _ in range(min(wanted, products.shape[1])):
            at = products.argmin(axis=1)
            values.append(products[rows, at])
            places.append(at + start)
            products[rows, at] = 2**32 - 1
    values, places = np.stack(values, axis=1), np.stack(places, axis=1)
    first = values.argsort(axis=1, kind="stable")[:, :wanted]
    return np.take_along_axis(values, first, axis=1), np.take_along_axis(places, first, axis=1)


def fingerprint(text: str | None, shingle_chars: int = SHINGLE_CHARS, sketches: int = SKETCHES, tuple_size: int = TUPLE_SIZE) -> bytes:
    """The Order MinHash of a text: two bytes for each of ``sketches`` sketches.

    A sketch puts all shingles into an order of its own, takes the first
    ``tuple_size`` of them and hashes these in the order in which they stand in
    the text. Two texts agree in a sketch if they have the same shingles
    there, in the same order, so the share of equal sketches falls with the
    edit distance, and also when passages change places.
    """
    shingles = numbered_shingles(text or "", shingle_chars)
    if not len(shingles):
        return bytes(2 * sketches)
    values, places = _smallest(shingles, _FACTORS[:sketches], min(tuple_size, len(shingles)))
    digest = np.ones(sketches, np.uint64)
    for column in np.take_along_axis(values, places.argsort(axis=1), axis=1).T:
        digest = _mixed((digest << np.uint64(32)) + column)
    return (digest >> np.uint64(48)).astype(">u2").tobytes()


def fingerprints(docs: DataFrame, texts: dict[str, str], shingle_chars: int = SHINGLE_CHARS, sketches: int = SKETCHES, tuple_size: int = TUPLE_SIZE) -> DataFrame:
    """Replace text columns by their fingerprints.

    ``texts`` names the columns to read and the binary columns to add; all
    other columns of ``docs`` stay as they are, and the read ones go. Null and
    empty texts share a fingerprint of their own; every row stays, repeated or
    not, and an empty table gives an empty table. Equal texts have equal
    fingerprints wherever they are computed. ``sketches`` is at most 1024.
    """
    if not 1 <= sketches <= len(_FACTORS):
        raise ValueError(f"sketches must lie between 1 and {len(_FACTORS)}")
    bound_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in texts and c not in texts.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array([fingerprint(t.as_py(), shingle_chars, sketches, tuple_size) for t in batch[c]], pa.binary()) for c in texts]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *found], names=[*kept, *texts.values()])

    schema = docs.select(*kept).schema
    for name in texts.values():
        schema = schema.add(name, "binary")
    return docs.select(*kept, *texts).mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal sketches of two fingerprints, 0 to 1; null if either is null."""
    places = F.sequence(F.lit(1), F.octet_length(a), F.lit(2))
    equal = F.filter(places, lambda at: F.substring(a, at, F.lit(2)) == F.substring(b, at, F.lit(2)))
    return F.size(equal) / F.size(places)
