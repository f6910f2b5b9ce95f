"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import bound_batches, read_table, written
from ledgerline.llm.components import connected_components

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text of fewer words than a shingle is one shingle, and a text without
    words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs``, as a signed 64-bit number."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {ids}, fingerprint bigint")


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``(a, b)``, each once, of distinct fingerprints at most ``max_bits`` apart.

    A fingerprint is cut into two 32-bit halves. Of two fingerprints within
    ``max_bits``, either the high halves differ in at most half of those bits,
    or the low halves in fewer. Each half has a table keyed by its value;
    the small Hamming ball around every value is looked up there and the
    matches are checked over all 64 bits. A ball of radius 2 is met half-way,
    one bit from either side, so a fingerprint costs about a hundred
    short rows however many fingerprints there are. ``max_bits`` is 0 to 5.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must lie between 0 and 5")
    high = F.shiftright("fingerprint", 32).cast("int")
    low = F.shiftright(F.shiftleft("fingerprint", 32), 32).cast("int")
    near_high, near_low = max_bits // 2, (max_bits + 1) // 2 - 1
    links = _near_in_half(prints, high, near_high)
    if near_low >= 0:
        # Pairs whose high halves are near were found above already.
        apart = F.bit_count(F.shiftrightunsigned(F.col("a").bitwiseXOR(F.col("b")), 32)) > near_high
        links = links.union(_near_in_half(prints, low, near_low).where(apart))
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def _near_in_half(prints: DataFrame, half, radius: int) -> DataFrame:
    """Candidate pairs whose halves differ in at most ``radius`` (0 to 2) bits, each once."""

    def ball(name: str, flips: int) -> DataFrame:
        masks = [0, *(1 << i if i < 31 else -(1 << 31) for i in range(32))][: 1 + 32 * flips]
        rows = prints.select(F.col("fingerprint").alias(name), half.alias("half"), F.explode(F.array(*map(F.lit, masks))).alias(f"{name}_mask"))
        return rows.withColumn("half", F.col("half").bitwiseXOR(F.col(f"{name}_mask")))

    # Every pair meets under several masks; only one of the meetings counts.
    once = (F.col("a_mask") == 0) | ((F.col("b_mask") != 0) & (F.col("a_mask") < F.col("b_mask")))
    # A ball has up to 33 rows for each one stored, which size estimates leave
    # out; without the hint Spark would broadcast balls far too large for that.
    return ball("a", radius // 2).join(ball("b", (radius + 1) // 2).hint("merge"), "half").where(once & (F.col("a") < F.col("b"))).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``(doc_id, fingerprint, component_id)`` for every row of ``docs``:
    the fingerprint as 16 hexadecimal digits and the smallest ``doc_id`` of
    the group. Other columns of ``docs`` are ignored. Null, empty and blank
    texts have fingerprint 0 and are linked like any other; a null
    ``doc_id`` keeps its row and never names a group; repeated rows stay
    repeated; an empty table gives an empty table. Texts with one fingerprint
    are linked as one, however many there are.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    # These tables have a short row for about every document, and a broadcast
    # takes several times their stored size in the driver's memory.
    rooted = distinct.join(roots.hint("merge"), distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
