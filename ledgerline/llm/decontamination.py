"""Finding benchmark items inside training documents.

Everything here is DataFrame and SQL functions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, written

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# The most item sketch values that are sent to every executor: about 100 MB.
BROADCAST_ROWS = 2_000_000


def words(text: Column) -> Column:
    """Lower-case words between ASCII white space."""
    return F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != "")


def shingles(text: Column, size: int) -> Column:
    """All word shingles of a text, joined by spaces; a shorter text has none."""

    def cut(listed: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(listed) - (size - 1))
        return F.when(F.size(listed) >= size, F.transform(starts, lambda i: F.array_join(F.slice(listed, i, size), " ")))

    # The outer array holds the words once, so that they are not split anew for every shingle.
    return F.flatten(F.filter(F.transform(F.array(words(text)), cut), lambda found: found.isNotNull()))


def item_sketches(items: DataFrame, shingle_words: int = SHINGLE_WORDS, min_containment: float = MIN_CONTAINMENT) -> tuple[DataFrame, DataFrame]:
    """All shingles of the items, and the MinHash sketches to search with.

    Items are partitioned by size, their number of distinct shingles. A
    document that contains the wanted share of an item lacks at most
    ``size - needed`` of its shingles, so of its ``size - needed + 1``
    shingles with the smallest hashes it must hold at least one. That many
    MinHash values, fixed by the size class, find every match.
    """
    distinct = F.array_distinct(F.flatten(F.transform("texts", lambda text: shingles(text, shingle_words))))
    sized = items.groupBy("item_id").agg(F.collect_set("text").alias("texts")).select("item_id", distinct.alias("shingles")).withColumn("size", F.size("shingles")).where("size > 0")
    sized = sized.withColumn("needed", F.ceil(F.col("size") * F.lit(min_containment) - 1e-9).cast("int"))
    exploded = sized.select("item_id", "size", "needed", F.explode("shingles").alias("shingle"))
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    sketches = sized.select("item_id", F.explode(F.slice(hashes, 1, F.col("size") - F.col("needed") + 1)).alias("hash"))
    return exploded, sketches


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs ``(doc_id, item_id, containment)`` of items that a document contains.

    Containment is the share of an item's distinct word shingles that occur
    anywhere in the document, and at least ``min_containment``. An item of
    fewer words than a shingle is one shingle of its own length, and the
    document must hold it word for word. Words are compared in lower case. Null
    and empty texts match nothing; repeated ids count as one document or item
    with all their texts; rows without an id are left out; other columns are
    ignored.
    """
    items = items.where("item_id is not null").select("item_id", "text")
    lengths = items.groupBy("item_id").agg(F.max(F.size(words(F.col("text")))).alias("length")).where(F.col("length").between(1, shingle_words - 1))
    found = _contained(docs, items, shingle_words, min_containment)
    for (length,) in lengths.select("length").distinct().orderBy("length").collect():
        short = items.join(lengths.where(F.col("length") == length), "item_id", "left_semi")
        found = found.unionByName(_contained(docs, short, length, min_containment))
    return found


def _contained(docs: DataFrame, items: DataFrame, shingle_words: int, min_containment: float) -> DataFrame:
    """Pairs of documents and items of at least ``shingle_words`` words."""
    exploded, sketches = item_sketches(items, shingle_words, min_containment)
    sketches = written(sketches.distinct(), "item-sketches")
    searched = sketches.select("hash").distinct()
    if sketches.count() <= BROADCAST_ROWS:
        searched = F.broadcast(searched)
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    hashed = texts.select("doc_id", F.explode(F.transform(shingles(F.col("text"), shingle_words), lambda s: F.xxhash64(s))).alias("hash"))
    candidates = written(hashed.join(searched, "hash").distinct().join(sketches, "hash").select("doc_id", "item_id").distinct(), "candidates")
    # Only candidates' texts are cut into shingles again, to be compared word for word.
    found = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.explode(shingles(F.col("text"), shingle_words)).alias("shingle"))
    wanted = candidates.join(exploded, "item_id")
    shared = wanted.join(found.distinct(), ["doc_id", "shingle"]).groupBy("doc_id", "item_id").agg(F.count("*").alias("shared"), F.max("size").alias("size"), F.max("needed").alias("needed"))
    return shared.where("shared >= needed").select("doc_id", "item_id", (F.col("shared") / F.col("size")).alias("containment"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
