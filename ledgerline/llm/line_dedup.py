"""Reversible removal of lines that several documents share."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import bound_batches, read_table, written
from ledgerline.llm.cuckoo import CuckooFilter
from ledgerline.session import new_run_dir

MIN_KEY_CHARS = 10
ASCII_SPACE = " \t\n\r\x0b\x0c"

# Lines that one filter should hold; more lines mean more filters.
LINES_PER_SHARD = 250_000

FILTER_SCHEMA = "shard int, filter binary"
COUNT_SCHEMA = "line binary, n_docs bigint, first_doc {id}, version int"


def line_key(line: str, min_chars: int = MIN_KEY_CHARS) -> bytes | None:
    """A digest of the line without outer ASCII white space, A-Z lower-cased; None for short lines."""
    bare = line.strip(ASCII_SPACE)
    return hashlib.md5(bare.encode().lower(), usedforsecurity=False).digest() if len(bare) >= min_chars else None


class LineIndex:
    """Which documents hold which lines, kept in a folder and updated in batches.

    Three tables lie under ``root``. ``references`` has one row per line and
    document and is the ground truth. ``counts`` has the number of documents
    and the smallest document id of every line; an update appends rows of a
    higher version. ``filters`` has a cuckoo filter for every shard of the
    lines: a line that its filter does not know is new and needs no lookup, so
    only the others are joined to ``counts``. Because references are exact,
    removing a document gives its lines back to the next document.
    """

    def __init__(self, spark: SparkSession, root: str, id_type: str = "bigint", min_chars: int = MIN_KEY_CHARS) -> None:
        self.spark, self.root, self.id_type, self.min_chars = spark, root.rstrip("/"), id_type, min_chars
        self.version = 0
        self.shards = 0
        self.segments: dict[str, list[str]] = {"references": [], "counts": []}
        self.filters: DataFrame | None = None

    def _append(self, table: str, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/{table}/version={self.version}"
        rows.write.parquet(path)
        self.segments[table].append(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _read(self, table: str, schema: str) -> DataFrame:
        if not self.segments[table]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*self.segments[table])

    def references(self) -> DataFrame:
        """Live ``(doc_id, line)`` rows: a document's last entry or removal counts."""
        rows = self._read("references", f"doc_id {self.id_type}, line binary, version int")
        if self.version < 2:
            return rows.where("line is not null")
        # A row without a line marks its document as removed up to that version.
        gone = rows.where("line is null").groupBy("doc_id").agg(F.max("version").alias("gone"))
        return rows.where("line is not null").join(gone, "doc_id", "left").where("gone is null or version > gone").drop("gone")

    def counts(self) -> DataFrame:
        """``(line, n_docs, first_doc)`` as of the last update."""
        rows = self._read("counts", COUNT_SCHEMA.format(id=self.id_type))
        last = F.max_by(F.struct("n_docs", "first_doc"), "version").alias("last")
        return rows.groupBy("line").agg(last).select("line", "last.*").where("n_docs > 0")

    def add(self, docs: DataFrame) -> None:
        """Enter the lines of documents that are not in the index yet."""
        bound_batches(self.spark)
        self.version += 1
        min_chars = self.min_chars

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                held = [list({line_key(line, min_chars) for line in text.split("\n")} - {None}) for text in batch["text"]]
                yield pd.DataFrame({"doc_id": batch["doc_id"], "line": held}).explode("line").dropna()

        texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
        lines = texts.mapInPandas(run, f"doc_id {self.id_type}, line binary").withColumn("version", F.lit(self.version))
        lines = self._append("references", lines)
        batch = lines.groupBy("line").agg(F.countDistinct("doc_id").alias("n_docs"), F.min("doc_id").alias("first_doc"))
        sifted = self._sift(batch)
        if self.version > 1:
            old = self.counts().select("line", F.col("n_docs").alias("old_n"), F.col("first_doc").alias("old_first"))
            looked_up = written(sifted.where("known").join(old, "line", "left"), "known-lines")
            # The filter took these for known although they are new.
            mistaken = looked_up.where("old_n is null").select("line")
            if not mistaken.isEmpty():
                self._update_filters(mistaken, insert=True)
            known = looked_up.select("line", (F.col("n_docs") + F.coalesce("old_n", F.lit(0))).alias("n_docs"), F.least("first_doc", "old_first").alias("first_doc"))
            sifted = sifted.where("not known").select("line", "n_docs", "first_doc").union(known)
        self._append("counts", sifted.select("line", "n_docs", "first_doc", F.lit(self.version).alias("version")))

    def remove(self, doc_ids: DataFrame) -> None:
        """Take documents out again; their lines pass to the next document that holds them."""
        gone = doc_ids.select("doc_id").where("doc_id is not null").distinct()
        touched = self.references().join(gone, "doc_id", "left_semi").select("line").distinct()
        self.version += 1
        self._append("references", gone.select("doc_id", F.lit(None).cast("binary").alias("line"), F.lit(self.version).alias("version")))
        left = self.references().groupBy("line").agg(F.countDistinct("doc_id").alias("n_docs"), F.min("doc_id").alias("first_doc"))
        now = touched.join(left, "line", "left").select("line", F.coalesce("n_docs", F.lit(0)).alias("n_docs"), "first_doc", F.lit(self.version).alias("version"))
        now = self._append("counts", now)
        self._update_filters(now.where("n_docs = 0").select("line"), insert=False)

    def _sharded(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(self.shards)).cast("int"))

    def _sift(self, batch: DataFrame) -> DataFrame:
        """Mark the batch's lines that may be in the index already, then enter all of them."""
        stored = self.counts() if self.version > 1 else None
        total = batch.count() + (stored.count() if stored is not None else 0)
        shards = 1 << max(0, math.ceil(math.log2(max(1, total) / LINES_PER_SHARD)))
        if shards > self.shards:
            # The exact table backs the filters, so more of them can be made from it at any time.
            self.shards, self.filters = shards, None
            if stored is not None:
                self._update_filters(stored.select("line"), insert=True)
        return self._update_filters(batch, insert=True, only_new=True)

    def _update_filters(self, lines: DataFrame, insert: bool, only_new: bool = False) -> DataFrame:
        """Store filters with these lines put in (all, or those not known yet) or taken out.

        Returns the lines with a column ``known``: whether their filter knew them before.
        """
        payload = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema)
        schema = f"{FILTER_SCHEMA}, {payload}, known boolean"
        columns = lines.columns

        def run(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            own = CuckooFilter(2 * LINES_PER_SHARD, bytes(old["filter"].iloc[0]) if len(old) else None)
            shard = int((old if len(old) else new)["shard"].iloc[0])
            keys = list(new["line"])
            known = own.has(keys).tolist() if keys else []
            if insert:
                chosen = [key for key, k in zip(keys, known) if not (only_new and k)]
                if chosen:
                    own.insert(chosen)
            elif keys:
                own.remove(keys)
            rows = {name: [None, *new[name]] for name in columns}
            return pd.DataFrame({"shard": shard, "filter": [own.to_bytes(), *[None] * len(new)], **rows, "known": [None, *known]}, dtype=object)

        old = self.filters if self.filters is not None else self.spark.createDataFrame([], FILTER_SCHEMA)
        sharded = lines.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(self.shards)).cast("int"))
        both = written(sharded.groupBy("shard").cogroup(old.groupBy("shard")).applyInPandas(run, schema), "line-filters")
        self.filters = both.where("filter is not null").select("shard", "filter")
        return both.where("filter is null").select(*columns, "known")

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` with shared lines left only in the smallest ``doc_id`` that holds them.

        ``text`` becomes the lines that stay, and ``n_lines`` and ``n_dropped``
        count the lines before and the lines taken out; they replace columns of
        the same name.
        """
        bound_batches(self.spark)
        # Stored first, so that a line held by very many documents can be split over tasks.
        shared = written(self.counts().where("n_docs > 1").select("line", "first_doc"), "shared-lines")
        lost = self.references().join(shared, "line").where("doc_id != first_doc")
        lost = lost.groupBy("doc_id").agg(F.collect_set("line").alias("lost")).withColumnRenamed("doc_id", "__lost_id")
        min_chars = self.min_chars

        @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
        def strip(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
            rows = []
            for text, keys in zip(texts, lost):
                lines = (text or "").split("\n")
                gone = set(keys) if keys is not None else ()
                kept = [line for line in lines if line_key(line, min_chars) not in gone] if gone else lines
                rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

        others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
        joined = docs.select(*others, "text").join(lost, F.col("doc_id") == F.col("__lost_id"), "left")
        return joined.withColumn("__stripped", strip("text", "lost")).select(*others, "__stripped.*")


def deduplicate_lines(docs: DataFrame, batches: int = 2, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Remove lines of at least ``min_chars`` characters that several documents share.

    The smallest ``doc_id`` that holds a line keeps all its copies of it. The
    documents enter a fresh :class:`LineIndex` in ``batches`` parts, as they
    would arrive over time. Returns ``docs`` as :meth:`LineIndex.clean` does.
    A null text counts as one empty line. Rows with a null ``doc_id`` take no
    part and keep their lines; rows of one ``doc_id`` count as one document;
    an empty table stays empty.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, new_run_dir(spark, "line-index"), docs.schema["doc_id"].dataType.simpleString(), min_chars)
    for part in range(batches):
        index.add(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == part))
    return index.clean(docs)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its lines, how many of them went, and the SHA-256 of what is left."""
    clean = deduplicate_lines(read_table(spark, tables_dir, "documents"))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
