"""Reading the ledger's input tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    ``tables_dir`` is a folder of ``<name>.parquet`` files, or
    ``catalog:<database>`` to read catalog tables (for example a ledger
    stored bucketed by correlation id, whose joins then keep the ledger side
    in place). The schema is given rather than inferred, so column pruning
    and filter pushdown reach the scan and a drifted file fails loudly.
    """
    use_utc(spark)
    schema = schemas.TABLES[name]
    if tables_dir.startswith(CATALOG_PREFIX):
        table = spark.table(f"{tables_dir[len(CATALOG_PREFIX):]}.{name}")
        return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def table_glob(tables_dir: str, name: str) -> str:
    """A pattern matching exactly one table file.

    A streaming file source reads folders or patterns, not single files; the
    one-character class turns the file name into a pattern without widening it.
    """
    return f"{tables_dir.rstrip('/')}/{name}.[p]arquet"


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or file) of Parquet files of one input table as a stream."""
    use_utc(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
