"""Loading the inputs every ledger job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.ledger import accept_ledger
from ledgerline.sources.tables import read_table

# The scanned ledger in SQL: rows whose status and failure type are known
# spellings, compared exactly. Shared by the SQL statements of the reports.
SCANNED_LEDGER_SQL = """
SELECT * FROM ledger
WHERE status IN ('Submitted', 'Forwarded', 'Processed', 'Failed', 'Completed')
  AND (failure_type IS NULL OR failure_type IN ('sdes', 'timeout'))
"""

# The reference moment used as the default ``as_of`` in SQL statements.
AS_OF_SQL = "TIMESTAMPTZ '2024-01-31 12:00:00+00'"


def with_ledger(body: str) -> str:
    """Prefix a SQL statement with the scanned ledger as ``l``."""
    return f"WITH l AS ({SCANNED_LEDGER_SQL})\n{body}"


def scanned_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accept_ledger(read_table(spark, tables_dir, "ledger"))
