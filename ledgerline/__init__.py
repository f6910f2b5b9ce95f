"""ledgerline: document intake and delivery tracking as Spark jobs.

The library validates incoming document submissions, fingerprints and packages
them, keeps a ledger that follows each submission through forwarding,
acknowledgement, timeout and retry, and reports on that ledger. Every job is a
function from DataFrames to DataFrames, so Catalyst plans the work and the same
code runs on a laptop or on a cluster.
"""

__all__ = ["settings", "schemas", "session"]
