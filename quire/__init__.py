"""quire: Spark jobs for an online bookshop's data lake.

The library lands nightly source extracts in an append-only raw layer, curates
them into one row per key, derives customer churn features, audits tables
against the source database's constraints, and turns the shop's web access log
into typed, deduplicated request events in batch or with Structured Streaming.

Every job is a DataFrame-to-DataFrame function; reading and writing stay at the
edges (``quire.sources``), and ``quire.jobs`` wires both ends for each job.
"""

__all__ = ["entities", "functions", "jobs", "operators", "plans", "sources", "streaming"]
