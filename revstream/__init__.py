"""revstream: page-edit analytics on Spark.

Decodes raw change feeds, broker records and polled recent-changes responses
into edit records; maintains per-minute statistics, per-article counts and
spike alerts, in batch and in Structured Streaming; and answers the dashboard
and operations queries over the stored tables.

Layout:
    functions/  Column expressions (parsing, labels, derived values).
    sources/    Decoders for the three raw inputs, readers and writers.
    operators/  DataFrame -> DataFrame transforms (rollups, spikes, merges...).
    plans/      Ready-made reports: (spark, tables_dir, ...) -> DataFrame.
    streaming/  The two ingest jobs and the stateful streaming operators.
"""

__version__ = "0.1.0"
