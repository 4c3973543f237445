"""Table replication and change-data-capture on Spark.

A provider publishes tables into named shares; a recipient keeps local
replicas of them as links (views over the source), full copies, or
incremental merges of the source's change feed on a primary key. Every
run is recorded in an append-only ledger.

All work is expressed with DataFrames and Spark SQL over Parquet:

- ``mirrorkit.sources``    reading shared snapshots, change feeds and control tables
- ``mirrorkit.functions``  column expressions shared by the operators
- ``mirrorkit.operators``  pure DataFrame-in, DataFrame-out transforms
- ``mirrorkit.plans``      jobs that write: publishing, copying, merging, the ledger
- ``mirrorkit.streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
