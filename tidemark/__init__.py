"""tidemark: change-data-capture ingestion and checking on Apache Spark.

The library turns a landing area of Parquet change files plus the producer's
JSON manifest into raw changelog tables, publishes a current-state view of each
table (newest change per key, with a soft-delete flag), and checks the feed:
heartbeat freshness, manifest-versus-raw row counts, load-run outcomes and the
shape of the changelogs themselves.

Sub-packages:

* ``functions`` - column expressions shared by every job (sequence ordering,
  delete flag, epoch and UTC conversions, path splitting).
* ``sources`` - readers for the manifest, the landing-area listing, landed
  Parquet files and the warehouse catalog.
* ``operators`` - pure DataFrame-to-DataFrame transformations.
* ``plans`` - jobs that read named tables from a folder and compose operators,
  plus the jobs with side effects (onboarding, loading, auditing, publishing).
* ``streaming`` - Structured Streaming loaders and continuously maintained
  aggregates and current-state tables.
"""

__version__ = "0.1.0"
