"""changeyard: a Spark-native change-data-capture warehouse.

Change events from a database's write-ahead log arrive on a broker as JSON
messages.  This package decodes them, lands the new-row images as
date-partitioned Parquet, loads them into semi-structured raw tables, stages
the latest typed row per key, keeps type-2 history, and builds an incremental
fact table and dimension marts.  Table-wide constraint checks and a
distributed synthetic-data generator sit alongside.

Layout:

* ``functions`` - column expressions (JSON decoding, UTC time handling).
* ``operators`` - DataFrame -> DataFrame transformations (decode, staging,
  SCD2, facts, marts, constraints, profiling, generation).
* ``sources`` - reading and writing tables: source extracts, landing folders,
  raw tables, published views and tables.
* ``streaming`` - Structured Streaming jobs for continuous capture.
* ``plans`` - end-to-end jobs over a folder of source tables, each returning
  a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
