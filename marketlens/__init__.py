"""marketlens: monthly competitor and market reporting on Spark.

The package is organised by role:

* ``functions`` - ``Column`` helpers (calendar arithmetic, snapshot naming,
  text counting) that stay inside Spark's code generation.
* ``sources`` - readers for the warehouse tables, sharded tables, API
  payloads, CSV snapshots, JSON catalogs and workbook documents.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (shares,
  ranks, growth, payload landing, catalog reconciliation, XML extraction).
* ``sinks`` - stamped CSV exports, typed Parquet extracts, stamp-partitioned
  publication and JSON catalogs.
* ``plans`` - the end-to-end reports, each a function of
  ``(spark, root)`` that reads the tables under ``root``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
