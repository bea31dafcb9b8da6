"""Order analytics and set-based table maintenance on Spark DataFrames.

The package is organised by role:

* ``orderflow.sources``   -- table schemas, scans, typed temp tables, writers.
* ``orderflow.functions`` -- column expressions shared by every job (code
  normalisation, line amounts, exact decimal narrowing, messages, stamps).
* ``orderflow.operators`` -- generic DataFrame-in, DataFrame-out operators:
  semi/anti joins, relational division, upserts, ordered feeds, id
  assignment, routing, constraint checks and batch rejection.
* ``orderflow.plans``     -- the reports and maintenance jobs composed from
  those operators, each with a ``run_*`` entry point taking
  ``(spark, tables_dir)``.
* ``orderflow.streaming`` -- the same jobs driven by Structured Streaming.
"""

__all__ = ["session"]
