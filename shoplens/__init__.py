"""shoplens: Spark jobs for retail logs, a sales export and table-wide value checks.

The package is organised by layer:

* ``sources``   -- readers for the raw tables and versioned, restart-safe sinks.
* ``functions`` -- column expressions (JSON-line and CSV-line parsing, calendar
  dates, plates, money text) that stay inside Spark's code generation.
* ``operators`` -- reusable DataFrame operators (last write by position, top-k,
  blocked prefix maximum, filtering on computed flags, size-checked broadcast
  joins, iterative clustering).
* ``plans``     -- the jobs themselves, one function per report, each taking a
  ``SparkSession`` and the folder that holds the ``<table>.parquet`` inputs.
* ``streaming`` -- restartable Structured Streaming versions of the log jobs.
* ``jobs``      -- jobs that write their outputs as committed versions; run them
  with ``python -m shoplens JOB --tables DIR --out DIR``.
"""

__version__ = "0.1.0"
