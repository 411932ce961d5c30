"""bgpscope: BGP route analytics on Spark.

The package turns saved BGP feeds and API responses into clean route tables,
tags routes that pass through DDoS-protection providers ("mitigators"),
summarises every collection per prefix, infers attack events from those
summaries, discovers likely protection providers among a network's upstreams,
and reports on all of it, in batch and with Structured Streaming.

Layout:

* ``functions``  -- column expressions (prefix parsing, AS-path and community
  normalisation, JSON helpers, rounding).
* ``sources``    -- readers for the stored tables and the saved API responses.
* ``operators``  -- DataFrame-in, DataFrame-out transformations (cleaning,
  detection, reports, discovery, registry edits).
* ``plans``      -- jobs that read a table folder and write results: storage
  with replay-safe partition replacement, ingestion jobs, CSV export.
* ``streaming``  -- Structured Streaming jobs.
* ``jobs``       -- one entry point per named query, taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
