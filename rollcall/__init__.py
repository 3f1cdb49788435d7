"""rollcall: school attendance analytics and ingestion on Spark.

The package is a set of composable ``DataFrame -> DataFrame`` functions
(``operators``, ``functions``), readers of landed raw data (``sources``),
writers (``sinks``), continuous jobs (``streaming``) and whole jobs that take
``(spark, base_dir)`` and read the raw tables under ``base_dir`` (``plans``).
"""

__all__ = ["operators", "functions", "sources", "sinks", "plans", "streaming"]
