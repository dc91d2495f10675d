"""carestat: Spark jobs for early-care enrollment, capacity and demand data.

The package is a set of ``DataFrame -> DataFrame`` operators (``carestat.operators``),
column expressions (``carestat.functions``), readers and writers
(``carestat.sources``), end-to-end jobs over a folder of tables
(``carestat.plans``) and Structured Streaming jobs (``carestat.streaming``).
"""

__version__ = "0.1.0"
