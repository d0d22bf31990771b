"""lakeforge: load messy delimited landing files into partitioned tables and report on them with Spark.

The library is organised by what a piece of code works on:

* ``functions``  - Column expressions and column-name helpers (text to value conversions, name cleaning).
* ``sources``    - Readers for delimited text, compressed files and archives; schema inference.
* ``operators``  - DataFrame -> DataFrame building blocks (ranking, dedupe, corrections, quality, sketches,
  table writes and catalog registration).
* ``plans``      - Whole jobs over the landing tables; each takes ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming``  - Structured Streaming versions of the ingest and the running counts.
"""

from lakeforge.config import Dialect, IngestSpec

__all__ = ["Dialect", "IngestSpec"]
