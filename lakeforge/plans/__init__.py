"""Whole jobs over the landing tables. Each public job takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder (or URI) holding one Parquet dataset per table: ``employment_raw``, ``landing_files``,
``municipalities``, ``termination_reasons`` and ``employment_corrections``.
"""
