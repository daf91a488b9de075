"""Whole jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)`` and returns a lazy DataFrame
(jobs whose purpose is to publish a table write it first and return what they
wrote).  ``tables_dir`` holds one Parquet file or folder per input table, named
after the table.
"""
