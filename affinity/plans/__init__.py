"""Whole jobs over a data folder: each function takes (spark, data_dir).

The functions read the folder's Parquet tables and return the job's result
as a lazy DataFrame.  Where a DuckDB statement can state the same result, it
sits beside the job as ``<name>.sql`` (see ``expected_sql``).
"""
