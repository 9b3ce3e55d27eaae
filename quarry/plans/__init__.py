"""End-to-end jobs over named input tables.

Each public function takes ``(spark, tables_dir, ...)`` where ``tables_dir``
holds one Parquet file per input table, and returns the job's main result as
a DataFrame.  Functions named ``run_*`` also write every output of the job
under a caller-given folder and return all result tables.
"""
