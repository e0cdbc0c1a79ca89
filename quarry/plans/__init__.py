"""The named jobs. Each is a function of ``(spark, data_dir)`` that reads the raw
tables of ``data_dir`` (one Parquet file per table) and returns its result as a
DataFrame. Where a job's result can be stated in SQL, the module holds that SQL as
a constant next to the job; the tests run it on DuckDB over the same tables and
compare."""
