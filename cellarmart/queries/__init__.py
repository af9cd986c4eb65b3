"""Ready-to-run queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or files also
take a ``work_dir``. Reusing the same ``work_dir`` safely resumes or reruns the query; if it is omitted,
a new subdirectory of the cluster's shared directory is used. The input directory is never modified.
"""
