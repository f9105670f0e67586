"""Runnable jobs: each reads tables, applies operators, writes its output tables and returns a DataFrame.

Every job takes ``(spark, data_dir, out_dir=None)``. ``data_dir`` holds the input tables and is read-only.
``out_dir`` holds job output; reuse it to resume from the stored state. If it is omitted, the job reads only
the inputs and writes to a new directory under ``spark.checkpoint.dir``.
"""
