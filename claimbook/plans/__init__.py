"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take an ``output_dir``. If it is omitted, they write to a new
subdirectory of ``spark.checkpoint.dir``.
"""
