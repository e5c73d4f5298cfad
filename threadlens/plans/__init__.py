"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output take an ``out_dir``, which defaults to a new subdirectory of the shared
directory set by ``spark.checkpoint.dir``. Rerunning a job with the same directory overwrites its
previous output, unless documented otherwise.
"""
