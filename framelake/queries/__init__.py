"""Named queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use a new folder under ``spark.checkpoint.dir``, and never modify the
data folder. To keep that output, call the jobs in ``framelake.plans`` with your own locations.
"""
