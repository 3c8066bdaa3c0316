"""Predefined batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that maintain tables also take a ``store_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Pass the same ``store_dir`` again to resume from an earlier run.

Unless a job documents otherwise, trips are not deduplicated, weekdays run from 1 (Sunday) to 7 (Saturday), and a route
is a directed pair of station ids after station corrections are applied.
"""
