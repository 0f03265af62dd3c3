"""Batch jobs. Each takes a SparkSession, an input directory and keyword options, and returns a DataFrame.

Jobs that write tables put them under their `output` directory, which defaults to a new
subdirectory of the cluster's shared directory.
"""
