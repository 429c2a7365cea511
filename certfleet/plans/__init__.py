"""Ready-to-run jobs. Each takes a SparkSession and a fleet data directory, and returns a DataFrame.

Jobs that write take an ``output_dir``, which defaults to a new directory in the shared workspace.
"""
