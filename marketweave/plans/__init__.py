"""Ready-to-run jobs. Each takes a SparkSession and a data directory and returns its result.

Jobs that write tables also take an ``output_dir``, which defaults to a new working directory. When
rerun with the same ``output_dir``, a batch job overwrites its table and a streaming job resumes.

Each job group has a companion ``*_sql`` module that defines the expected results in DuckDB SQL; the
tests compare the two.
"""
