"""End-to-end jobs, one package per domain.

Stateful jobs take a `Workspace`. Each package also provides `(spark, data_dir)` entry points that run a job or
report end to end over a directory of Parquet datasets, in a fresh workspace, and return its result.
"""
