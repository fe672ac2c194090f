"""End-to-end jobs that chain the operators.

Each module holds DataFrame-level plans (taking DataFrames and parameters)
and ``run_*`` jobs that take a session and a folder of Parquet tables.
"""
