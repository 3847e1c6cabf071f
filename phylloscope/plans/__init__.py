"""Jobs: each reads a table folder, runs operators with their default parameters and returns a frame.

A job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
dataset per table named ``<table>.parquet``.
"""
