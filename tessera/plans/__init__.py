"""Complete jobs over named input tables; each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds one Parquet file per input table, named ``<table>.parquet``.
"""
