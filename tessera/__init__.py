"""tessera: warehouse, lakehouse, search and streaming jobs as plain Spark DataFrame functions.

Subpackages:

- ``sources``    readers and writers (files, partitioned lake tables, JDBC databases)
- ``functions``  Column builders (surrogate keys, vault hashes, tokens, time parts)
- ``operators``  DataFrame -> DataFrame building blocks (joins, windows, aggregations,
                 dimensional models, data vault, full-text search, table edits, data quality)
- ``plans``      complete jobs over named input tables, each ``(spark, base_dir) -> DataFrame``
- ``streaming``  Structured Streaming jobs over topic-shaped and file-drop inputs
"""

__version__ = "0.1.0"
