"""driftwood: ETL over irregular, nested data and table synchronisation on Spark.

Subpackages: ``functions`` (column functions), ``operators`` (frame
operators), ``sources`` (readers, writers, catalog and incremental state),
``streaming`` (micro-batch processing) and ``plans`` (the jobs).
"""
