"""Named queries over a directory of raw Parquet tables, each a function of ``(spark, data_dir)``.

Queries that also write output use a new directory under ``spark.checkpoint.dir``. Where a query
can be expressed in SQL, ``sql/`` holds the equivalent statement under the query's name.
"""

from datetime import UTC, datetime

# Reference date for the named queries' lookback windows over recent posts.
AS_OF = datetime(2024, 6, 1, tzinfo=UTC)
