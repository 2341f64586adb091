"""galena: warehouse ETL and business analytics as PySpark DataFrame jobs.

Subpackages:

- ``sources``   readers and writers: Parquet tables, CSV, JSON lines, XML,
                fixed-width and delimited text, JDBC, rate-service fetches.
- ``functions`` column expressions (calendar arithmetic, safe division,
                text cleanup, ctime parsing) that stay inside Spark codegen.
- ``operators`` relational building blocks: lookups, splits, top-k, upserts,
                surrogate keys, constraint checks, incremental loads.
- ``plans``     the jobs: warehouse reports, financial load, catalogue
                normalization, retail sales, measurements, toll batch,
                epidemic series, lessons on the relational surface.
- ``streaming`` the toll topic as a Structured Streaming job.
"""

__all__ = ["session"]
