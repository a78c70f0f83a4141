"""tapline: a layered batch lake for paged JSON listings, built on Spark.

Records arrive from paged REST listings, land as dated raw JSON objects and are
promoted through bronze, silver and gold tables.  Every stage is a Spark job
over DataFrames: ingestion, table I/O, versioning, history, data quality and
the grouped counts published as gold.
"""

__version__ = "0.1.0"
