"""A data warehouse for video channel metrics, built on Apache Spark.

API responses are converted to JSON extracts, which are loaded into a typed staging table.
Staging data is then enriched into the core table used by the quality checks and reports.
"""

__version__ = "0.1.0"
