"""Hourly weather ingestion and water-stress analytics on Apache Spark.

Weather API payloads are loaded as raw rows (bronze), converted to typed and labelled readings (silver) and
aggregated into daily and monthly climate tables (gold). See the README for the package layout and all queries.
"""

__version__ = "0.2.0"
