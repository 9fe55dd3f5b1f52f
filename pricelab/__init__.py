"""pricelab: commodity price histories as Spark DataFrame jobs.

Stored web pages are turned into raw price records, cleaned, deduplicated,
loaded into Parquet tables and served as composable DataFrame functions:
filtering, search, paging, per-series statistics, latest-year rankings,
cross-commodity correlation, data-quality reports and CSV / JSON export.
"""

__version__ = "0.1.0"
