"""lobbylens: Spark jobs that turn lobbying-disclosure landing data into clean, linked tables.

Sources parse bulk XML, ZIP archives, form pages and extractor JSON; operators clean, type,
remodel, validate and resolve the filings; plans wire them into named jobs over a folder of
Parquet tables; streaming runs the ingest jobs incrementally.
"""

__all__ = ["session", "tables"]
