"""tideline: event ingestion and lake-table jobs on Spark.

The library lands JSON event topics in typed tables, fans one stream out to
search, text-archive and wide-column stores, generates reproducible synthetic
events, and checks what landed.  Every job is a DataFrame / Spark SQL /
Structured Streaming plan; nothing passes whole through the Spark driver.
"""

__all__ = ["schemas"]
