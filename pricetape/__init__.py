"""pricetape: price-tick analytics on Apache Spark.

Turns captured quote responses and JSON log records into clean ticks, and
computes windowed price statistics, a deduplicated tick history and the views
a live price dashboard shows, in batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
