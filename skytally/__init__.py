"""skytally: weather and air-quality readings turned into trustworthy daily tables on Spark.

Raw JSON lands in an append-only zone (Bronze), is flattened and deduplicated into a
partitioned reading table (Silver), merged idempotently, and rolled up per location
and day (Gold) with air-quality bands and extreme-weather flags. Distributed quality
checks gate publication, in batch or incrementally with Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
