"""velolake: bike-share ingestion and analytics on Spark.

Raw trip CSV lines, station snapshot documents and status JSON Lines are
parsed against schemas stored in the lake, split into canonical and error
zones, published as Parquet datasets and catalog tables, and analysed with
DataFrame jobs (demand, rebalancing, data quality, streaming upkeep).
"""

__all__ = ["config", "session"]
