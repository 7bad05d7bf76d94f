"""retailstar: a Spark-native near-real-time retail warehouse.

It enriches a feed of sales with product and customer master data, loads the
result idempotently into a star schema of five dimensions and one fact table,
audits keys and column limits, and answers the OLAP reports of the warehouse,
in batch or as a Structured Streaming load.
"""

__all__ = ["schema"]
