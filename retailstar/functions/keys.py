"""Join keys that keep NULL-key rows from piling up in one partition.

A left join must keep the rows whose key is NULL, and a hash-partitioned join
sends all of them to the partition of the NULL hash. Joining on (key, spread)
instead, where spread is 0 for every master row and for every sale with a
key, and one of ``buckets`` positive values for a sale without one, spreads
those rows over many partitions. They cannot match either way (NULL never
equals NULL), so the result is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPREAD = "_spread"


def null_spread(key: str, buckets: int = 64) -> Column:
    """The spread value of a sale for a join on ``key``."""
    bucket = F.pmod(F.xxhash64(F.col("transaction_id"), F.col("ingest_ts")), F.lit(buckets)) + F.lit(1)
    return F.when(F.col(key).isNull(), bucket).otherwise(F.lit(0)).cast("int").alias(SPREAD)


def no_spread() -> Column:
    """The spread value of a master row: always 0."""
    return F.lit(0).cast("int").alias(SPREAD)
