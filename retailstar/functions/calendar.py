"""Calendar attributes of a sale date (proleptic Gregorian, as Spark uses)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_attributes(d: Column) -> list[Column]:
    """day (English weekday name), month, quarter and year of ``d``.

    ``date_format`` formats with a fixed US locale, so the names do not depend
    on the machine: 'Monday' to 'Sunday'.
    """
    return [
        F.date_format(d, "EEEE").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
    ]
