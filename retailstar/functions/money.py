"""Exact money arithmetic.

Prices arrive as DOUBLE. Casting a double to DECIMAL in Spark goes through the
shortest decimal form of the double (2.145 rather than its binary neighbour
2.14499...) and rounds half away from zero, so ``cast`` gives exact cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailstar.schema import MONEY, PRICE


def price_in_cents(price: Column) -> Column:
    """Master price as DECIMAL(12,2); a missing price reads as 0.00.

    A price too large for the type becomes NULL, and so does the total of its
    sales, which the column rules then reject.
    """
    return F.coalesce(price, F.lit(0.0)).try_cast(PRICE)


def sale_total(quantity: Column, price: Column) -> Column:
    """quantity x price computed exactly, as DECIMAL(18,2); NULL if it does not fit.

    INT x DECIMAL(12,2) is DECIMAL(23,2) in Spark, wide enough to be exact, and
    ``try_cast`` narrows it without failing the job under ANSI mode.
    """
    return (quantity.cast("decimal(10,0)") * price).try_cast(MONEY)
