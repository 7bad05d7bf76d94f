"""Core column logic against brute-force Python on random rows with ties and NULLs."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from retailstar.functions import arrival_key, price_in_cents, sale_total
from retailstar.operators import load as L
from retailstar.operators.rules import STRICT_RULES, broken_rule
from retailstar.schema import FEED

RNG = random.Random(7)


def _price_cents(p):
    if p is None:
        return Decimal("0.00")
    return Decimal(repr(p)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_prices_and_totals_are_exact(spark):
    prices = [None, 2.145, 1.005, 0.125, 9999999.99, 1e-5, -2.145] + [
        round(RNG.uniform(-50, 5000), RNG.choice([1, 2, 3])) for _ in range(500)
    ]
    qtys = [None, 0, -3, 32767, 2147483647, -2147483648] + [RNG.randint(-100, 100000) for _ in range(500)]
    rows = [(RNG.choice(qtys), RNG.choice(prices)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "quantity int, price double")
    price = price_in_cents(F.col("price"))
    q = F.coalesce(F.col("quantity"), F.lit(0))
    got = df.select("quantity", "price", price.alias("c"), sale_total(q, price).alias("t")).collect()
    for r in got:
        cents = _price_cents(r.price)
        total = Decimal(r.quantity or 0) * cents
        expected = total if abs(total) < Decimal("1e16") else None
        assert r.c == cents, r
        assert r.t == expected, r


def _feed_rows(n):
    stores = ["S1", "S2", "S3", None]
    names = ["North", "north", "North ", "", None, "Süd"]
    base = dt.datetime(2018, 1, 1)
    rows = []
    for i in range(n):
        ts = base + dt.timedelta(minutes=RNG.randint(0, 30))
        tid = RNG.randint(1, 40)
        rows.append((tid, "P1", "C1", RNG.choice(stores), RNG.choice(names), None, None, RNG.choice([None, 1, 2]), ts))
    rows += rows[:20]  # byte-for-byte repeats
    return rows


def _key(r):
    # Brute-force arrival order: ingest_ts, transaction_id, then every column, NULL lowest.
    return (r[8], r[0]) + tuple((v is not None, v) for v in r)


def test_first_and_latest_names_follow_arrival(spark):
    rows = _feed_rows(400)
    df = spark.createDataFrame(rows, FEED).withColumn("_order", arrival_key())
    got = {r.store_id: r.store_name for r in L.first_names(df.where("store_id IS NOT NULL"), "store_id", "store_name").collect()}
    expected = {}
    for r in sorted(rows, key=_key):
        if r[3] is not None:
            expected.setdefault(r[3], r[4])
    assert got == expected

    latest = (
        df.where("store_name IS NOT NULL AND store_name <> ''")
        .groupBy("store_id")
        .agg(F.max(F.struct("_order", "store_name")).store_name.alias("n"))
        .collect()
    )
    brute = {}
    for r in sorted(rows, key=_key):
        if r[4]:
            brute[r[3]] = r[4]
    assert {r.store_id: r.n for r in latest} == brute


def test_first_broken_rule_is_named(spark):
    cols = [r.column for r in STRICT_RULES]
    values = {
        "transaction_id": [1, 2**31, None],
        "product_id": ["P1", "P123456", None],
        "customer_id": ["C1", "C12345", None],
        "store_id": ["S1", "S0001", None],
        "t_date": [dt.date(2017, 1, 1), None],
        "supplier_id": ["SU1", "SU00001", None],
        "quantity": [1, 40000, -40000, None],
        "total_sale": [Decimal("1.00"), Decimal("100000.00"), Decimal("-99999.99"), None],
        "product_name": ["x", "y" * 31, None],
        "customer_name": ["", "é" * 15 + "a", None],
        "store_name": ["s" * 20, "s" * 21, None],
        "supplier_name": ["z", None],
    }
    rows = [tuple(RNG.choice(values[c]) if RNG.random() < 0.3 else values[c][0] for c in cols) for _ in range(800)]
    schema = ", ".join(
        f"{c} {t}" for c, t in zip(cols, ["long", "string", "string", "string", "date", "string", "int",
                                         "decimal(18,2)", "string", "string", "string", "string"])
    )
    column, name = broken_rule(STRICT_RULES)
    got = spark.createDataFrame(rows, schema).select(column.alias("c"), name.alias("r")).collect()

    def brute(row):
        limits = {r.column: r for r in STRICT_RULES}
        for c, v in zip(cols, row):
            rule = limits[c]
            if v is None:
                return c, "not_null"
            if rule.max_length is not None and len(v) > rule.max_length:
                return c, "max_length"
            if rule.low is not None and not (Decimal(str(rule.low)) <= Decimal(v) <= Decimal(str(rule.high))):
                return c, "range"
        return None, None

    assert [(r.c, r.r) for r in got] == [brute(row) for row in rows]
