"""A hand-built feed of two batches with the master as each batch sees it.

Every row tests one rule: weekends, quarter ends, an unknown product, a sale
one cent over the narrow money limit, a repeated id, a renamed store, a NULL
price, a leap day, a NULL quantity, a NULL date and a renamed customer.
"""

import datetime as dt

D = dt.date

PRODUCTS = [
    ("P-1", "Apples", "SP-1", "Acme", 2.50),
    ("P-2", "Bread", "SP-1", "Acme", 1.20),
    ("P-3", "Apples", "SP-2", "Bolt", 4000.00),
    ("P-4", "Dates", "SP-2", "Bolt", None),
    ("P-5", "Eggs", "SP-3", "Crown", 3.00),
]

CUSTOMERS = {
    0: [("C-1", "Ada"), ("C-2", "Ben")],
    1: [("C-1", "Ada L"), ("C-3", "Cy")],
}


def _ts(batch, i):
    return dt.datetime(2018, 1, 1 + batch, 0, i)


# (batch, transaction_id, product_id, customer_id, store_id, store_name, t_date, quantity)
SALES = [
    (0, 1, "P-1", "C-1", "S-1", "North", D(2017, 1, 1), 4),
    (0, 2, "P-2", "C-2", "S-1", "North", D(2017, 3, 31), 5),
    (0, 3, "P-1", "C-3", "S-2", "South", D(2017, 4, 1), 2),
    (0, 4, "P-9", "C-1", "S-3", "East", D(2017, 6, 30), 1),
    (0, 5, "P-3", "C-1", "S-2", "South", D(2017, 6, 30), 25),
    (1, 1, "P-2", "C-1", "S-1", "North", D(2017, 1, 1), 9),
    (1, 6, "P-3", "C-3", "S-2", "South II", D(2017, 7, 1), 1),
    (1, 7, "P-4", "C-2", "S-1", "North", D(2017, 12, 31), 3),
    (1, 8, "P-2", "C-2", "S-1", "North", D(2016, 2, 29), None),
    (1, 9, "P-1", "C-1", "S-1", "North", None, 1),
    (1, 10, "P-1", "C-1", "S-1", "North", D(2017, 10, 2), 2),
]


def feed_rows(batch):
    return [
        (tid, pid, cid, sid, sname, None, d, q, _ts(b, i))
        for i, (b, tid, pid, cid, sid, sname, d, q) in enumerate(SALES)
        if b == batch
    ]
