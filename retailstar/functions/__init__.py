"""Column expressions shared by the operators: money, calendar and row order."""

from retailstar.functions.calendar import date_attributes
from retailstar.functions.money import price_in_cents, sale_total
from retailstar.functions.ordering import arrival_key, id_order_key, least, least_row

__all__ = [
    "arrival_key",
    "date_attributes",
    "id_order_key",
    "least",
    "least_row",
    "price_in_cents",
    "sale_total",
]
