"""Column expressions shared by the jobs."""

from quire.functions.dates import date_kind, day_of, month_of, trimmed
from quire.functions.money import (
    charge_units,
    disc_price_units,
    price_cents,
    rate_points,
    units_to_double,
)

__all__ = [
    "date_kind",
    "day_of",
    "month_of",
    "trimmed",
    "charge_units",
    "disc_price_units",
    "price_cents",
    "rate_points",
    "units_to_double",
]
