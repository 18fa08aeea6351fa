"""Exact money arithmetic.

Prices are amounts in cents and discount and tax are rates of at most four decimals, so the
discounted price and the charge are exact integers in units of 1e-6 and 1e-10.  Summing
those integers is exact and independent of partitioning; a sum becomes a double only at
the end, by one division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimals of a rate, a discounted price and a charge.
RATE_SCALE = 4
REVENUE_SCALE = 2 + RATE_SCALE
CHARGE_SCALE = REVENUE_SCALE + RATE_SCALE

_ONE = 10**RATE_SCALE

#: Decimal type for summing integer units without overflow at any table size.
SUM_TYPE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_cents(price) -> Column:
    """A money amount in whole cents."""
    return F.round(_col(price) * 100).cast("long")


def rate_points(rate) -> Column:
    """A rate such as 0.065 in units of 1e-4 (650)."""
    return F.round(_col(rate) * _ONE).cast("long")


def disc_price_units(price="l_extendedprice", discount="l_discount") -> Column:
    """price * (1 - discount) in units of 1e-6."""
    return price_cents(price) * (F.lit(_ONE) - rate_points(discount))


def charge_units(price="l_extendedprice", discount="l_discount", tax="l_tax") -> Column:
    """price * (1 - discount) * (1 + tax) in units of 1e-10."""
    return disc_price_units(price, discount) * (F.lit(_ONE) + rate_points(tax))


def exact_sum(units: Column) -> Column:
    """Sum of integer units that cannot overflow."""
    return F.sum(units.cast(SUM_TYPE))


def units_to_double(units: Column, scale: int) -> Column:
    """An exact integer amount in units of 10**-scale as a double."""
    return units.cast("double") / F.lit(float(10**scale))
