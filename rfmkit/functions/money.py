"""Exact money arithmetic.

Prices arrive as doubles.  They are taken at four decimal places (half-up)
and every line amount is an exact decimal product rounded half-up to cents,
so totals never depend on summation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rfmkit.schema import AMOUNT_TYPE, PRICE_TYPE


def unit_price_decimal(price: Column) -> Column:
    """Price as decimal(18,4); NaN, infinities and overflow become null."""
    return price.try_cast(PRICE_TYPE)


def line_amount(quantity: Column, price: Column) -> Column:
    """Quantity x price rounded half-up to 2 places, as decimal(28,2).

    ``price`` may be a double or a decimal; doubles go through
    :func:`unit_price_decimal` first.
    """
    exact = quantity.try_cast("decimal(10,0)") * unit_price_decimal(price)
    return F.round(exact, 2).cast(AMOUNT_TYPE)
