"""Column expressions for numeric parsing and exact arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

from tillhouse.schemas import MONEY, MONEY_SUM


def whole_number(text: Column, digits: int = 18) -> Column:
    """Parse an integer of up to ``digits`` ASCII digits with an optional minus sign.

    Unlike a cast, this returns null for ``' 7'`` and ``'+7'``.
    """
    return when(text.rlike(rf"^-?[0-9]{{1,{digits}}}\z"), text.try_cast("bigint"))


def amount(text: Column) -> Column:
    """Parse an amount with up to 14 integer digits and two decimal places. Return null instead of rounding."""
    return when(text.rlike(r"^-?[0-9]{1,14}(\.[0-9]{1,2})?\z"), text.try_cast(MONEY))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(dividend: Column, divisor: Column | int, scale: int) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero to ``scale`` decimal places.

    Exact integer arithmetic avoids the double rounding of decimal division followed by ``round``.
    """
    scaled_dividend = F.abs(dividend.cast("decimal(24,0)")) * (2 * 10**scale)
    scaled_quotient = integer_divide(scaled_dividend + divisor, lit(divisor) * 2)
    return when(dividend < 0, -scaled_quotient).otherwise(scaled_quotient) * lit(
        Decimal(1).scaleb(-scale)
    )


def total(values: Column | str) -> Column:
    """Sum integers, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(values), lit(0))


def money_total(amounts: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 instead of null when there are no values."""
    return total(amounts).cast(MONEY_SUM)
