"""Number parsing and exact decimal arithmetic.

Spark reduces the scale when a result's precision could exceed 38 digits, so even ``a - b`` on two amounts
rounds off the ninth decimal place. ``plus``, ``minus`` and ``times`` narrow their operands to keep all nine.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,9)"
_PARSED_TYPE = "decimal(24,9)"
_OPERAND_TYPE = "decimal(37,9)"

_NUMBER_PATTERN = r"\A *[+-]?[0-9]{1,15}(?:\.[0-9]{1,9})? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,15} *\z"


def read_number(text: Column) -> Column:
    """Parse an optionally signed decimal with up to 15 integer and 9 fractional digits, ignoring surrounding spaces."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(_PARSED_TYPE))


def read_integer(text: Column) -> Column:
    """Parse an integer in the same format as ``read_number``, but without a decimal point."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def total(amount: Column | str) -> Column:
    """Return the exact decimal sum of a group, or null if all values are null."""
    return F.sum(amount).cast(AMOUNT_TYPE)


def decimal_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact decimal sum of a group, treating nulls as 0."""
    return sum_or_zero(amount).cast(AMOUNT_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of a group of integers or doubles, treating nulls as 0."""
    return coalesce_zero(F.sum(value))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def plus(left: Column, right: Column) -> Column:
    """Add two amounts without losing precision."""
    return left.cast(_OPERAND_TYPE) + right.cast(_OPERAND_TYPE)


def minus(left: Column, right: Column) -> Column:
    """Subtract ``right`` from ``left`` without losing precision."""
    return left.cast(_OPERAND_TYPE) - right.cast(_OPERAND_TYPE)


def times(amount: Column, count: Column | int) -> Column:
    """Multiply an amount by an integer without losing precision.

    The integer and fractional parts are multiplied separately to stay within 38 digits.
    """
    integer_part = F.floor(amount)
    fractional_part = minus(amount, integer_part).cast("decimal(10,9)")
    return plus(integer_part * count, fractional_part * count)


def ratio(numerator: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is null or 0."""
    return F.try_divide(numerator.cast("double"), divisor.cast("double"))
