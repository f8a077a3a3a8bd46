"""Text-to-number rules for landed values.

Landed measures are decimal strings. A value counts as a number only when it is
finite: an optional sign, digits, an optional fraction and an optional exponent.
Empty text, ``NaN``, ``Infinity`` and letters are not numbers and become NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FINITE_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
"""Pattern of a finite decimal number as landed text."""

INTEGER = r"^[+-]?[0-9]+\z"
"""Pattern of an integer as landed text."""


def written_double(text: Column) -> Column:
    """The double value of ``text`` when it is written as a finite number, else NULL.

    It is infinite if its magnitude overflows a double; see :func:`finite`.
    """
    return F.when(text.rlike(FINITE_NUMBER), text.try_cast("double"))


def finite(value: Column) -> Column:
    """``value``, or NULL if it is infinite."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def finite_double(text: Column) -> Column:
    """The double value of ``text`` when it is a finite number, else NULL.

    Values whose magnitude overflows a double are not finite either.
    """
    return finite(written_double(text))


def integer_long(text: Column) -> Column:
    """The bigint value of ``text`` when it is an integer that fits, else NULL."""
    return F.when(text.rlike(INTEGER), text.try_cast("long"))
