"""Evaluating an expensive row expression exactly once."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(fields: Column) -> Column:
    """Expose the fields of a struct as columns, evaluating the struct once per row.

    The struct sits in a one-element generator. Filters on its fields then stay
    above it: pushed into a plain projection, the optimizer would substitute the
    expression into every predicate that uses a field, evaluating it again for
    each use (and can push generated code past the JVM method size limit).
    """
    return F.inline(F.array(fields))
