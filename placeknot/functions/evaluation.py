"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(value: Column) -> Column:
    """Wrap the value in a single-row generator so that Spark evaluates it only once.

    Predicate pushdown inlines a projection's expressions into the filter, so an expensive column that is both
    filtered on and selected is computed twice. Filters are not pushed through a generator.
    """
    return explode_outer(array(value))
