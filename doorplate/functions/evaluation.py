"""Control when expensive expressions are evaluated."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, and only for rows that reach this step. Use at most once per ``select``.

    The optimizer inlines a column's expression into every downstream filter on it, including inferred filters, and
    pushes them down towards the scan. Generators act as an optimization barrier, so this explodes a one-element array.
    """
    return F.explode(F.array(value))
