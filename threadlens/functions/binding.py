"""Prevent Spark from evaluating an expensive expression more than once."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions in the lambdas of higher-order functions, so an
    expression used inside one would otherwise be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column, name: str) -> Column:
    """Wrap ``value`` for use in a ``select`` so that it is evaluated once per row.

    Spark inlines a plain projection into every downstream filter on its output; a generator
    prevents this.
    """
    return expand_struct(F.struct(value.alias(name)))


def expand_struct(struct: Column) -> Column:
    """Expand ``struct`` into one column per field, evaluating it once as in ``evaluate_once``."""
    return inline(array(struct))
