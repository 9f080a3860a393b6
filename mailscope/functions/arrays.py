"""Column expressions for arrays and vectors."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    explode,
    from_json,
    lit,
    sqrt,
)


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build a lookup array from one literal. ``F.lit`` would create an expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def array_sum(values: Column) -> Column:
    """Sum an array of doubles. An empty array gives 0."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def l2_norm(values: Column) -> Column:
    """Return the Euclidean (L2) norm of an array."""
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of the largest element, or the lowest such index on a tie."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so the optimizer does not inline it into downstream filters."""
    return explode(array(value))
