"""Binary search over sorted bounds embedded in the query plan as a literal."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending all values to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(
    bounds: Sequence, value: Column, element_type: str = "bigint"
) -> Column:
    """Count the bounds <= `value` using binary search. `bounds` must be sorted ascending."""
    bounds_array = array_literal(bounds, element_type)
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(array_literal(steps, "int"), F.lit(0), advance)
