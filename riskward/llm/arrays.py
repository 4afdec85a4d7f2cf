"""Array expressions that Spark SQL lacks, composed from its higher-order functions."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    get,
    lit,
    size,
    transform,
    when,
)

_POWERS_OF_TWO = f"array({', '.join(str(1 << exponent) for exponent in range(31))})"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan. The stride doubles with each pass, so the cost is O(n log n)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(arr: Column) -> Column:
        return aggregate(
            F.filter(expr(_POWERS_OF_TWO), lambda stride: stride < size(arr)),
            arr,
            scan_step,
        )

    return bind(values, scan)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
