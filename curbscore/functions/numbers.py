"""Deterministic sums and means that do not depend on row order.

Means are stored truncated, so a floating-point sum of 2.9999999 instead of 3 would change the
result. Values are therefore summed in fixed point, as integer hundredths. An extreme outlier could
overflow a single bigint, and wide decimals are slow to sum, so a *total* is a struct of three
bigint limbs that each accumulate 32 bits of every value, plus an ``excess`` double for the higher
bits. That double holds integers and stays exact as long as the values sum to less than 7e42.
Totals can be added and subtracted.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE = 2**32
_LIMB_WEIGHTS = {"low": 1, "middle": _BASE, "high": _BASE**2}
_TOTAL_FIELDS = [*_LIMB_WEIGHTS, "excess"]

TOTAL_TYPE = "struct<low: bigint, middle: bigint, high: bigint, excess: double>"

# Values below this magnitude fit entirely in the low limb.
_FAST_PATH_LIMIT = 1e7


def is_finite(number: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null."""
    return number.isNotNull() & (F.abs(number) < math.inf)


def exact_sum(column: str) -> Column:
    """Sum finite values into a total struct, rounding each to hundredths (half away from zero)."""
    value = f"double({column})"
    # Split large values into limbs before scaling, since multiplying first would lose precision.
    low = f"bigint(rint({value} % {_BASE}D * 100))"
    middle, high = (
        f"bigint({value} / {_BASE**power}D % {_BASE}D) * 100" for power in (1, 2)
    )
    excess = f"({value} - {value} % {_BASE**3}D) / {_BASE**3}D * 100"
    slow_path_exprs = [
        f"{low} % {_BASE}",
        f"{middle} % {_BASE} + {low} DIV {_BASE}",
        f"{high} % {_BASE} + {middle} DIV {_BASE}",
        f"{excess} + {high} DIV {_BASE}",
    ]
    fast_path_exprs = [f"bigint({value} * 100 + signum({value}) * 0.5D)", 0, 0, 0]
    return _build_total_struct(
        f"sum(if(abs({value}) < {_FAST_PATH_LIMIT}D, {fast_expr}, {slow_expr}))"
        for fast_expr, slow_expr in zip(fast_path_exprs, slow_path_exprs)
    )


def sum_totals(column: str) -> Column:
    """Sum a column of total structs field by field."""
    return _build_total_struct(f"sum({column}.{field})" for field in _TOTAL_FIELDS)


def negate_total(column: str) -> Column:
    return _build_total_struct(f"-{column}.{field}" for field in _TOTAL_FIELDS)


def truncated_mean(column: str, count: str) -> Column:
    """Divide a total by a count, truncating toward zero; null on a zero count or int overflow."""
    low = f"{column}.low"
    middle = f"{column}.middle"
    divisor = f"nullif({count} * 100L, 0)"
    upper = f"({column}.high + coalesce({column}.excess, 0) * {_BASE}D)"
    decimal_total = (
        f"((cast({upper} AS decimal(13)) * {_BASE} + {middle}) * {_BASE} + {low})"
    )
    return F.expr(
        f"""try_cast(CASE WHEN {upper} = 0 AND {middle} = 0 THEN {low} DIV {divisor}
                          WHEN abs({upper}) <= {count} THEN {decimal_total} DIV {divisor} END AS int)"""
    )


def _build_total_struct(expressions: Iterable[str]) -> Column:
    fields = ", ".join(
        f"{sql} AS {field}" for sql, field in zip(expressions, _TOTAL_FIELDS)
    )
    return F.expr(f"struct({fields})")
