"""SQL-style constraints, checked on a DataFrame before it is published."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


@dataclass(frozen=True)
class Constraint:
    name: str
    violations: Callable[[DataFrame], DataFrame]


def not_null(column: str) -> Constraint:
    return Constraint(
        f"{column} NOT NULL", lambda df: df.select(column).filter(F.isnull(column))
    )


def unique(*key_cols: str) -> Constraint:
    """Build a UNIQUE constraint. As in SQL, keys containing a null never count as duplicates."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        counts = (
            df.dropna(subset=key_cols)
            .groupBy(*key_cols)
            .agg(F.count("*").alias("copies"))
        )
        return counts.filter(F.col("copies") > 1)

    return Constraint(f"UNIQUE ({', '.join(key_cols)})", find_duplicates)


def max_length(column: str, limit: int) -> Constraint:
    return Constraint(
        f"{column} VARCHAR({limit})",
        lambda df: df.select(column).filter(F.char_length(column) > limit),
    )


def enforce_constraints(
    df: DataFrame, constraints: Sequence[Constraint], table: str
) -> None:
    """Check all ``constraints`` in one Spark job, and raise with an example if any is violated."""
    if not constraints:
        return
    violations = [
        c.violations(df).select(F.lit(c.name), F.to_json(F.struct("*")))
        for c in constraints
    ]
    if violation := reduce(DataFrame.union, violations).first():
        raise ConstraintError(
            f"{table} breaks {violation[0]}, for example with {violation[1]}"
        )
