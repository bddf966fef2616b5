"""Skew-resistant joins and null-safe joins."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from curbscore.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.curbscore.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.curbscore.hotKeyRows"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_DEFAULT_ROWS_PER_TASK = 1_000_000
# Bounds the broadcast list of salted keys. Any other key has under a 100,000th of the rows.
_MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size, for joining to large DataFrames.

    A small table is broadcast. A large one uses a shuffle join, with each hot key salted over as
    many tasks as its rows need. Spark's adaptive skew handling is no substitute: it does not
    apply when one side has just been aggregated on the join key, as most lookups have.
    """

    table: DataFrame
    rows: int
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize ``table``, collecting its row count and estimated size in the same pass."""
        observation = Observation()
        metrics = F.expr("count(*) AS rows"), F.expr(
            f"sum({_row_size_sql(table)}) AS size"
        )
        materialized = materialize(table.observe(observation, *metrics))
        row_count, size_bytes = observation.get.values()
        broadcast_limit = _get_int_conf(
            table, BROADCAST_LIMIT_SETTING, _DEFAULT_BROADCAST_BYTES
        )
        return cls(materialized, row_count, (size_bytes or 0) <= broadcast_limit)

    @property
    def hinted(self) -> DataFrame:
        """The table, with a broadcast hint if it is within the broadcast limit."""
        return F.broadcast(self.table) if self.is_small else self.table

    def renamed(self, **new_names: str) -> "Lookup":
        return replace(self, table=self.table.withColumnsRenamed(new_names))

    def attach(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Compute ``df.join(table, on, how)`` for an inner, left, left semi or left anti join."""
        if self.is_small:
            return df.join(self.hinted, list(on), how)
        rows_per_task = _get_int_conf(df, ROWS_PER_TASK_SETTING, _DEFAULT_ROWS_PER_TASK)
        hot_keys = materialize(
            df.groupBy(*on)
            .agg(F.ceil(F.count("*") / rows_per_task).cast("int").alias("_salts"))
            .filter(F.col("_salts") > 1)
            .orderBy(F.desc("_salts"))
            .limit(_MAX_HOT_KEYS)
        )
        num_salts = F.coalesce("_salts", F.lit(1))
        # Salting by input partition id spreads even identical rows and is stable across retries.
        salted = _with_salts(df, hot_keys, on).withColumn(
            "_salt", F.spark_partition_id() % num_salts
        )
        replicated = _with_salts(self.table, hot_keys, on).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return (
            salted.drop("_salts")
            .join(replicated.drop("_salts"), [*on, "_salt"], how)
            .drop("_salt")
        )


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``table`` to ``df`` as a single-use lookup; see ``Lookup``."""
    return Lookup.of(table).attach(df, on, how)


def null_safe_anti_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in ``keys``, using null-safe equality."""
    return _null_safe_join(df, keys.select(*on), on, "left_anti")


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns from ``left``."""
    aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _with_salts(df: DataFrame, hot_keys: DataFrame, on: Sequence[str]) -> DataFrame:
    return _null_safe_join(df, F.broadcast(hot_keys), on, "left")


def _row_size_sql(table: DataFrame) -> str:
    """Build SQL estimating in-memory row size: 8 bytes per column plus non-numeric text length."""
    non_numeric_cols = [
        c.name for c in table.schema if not isinstance(c.dataType, NumericType)
    ]
    lengths = [
        f"coalesce(octet_length(string({name})), 0)" for name in non_numeric_cols
    ]
    return " + ".join([f"{8 * (len(table.columns) + 1)}L", *lengths])


def _get_int_conf(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
