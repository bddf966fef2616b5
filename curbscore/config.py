"""TOML configuration for default job arguments, Spark settings and the database connection.

To keep secrets out of the file, ``${NAME}`` in any string value is expanded from the environment.
"""

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from curbscore.sources.database import DatabaseSettings

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Deliveries, micro-batches and iterations rerun the same plans, so enlarge the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Jobs add no classes at runtime, so sessions can share one class loader and its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class Config:
    arguments: Mapping[str, Any] = field(default_factory=dict)
    spark: Mapping[str, Any] = field(default_factory=dict, repr=False)
    database: DatabaseSettings | None = None

    @classmethod
    def load(cls, path: str) -> "Config":
        with open(path, "rb") as file:
            sections = _expand_env_vars(tomllib.load(file))
        if unknown_sections := set(sections) - {"arguments", "spark", "database"}:
            raise ValueError(f"{path} has unknown sections: {sorted(unknown_sections)}")
        database = (
            DatabaseSettings(**sections["database"]) if "database" in sections else None
        )
        return cls(sections.get("arguments", {}), sections.get("spark", {}), database)

    def session(self, app_name: str) -> SparkSession:
        """Get or create a session, applying these settings on top of the ``spark-submit`` conf."""
        spark_conf = _SESSION_DEFAULTS | dict(self.spark)
        return (
            SparkSession.builder.appName(app_name).config(map=spark_conf).getOrCreate()
        )


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(item) for item in value]
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", lambda match: _get_env_var(match[1]), value)
    return value


def _get_env_var(name: str) -> str:
    if name not in os.environ:
        raise ValueError(f"the configuration needs the environment variable {name}")
    return os.environ[name]
