"""Helpers for adding annotation columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbscore.operators.joins import lookup_join


def document_key() -> Column:
    """Return a join key that distinguishes documents even if ``doc_id`` is null or reused."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of that name."""
    temp_name = unique_column_name(df, "_record")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def join_annotations(
    df: DataFrame,
    join_key: Column,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    hot_keys: bool = False,
) -> DataFrame:
    """Add ``build_columns(annotation)`` to every row, replacing columns with the same names.

    ``annotations`` must be unique on its ``key`` column. The matching row is passed to
    ``build_columns`` as a struct, which is null for unmatched rows. Set ``hot_keys`` if the join
    key may be skewed.
    """
    key_name = unique_column_name(df, "_key")
    annotation_name = unique_column_name(df, "_finding")
    keyed = df.withColumn(key_name, join_key)
    fields = [name for name in annotations.columns if name != "key"]
    annotation_structs = annotations.select(
        F.col("key").alias(key_name), F.struct(*fields).alias(annotation_name)
    )
    if hot_keys:
        joined = lookup_join(keyed, annotation_structs, [key_name], "left")
    else:
        joined = keyed.join(annotation_structs, key_name, "left")
    return joined.withColumns(dict(build_columns(F.col(annotation_name)))).drop(
        key_name, annotation_name
    )
