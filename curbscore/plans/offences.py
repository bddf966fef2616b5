"""Offence code lookup, inference of missing classes and offence mix per location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscore.functions.geo import CELL_COLUMNS
from curbscore.operators.joins import lookup_join
from curbscore.operators.ordering import top_per_group
from curbscore.operators.tallies import with_share
from curbscore.plans.arrest_scores import count_per_cell
from curbscore.plans.locations import join_summary_to_locations


def build_offence_lookup(arrests: DataFrame) -> DataFrame:
    """Return each offence class's first description in sort order and its number of variants."""
    return (
        arrests.filter(F.col("ky_cd").isNotNull())
        .groupBy(F.col("ky_cd").alias("crime_ky_cd"), "ofns_desc")
        .count()
        .groupBy("crime_ky_cd")
        .agg(
            F.min("ofns_desc").alias("crime_description"),
            F.count("ofns_desc").alias("spellings"),
            F.sum("count").alias("arrests"),
        )
    )


def infer_missing_classes(arrests: DataFrame) -> DataFrame:
    """Infer each missing offence class as the most frequent class for the arrest's ``pd_cd``."""
    arrest_codes = arrests.select("arrest_key", "pd_cd", "ky_cd")
    class_lookup = (
        arrest_codes.filter(F.col("pd_cd").isNotNull() & F.col("ky_cd").isNotNull())
        .groupBy("pd_cd", "ky_cd")
        .agg(F.count_distinct("arrest_key").alias("votes"))
        .groupBy("pd_cd")
        .agg(
            F.min_by("ky_cd", F.struct(-F.col("votes"), "ky_cd")).alias(
                "proposed_ky_cd"
            ),
            F.max("votes").alias("support"),
            (F.max("votes") / F.sum("votes")).alias("confidence"),
        )
    )
    unclassified = arrest_codes.filter(F.col("ky_cd").isNull()).distinct()
    return (
        lookup_join(unclassified, class_lookup, ["pd_cd"], "left")
        .fillna(0, "support")
        .select("arrest_key", "pd_cd", "proposed_ky_cd", "support", "confidence")
    )


def compute_offence_mix(
    arrests: DataFrame, locations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each location's most frequent offence classes and their share of all its arrests."""
    shares = with_share(count_per_cell(arrests, "crime_ky_cd"), "arrests", CELL_COLUMNS)
    classified = shares.filter(F.col("crime_ky_cd").isNotNull())
    top_classes = top_per_group(
        classified, CELL_COLUMNS, [F.desc("arrests"), F.col("crime_ky_cd")], top_n
    )
    return join_summary_to_locations(
        top_classes.select(
            *CELL_COLUMNS, "position", "crime_ky_cd", "arrests", "share"
        ),
        locations,
    )
