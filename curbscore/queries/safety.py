"""Queries for the spatial distribution of arrests and trends over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbscore.plans import hotspots, offences, safety
from curbscore.queries.data_folder import DataFolder


def location_arrests_nearby(
    spark: SparkSession, data_dir: str, radius_m: float = 100
) -> DataFrame:
    """Count arrests and offence classes within ``radius_m`` metres of each location."""
    data = DataFolder(spark, data_dir)
    return safety.count_nearby_arrests(data.locations(), data.arrests(), radius_m)


def unmapped_arrest_snap(
    spark: SparkSession, data_dir: str, radius_m: float = 50
) -> DataFrame:
    """Snap each arrest in an unmapped cell to the nearest stored location within ``radius_m``."""
    data = DataFolder(spark, data_dir)
    return safety.snap_unmapped_arrests(data.arrests(), data.locations(), radius_m)


def location_offence_mix(
    spark: SparkSession, data_dir: str, classes: int = 3
) -> DataFrame:
    """Return each location's most frequent offence classes and their shares."""
    data = DataFolder(spark, data_dir)
    return offences.compute_offence_mix(data.arrests(), data.locations(), classes)


def location_recent_risk(
    spark: SparkSession,
    data_dir: str,
    scoring_date: date = date(2019, 1, 1),
    half_life_days: float = 180,
) -> DataFrame:
    """Compute a risk score per location, weighting arrests with exponential time decay."""
    data = DataFolder(spark, data_dir)
    return safety.compute_recent_risk(
        data.arrests(), data.locations(), scoring_date, half_life_days
    )


def location_arrest_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's year-on-year arrest trend and longest gap without an arrest."""
    data = DataFolder(spark, data_dir)
    return safety.compute_arrest_trend(data.arrests(), data.locations())


def location_arrest_risk_model(
    spark: SparkSession, data_dir: str, month: date = date(2018, 12, 1)
) -> DataFrame:
    """Estimate each location's arrest probability in ``month``, training on earlier months."""
    data = DataFolder(spark, data_dir)
    return safety.estimate_arrest_probability(data.arrests(), data.locations(), month)


def arrest_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag street blocks whose neighbourhood has a significantly high arrest count."""
    return hotspots.compute_hotspots(DataFolder(spark, data_dir).arrests())


def arrest_hot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-arrest blocks into contiguous areas to avoid."""
    return hotspots.find_hot_areas(DataFolder(spark, data_dir).arrests())


def approx_distinct_arrest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cells with arrests per offence class and year."""
    return hotspots.estimate_distinct_cells(DataFolder(spark, data_dir).arrests())


def approx_busiest_arrest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cells, such as police stations, with a large share of all arrests."""
    return hotspots.find_frequent_cells(DataFolder(spark, data_dir).arrests())
