"""Location safety metrics: nearby arrests, time-decayed risk, trends and arrest probability."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbscore.functions.geo import (
    CELL_COLUMNS,
    POINT_COLUMNS,
    cell_columns,
    has_valid_coordinates,
)
from curbscore.operators.joins import lookup_join
from curbscore.operators.ordering import add_row_numbers
from curbscore.operators.proximity import SiteIndex
from curbscore.plans.arrest_scores import count_per_cell
from curbscore.plans.locations import (
    extract_location_coordinates,
    get_mapped_cells,
    join_summary_to_locations,
    with_grid_cell,
)
from curbscore.scratch import materialize


def count_nearby_arrests(
    locations: DataFrame, arrests: DataFrame, radius_m: float = 100
) -> DataFrame:
    """Count arrests and distinct offence classes within ``radius_m`` of each location.

    Sets of classes are encoded as bitmasks, 64 classes per word, so that a whole region can be
    counted from its aggregates without scanning individual points.
    """
    bit_positions = add_row_numbers(
        arrests.select("ky_cd").dropna().distinct(), ["ky_cd"], "bit", start=0
    )
    arrests_per_point = (
        lookup_join(
            arrests.filter(has_valid_coordinates()), bit_positions, ["ky_cd"], "left"
        )
        .groupBy(*POINT_COLUMNS, F.expr("coalesce(bit DIV 64, 0) AS word"))
        .agg(
            F.count("*").alias("arrests"),
            F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS mask"),
        )
    )
    points = extract_location_coordinates(locations).filter(has_valid_coordinates())
    nearby_counts = (
        SiteIndex(arrests_per_point, radius_m)
        .totals(points, {"arrests": F.sum, "mask": F.bit_or}, by=["word"])
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.sum("arrests").alias("arrests"),
            F.sum(F.bit_count("mask")).alias("offence_codes"),
        )
    )
    location_counts = lookup_join(points, nearby_counts, POINT_COLUMNS, "left").fillna(
        0, ["arrests", "offence_codes"]
    )
    return location_counts.select("location_id", "arrests", "offence_codes")


def snap_unmapped_arrests(
    arrests: DataFrame, locations: DataFrame, radius_m: float = 50
) -> DataFrame:
    """Match each arrest in an unmapped cell to the nearest location within ``radius_m``, if any."""
    unmapped = materialize(
        lookup_join(
            with_grid_cell(arrests),
            get_mapped_cells(locations),
            CELL_COLUMNS,
            "left_anti",
        )
        .select("arrest_key", *POINT_COLUMNS)
        .distinct()
    )
    min_location_id = F.min("location_id").alias("location_id")
    sites = (
        extract_location_coordinates(locations)
        .groupBy(*POINT_COLUMNS)
        .agg(min_location_id)
    )
    snapped = SiteIndex(sites, radius_m).nearest(unmapped, "location_id", "left")
    return snapped.select("arrest_key", "location_id", "distance_m")


def compute_recent_risk(
    arrests: DataFrame, locations: DataFrame, scoring_date: date, half_life_days: float
) -> DataFrame:
    """Compute each location's risk from arrests before ``scoring_date``, with exponential decay.

    A location without a grid cell cannot match any arrest, so its risk is null rather than 0.
    """
    age_days = F.datediff(F.lit(scoring_date.isoformat()).cast("date"), "day")
    history = (
        count_per_cell(arrests, age_days.alias("age"))
        .filter(F.col("age") >= 1)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum("arrests").alias("arrests"),
            F.sum(F.col("arrests") * F.pow(0.5, F.col("age") / half_life_days)).alias(
                "risk"
            ),
            F.min("age").alias("quiet_days"),
        )
    )
    metrics = [
        F.when(has_valid_coordinates(), F.zeroifnull(name)).alias(name)
        for name in ["arrests", "risk"]
    ]
    location_cells = extract_location_coordinates(locations).withColumns(cell_columns())
    return lookup_join(location_cells, history, CELL_COLUMNS, "left").select(
        "location_id", *metrics, "quiet_days"
    )


def compute_arrest_trend(arrests: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute arrests, year-over-year change and longest gap in days per location and year."""
    cell_window = Window.partitionBy(*CELL_COLUMNS)
    previous_year_arrests = F.sum("arrests").over(
        cell_window.orderBy("year").rangeBetween(-1, -1)
    )
    yearly_stats = (
        count_per_cell(arrests, "day")
        .withColumn(
            "gap", F.datediff("day", F.lag("day").over(cell_window.orderBy("day")))
        )
        .groupBy(*CELL_COLUMNS, F.year("day").alias("year"))
        .agg(
            F.sum("arrests").alias("arrests"),
            F.count("*").cast("int").alias("arrest_days"),
            F.max("gap").alias("longest_gap"),
        )
        .withColumn(
            "change", F.col("arrests") - F.coalesce(previous_year_arrests, F.lit(0))
        )
        .select(
            *CELL_COLUMNS, "year", "arrests", "change", "arrest_days", "longest_gap"
        )
    )
    return join_summary_to_locations(yearly_stats, locations)


def estimate_arrest_probability(
    arrests: DataFrame, locations: DataFrame, month: date
) -> DataFrame:
    """Estimate each location's arrest ``probability`` in ``month``, alongside the actual outcome.

    Fits a beta-binomial model to all earlier months. Each location has its own monthly probability.
    A citywide prior, fitted on all locations, shrinks sparse histories toward the mean. The fit
    uses only integer sums, so results are deterministic.

    Months are weighted by their number of cells with arrests, so a few very old outlier dates
    contribute their arrests without inflating the observation period for the rest of the city.
    """
    months_ago = (month.year - F.year("day")) * 12 + month.month - F.month("day")
    active_cell_months = materialize(
        count_per_cell(arrests, months_ago.alias("months_ago"))
        .filter(F.col("months_ago") >= 0)
        .drop("arrests")
    )
    is_past = F.col("months_ago") > 0
    cell_stats = active_cell_months.groupBy(*CELL_COLUMNS).agg(
        F.bool_or(~is_past).alias("had_arrest"), F.count_if(is_past).alias("hits")
    )
    history = join_summary_to_locations(cell_stats, locations, "left").fillna(
        {"had_arrest": False, "hits": 0}
    )
    cells_per_month = (
        active_cell_months.filter(is_past)
        .groupBy("months_ago")
        .agg(F.count("*").alias("cells"))
    )
    total_cell_months, sum_squares = cells_per_month.selectExpr(
        "sum(cells)", "sum(cells * decimal(cells))"
    ).first()
    effective_months = (
        total_cell_months**2 / int(sum_squares) if total_cell_months else 0
    )
    prior_hits, prior_months = _fit_beta_prior(history, effective_months)
    probability = F.least(
        (F.col("hits") + prior_hits) / (effective_months + prior_months), F.lit(1.0)
    )
    return history.select("location_id", "had_arrest", probability.alias("probability"))


def _fit_beta_prior(history: DataFrame, effective_months: float) -> tuple[float, float]:
    """Fit the citywide beta prior by the method of moments.

    Returns the pseudo-counts of months with an arrest and of total months.
    """
    hits = F.col("hits")
    num_locations, total, sum_squares = history.agg(
        F.count("*"), F.sum(hits), F.sum(hits * hits)
    ).first()
    if not total:
        return 0.0, 1.0
    rate = total / (num_locations * effective_months)
    if effective_months == 1 or rate >= 1:
        return rate, 1.0
    variance = (num_locations * sum_squares - total * total) / num_locations**2
    correlation = (variance / (effective_months * rate * (1 - rate)) - 1) / (
        effective_months - 1
    )
    concentration = 1 / min(max(correlation, 1e-6), 1 - 1e-6) - 1
    return rate * concentration, concentration
