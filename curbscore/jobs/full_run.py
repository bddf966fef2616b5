"""End-to-end scoring pipeline, with stages run in dependency order."""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscore.jobs import tables
from curbscore.jobs.accounting import Report, job
from curbscore.jobs.incidents import load_accidents, load_arrest_scores
from curbscore.jobs.locations import load_locations
from curbscore.jobs.trips import load_trip_scores
from curbscore.operators.tallies import side_by_side
from curbscore.sources.filesystem import FileSystem


@job
def run_all(
    spark: SparkSession,
    zones_path: str,
    points_path: str,
    arrests_path: str,
    trips_path: str,
    output: str,
    stage: str | None = None,
    accidents_path: str | None = None,
) -> Report:
    """Load locations, arrest_scores and trip_scores in order, or run only the given ``stage``.

    Each input is a file, directory or glob. Setting ``accidents_path`` adds a final accidents stage.
    A completed stage writes its report to ``output`` and is skipped on restart. Different inputs
    require a new output directory, since they would assign the same location ids to other points.
    """
    stages = {
        "locations": partial(load_locations, spark, zones_path, points_path, output),
        "arrest_scores": partial(load_arrest_scores, spark, arrests_path, output),
        "trip_scores": partial(load_trip_scores, spark, trips_path, output),
    }
    if accidents_path:
        stages["accidents"] = partial(load_accidents, spark, accidents_path, output)
    if stage is not None and stage not in stages:
        raise ValueError(f"unknown stage {stage!r}; choose from {list(stages)}")
    fs = FileSystem(spark, output)
    _record_or_validate_inputs(
        fs,
        f"{output}/_run/inputs.json",
        [zones_path, points_path, arrests_path, trips_path],
    )
    if accidents_path:
        _record_or_validate_inputs(
            fs, f"{output}/_run/accident_inputs.json", [accidents_path]
        )
    marker_paths = {name: f"{output}/_run/{name}.json" for name in stages}
    if stage in ("arrest_scores", "accidents") and not fs.exists(
        marker_paths["locations"]
    ):
        raise RuntimeError(
            "the locations stage must finish before incidents are placed"
        )
    selected_stages = [stage] if stage else list(stages)
    pending_stages = [
        name for name in selected_stages if not fs.exists(marker_paths[name])
    ]
    for name in pending_stages:
        fs.create_text(marker_paths[name], json.dumps(stages[name]()))
    return {
        "stages_run": len(pending_stages),
        "stages_skipped": len(selected_stages) - len(pending_stages),
    }


def _record_or_validate_inputs(
    fs: FileSystem, manifest_path: str, input_paths: list[str]
) -> None:
    """Record the input paths on the first run, and raise if a resumed run uses different ones."""
    if not fs.exists(manifest_path):
        fs.create_text(manifest_path, json.dumps(input_paths))
    elif (recorded_paths := json.loads(fs.read_text(manifest_path))) != input_paths:
        raise ValueError(
            f"this output folder belongs to a run over {recorded_paths}; choose a new one"
        )


def reconcile(spark: SparkSession, output: str) -> DataFrame:
    """Return totals per location id across a run's tables, including accidents if present."""
    locations_df, arrests_df, trips_df = (
        spec.open(spark, output).read()
        for spec in (tables.LOCATIONS, tables.ARREST_SCORES, tables.TRIP_SCORES)
    )
    metric_dfs = [
        locations_df.select("location_id"),
        arrests_df.selectExpr(
            "location_id", "1 AS arrest_rows", "score AS arrest_score"
        ),
        trips_df.selectExpr(
            "location_id", "1 AS trip_rows", "count AS trips", "score AS usage_score"
        ),
    ]
    if (accidents_table := tables.ACCIDENTS.open(spark, output)).exists:
        metric_exprs = (
            "1 AS accident_rows",
            "length(accident_description) AS accident_chars",
        )
        metric_dfs.append(
            accidents_table.read().selectExpr("location_id", *metric_exprs)
        )
    known_locations_df = locations_df.select(
        "location_id", F.lit(True).alias("known"), "detail"
    )
    totals_df = side_by_side(["location_id"], *metric_dfs)
    return known_locations_df.join(totals_df, "location_id", "right").fillna(
        False, "known"
    )
