"""Streaming jobs that join new and corrected arrests to a static location table.

Each job maintains a result table and a state table of previously seen records. Changes to the result
are computed from the state before the batch, so the result table is always committed first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscore.functions.geo import CELL_COLUMNS, POINT_COLUMNS
from curbscore.jobs.accounting import Report, job
from curbscore.jobs.locations import read_locations
from curbscore.jobs.tables import (
    PARTITION_BY_ARREST_KEY,
    COUNTED_VERSIONS,
    LIVE_ARREST_SCORES,
)
from curbscore.operators.joins import Lookup
from curbscore.plans.arrest_history import latest_versions
from curbscore.plans.arrest_scores import compute_score_deltas
from curbscore.plans.locations import get_mapped_cells, with_grid_cell
from curbscore.scratch import materialize
from curbscore.sources import schemas
from curbscore.sources.table import TableSpec
from curbscore.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    read_stream,
    run_batches,
)

LIVE_UNMAPPED_CELLS = TableSpec(
    "live_unmapped_cells",
    "lat_e4 int, lon_e4 int, first_seen timestamp_ntz, last_seen timestamp_ntz, arrests bigint",
    partitioning={"tenth_degree": "lat_e4 DIV 1000"},
)
UNMAPPED_ARRESTS = TableSpec(
    "unmapped_arrests",
    "lat_e4 int, lon_e4 int, arrest_key bigint",
    key=[*CELL_COLUMNS, "arrest_key"],
    partitioning=PARTITION_BY_ARREST_KEY,
)


@job
def stream_arrest_scores(
    spark: SparkSession,
    updates_path: str,
    output: str,
    locations_path: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> Report:
    """Update scores with the latest version of each arrest, retracting the superseded version."""
    locations = read_locations(spark, output, locations_path)
    scores_table = LIVE_ARREST_SCORES.open(spark, output)
    versions_table = COUNTED_VERSIONS.open(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(versions_table):
            return
        incoming = materialize(latest_versions(batch.rows))
        existing = versions_table.read(versions_table.touched_by(incoming))
        previous = materialize(existing.join(incoming, "arrest_key", "left_semi"))
        latest = latest_versions(previous.unionByName(incoming))
        if batch.is_new_to(scores_table):
            scores_table.add(
                compute_score_deltas(latest, previous, locations), batch.mark
            )
        versions_table.add(latest, batch.mark)

    updates = read_stream(spark, updates_path, schemas.ARREST_UPDATES, pace)
    projected_updates = updates.select(versions_table.read().columns)
    return run_batches(
        projected_updates, process_batch, output, LIVE_ARREST_SCORES.name, pace
    )


@job
def watch_unmapped_cells(
    spark: SparkSession,
    updates_path: str,
    output: str,
    locations_path: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> Report:
    """Track grid cells that appear in any arrest version but have no matching location."""
    locations = read_locations(spark, output, locations_path)
    mapped_cells = Lookup.of(get_mapped_cells(locations))
    cells_table = LIVE_UNMAPPED_CELLS.open(spark, output)
    state_table = UNMAPPED_ARRESTS.open(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(state_table):
            return
        unmapped_arrests = materialize(
            mapped_cells.attach(batch.rows, CELL_COLUMNS, "left_anti")
            .groupBy(*UNMAPPED_ARRESTS.key)
            .agg(
                F.min("published_at").alias("first_seen"),
                F.max("published_at").alias("last_seen"),
            )
        )
        new_arrests = materialize(state_table.unstored(unmapped_arrests))
        if batch.is_new_to(cells_table):
            changes = _merge_cell_stats(
                unmapped_arrests.withColumn("arrests", F.lit(0)),
                new_arrests.withColumn("arrests", F.lit(1)),
            )
            cells_table.merge(changes, _merge_cell_stats, batch.mark)
        state_table.append(new_arrests, batch.mark)

    updates = read_stream(spark, updates_path, schemas.ARREST_UPDATES, pace)
    updates_with_cells = with_grid_cell(
        updates.select("arrest_key", "published_at", *POINT_COLUMNS)
    ).drop(*POINT_COLUMNS)
    return run_batches(
        updates_with_cells, process_batch, output, LIVE_UNMAPPED_CELLS.name, pace
    )


def _merge_cell_stats(some: DataFrame, more: DataFrame) -> DataFrame:
    return (
        some.unionByName(more)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("arrests").alias("arrests"),
        )
    )
