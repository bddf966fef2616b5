"""Specs for the tables that jobs write under their output directory.

Append-mostly score tables are partitioned by year. Tables that are updated by every delivery, or
read one month at a time, are partitioned by month.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbscore.functions.numbers import TOTAL_TYPE
from curbscore.operators.constraints import max_length, not_null, unique
from curbscore.operators.tallies import side_by_side
from curbscore.plans import arrest_scores, trip_scores
from curbscore.plans.arrest_history import latest_versions
from curbscore.plans.arrest_scores import MAX_DESCRIPTION_LENGTH
from curbscore.sources import schemas
from curbscore.sources.ledger import LedgerSpec
from curbscore.sources.table import Table, TableSpec


def partition_by_year(column: str) -> dict[str, str]:
    return {"year": f"year(date({column}))"}


def partition_by_month(column: str) -> dict[str, str]:
    return {"month": f"trunc(date({column}), 'month')"}


PARTITION_BY_FILE = {"file": "url_encode(file_name)"}
# Keys are assigned sequentially, so recent arrests fall into a few of at most 1,024 partitions.
PARTITION_BY_ARREST_KEY = {"key_range": "pmod(shiftright(arrest_key, 20), 1024)"}

TRIP_SCORE_SCHEMA = """
    location_id bigint, event_time timestamp_ntz, distance_avg int, psg_count_avg int,
    amount_avg int, count bigint, score bigint
"""
TRIP_TOTAL_SCHEMA = f"""
    {TRIP_SCORE_SCHEMA},
    distance_total {TOTAL_TYPE}, psg_count_total {TOTAL_TYPE}, amount_total {TOTAL_TYPE}
"""
ARREST_KEY_SCHEMA = "location_id bigint, event_time timestamp_ntz, crime_ky_cd int"

LOCATIONS = TableSpec(
    "locations",
    schemas.LOCATIONS,
    key=["location_id"],
    rules=[not_null("location_id"), unique("location_id")],
)

# Inserts and updates from the most recent zone file that produced changes.
ZONE_CHANGES = TableSpec("zone_changes", f"{schemas.LOCATIONS}, action string")

RETIRED_LOCATIONS = TableSpec(
    "retired_locations", "location_id bigint, kept_id bigint", key=["location_id"]
)

UNMAPPED_CELLS = TableSpec(
    "unmapped_cells",
    "lat_e4 int, lon_e4 int, latitude double, longitude double, arrests bigint",
)

LOCATION_ZONES = TableSpec(
    "location_zones", "location_id bigint, zone_id bigint, distance_m double"
)

TRIP_SCORES = TableSpec(
    "trip_scores",
    TRIP_SCORE_SCHEMA,
    key=trip_scores.SCORE_KEY,
    partitioning=partition_by_year("event_time"),
    rules=[unique(*trip_scores.SCORE_KEY)],
)

# Scores plus the sums used to compute their means. Marks record each merged delivery's row count.
MERGED_TRIP_SCORES = LedgerSpec(
    "merged_trip_scores",
    f"{TRIP_TOTAL_SCHEMA}, files int",
    partitioning=partition_by_month("event_time"),
    fold=partial(trip_scores.add_totals, counters=["files"]),
    live="count != 0",
)

# Hourly scores from the first delivery containing each key, and conflicting rows from later ones.
FIRST_TRIP_SCORES = TableSpec(
    "first_trip_scores",
    f"{TRIP_SCORE_SCHEMA}, file_month date",
    partitioning=partition_by_year("event_time"),
    arrive_grouped=True,
)
REFUSED_TRIP_SCORES = TableSpec("refused_trip_scores", FIRST_TRIP_SCORES.schema)

ARREST_SCORES = TableSpec(
    "arrest_scores",
    f"{ARREST_KEY_SCHEMA}, crime_description string, score bigint",
    key=arrest_scores.SCORE_KEY,
    partitioning=partition_by_year("event_time"),
    rules=[
        unique(*arrest_scores.SCORE_KEY),
        max_length("crime_description", MAX_DESCRIPTION_LENGTH),
    ],
)

# Inserts, updates and deletes from the most recent refresh that produced changes.
ARREST_SCORE_CHANGES = TableSpec(
    "arrest_score_changes",
    f"{ARREST_KEY_SCHEMA}, old_score bigint, new_score bigint, action string",
)

ARREST_HISTORY = TableSpec(
    "arrest_history",
    f"{schemas.ARRESTS}, origin string, published_at timestamp_ntz, update_id bigint",
    partitioning=PARTITION_BY_ARREST_KEY,
)

ACCIDENTS = TableSpec(
    "accidents",
    "location_id bigint, event_time timestamp_ntz, accident_type int, accident_description string",
    rules=[max_length("accident_description", MAX_DESCRIPTION_LENGTH)],
)

ACCIDENT_SCORES = TableSpec(
    "accident_scores",
    "location_id bigint, event_time timestamp_ntz, accident_type int, score bigint",
    partitioning=partition_by_year("event_time"),
    rules=[unique("location_id", "event_time", "accident_type")],
)

ZONE_DAYS = TableSpec(
    "zone_days",
    "location_id bigint, day date, trips bigint, usage_score bigint, arrests bigint",
    partitioning=partition_by_month("day"),
)

TYPED_TRIPS = TableSpec(
    "typed_trips",
    f"file_name string, line_no bigint, {schemas.TRIP_FIELDS}",
    partitioning=partition_by_month("tpep_pickup_datetime") | PARTITION_BY_FILE,
)

TYPED_ARRESTS = TableSpec(
    "typed_arrests",
    f"file_name string, line_no bigint, {schemas.ARRESTS}",
    partitioning=PARTITION_BY_FILE,
    arrive_grouped=True,
)

WHOLE_NUMBER_TRIPS = TableSpec(
    "whole_number_trips",
    """file_name string, line_no bigint, vendorid int, passenger_count int, trip_distance int,
       pulocationid int, dolocationid int, total_amount int""",
    partitioning=PARTITION_BY_FILE,
    arrive_grouped=True,
)

TRIP_FILES = TableSpec(
    "trip_files",
    "file_name string, n_fields int, data_lines bigint, misshapen_lines bigint",
)

CSV_SCHEMAS = TableSpec(
    "csv_schemas",
    """file_name string, position int, column_name string, inferred_type string, n_empty bigint,
       n_values bigint, bad_lines bigint""",
)

LIVE_TRIP_SCORES = LedgerSpec(
    "live_trip_scores",
    TRIP_TOTAL_SCHEMA,
    partitioning=partition_by_month("event_time"),
    fold=trip_scores.add_totals,
)

# Each complete trip is counted in exactly one row, according to its status: closed, open or late.
HOUR_BOOK = LedgerSpec(
    "hour_book",
    "location_id bigint, event_time timestamp_ntz, count bigint, score bigint, status string",
    partitioning={"section": "status"},
    fold=partial(side_by_side, [*trip_scores.SCORE_KEY, "status"]),
)

LIVE_ARREST_SCORES = LedgerSpec(
    "live_arrest_scores",
    f"{ARREST_KEY_SCHEMA}, score bigint",
    partitioning=partition_by_month("event_time"),
    fold=partial(side_by_side, arrest_scores.SCORE_KEY),
    live="score != 0",
)

# The version of each arrest that is currently counted in the live scores.
COUNTED_VERSIONS = LedgerSpec(
    "counted_versions",
    """update_id bigint, published_at timestamp_ntz, arrest_key bigint, arrest_date string,
       ky_cd int, latitude double, longitude double""",
    partitioning=PARTITION_BY_ARREST_KEY,
    fold=latest_versions,
)

ACCIDENT_EXPOSURE = LedgerSpec(
    "accident_exposure",
    """accident_id bigint, location_id bigint, event_time timestamp_ntz, trips bigint,
       short_trips bigint""",
    partitioning=partition_by_month("event_time"),
    fold=partial(side_by_side, ["accident_id", "location_id", "event_time"]),
)

_LEDGER_SPECS = (
    MERGED_TRIP_SCORES,
    LIVE_TRIP_SCORES,
    HOUR_BOOK,
    LIVE_ARREST_SCORES,
    COUNTED_VERSIONS,
    ACCIDENT_EXPOSURE,
)


def read_published_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current rows of any table published by a job."""
    output, _, table_name = table_path.rstrip("/").rpartition("/")
    for spec in _LEDGER_SPECS:
        if spec.name == table_name:
            return spec.open(spark, output or ".").published().read()
    return Table(spark, table_path).read()
