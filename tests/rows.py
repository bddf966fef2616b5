"""Factories for input rows with default values that tests can override. All data is synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_POINT = (41.35005, -62.20005)


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_trip(pickup="2017-03-06 10:00", minutes=10, **overrides) -> dict:
    pickup = parse_timestamp(pickup) if isinstance(pickup, str) else pickup
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup and pickup + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 1.5,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "total_amount": 9.5,
        "file_month": pickup.date().replace(day=1) if pickup else date(2017, 3, 1),
    } | overrides


def make_arrest(key: int, point=DEFAULT_POINT, **overrides) -> dict:
    return {
        "arrest_key": key,
        "arrest_date": "03/06/2017",
        "pd_cd": 10,
        "pd_desc": "LOITERING, BY NIGHT",
        "ky_cd": 1,
        "ofns_desc": "LOITERING",
        "latitude": point[0],
        "longitude": point[1],
    } | overrides


def update(
    update_id: int, published_at: str, key: int, point=DEFAULT_POINT, **overrides
) -> dict:
    return {
        "update_id": update_id,
        "published_at": parse_timestamp(published_at),
    } | make_arrest(key, point, **overrides)


def make_accident(
    accident_id: int, event_time="2017-03-06 10:00", point=DEFAULT_POINT, **overrides
) -> dict:
    return {
        "accident_id": accident_id,
        "event_time": (
            parse_timestamp(event_time) if isinstance(event_time, str) else event_time
        ),
        "accident_type": 1,
        "accident_description": "Skidded",
        "latitude": point[0],
        "longitude": point[1],
    } | overrides


def make_zone(
    row_id: int, location_id: int | None, point=DEFAULT_POINT, borough="Harbour"
) -> dict:
    coordinates = {"latitude": point[0], "longitude": point[1]}
    return {
        "row_id": row_id,
        "location_id": location_id,
        "borough": borough,
    } | coordinates


def make_location(
    location_id: int, point=DEFAULT_POINT, detail="location name"
) -> dict:
    geometry = point and {"x": point[1], "y": point[0], "srid": 4326}
    return {"location_id": location_id, "detail": detail, "geometry": geometry}


def make_file_lines(file_name: str, lines: list[str], first: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": n, "line": line}
        for n, line in enumerate(lines, first)
    ]


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dict or tuple rows using a Spark DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_parquet(path: Path, schema: str, rows: list) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)
