"""Paths and readers for a directory of input Parquet tables with standard names."""

from pyspark.sql import DataFrame, SparkSession

from curbscore.sources import inputs
from curbscore.sources.text_files import TextFiles


class DataFolder:
    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self.trips_path = f"{data_dir}/taxi_trips.parquet"
        self.trip_lines_path = f"{data_dir}/trip_lines.parquet"
        self.arrests_path = f"{data_dir}/arrests.parquet"
        self.updates_path = f"{data_dir}/arrest_updates.parquet"
        self.arrest_lines_path = f"{data_dir}/arrest_lines.parquet"
        self.accidents_path = f"{data_dir}/accidents.parquet"
        self.zones_path = f"{data_dir}/taxi_zones.parquet"
        self.points_path = f"{data_dir}/crime_points.parquet"
        self.locations_path = f"{data_dir}/locations.parquet"

    def trips(self) -> DataFrame:
        return inputs.read_trips(self._spark, self.trips_path)

    def trip_files(self) -> TextFiles:
        return inputs.read_raw_files(self._spark, self.trip_lines_path)

    def arrests(self) -> DataFrame:
        return inputs.read_arrests(self._spark, self.arrests_path)

    def updates(self) -> DataFrame:
        return inputs.read_arrest_updates(self._spark, self.updates_path)

    def accidents(self) -> DataFrame:
        return inputs.read_accidents(self._spark, self.accidents_path)

    def zones(self) -> DataFrame:
        return inputs.read_points(self._spark, self.zones_path)

    def locations(self) -> DataFrame:
        return inputs.read_locations(self._spark, self.locations_path)
