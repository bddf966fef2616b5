import json

import pytest

from curbscore import cli
from curbscore.config import Config
from curbscore.sources import schemas
from tests.rows import make_trip, write_parquet


@pytest.fixture
def trips_path(spark, tmp_path):
    trips = [make_trip(), make_trip("2017-12-31 23:45")]
    return write_parquet(tmp_path / "taxi_trips.parquet", schemas.TRIPS, trips)


def test_cli_options_merge_with_and_override_config_file(trips_path, tmp_path, capsys):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        f'[arguments]\ntrips_path = "{trips_path}"\noutput = "{tmp_path}/unused"\n'
    )
    options = [
        "--config",
        str(config_path),
        "--output",
        f"{tmp_path}/out",
        "--cutoff",
        "2018-01-01",
    ]
    cli.main(["load-trip-scores", *options])
    assert json.loads(capsys.readouterr().out)["rows_added"] == 1
    assert (tmp_path / "out" / "trip_scores").is_dir() and not (
        tmp_path / "unused"
    ).exists()


def test_streaming_job_accepts_files_per_batch_option(trips_path, tmp_path, capsys):
    path_options = ["--trips-path", trips_path, "--output", f"{tmp_path}/out"]
    cli.main(["route-trips", *path_options, "--files-per-batch", "1"])
    assert json.loads(capsys.readouterr().out) == {"recent_batches": 1}


def test_secrets_are_read_from_environment_and_hidden_from_repr(tmp_path, monkeypatch):
    # The JDBC URL and the secret are dummy values.
    config_path = tmp_path / "settings.toml"
    config_path.write_text("""
        [spark]
        "spark.hadoop.fs.s3a.secret.key" = "${TEST_SECRET}"
        [database]
        url = "jdbc:postgresql://db.example/scores"
        properties = { password = "${TEST_SECRET}" }
        """)
    with pytest.raises(ValueError, match="TEST_SECRET"):
        Config.load(str(config_path))
    monkeypatch.setenv("TEST_SECRET", "not-a-real-secret")
    config = Config.load(str(config_path))
    assert config.database.properties["password"] == "not-a-real-secret"
    assert config.spark["spark.hadoop.fs.s3a.secret.key"] == "not-a-real-secret"
    assert "not-a-real-secret" not in repr(config)
