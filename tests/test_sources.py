"""Tests for table commits, raw text files, CSV inputs and the scratch directory."""

import gzip
from pathlib import Path

import pytest

from curbscore import scratch
from curbscore.operators.constraints import ConstraintError, unique
from curbscore.sources import inputs, schemas
from curbscore.sources.table import Table, TableSpec
from curbscore.sources.text_files import TextFiles, read_text_files, write_text_files
from tests.rows import parse_timestamp, make_file_lines, make_df
from tests.support import assert_same_rows, collect_sorted_rows, settings

SAMPLE_TABLE_SPEC = TableSpec(
    "things",
    "id int, kind string, value int",
    key=["id", "kind"],
    partitioning={"shelf": "kind"},
    rules=[unique("id", "kind")],
)


@pytest.fixture
def things(spark, tmp_path):
    table = SAMPLE_TABLE_SPEC.open(spark, str(tmp_path))
    table.replace(
        make_df(
            spark,
            SAMPLE_TABLE_SPEC.schema,
            [(1, "a/b=c", 1), (2, None, 2), (3, "z", 3)],
        )
    )
    return table


def reopen_and_collect(table: Table) -> list[tuple]:
    return collect_sorted_rows(Table(table.spark, table.path).read())


def test_append_new_skips_existing_keys_including_nulls(spark, things):
    inserted_df = things.append_new(
        make_df(
            spark, SAMPLE_TABLE_SPEC.schema, [(1, "a/b=c", 9), (2, None, 9), (4, "", 4)]
        )
    )
    assert collect_sorted_rows(inserted_df) == [(4, "", 4)]
    assert reopen_and_collect(things) == [
        (1, "a/b=c", 1),
        (2, None, 2),
        (3, "z", 3),
        (4, "", 4),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, things):
    snapshot_df = things.read()
    things.upsert(make_df(spark, SAMPLE_TABLE_SPEC.schema, [(2, None, 9)]))
    assert reopen_and_collect(things) == [(1, "a/b=c", 1), (2, None, 9), (3, "z", 3)]
    assert len(set(snapshot_df.inputFiles()) & set(things.read().inputFiles())) == 2
    assert (2, None, 2) in collect_sorted_rows(snapshot_df)
    assert len(things.unused_folders()) == 1


def test_unused_folders_raises_for_non_table_directory(spark, tmp_path):
    (tmp_path / "data" / "precious").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).unused_folders()


def test_read_prunes_partitions(things):
    partition_df = things.read(lambda partition: partition["shelf"] == "a/b=c")
    assert (
        collect_sorted_rows(partition_df) == [(1, "a/b=c", 1)]
        and len(partition_df.inputFiles()) == 1
    )


def test_constraint_violation_or_crash_commits_nothing(
    spark, things, stopping_at_commit
):
    original_rows = reopen_and_collect(things)
    with pytest.raises(ConstraintError):
        things.replace(
            make_df(spark, SAMPLE_TABLE_SPEC.schema, [(7, "a", 1), (7, "a", 2)]),
            marks={"seen": 1},
        )
    with stopping_at_commit(1):
        things.replace(
            make_df(spark, SAMPLE_TABLE_SPEC.schema, [(7, "a", 1)]), marks={"seen": 1}
        )
    assert (
        reopen_and_collect(things) == original_rows
        and not Table(spark, things.path).marks
    )


def test_stale_writer_commit_is_rejected(spark, things, tmp_path):
    stale_writer = SAMPLE_TABLE_SPEC.open(spark, str(tmp_path))
    things.append(make_df(spark, SAMPLE_TABLE_SPEC.schema, [(5, "z", 5)]))
    with pytest.raises(FileExistsError):
        stale_writer.append(make_df(spark, SAMPLE_TABLE_SPEC.schema, [(6, "z", 6)]))


@pytest.mark.parametrize("lines_per_piece", [None, 1000])
def test_text_files_round_trip_across_parts_and_input_splits(
    spark, tmp_path, lines_per_piece
):
    long_file_rows = make_file_lines(
        "long [1]+%41.csv", ["" if i % 7 == 0 else f'é,"{i},' for i in range(1, 2500)]
    )
    lines_df = make_df(
        spark, schemas.LINES, long_file_rows + make_file_lines("short.csv", ["a", ""])
    ).repartition(4)
    assert write_text_files(lines_df, str(tmp_path / "files"), lines_per_piece) == 2
    assert {path.is_dir() for path in tmp_path.glob("files/*.csv")} == {
        bool(lines_per_piece)
    }
    short_path = tmp_path / "files" / "short.csv"
    assert next(short_path.glob("piece-*"), short_path).read_text() == "a\n\n"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        split_files = read_text_files(spark, f"{tmp_path}/files/*.csv")
    # Spark would now plan different input splits, as it does when executors are added or removed.
    assert collect_sorted_rows(split_files.lines) == collect_sorted_rows(lines_df)
    assert collect_sorted_rows(split_files.headers) == collect_sorted_rows(
        TextFiles.of(lines_df).headers
    )
    assert collect_sorted_rows(split_files.sizes) == [
        ("long [1]+%41.csv", 2499),
        ("short.csv", 2),
    ]
    assert collect_sorted_rows(
        inputs.read_raw_files(spark, f"{tmp_path}/files").lines
    ) == collect_sorted_rows(lines_df)


def test_lines_preserve_bytes_and_are_numbered_without_copying(
    spark, tmp_path, nothing_is_small
):
    # Synthetic input: the last line is not valid UTF-8.
    (tmp_path / "a.csv").write_bytes(b"header\n" + b"line\n" * 998 + b"\xff\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        files = read_text_files(spark, f"{tmp_path}/a.csv")
    assert collect_sorted_rows(
        files.lines.filter("line_no = 1000").selectExpr("hex(line)")
    ) == [("FF",)]
    assert spark.read.parquet(*files.headers.inputFiles()).count() == 3
    (tmp_path / "a.csv").write_bytes(b"header\n" + b"LINE\n" * 998 + b"\xff\n")
    assert files.lines.filter("line = 'LINE'").count() == 998


def test_reads_only_matching_files_and_deduplicates_paths(spark, tmp_path):
    (tmp_path / "a_1.csv.gz").write_bytes(gzip.compress(b"x\r\ny\r\n"))
    # Synthetic input: this is not valid gzip, so opening it would fail the read.
    (tmp_path / "b_1.csv.gz").write_bytes(b"damaged")
    files = read_text_files(
        spark, f"{tmp_path}/a*", f"{tmp_path}/a_1*", f"{tmp_path}/c*"
    )
    assert collect_sorted_rows(files.lines) == [
        ("a_1.csv.gz", 1, "x"),
        ("a_1.csv.gz", 2, "y"),
    ]


def test_duplicate_file_names_are_rejected(spark, tmp_path):
    for folder in "ab":
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "same.csv").write_text("x\n")
    with pytest.raises(Exception, match="two input files are named same.csv"):
        read_text_files(spark, f"{tmp_path}/*/same.csv")


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "accidents.csv"
    header = "Longitude,Latitude,desk,ACCIDENT_ID,event_time,reported_at,accident_type"
    record = '-62.2,41.3,D,7,2017-03-12 02:30:00,,x,"a, ""b"""'
    path.write_text(f"{header},accident_description\n{record}\n")
    expected = (
        7,
        parse_timestamp("2017-03-12 02:30"),
        None,
        None,
        'a, "b"',
        41.3,
        -62.2,
    )
    assert collect_sorted_rows(inputs.read_accidents(spark, str(path))) == [expected]
    with pytest.raises(ValueError, match="arrest_date"):
        inputs.read_arrests(spark, str(path))


def test_csv_read_supports_per_file_headers_and_multiline_fields(spark, tmp_path):
    (tmp_path / "a[1].csv").write_bytes(
        b'\xef\xbb\xbfrow_id,longitude,latitude,location_id,borough\n1,NaN,2,," a\r\n\n""b"", "\n'
    )
    reordered_csv = (
        b'Borough,x.y,latitude,longitude,location_id,row_id,borough\n"",z,3,4,5,2,z\n'
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(reordered_csv))
    (tmp_path / "empty.csv").touch()
    expected = [(1, float("nan"), 2.0, None, ' a\r\n\n"b", '), (2, 4.0, 3.0, 5, None)]
    assert_same_rows(
        collect_sorted_rows(inputs.read_points(spark, str(tmp_path))), expected
    )


def test_malformed_record_fails_read_without_quarantine(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "row_id,longitude,latitude,location_id,borough\n1,2,3,4,5,6\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        inputs.read_points(spark, f"{tmp_path}/a.csv").select("row_id").collect()


def test_writer_deletes_only_its_own_superseded_directories(spark, things, tmp_path):
    snapshot_df = things.read()
    new_writer = SAMPLE_TABLE_SPEC.open(spark, str(tmp_path))
    for value in range(7):
        new_writer.replace(make_df(spark, SAMPLE_TABLE_SPEC.schema, [(1, "z", value)]))
    assert (
        len(collect_sorted_rows(snapshot_df)) == 3
        and len(list(tmp_path.glob("things/data/*"))) == 6
    )


def test_csv_points_are_numbered_in_file_order(spark, tmp_path):
    path = tmp_path / "zones.csv"
    rows = "".join(f"{900 - i},1.5,2.5,B\n" for i in range(900))
    path.write_text(f"location_id,longitude,latitude,borough\n{rows}")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        points_df = inputs.read_points(spark, str(path)).select("row_id", "location_id")
        assert collect_sorted_rows(points_df) == [(i + 1, 900 - i) for i in range(900)]


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = Path(scratch.shared_folder(spark).removeprefix("file:")).resolve()
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_dir in Path(f.removeprefix("file:")).resolve().parents for f in files
    )


def test_scratch_scope_deletes_only_its_own_directories(spark):
    outer_dir = Path(scratch.create_scratch_dir(spark).removeprefix("file:"))
    with scratch.scope():
        inner_dir = Path(scratch.create_scratch_dir(spark).removeprefix("file:"))
        assert inner_dir.is_dir()
    assert outer_dir.is_dir() and not inner_dir.exists()
