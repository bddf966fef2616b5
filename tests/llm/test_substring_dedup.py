import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbscore.llm import substring_dedup
from curbscore.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    make_arrow_table,
    assert_passed_through,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

COLUMNS = ["doc_id", "text", "n_words", "n_removed"]


def test_removes_later_occurrences_and_preserves_remaining_whitespace(table):
    rows = [
        (2, "x\ta b c\ny  A b c"),
        (1, " a b c d "),
        (3, "z z z z z"),
        (4, "c d"),
        (5, "x a"),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(table(rows), window=3).select(COLUMNS)
    ) == [
        (1, " a b c d ", 4, 0),
        (2, "x\ty  A b c", 8, 3),
        (3, "z ", 5, 4),
        (4, "c d", 2, 0),
        (5, "x a", 2, 0),
    ]


@pytest.mark.parametrize(
    "window, first_length, shard_bytes", [(20, 5, 2**22), (13, 1, 30_000)]
)
def test_edge_case_rows_and_columns_match_brute_force(
    table, window, first_length, shard_bytes
):
    rng = random.Random(4)
    passage = generate_text("passage", 80).split()
    rows = [(i, generate_text(i, 300, vocabulary=2)) for i in range(200, 230)]
    for i in range(120):
        start = rng.randrange(40)
        excerpt = "\n".join(passage[start : start + rng.randrange(8, 40)])
        rows.append(
            (i, f"{generate_text(i, i % 30)} {excerpt}\t{generate_text(-i, i % 7)}")
        )
    rows += [*make_edge_case_rows(), (300, "same " * 5000), (None, " ".join(passage))]
    docs = with_clashing_columns(table(rows)).withColumn(
        "seen", F.timestamp_seconds(F.lit(0))
    )
    deduped_df = remove_repeated_passages(docs, window, first_length, shard_bytes)
    actual = [
        (i, brute_force.split_words(text), *counts)
        for i, text, *counts in collect_sorted_rows(deduped_df.select(COLUMNS))
    ]
    assert_same_rows(actual, brute_force.without_repeated_passages(rows, window))
    assert_passed_through(deduped_df, "n_words", "n_removed")


def test_texts_without_duplicates_are_unchanged_and_scanned_once(table):
    rows = [(1, None), (2, ""), (3, f" {generate_text(3, 50)}\n"), (None, "same " * 50)]
    deduped_df = remove_repeated_passages(table(rows)).select("doc_id", "text")
    assert_same_rows([tuple(row) for row in deduped_df.collect()], rows)
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def test_shard_emits_only_two_records_for_a_frequent_window():
    rows = make_arrow_table("documents", [(i, "same " * 100) for i in range(50)])
    shard = substring_dedup._Shard.of((pa.scalar(0),), rows)
    messages = substring_dedup._DoublingLevel(5, None, buckets=10).offer_names(shard)
    assert len(substring_dedup._decode_messages(messages, np.uint32)[1]) == 2


@pytest.mark.parametrize("count, buckets", [(0, 1), (1, 1), (500, 3), (500, 10**9)])
@pytest.mark.parametrize(
    "record", [np.dtype(np.uint32), substring_dedup._OCCURRENCE_DTYPE]
)
def test_messages_of_any_size_route_each_record_to_its_receiver(count, buckets, record):
    rng = np.random.default_rng(count)
    receivers = rng.integers(buckets, size=count)
    records = np.frombuffer(rng.bytes(count * record.itemsize), record)
    messages = substring_dedup._encode_messages(7, receivers, records)
    assert messages["receiver"].to_pylist() == sorted(set(receivers))
    for index, receiver in enumerate(messages["receiver"].to_pylist()):
        _, decoded = substring_dedup._decode_messages(
            messages[index : index + 1], record
        )
        assert decoded.tobytes() == records[receivers == receiver].tobytes()
    senders, decoded = substring_dedup._decode_messages(
        pa.concat_tables([messages[:1], messages[1:]]), record
    )
    assert senders.tolist() == [7] * count
    assert decoded.tobytes() == records[np.argsort(receivers, kind="stable")].tobytes()
