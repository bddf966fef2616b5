"""Remove passages that occur earlier in the corpus, found by level-wise doubling.

A window can only be repeated if both its halves are. So all short windows are counted first, and
at each further level only those whose halves both survived are looked at, at twice the length. A
shard drops out once none of its candidates survive. Doubling ends at the length asked for: every
word of a longer repeat already lies in a repeated window of that length.

There is a window for every word, which is too many for a row each. Documents are dealt into
*shards* and window hashes into as many *buckets*, both of a few megabytes, and the two exchange
packed arrays called *parcels*. A shard sends the same window to its bucket at most twice, so a
passage in a third of all documents weighs no more there than two copies per shard.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from curbscore.llm.word_arrays import Words, as_bytes, sorted_set, is_run_start

_MESSAGE_SCHEMA = "receiver long, sender long, payload binary"
_OCCURRENCE_DTYPE = np.dtype(
    [("name", "u8"), ("doc_id", "i8"), ("start", "u4"), ("is_copy", "?")]
)
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    first_length: int = 5,
    shard_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Remove every word inside ``window`` consecutive words that also start at an earlier place.

    Earlier means under a smaller ``doc_id``, or further up in the same document. Words are split at
    ASCII white space and compared unchanged, on the input rather than on what is left. Doubling
    starts at ``first_length`` words or fewer; neither that nor ``shard_bytes`` changes the result.

    Every row comes back with ``n_words``, ``n_removed`` and its ``text``, in which the remaining
    words keep the white space after them. Columns of those names are replaced and others pass
    through. Null and empty texts have no words and stay as they are, and texts of any length are
    read whole. Rows that share a ``doc_id`` go in the order of their texts, so a repeated row
    is a copy like any other. A row without ``doc_id`` takes no part. No rows in, none out.
    """
    if window < 1 or first_length < 1:
        raise ValueError("window lengths must be positive")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(
        docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / shard_bytes)
    )
    dealt_by = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    rows = docs.drop("n_words", "n_removed").select(
        F.pmod(dealt_by, F.lit(count)).alias("shard"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.struct("*").dropFields("text").alias("others"),
    )
    # Every level reads this one shuffle of the documents.
    shards = rows.groupBy("shard")

    def from_shards(
        answers: DataFrame | None, step, schema=_MESSAGE_SCHEMA
    ) -> DataFrame:
        if answers is None:
            return shards.applyInArrow(
                lambda key, table: step(_Shard.of(key, table)), schema
            )
        return shards.cogroup(answers.groupBy("receiver")).applyInArrow(
            lambda key, table, parcels: step(_Shard.of(key, table, parcels)), schema
        )

    *sieves, last = _levels(window, first_length, count)
    survivors = None
    for level in sieves:
        offers = from_shards(survivors, level.offer_names)
        survivors = offers.groupBy("receiver").applyInArrow(
            _find_repeated_hashes, _MESSAGE_SCHEMA
        )
    offers = from_shards(survivors, last.offer_occurrences)
    copies = offers.groupBy("receiver").applyInArrow(
        _find_duplicate_windows, _MESSAGE_SCHEMA
    )

    counts = [F.lit(None).cast("long").alias(name) for name in ("n_words", "n_removed")]
    schema = rows.select("others", "text", *counts).schema
    arrow_schema = to_arrow_schema(schema)
    cut = from_shards(
        copies,
        lambda shard: _remove_duplicate_windows(shard, window).cast(arrow_schema),
        schema,
    )
    return cut.select("others.*", "text", "n_words", "n_removed")


@dataclass(frozen=True)
class _Shard:
    """Some documents, earliest first, and the parcels that the buckets sent them."""

    number: int
    rows: pa.Table
    answers: pa.Table | None

    @classmethod
    def of(
        cls, key: tuple, rows: pa.Table, answers: pa.Table | None = None
    ) -> "_Shard":
        in_order = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(key[0].as_py(), in_order, answers)

    def contenders(self) -> pa.Table:
        """The rows that may still hold a repeat. Those without an id sort last and never do."""
        dropped_out = self.answers is not None and self.answers.num_rows == 0
        return self.rows[
            : 0 if dropped_out else len(self.rows) - self.rows["doc_id"].null_count
        ]


@dataclass(frozen=True)
class _DoublingLevel:
    """Windows of ``length`` words, after those of ``half`` that length have been counted."""

    length: int
    half: int | None
    buckets: int

    def offer_names(self, shard: _Shard) -> pa.Table:
        """Send each candidate's short name to its bucket, twice if the shard repeats it."""
        words = Words.of(shard.contenders()["text"].combine_chunks())
        names = np.sort(
            self._short_names(words, self._candidates(words, shard), self.length)
        )
        names = np.concatenate([names[:2], names[2:][names[2:] != names[:-2]]])
        return _encode_messages(shard.number, names >> 32, names.astype(np.uint32))

    def offer_occurrences(self, shard: _Shard) -> pa.Table:
        """Send each candidate's first place in the shard to its bucket, under a full name.

        Its later places are copies for sure. They go by way of the shard's own bucket.
        """
        rows = shard.contenders()
        words = Words.of(rows["text"].combine_chunks())
        starts = self._candidates(words, shard)
        found = np.zeros(len(starts), _OCCURRENCE_DTYPE)
        found["name"] = words.window_hashes(starts, self.length, seed=1)
        found["doc_id"] = np.repeat(rows["doc_id"].to_numpy(), np.diff(words.bounds))[
            starts
        ]
        found["start"] = starts
        by_name = np.argsort(found["name"], kind="stable")
        found["is_copy"][by_name] = ~is_run_start(found["name"][by_name])
        buckets = self._short_names(words, starts, self.length) >> 32
        return _encode_messages(
            shard.number, np.where(found["is_copy"], shard.number, buckets), found
        )

    def _candidates(self, words: Words, shard: _Shard) -> np.ndarray:
        """Where windows start whose halves are both repeated; at the first level, all of them."""
        starts = np.flatnonzero(words.fits(self.length))
        if self.half is None:
            return starts
        buckets, low_bits = _decode_messages(shard.answers, np.uint32)
        repeated = pa.array(buckets << 32 | low_bits)
        survived = words.fits(self.half)
        names = self._short_names(words, np.flatnonzero(survived), self.half)
        survived[survived] = pc.is_in(names, repeated).to_numpy(zero_copy_only=False)
        return starts[survived[starts] & survived[starts + self.length - self.half]]

    def _short_names(self, words: Words, starts: np.ndarray, length: int) -> np.ndarray:
        """A bucket and 32 bits. A clash only lets a window survive to be refuted later."""
        return words.window_hashes(starts, length) % np.uint64(self.buckets << 32)


def _levels(length: int, first_length: int, buckets: int) -> list[_DoublingLevel]:
    if length <= first_length:
        return [_DoublingLevel(length, None, buckets)]
    half = (length + 1) // 2
    return [
        *_levels(half, first_length, buckets),
        _DoublingLevel(length, half, buckets),
    ]


def _find_repeated_hashes(key: tuple, parcels: pa.Table) -> pa.Table:
    """Tell each shard which of its short names reached this bucket more than once."""
    shards, names = _decode_messages(parcels, np.uint32)
    offers = np.sort(names.astype(np.uint64) << 32 | shards)
    is_first = is_run_start(offers >> 32)
    repeated = offers[~(is_first & np.roll(is_first, -1))]
    answers = sorted_set(repeated << 32 | repeated >> 32)
    return _encode_messages(key[0].as_py(), answers >> 32, answers.astype(np.uint32))


def _find_duplicate_windows(key: tuple, parcels: pa.Table) -> pa.Table:
    """Tell each shard where its windows start that are not the first of their name."""
    shards, found = _decode_messages(parcels, _OCCURRENCE_DTYPE)
    order = np.lexsort([found["is_copy"], found["doc_id"], found["name"]])
    copies = order[found["is_copy"][order] | ~is_run_start(found["name"][order])]
    return _encode_messages(key[0].as_py(), shards[copies], found["start"][copies])


def _remove_duplicate_windows(shard: _Shard, window: int) -> pa.Table:
    texts = shard.rows["text"].combine_chunks()
    bounds = Words.of(texts).bounds
    _, starts = _decode_messages(shard.answers, np.uint32)
    stays = np.ones(bounds[-1], bool)
    for offset in range(window):
        stays[offset:][starts] = False
    n_removed = np.diff(np.searchsorted(np.flatnonzero(~stays), bounds))
    kept = as_bytes(texts)
    for row in np.flatnonzero(n_removed):
        words = _WORD_AND_SPACE_PATTERN.findall(kept[row])
        kept[row] = b"".join(
            compress(words, stays[bounds[row] : bounds[row + 1]].tolist())
        )
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    return pa.table(
        {
            "others": shard.rows["others"],
            "text": pa.array(kept, pa.binary(), mask=is_null).view(pa.string()),
            "n_words": np.diff(bounds),
            "n_removed": n_removed,
        }
    )


def _encode_messages(
    sender: int, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    """One parcel for each receiver, holding its records."""
    order = np.argsort(receivers, kind="stable")
    width = records.itemsize
    firsts = np.flatnonzero(is_run_start(receivers[order]))
    bounds = np.append(firsts, len(records))
    as_matrix = records[order].view(np.uint8).reshape(-1, width)
    packed = np.empty(as_matrix.size, np.uint8)
    for byte, places in enumerate(_byte_shuffle_offsets(np.diff(bounds), width)):
        packed[places] = as_matrix[:, byte]
    buffers = [None, pa.py_buffer(bounds * width), pa.py_buffer(packed)]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(firsts), buffers)
    return pa.table(
        {
            "receiver": receivers[order[firsts]].astype(np.int64),
            "sender": np.full(len(firsts), sender, np.int64),
            "payload": payloads.cast(pa.binary()),
        }
    )


def _decode_messages(
    parcels: pa.Table, record: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The sender of every record in the parcels, and the records."""
    width = np.dtype(record).itemsize
    payloads = parcels["payload"].cast(pa.binary()).combine_chunks()
    sizes = pc.binary_length(payloads).to_numpy() // width
    end_to_end = pc.binary_join(
        pa.ListArray.from_arrays([0, len(payloads)], payloads), b""
    )
    packed = np.frombuffer(end_to_end[0].as_py(), np.uint8)
    as_matrix = np.empty((sizes.sum(), width), np.uint8)
    for byte, places in enumerate(_byte_shuffle_offsets(sizes, width)):
        as_matrix[:, byte] = packed[places]
    senders = np.repeat(parcels["sender"].to_numpy().astype(np.uint64), sizes)
    return senders, as_matrix.reshape(-1).view(record)


def _byte_shuffle_offsets(sizes: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Byte by byte, where the records lie when parcels of ``sizes`` records are put end to end.

    A parcel has all first bytes first, then all second bytes and so on, which the shuffle
    compresses well. Nothing is done per parcel, as a large corpus has one for every few windows.
    """
    stride = np.repeat(sizes, sizes)
    before = np.repeat(np.cumsum(sizes) - sizes, sizes)
    places = before * (width - 1) + np.arange(len(before))
    for _ in range(width):
        yield places
        places = places + stride
