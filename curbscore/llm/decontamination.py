"""Find passages of benchmark items in training documents, by winnowing.

Of every ``w`` consecutive hashes of ``k`` words, a text keeps the smallest as a fingerprint. Two
texts that share ``k + w - 1`` words, the *guarantee*, keep the same fingerprint at the same place
in them (Schleimer, Wilkerson and Aiken, 2003). A matching fingerprint is then extended to the
windows around it, whose words must equal an item's. So no shared window is missed, no hash decides
a hit, and a document meets only the items that it does repeat, however many share a mere phrase
with it. It is all built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbscore.llm.annotations import join_annotations, document_key
from curbscore.llm.text import (
    ascii_lower,
    array_length,
    let,
    sliding_reduce,
    window_hashes,
    split_words,
)
from curbscore.operators.joins import Lookup, lookup_join
from curbscore.scratch import materialize

# Digits, small ASCII letters and everything beyond ASCII.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSITION_MASK = 2**32 - 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, limit_percent: int = 5
) -> DataFrame:
    """Mark the words of each document that repeat a window of a ``benchmark`` item.

    A window is ``window`` consecutive words of an item's ``text``, or the whole of a shorter item.
    Case of A to Z and ASCII punctuation are ignored. Every row comes back with ``n_words``,
    ``n_hit``, ``hit_spans`` (word positions from 0, end exclusive), the sorted ``item_ids`` and
    ``contaminated``: whether there are hits, and in ``limit_percent`` of the words at least.

    Columns of those names are replaced and others pass through. Null and empty texts have no words,
    and texts of any length are read whole. Each row is judged by its own text, so null and repeated
    ids do no harm. A repeated item counts once, and one without ``item_id`` marks words without
    being listed. An empty benchmark marks nothing, and an empty corpus gives no rows.
    """
    words = F.col("words")
    guarantee = F.col("guarantee")
    items = materialize(_prepare_benchmark_items(benchmark, window))
    guarantees = sorted({window, *items.agg(F.collect_set(guarantee)).first()[0]})

    prints = _attach_context(
        docs.select(document_key().alias("key"), _tokenize().alias("words")),
        F.concat(*[winnow(words, g) for g in guarantees]),
        window,
    )
    matches = materialize(
        lookup_join(prints, _build_seed_index(items, guarantees), ["fingerprint"])
    )
    return join_annotations(
        docs.withColumn("n_words", array_length(_tokenize())),
        document_key(),
        _aggregate_verified_matches(
            _extend_matches(matches), Lookup.of(_build_benchmark_windows(items))
        ),
        lambda found: {
            "n_hit": F.zeroifnull(found["n_hit"]),
            "hit_spans": F.coalesce(found["hit_spans"], F.array()),
            "item_ids": F.coalesce(found["item_ids"], F.array()),
        },
    ).withColumn(
        "contaminated",
        (F.col("n_hit") > 0)
        & (100 * F.col("n_hit") >= limit_percent * F.col("n_words")),
    )


def winnow(words: Column, guarantee: int) -> Column:
    """The ``position`` and ``fingerprint`` of the grams that are kept: the leftmost, on ties."""
    gram = _gram_length(guarantee)

    def keep_minima(hashes: Column) -> Column:
        def kept(rank: Column) -> Column:
            position = rank.bitwiseAND(_POSITION_MASK).cast("int")
            return F.struct(
                position.alias("position"), hashes[position].alias("fingerprint")
            )

        # With its position in the low bits, a minimum also tells where it lies.
        ranks = F.transform(
            hashes, lambda value, at: value.bitwiseAND(~_POSITION_MASK) + at
        )
        return F.transform(
            F.array_distinct(sliding_reduce(ranks, guarantee - gram + 1, F.least)), kept
        )

    return let(window_hashes(words, gram), keep_minima)


def _gram_length(guarantee: int) -> int:
    return guarantee // 2 + 1


def _tokenize() -> Column:
    return split_words(ascii_lower(F.col("text")), _WORD_PATTERN)


def _prepare_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Items with how many words a match needs, and a guarantee no longer than that.

    The corpus is winnowed once per guarantee, so those of short items are powers of two.
    """
    needed = F.least(F.size("words"), F.lit(window))
    steps = [window, *(2**power for power in reversed(range(window.bit_length())))]
    guarantee = F.coalesce(*[F.when(needed >= step, step) for step in steps])
    return (
        benchmark.select("item_id", _tokenize().alias("words"))
        .filter(F.size("words") > 0)
        .withColumns({"needed": needed, "guarantee": guarantee})
    )


def _build_seed_index(items: DataFrame, guarantees: list[int]) -> DataFrame:
    """Each ``fingerprint`` of the items once, with the ``frames`` of the windows around it.

    A frame says how many words a window has ``before`` the fingerprint, and how many are ``needed``
    in all. So there are few of them, however many items share the fingerprint.
    """
    words = F.col("words")
    guarantee = F.col("guarantee")
    prints = F.coalesce(*[F.when(guarantee == g, winnow(words, g)) for g in guarantees])
    gram = F.coalesce(*[F.when(guarantee == g, _gram_length(g)) for g in guarantees])
    return (
        items.select(
            "needed", gram.alias("gram"), F.size(words).alias("size"), F.inline(prints)
        )
        .withColumn("before", F.expr("explode(sequence(0, needed - gram))"))
        .filter("position - before BETWEEN 0 AND size - needed")
        .groupBy("fingerprint")
        .agg(F.collect_set(F.struct("before", "needed")).alias("frames"))
    )


def _build_benchmark_windows(items: DataFrame) -> DataFrame:
    """Every item's distinct windows, each spelt out as a ``passage``."""
    starts = F.sequence(F.lit(0), F.size("words") - F.col("needed"))
    passages = F.array_distinct(
        F.transform(starts, lambda start: _extract_passage("words", start))
    )
    return items.select("item_id", "needed", F.explode(passages).alias("passage"))


def _extract_passage(words: str, start: Column) -> Column:
    return F.concat_ws(" ", F.slice(words, start + 1, F.col("needed")))


def _attach_context(texts: DataFrame, prints: Column, window: int) -> DataFrame:
    """A row per fingerprint, with the ``context`` that a window reaches, ``lead`` words before."""
    at, lead = F.col("position"), F.col("lead")
    return (
        texts.withColumn("prints", prints)
        # An inner explode would make the optimizer winnow twice, once to see if anything is kept.
        .select("*", F.inline_outer("prints"))
        .withColumn("lead", F.least(at, F.lit(window - 1)))
        .withColumn("context", F.slice("words", at - lead + 1, lead + window))
        .drop("words", "prints")
    )


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Grow each matching fingerprint to the ``passage`` that fills each of its frames."""
    start = (F.col("position") - F.col("before")).cast("long")
    in_context = F.col("lead") - F.col("before")
    passage = F.when(in_context >= 0, _extract_passage("context", in_context))
    framed = matches.select("*", F.inline("frames"))
    return framed.select(
        "key", start.alias("start"), "needed", passage.alias("passage")
    )


def _aggregate_verified_matches(extended: DataFrame, windows: Lookup) -> DataFrame:
    """Per document, the words and the items of those extended passages that are windows."""
    same_words = ["needed", "passage"]
    found = materialize(windows.attach(extended, same_words, "left_semi"))
    items = (
        windows.attach(found.drop("start").distinct(), same_words)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    covered = F.flatten(F.collect_set(F.expr("sequence(start, start + needed - 1)")))
    return (
        found.groupBy("key")
        .agg(F.sort_array(F.array_distinct(covered)).alias("hit_words"))
        .withColumn("n_hit", array_length(F.col("hit_words")))
        .withColumn("hit_spans", let(F.col("hit_words"), _positions_to_spans))
        .drop("hit_words")
        .join(items, "key")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Sorted distinct positions as unbroken spans."""
    firsts = F.filter(
        positions, lambda at, i: ~F.get(positions, i - 1).eqNullSafe(at - 1)
    )
    lasts = F.filter(
        positions, lambda at, i: ~F.get(positions, i + 1).eqNullSafe(at + 1)
    )
    return F.zip_with(
        firsts,
        lasts,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
