"""Mask personal data, and the ordinary terms that would give it away.

Patterns find the *entities* to protect: e-mail and IP addresses, card and phone numbers. Masking
them is not enough when a name or a street beside them occurs hardly anywhere else. A term's
*disclosure* of an entity is their pointwise mutual information over the entity's information
content (Sanchez and Batet, 2016): 0 if the two are independent, 1 if the term occurs only with the
entity. All probabilities are counted over the whole corpus, with built-in functions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbscore.llm.annotations import join_annotations
from curbscore.llm.text import digest, let, split_words
from curbscore.operators.joins import lookup_join
from curbscore.scratch import materialize

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_STEM_LENGTH = 3
_REDACTION_PLACEHOLDER = "[REMOVED]"


@dataclass(frozen=True)
class _Detector:
    pattern: str
    is_valid: Callable[[Column], Column]
    normal_form: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    parts = F.split(value, r"\.")
    return F.forall(
        parts, lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.reverse(split_words(value, "[0-9]")), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# Look-behinds and possessive repeats change no match. They keep a long run of letters or digits
# from taking quadratic time or overflowing the stack.
_DETECTORS = {
    "email": _Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    "ip": _Detector(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, lambda value: value),
    "card": _Detector(r"[0-9](?:[\x20-]?[0-9])++", _is_card, _extract_digits),
    "phone": _Detector(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, _extract_digits),
}
ENTITY_KINDS = tuple(_DETECTORS)
TERM_KIND = "term"


def redact_pii(docs: DataFrame, max_disclosure: float = 0.9) -> DataFrame:
    """Replace entities by their kind, as in ``[EMAIL]``, and blur the terms that disclose them.

    A term co-occurs with an entity in every document that has both, however far apart. It is risky
    when its disclosure exceeds ``max_disclosure``, even if the two meet in one text only.
    Throughout each document that holds the entity, a risky term is generalised to its first
    letters, as in ``mar*``, or removed if even those are risky. Documents without an entity are
    left alone.

    Every row comes back with the sanitised ``text`` and its ``spans``, ordered by start: ``kind``,
    ``start`` and ``end`` in code points of the original (end exclusive), and ``replacement``. Spans
    of different kinds may overlap, and are then masked as one. A column ``spans`` is replaced and
    others pass through. Null and empty texts stay as they are, and texts of any length are read
    whole. Ids play no part, and equal texts get equal results. No rows in, none out.
    """
    text = F.col("text")
    holders = materialize(
        docs.filter(_contains_entity(text))
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
        .withColumn("key", digest(text))
    )
    mentions = materialize(_extract_mentions(holders))
    terms = materialize(_extract_unmasked_terms(holders, mentions))
    risky = materialize(
        _find_risky_forms(docs.select("text"), holders, mentions, terms, max_disclosure)
    )
    entities = mentions.select(
        "key",
        "kind",
        "start",
        "end",
        F.format_string("[%s]", F.upper("kind")).alias("replacement"),
    )
    spans = entities.unionByName(_find_risky_spans(terms, risky))
    return join_annotations(
        docs,
        digest(text),
        _collect_sorted_spans(spans),
        lambda found: {
            "text": F.when(found.isNull(), text).otherwise(
                _replace_spans(text, found["spans"])
            ),
            "spans": F.coalesce(
                F.transform(found["spans"], lambda span: span.dropFields("masked_to")),
                F.array(),
            ),
        },
        hot_keys=True,
    )


def _contains_entity(text: Column) -> Column:
    found = [
        F.exists(split_words(text, each.pattern), each.is_valid)
        for each in _DETECTORS.values()
    ]
    return text.rlike("[@0-9]") & reduce(or_, found)


def _matches(holders: DataFrame, pattern: str, **described: Column) -> DataFrame:
    """A row per match with its ``value``, ``start`` and ``end``, and the ``described`` columns.

    Those may use ``value``.
    """
    matches = F.arrays_zip(
        split_words(F.col("text"), pattern).alias("value"),
        F.split("text", pattern).alias("before"),
    )
    step = F.length("before") + F.length("value")
    so_far = (
        Window.partitionBy("key")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        holders.select("key", "copies", F.posexplode(matches).alias("index", "match"))
        .select("key", "copies", "index", "match.*")
        .filter(F.col("value").isNotNull())
        .withColumns({"step": step, **described})
        .drop("before")
        .withColumn("end", F.sum("step").over(so_far))
        .withColumn("start", F.col("end") - F.length("value"))
    )


def _extract_mentions(holders: DataFrame) -> DataFrame:
    """Every valid match, with the ``entity`` it names."""
    value = F.col("value")
    by_kind = [
        _matches(
            holders,
            detector.pattern,
            kind=F.lit(kind),
            entity=F.concat(F.lit(f"{kind}:"), detector.normal_form(value)),
            is_valid=detector.is_valid(value),
        )
        for kind, detector in _DETECTORS.items()
    ]
    valid = reduce(DataFrame.unionByName, by_kind).filter("is_valid")
    return valid.select("key", "copies", "kind", "start", "end", "entity")


def _extract_unmasked_terms(holders: DataFrame, mentions: DataFrame) -> DataFrame:
    """Every occurrence of a ``term``, but for those that are masked as part of an entity."""
    place = ["key", "start", "end"]
    terms = _matches(holders, _TERM_PATTERN).select(
        *place, F.lower("value").alias("term")
    )
    begun = Window.partitionBy("key").orderBy("start")
    entities_to = F.max(F.when(F.col("term").isNull(), F.col("end")).otherwise(0)).over(
        begun
    )
    return (
        terms.unionByName(mentions.select(place), allowMissingColumns=True)
        .withColumn("entities_to", entities_to)
        .filter(F.col("end") > F.col("entities_to"))
        .drop("entities_to")
    )


def _stem(term: Column) -> Column:
    return F.concat(F.substring(term, 1, _STEM_LENGTH), F.lit("*"))


def _lowercase_terms(terms: Column) -> Column:
    return F.transform(F.array_distinct(terms), lambda term: F.lower(term))


def _expand_term_forms(terms: Column) -> Column:
    """The distinct terms in lower case, and their generalisations."""
    return let(
        _lowercase_terms(terms),
        lambda plain: F.array_union(plain, F.transform(plain, _stem)),
    )


def _group_entities(mentions: DataFrame) -> DataFrame:
    """A row per text and ``group`` of its entities, with their documents: ``with_entity``.

    Entities that occur in exactly the same texts have the same counts with every term. They are
    judged as one group, so a directory does not pair each of its terms with each of its entities.
    """
    held = mentions.select("entity", "key", "copies").distinct()
    halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "key")).alias(half)
        for half in ("high", "low")
    ]
    groups = held.groupBy("entity").agg(
        F.struct(*halves).alias("group"), F.sum("copies").alias("with_entity")
    )
    return (
        lookup_join(held, groups, ["entity"])
        .select("key", "group", "with_entity")
        .distinct()
    )


def _find_risky_forms(
    texts: DataFrame,
    holders: DataFrame,
    mentions: DataFrame,
    terms: DataFrame,
    max_disclosure: float,
) -> DataFrame:
    """Per text, each ``form`` of the ``terms`` that discloses one of the text's entities.

    A form and an entity share at most the documents of the rarer one. Where even that would be no
    risk the two are never paired, which spares the common words and changes no result.
    """
    total = texts.count()
    with_entity = F.col("with_entity")
    with_form = F.col("with_form")

    def discloses(together: Column) -> Column:
        information = F.log(total / with_entity)
        mutual_information = information + F.log(together / with_form)
        return F.try_divide(mutual_information, information) > max_disclosure

    may_disclose = discloses(F.least(with_entity, with_form))
    form = F.explode(
        _expand_term_forms(split_words(F.col("text"), _TERM_PATTERN))
    ).alias("form")
    # An entity in every document carries no information. Short of that, the bound is widest for
    # the most frequent entity.
    groups = materialize(_group_entities(mentions).filter(with_entity < total))
    most_frequent = F.max(with_entity).alias("with_entity")
    term = F.col("term")
    needed = (
        terms.join(groups.groupBy("key").agg(most_frequent), "key")
        .select(F.explode(F.array(term, _stem(term))).alias("form"), with_entity)
        .groupBy("form")
        .agg(most_frequent)
    )
    counts = texts.select(form).groupBy("form").agg(F.count("*").alias("with_form"))
    candidates = (
        counts.join(needed, "form").filter(may_disclose).select("form", with_form)
    )
    pairs = materialize(
        lookup_join(holders.select("key", "copies", form), candidates, ["form"])
        .join(groups, "key")
        .filter(may_disclose)
    )
    risky = (
        pairs.groupBy("group", "form", with_entity, with_form)
        .agg(F.sum("copies").alias("together"))
        .filter(discloses(F.col("together")))
        .select("group", "form")
    )
    return lookup_join(pairs, risky, ["group", "form"]).select("key", "form").distinct()


def _find_risky_spans(terms: DataFrame, risky: DataFrame) -> DataFrame:
    """Every occurrence of a risky term in a text that holds the entity it discloses."""
    stems = risky.select(
        "key",
        F.col("form").alias("stem"),
        F.lit(_REDACTION_PLACEHOLDER).alias("removed"),
    )
    return (
        terms.join(risky.withColumnRenamed("form", "term"), ["key", "term"])
        .withColumn("stem", _stem(F.col("term")))
        .join(stems, ["key", "stem"], "left")
        .withColumn("replacement", F.coalesce("removed", "stem"))
        .select("key", F.lit(TERM_KIND).alias("kind"), "start", "end", "replacement")
    )


def _collect_sorted_spans(spans: DataFrame) -> DataFrame:
    """Each text's spans in order, each with how far those before it reach: ``masked_to``."""
    order = ["start", "end", "kind"]
    earlier = (
        Window.partitionBy("key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("masked_to", F.zeroifnull(F.max("end").over(earlier)))
        .groupBy("key")
        .agg(
            F.collect_list(F.struct(*order, "replacement", "masked_to")).alias("spans")
        )
        .withColumn("spans", F.sort_array("spans"))
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """The text with its spans replaced. It is cut as an array, where an offset costs no scan."""

    def replace(characters: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.concat_ws("", F.slice(characters, start + 1, end - start))

        def up_to_end_of(span: Column) -> Column:
            piece = F.concat(
                between(span["masked_to"], span["start"]), span["replacement"]
            )
            return F.when(span["start"] >= span["masked_to"], piece)

        rest = between(F.array_max(spans["end"]), F.size(characters))
        return F.concat_ws("", F.transform(spans, up_to_end_of), rest)

    return let(F.split(text, ""), replace)
