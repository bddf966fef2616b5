"""Allow or block URLs by rule, falling back to a classifier over host and path tokens.

Host names concatenate words, so they are segmented into the most likely word sequence under a
unigram model (Viterbi). A multinomial naive Bayes classifier is then trained on the URLs labelled
by the rules and applied to the URLs that match no rule.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbscore.llm.annotations import join_annotations
from curbscore.llm.text import ascii_lower, null_to_empty, split_words
from curbscore.llm.training import sigmoid
from curbscore.operators.joins import Lookup, lookup_join
from curbscore.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# A DNS label has at most 63 characters; longer runs of letters are split into several matches.
_LETTERS_PATTERN = r"\p{L}{1,63}"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for ``host`` and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def strip_html(html: Column) -> Column:
    """Strip tags, scripts, styles and entities. Approximate, but sufficient for word counts."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def count_words(texts: DataFrame) -> DataFrame:
    """Build the unigram model: the ``count`` of each lower-cased ``word`` in column ``text``."""
    words = F.explode(split_words(F.lower("text"), _LETTERS_PATTERN))
    return texts.select(words.alias("word")).groupBy("word").count()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    word_counts: DataFrame,
    threshold: float = 0.9,
) -> DataFrame:
    """Assign each ``url`` a ``verdict`` from the longest matching rule, or else from the model.

    Adds ``host`` (ASCII lower-cased), ``path``, ``rule`` (nullable), ``host_words``,
    ``block_score`` and ``verdict`` to every row. The model blocks scores above ``threshold``. It
    gives a null score and allows the URL if all its tokens are out of vocabulary or the rules did
    not label examples of both classes. Ties between rules go to the longer host, then to blocking.

    Existing output columns are overwritten and others pass through. A null URL or one without
    ``://`` has an empty host and path, and URLs are never truncated. Duplicate (host, path) pairs
    count once in training and get the same verdict. Empty input gives empty output.
    """
    url = null_to_empty(F.col("url"))
    parsed = pages.withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    rule = _match_longest_rule(rules)
    distinct_urls = materialize(parsed.select("host", "path").distinct())
    hosts = segment_hosts(distinct_urls.select("host"), word_counts)
    tokens = F.concat(
        F.transform("host_words", lambda word: F.concat(F.lit("host:"), word)),
        split_words(F.lower("path"), _LETTERS_PATTERN),
    )
    url_features = materialize(
        lookup_join(distinct_urls, hosts, ["host"]).select(
            F.struct("host", "path").alias("key"),
            "host_words",
            tokens.alias("tokens"),
            (rule["verdict"] == BLOCK).alias("blocked"),
        )
    )
    return join_annotations(
        parsed,
        F.struct("host", "path"),
        _score_naive_bayes(url_features),
        lambda annotation: {
            "rule": rule["name"],
            "host_words": annotation["host_words"],
            "block_score": annotation["score"],
            "verdict": F.coalesce(
                rule["verdict"],
                F.when(annotation["score"] > threshold, BLOCK),
                F.lit(ALLOW),
            ),
        },
        hot_keys=True,
    )


def segment_hosts(hosts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment the runs of letters in each distinct ``host`` into ``host_words``.

    The unigram model is never collected: each run is joined to the counts of its own substrings.
    """
    word_counts = materialize(word_counts.select("word", "count").filter("count > 0"))
    total = word_counts.agg(F.sum("count")).first()[0] or 0
    runs = materialize(
        hosts.distinct().select(
            "host",
            F.posexplode_outer(split_words(F.col("host"), _LETTERS_PATTERN)).alias(
                "position", "run"
            ),
        )
    )
    substrings = (
        runs.select("run")
        .distinct()
        .selectExpr("run", "explode(sequence(1, length(run))) AS first")
        .selectExpr(
            "run", "first", "explode(sequence(1, length(run) - first + 1)) AS letters"
        )
        .selectExpr("run", "substring(run, first, letters) AS word")
    )
    matched_counts = word_counts.join(
        substrings.select("word").distinct(), "word", "left_semi"
    )

    @F.arrow_udf("array<string>")
    def segment_runs(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        models = (
            {e["word"]: e["count"] for e in entries}
            for entries in candidates.to_pylist()
        )
        segments = [
            segment_words(text, model, total)
            for text, model in zip(texts.to_pylist(), models)
        ]
        return pa.array(segments, pa.list_(pa.string()))

    entry = F.when(F.col("count").isNotNull(), F.struct("word", "count"))
    segmented_runs = (
        lookup_join(substrings, matched_counts, ["word"], "left")
        .groupBy("run")
        .agg(F.collect_set(entry).alias("inner_words"))
        .select("run", segment_runs("run", "inner_words").alias("words"))
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("position", "words")))
    return (
        lookup_join(runs, segmented_runs, ["run"], "left")
        .groupBy("host")
        .agg(F.flatten(F.array_compact(sorted_runs["words"])).alias("host_words"))
    )


def segment_words(text: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the most likely segmentation of ``text``, penalising unseen words 10x per letter."""

    def cost(word: str) -> float:
        return math.log((total + 2) / counts.get(word, 0.1 ** len(word)))

    best: list[tuple[float, list[str]]] = [(0.0, [])]
    for end in range(1, len(text) + 1):
        candidates = [
            (prefix_cost + cost(text[start:end]), start)
            for start, (prefix_cost, _) in enumerate(best)
        ]
        min_cost, start = min(candidates)
        best.append((min_cost, [*best[start][1], text[start:end]]))
    return best[-1][1]


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching a row's host and path."""
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    ranked = sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    )
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in ranked
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _score_naive_bayes(urls: DataFrame) -> DataFrame:
    """Score each URL, training with Laplace smoothing on the rows where ``blocked`` is not null."""
    class_counts = [
        F.expr("count_if(blocked) AS blocks"),
        F.expr("count_if(NOT blocked) AS allows"),
    ]
    tokens = urls.withColumn("token", F.explode_outer("tokens"))
    token_counts = Lookup.of(
        tokens.dropna(subset=["token", "blocked"]).groupBy("token").agg(*class_counts)
    )
    num_blocked, num_allowed = urls.agg(*class_counts).first()
    totals = token_counts.table.selectExpr("count(*)", "sum(blocks)", "sum(allows)")
    vocab_size, block_total, allow_total = totals.first()
    if not (num_blocked and num_allowed and vocab_size):
        return urls.select(
            "key", "host_words", F.lit(None).cast("double").alias("score")
        )

    ratio = ((F.col("blocks") + 1) / (block_total + vocab_size)) / (
        (F.col("allows") + 1) / (allow_total + vocab_size)
    )
    # Decimal sums are order-independent, so a verdict does not depend on the partitioning.
    log_likelihood_ratio = F.sum(F.log(ratio).cast("decimal(15, 12)")).cast("double")
    url_hash = F.sha2(F.concat("key.host", "key.path"), 256).alias("address")
    url_tokens = urls.select(url_hash, "tokens").withColumn(
        "token", F.explode("tokens")
    )
    scores = (
        token_counts.attach(url_tokens.drop("tokens"), ["token"])
        .groupBy("address")
        .agg(
            sigmoid(log_likelihood_ratio + math.log(num_blocked / num_allowed)).alias(
                "score"
            )
        )
    )
    scored = urls.select(url_hash, "key", "host_words").join(scores, "address", "left")
    return scored.drop("address")
