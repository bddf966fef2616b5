"""Build a training mix from raw documents: ``python corpus_pipeline.py DATA_FOLDER OUTPUT``.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. All stages except the last return the ``documents``
columns; any extra input column is dropped, regardless of its name. Null, empty and very long texts
and null IDs are handled as documented by each stage's operator. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscore import scratch
from curbscore.config import Config
from curbscore.llm.decontamination import find_contamination
from curbscore.llm.line_dedup import remove_common_lines
from curbscore.llm.mixing import sample_mixture
from curbscore.llm.near_dedup import find_near_duplicates
from curbscore.llm.queries import MIXTURE_LEVELS, source_to_domain, read_table
from curbscore.llm.text import strip
from curbscore.llm.toxicity import train_toxicity_model
from curbscore.llm.training import get_training_examples

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop rows scoring 0.7 or higher."""
    docs = docs.select(COLUMNS)
    examples = get_training_examples(docs, read_table(spark, sf_dir, "labels"), "toxic")
    return (
        train_toxicity_model(examples)
        .score(docs)
        .filter("predicted = 0")
        .select(COLUMNS)
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by 5+ documents, update ``n_chars``, and drop rows this leaves blank."""
    has_dropped_lines = F.col("n_dropped") > 0
    text = F.col("text")
    return (
        remove_common_lines(docs.select(COLUMNS))
        .filter(~has_dropped_lines | (strip(text) != ""))
        .withColumn(
            "n_chars",
            F.when(has_dropped_lines, F.length(text)).otherwise(F.col("n_chars")),
        )
        .select(COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% similarity) and deduplicate rows."""
    docs = docs.select(COLUMNS)
    return docs.join(
        find_near_duplicates(docs).filter("NOT kept"), "doc_id", "left_anti"
    ).distinct()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark."""
    flagged_docs = find_contamination(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.filter("NOT contaminated").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample by mixture weight to match the input word count, one row per document and epoch."""
    return sample_mixture(
        docs.select(*COLUMNS, source_to_domain().alias("domain")), MIXTURE_LEVELS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to shared scratch storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch.create_scratch_dir(spark)
    for name, stage in STAGES:
        with scratch.scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data_folder")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(Config().session("corpus pipeline"), arguments.data_folder).write.parquet(
        arguments.output
    )
