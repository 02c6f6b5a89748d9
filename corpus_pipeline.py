"""Build training sequences from raw documents: filter toxicity, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory, whose
``documents`` and ``labels`` tables are used to train the two classifiers. All stages but the last
preserve their input columns, regardless of name. Null texts are treated as empty, long texts are
not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightdock.llm import queries
from freightdock.llm.simhash import drop_near_duplicates
from freightdock.runtime import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents flagged by the toxicity classifier.

    Empty documents are kept. Duplicate rows are either all kept or all dropped.
    """
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    Duplicate rows belong to the same cluster, as do all texts with no words.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample high-resource languages and upsample low-resource ones, preserving document ids.

    Duplicate input rows each count towards the totals and get the same number of copies.
    """
    return queries.build_language_mix(spark, sf_dir, docs).resample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences, one row per chunk; ``doc_row`` distinguishes duplicates."""
    return queries.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory."""
    output_dir = new_scratch_path(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
