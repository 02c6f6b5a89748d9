"""Queries that run the corpus operators with default settings on a data directory's tables."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdock.functions.literals import typed_literal
from freightdock.llm import sharding
from freightdock.llm.domains import fit_domain_model
from freightdock.llm.embedding_dedup import CollisionSearch, group_similar_embeddings
from freightdock.llm.main_text import fit_main_text, label_by_markup
from freightdock.llm.mixing import Mix, fit_mix
from freightdock.llm.neighbours import PermutationIndex
from freightdock.llm.packing import pack_documents, explode_pieces
from freightdock.llm.quality import fit_quality_model
from freightdock.llm.rows import bounded_sample, select_rows_by_ids, sample_ids
from freightdock.llm.simhash import simhash_groups
from freightdock.llm.tasks import Batches, map_batches
from freightdock.llm.token_store import TokenStore
from freightdock.llm.tokens import ID_TYPE, Vocabulary
from freightdock.llm.toxicity import ToxicityModel, fit_toxicity
from freightdock.llm.warc_reader import read_warc, resolve_revisits
from freightdock.llm.warc_writer import sha1_to_base32, write_warc
from freightdock.runtime import materialise, new_scratch_path
from freightdock.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
SHARDS = 8

# Maximum number of labelled rows used to fit the main-text model and the domain classifier.
LABELLED_PAGES = 5_000
LABELLED_DOCUMENTS = 10_000


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return pack(read(spark, data_dir, "documents")).drop("ids")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(read(spark, data_dir, "documents"), Vocabulary.load(TOKENIZER_FILE))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(store.documents(), _with_checksums, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record and payload metadata."""
    pages = read(spark, data_dir, "pages")
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(pages.selectExpr("page_id", "url", "html AS payload"), warc_dir)
    records = read_warc(spark, warc_dir).selectExpr(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        "bigint(length(payload)) AS size",
        "sha1(payload) AS sha1",
    )
    return resolve_revisits(materialise(records), "page_id", "size", "sha1").select(
        "page_id",
        F.coalesce("original.size", "size").alias("payload_bytes"),
        sha1_to_base32(F.coalesce("original.sha1", "sha1")).alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity and flag the 20% held out from training."""
    scored = train_toxicity_model(spark, data_dir).score(
        read(spark, data_dir, "documents")
    )
    return _select_predictions(scored, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality and flag the 20% held out from training."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    return _select_predictions(
        fit_quality_model(docs, labels.filter(~_is_held_out())).score(docs),
        QUALITY_THRESHOLD,
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards; return each one's position and its shard if one is added."""
    docs = read(spark, data_dir, "documents")
    assigned = sharding.assign_shards(docs, sharding.equal_weights(SHARDS))
    content = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.write_shards(assigned, new_scratch_path(spark, "shards")).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", sharding.equal_weights(SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def page_texts(
    spark: SparkSession, data_dir: str, max_labelled: int = LABELLED_PAGES
) -> DataFrame:
    """Extract the main text of all pages, using a model fitted on pages with article markup."""
    pages = read(spark, data_dir, "pages")
    sample = bounded_sample(pages.select("page_id", "html"), "page_id", max_labelled)
    texts = fit_main_text(materialise(label_by_markup(sample))).extract(pages)
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings into connected components at cosine similarity >= 0.98."""
    return group_similar_embeddings(
        read(spark, data_dir, "embeddings"), CollisionSearch(threshold=0.98)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and group near-duplicates into connected components."""
    groups = simhash_groups(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours for each id divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors, neighbours=10).search(
        vectors.filter("vec_id % 100 = 0")
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates and copy counts that rebalance tokens across languages.

    Each row also has its domain's target and expected token counts, and whether the mix converged.
    """
    mix = build_language_mix(spark, data_dir, read(spark, data_dir, "documents"))
    totals = {"target_tokens": mix.targets, "expected_tokens": mix.expected}
    domain_totals = {
        name: typed_literal(totals[name], "map<string, double>")[F.col("domain")]
        for name in totals
    }
    return mix.rates.drop("key").withColumns(
        domain_totals | {"converged": F.lit(mix.converged)}
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the data directory's labels, excluding the held-out set."""
    labels = read(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read(spark, data_dir, "documents"), labels)


def build_language_mix(
    spark: SparkSession,
    data_dir: str,
    docs: DataFrame,
    max_labelled: int = LABELLED_DOCUMENTS,
) -> Mix:
    """Build a mix the same size as ``docs``, weighting languages by the square root of their size.

    The language classifier is trained on documents that appear in the ``labels`` table.
    """
    labelled_ids = sample_ids(read(spark, data_dir, "labels"), "doc_id", max_labelled)
    domain_docs = read(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang AS domain"
    )
    labelled = materialise(select_rows_by_ids(domain_docs, labelled_ids, "doc_id"))
    return fit_mix(
        docs,
        fit_domain_model(labelled, Vocabulary.load(TOKENIZER_FILE)),
        temperature=2.0,
    )


def pack(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into training sequences; return each piece with its token ids and checksum."""
    pieces = explode_pieces(
        pack_documents(docs, Vocabulary.load(TOKENIZER_FILE), SEQUENCE_TOKENS)
    )
    position_columns = ("doc_tokens", "sequence_id", "offset", "doc_row")
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, *position_columns, "ids"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def _with_checksums(batches: Batches) -> Batches:
    for batch in batches:
        ids = batch["ids"].values.to_numpy().view(ID_TYPE)
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(batch["ids"].offsets.to_numpy().tolist())
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
