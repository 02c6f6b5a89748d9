"""Store token ids in Parquet list columns, laid out for efficient partial reads.

A store has two tables. ``tokens`` has one row per document, sorted by ascending ``doc_id`` across
files, with the document's offset in its shard. ``shards`` has each shard's offset in the corpus.
As a result, no task waits for another's token counts, and the ids are computed and written once.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightdock.llm.rows import sanitize_text
from freightdock.llm.tasks import Batches, map_batches, split_batches
from freightdock.llm.tokens import Vocabulary

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint, longest bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding for token ids, and sizes of the row groups and pages readers can skip."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "snappy"

    def options(self) -> dict[str, str]:
        """Return options for Spark's Parquet writer, which writes a page index for every column."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        # Parquet v2 delta-encodes every integer column that is not dictionary-encoded.
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader and writer for the token store in the directory ``path``."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        *,
        end_id: int = 0,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenize and write ``docs`` (``doc_id``, ``text``), appending ``end_id`` to each.

        Null or empty text is stored as just the end id. Every row is written: null ids sort first,
        and rows with duplicate ids are ordered by a hash of their text. Extra columns are ignored,
        and empty input produces an empty store. An existing store is never overwritten.
        """

        def encode(batches: Batches) -> Batches:
            shard = TaskContext.get().partitionId()
            tokens_written = 0
            for batch in split_batches(batches):
                ids, offsets = vocabulary.encode(batch["text"], end_id)
                id_lists = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.view(np.int32)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(batch.num_rows, shard, np.int32),
                        "shard_offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": id_lists,
                    }
                )
                tokens_written += len(ids)

        sorted_docs = (
            docs.select(F.col("doc_id").cast("long"), "text")
            .orderBy("doc_id", F.xxhash64("text"))
            .select("doc_id", sanitize_text())
        )
        tokens = map_batches(sorted_docs, encode, _TOKENS_SCHEMA)
        tokens.write.options(**layout.options()).parquet(f"{self.path}/tokens")

        agg_exprs = (
            F.sum("n_tokens").alias("shard_tokens"),
            F.max("n_tokens").alias("longest"),
        )
        shard_sizes = self._tokens().groupBy("shard").agg(*agg_exprs)
        # This unpartitioned window processes only one row per file.
        shard_end = F.sum("shard_tokens").over(Window.orderBy("shard"))
        shards = shard_sizes.withColumn(
            "shard_start", shard_end - F.col("shard_tokens")
        )
        shards.write.parquet(f"{self.path}/shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

        Filtering on ``doc_id`` skips row groups and pages. Tokens are read only if ``ids`` is used.
        """
        return self._located(self._tokens())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return ``documents`` clipped to the corpus token positions ``[start, end)``."""
        overlaps_range = f"shard_start < {end} AND shard_start + shard_tokens > {start}"
        bounds = F.struct("shard", "shard_start", "longest")
        low, high = (
            self._shards()
            .filter(overlaps_range)
            .agg(F.min(bounds), F.max(bounds))
            .first()
        )
        if low is None or end <= start:
            return self.documents().limit(0)
        # Compare stored columns directly so the predicates can be pushed down to the page index.
        candidates = self._tokens().filter(
            f"""shard BETWEEN {low.shard} AND {high.shard}
            AND (shard > {low.shard} OR shard_offset > {start - low.shard_start - low.longest})
            AND (shard < {high.shard} OR shard_offset < {end - high.shard_start})"""
        )
        clipped_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - clipped_start
        ids = F.slice(
            "ids", (clipped_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        clipped_columns = {"start": clipped_start, "n_tokens": length, "ids": ids}
        return self._located(candidates).filter(length > 0).withColumns(clipped_columns)

    def _located(self, tokens: DataFrame) -> DataFrame:
        start = F.col("shard_start") + F.col("shard_offset")
        # Safe to broadcast: the write produces at most one shard per shuffle partition.
        joined = tokens.join(F.broadcast(self._shards()), "shard")
        return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.path}/shards")
