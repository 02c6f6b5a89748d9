"""Approximate nearest neighbour search with a permutation index.

Each vector is represented by its nearest pivots in order of distance, and added to the inverted
files of the first few. Nearby vectors rank the pivots similarly, so a query probes only the files of
its own nearest pivots, ranks the candidates by Spearman's footrule, and reranks only the best by
exact distance.

The number of pivots grows with the square root of the row count, and the search depth is calibrated
against a brute-force search of all rows, so the fraction scanned per query falls as the table grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightdock.llm.pivots import POSTINGS, Pivots, footrule_distance
from freightdock.llm.rows import bounded_sample, uniform
from freightdock.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    sizes_to_offsets,
    concat_ranges,
)
from freightdock.llm.vectors import to_list_array, to_matrix, is_valid_vector
from freightdock.operators.skew import join_small_aggregate
from freightdock.runtime import materialise

# Vectors sampled in addition to the pivots, and how many of them serve as brute-force queries.
_CALIBRATION_ROWS = 4096
_PROBES = 256
# Per requested neighbour, the minimum number of postings that a query reads and a task reranks.
_MIN_READ = 100
_MIN_RERANKED = 8
_QUERIES_PER_BATCH = 64

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class InvertedFileMap:
    """The pivots for each vector length, and the assignment of their inverted files to ``bundles``.

    ``parts`` maps a (length, pivot) file to its number of splits, which go to adjacent bundles.
    """

    pivots: Mapping[int, Pivots]
    bundles: int = 1
    parts: Mapping[tuple[int, int], int] = field(default_factory=dict)

    def pivots_for(self, length: int) -> Pivots:
        """Return the pivots for ``length``. Lengths too rare to sample use one file and exact search."""
        return self.pivots.get(length) or Pivots(np.zeros((1, length)))

    def with_permutations(self, batches: Batches) -> Batches:
        for length, rows in _split_by_length(batches):
            permutations = self.pivots_for(length).permutations(
                to_matrix(rows["embedding"])
            )
            yield rows.append_column("permutation", to_list_array(permutations))

    def postings(self, batches: Batches) -> Batches:
        """Yield each indexed row once per file that contains it, with its ``pivot`` and ``bundle``."""
        for length, rows in _split_by_length(batches):
            parts = self._parts_per_file(length)
            salt = rows["spread"].to_numpy()
            for pivots in to_matrix(rows["permutation"], np.int64).T[:POSTINGS]:
                bundles = (length + pivots + salt % parts[pivots]) % self.bundles
                yield rows.append_column("pivot", pivots).append_column(
                    "bundle", bundles
                )

    def visits(self, batches: Batches) -> Batches:
        """Yield each query once per ``bundle`` that contains part of a file it probes."""
        for length, rows in _split_by_length(batches):
            pivots = self.pivots_for(length)
            parts = self._parts_per_file(length)
            for start in range(0, len(rows), _QUERIES_PER_BATCH):
                chunk, bundle_ids = rows.slice(start, _QUERIES_PER_BATCH), []
                for ranks in pivots.ranks(to_matrix(chunk["embedding"])):
                    files = np.flatnonzero(ranks < pivots.files_read)
                    bundle_ids.append(
                        np.unique(
                            concat_ranges(length + files, parts[files]) % self.bundles
                        )
                    )
                replicated = chunk.take(
                    np.repeat(np.arange(len(chunk)), [len(ids) for ids in bundle_ids])
                )
                yield replicated.append_column("bundle", np.concatenate(bundle_ids))

    def _parts_per_file(self, length: int) -> np.ndarray:
        parts = np.ones(len(self.pivots_for(length).points), np.int64)
        for (vector_length, pivot), count in self.parts.items():
            if vector_length == length:
                parts[pivot] = count
        return parts


@dataclass(frozen=True)
class PermutationIndex:
    """An index whose ``entries`` hold each vector and its ``permutation``. Create with ``build``."""

    entries: DataFrame
    files: InvertedFileMap
    neighbours: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        neighbours: int = 10,
        *,
        recall: float = 0.98,
        pivots_per_root: float = 16,
        max_pivots: int = 32_768,
        bundle_rows: int = 32_768,
    ) -> PermutationIndex:
        """Index ``vectors`` (``vec_id``, ``embedding``) for top-k search, with k = ``neighbours``.

        The pivot count is ``pivots_per_root`` times the square root of the row count, capped at
        ``max_pivots``. Pivots are drawn from a sample with 4,096 additional rows. Inverted files are
        searched in bundles of about ``bundle_rows`` postings, and larger files are split.

        Vectors of different lengths are indexed separately. Rows with a null id or a null, zero or
        non-finite vector are dropped. Duplicate ids keep the lexicographically greatest vector.
        Extra columns are ignored, and empty input produces an index that returns no matches.
        """
        # Ties between identical vectors go to the smaller ids, so later duplicates are never returned.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        rows = _prepare_vectors(vectors).withColumn("copy", duplicate_rank)
        rows = materialise(rows.filter(F.col("copy") <= neighbours + 1).drop("copy"))
        num_rows = rows.count()
        num_pivots = min(math.ceil(pivots_per_root * math.sqrt(num_rows)), max_pivots)
        files = InvertedFileMap(
            _fit_pivots(rows, num_rows, num_pivots, neighbours, recall)
        )

        schema = f"{rows.schema.toDDL()}, permutation array<int>"
        entries = materialise(map_batches(rows, files.with_permutations, schema))
        postings = entries.select(
            "length", F.explode(F.slice("permutation", 1, POSTINGS))
        )
        oversized = (
            postings.groupBy(*postings.columns)
            .count()
            .filter(F.col("count") > bundle_rows)
        )
        parts = {
            (length, pivot): -(-n // bundle_rows)
            for length, pivot, n in oversized.collect()
        }
        num_bundles = num_rows * POSTINGS // bundle_rows + 1
        return cls(
            entries, replace(files, bundles=num_bundles, parts=parts), neighbours
        )

    def search(self, queries: DataFrame, block_rows: int = 32_768) -> DataFrame:
        """Find each query's approximate nearest neighbours, excluding the vector with the same id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact Euclidean distance as
        ``score``. Ties go to the smaller id. Queries are validated and deduplicated by id in the
        same way as indexed rows.

        Each task loads one bundle of files and about ``block_rows`` of the queries routed to it,
        and emits only its local top k for each query.
        """
        valid_queries = _prepare_vectors(queries)
        schema = f"{valid_queries.schema.toDDL()}, bundle bigint"
        routed_queries = materialise(
            map_batches(valid_queries, self.files.visits, schema)
        )
        entries = self.entries.withColumn("spread", F.xxhash64("vec_id"))
        schema = f"{entries.schema.toDDL()}, pivot bigint, bundle bigint"
        postings = map_batches(entries, self.files.postings, schema).drop("spread")

        block_counts = routed_queries.groupBy("bundle").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        )
        query_block = "array(pmod(xxhash64(vec_id), blocks))"
        block_expr = f"explode(if(pivot IS NULL, {query_block}, sequence(0L, blocks - 1))) AS block"
        combined = postings.unionByName(routed_queries, allowMissingColumns=True)
        salted = join_small_aggregate(
            combined, block_counts, ["bundle"], "inner"
        ).selectExpr("*", block_expr)
        search = partial(_search_bundle, files=self.files, neighbours=self.neighbours)
        matches = map_groups(salted, ["bundle", "block"], search, _MATCH_SCHEMA)
        return _top_k_neighbours(matches, self.neighbours).select(
            "query_id", "rank", "vec_id", "score"
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    grouped = vectors.filter(is_valid_vector()).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    max_embedding = F.max("embedding")
    return grouped.agg(
        max_embedding.alias("embedding"), F.size(max_embedding).alias("length")
    )


def _split_by_length(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths).tolist():
            yield length, batch.filter(lengths == length)


def _top_k_neighbours(matches: DataFrame, neighbours: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= neighbours)


def _fit_pivots(
    df: DataFrame, num_rows: int, num_pivots: int, neighbours: int, recall: float
) -> dict[int, Pivots]:
    """Select pivots for each sampled vector length and calibrate them on ground-truth neighbours."""
    sample = bounded_sample(df, "vec_id", num_pivots + _CALIBRATION_ROWS)
    sample = (
        sample.withColumn("draw", uniform("pivot", "vec_id")).toArrow().sort_by("draw")
    )
    samples = dict(_split_by_length([sample]))
    probes = {
        length: rows.take(np.arange(len(rows))[-_PROBES:])
        for length, rows in samples.items()
    }
    search_exact = partial(_brute_force_search, probes=probes, neighbours=neighbours)
    scored = map_batches(
        df, search_exact, f"{df.schema.toDDL()}, query_id bigint, score double"
    )
    ground_truth = _top_k_neighbours(scored, neighbours).toArrow()
    fitted = {}
    for length, matches in _split_by_length([ground_truth]):
        sampled, vectors = to_matrix(samples[length]["embedding"]), to_matrix(
            matches["embedding"]
        )
        fraction, query_ids = len(sampled) / len(sample), matches["query_id"].to_numpy()
        nearest = [
            vectors[query_ids == probe_id]
            for probe_id in probes[length]["vec_id"].to_numpy()
        ]
        pivots = Pivots.among(
            sampled, min(math.ceil(num_pivots * fraction), len(sampled) // 2 + 1)
        )
        pivots = pivots.calibrated(
            to_matrix(probes[length]["embedding"]), nearest, sampled, recall
        )
        min_files = (
            len(pivots.points)
            * _MIN_READ
            * neighbours
            / (num_rows * fraction * POSTINGS)
        )
        files_read = max(pivots.files_read, math.ceil(min_files), 2 * neighbours)
        fitted[length] = replace(pivots, files_read=files_read)
    return fitted


def _brute_force_search(
    batches: Batches, probes: Mapping[int, pa.Table], neighbours: int
) -> Batches:
    """Yield the rows of each batch nearest to each probe query, with their squared distances."""
    for length, rows in _split_by_length(batches):
        if length not in probes:
            continue
        ids = probes[length]["vec_id"].to_numpy()
        queries = to_matrix(probes[length]["embedding"])
        k = min(neighbours + 1, len(rows))
        for chunk, distances in Pivots(to_matrix(rows["embedding"])).distances(queries):
            top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
            matches = rows.take(top_k.ravel()).append_column(
                "query_id", ids[chunk].repeat(k)
            )
            matches = matches.append_column(
                "score", np.take_along_axis(distances, top_k, 1).ravel()
            )
            yield matches.filter(
                matches["vec_id"].to_numpy() != matches["query_id"].to_numpy()
            )


def _search_bundle(
    bundle: pa.Table, files: InvertedFileMap, neighbours: int
) -> pa.Table:
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for length, rows in _split_by_length([bundle]):
        postings = rows.drop_null().sort_by(
            [("pivot", "ascending"), ("vec_id", "ascending")]
        )
        queries = rows.filter(rows["pivot"].is_null())
        if len(postings) and len(queries):
            matches.extend(
                _search_inverted_files(
                    queries, postings, files.pivots_for(length), neighbours
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)], schema=_MATCH_ARROW_SCHEMA
    )


def _search_inverted_files(
    queries: pa.Table, postings: pa.Table, pivots: Pivots, neighbours: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query ids, neighbour ids, distances) for each query's top k in the files it probes."""
    ids = postings["vec_id"].to_numpy()
    vectors = to_matrix(postings["embedding"])
    pivot_ids = postings["pivot"].to_numpy()
    permutations = to_matrix(postings["permutation"], np.int32)
    sizes = np.bincount(pivot_ids, minlength=len(pivots.points))
    offsets = sizes_to_offsets(sizes)
    query_vectors = to_matrix(queries["embedding"])
    for query_id, query, ranks in zip(
        queries["vec_id"].to_numpy(), query_vectors, pivots.ranks(query_vectors)
    ):
        files = np.flatnonzero(ranks < pivots.files_read)
        candidates = concat_ranges(offsets[files], sizes[files])
        positions = ranks[permutations[candidates]]
        # Deduplicate: keep each vector only in the first of its files that the query probes.
        first_probed = (positions[:, :POSTINGS] < pivots.files_read).argmax(axis=1)
        mask = (permutations[candidates, first_probed] == pivot_ids[candidates]) & (
            ids[candidates] != query_id
        )
        rerank_depth = max(
            math.ceil(pivots.rerank_share * mask.sum()), _MIN_RERANKED * neighbours
        )
        shortlist = candidates[mask][
            np.argsort(footrule_distance(positions[mask]), kind="stable")[:rerank_depth]
        ]
        scores = np.linalg.norm(vectors[shortlist] - query, axis=1)
        top_k = np.lexsort([ids[shortlist], scores])[:neighbours]
        yield np.full(len(top_k), query_id), ids[shortlist[top_k]], scores[top_k]
