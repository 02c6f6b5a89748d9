"""Map the spelling variants in a vocabulary to their more frequent forms.

Two words are neighbours if they differ by one inserted, deleted or substituted code point.
Neighbour pairs are the paths of the vocabulary's minimal acceptor, composed with a one-edit
transducer and with the acceptor again (see ``automata``).

No task holds the whole acceptor. The first difference between two neighbours falls in one half of
the shorter word, and they match before and after that window. Words are therefore partitioned by
the prefix and suffix around a window, and each partition is an initial state that accepts the
substrings inside it. The window is bisected again if its partition is oversized or its words are
very long. Every pair belongs to exactly one partition, so the search is exact.
"""

from __future__ import annotations

import math
import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.llm.automata import END_OF_PIECE, END_OF_WORD, Acceptor, one_edit_pairs
from freightdock.llm.rows import sanitize_text
from freightdock.llm.tasks import map_groups, sizes_to_offsets
from freightdock.operators.skew import join_small_aggregate, skew_join
from freightdock.runtime import materialise

# Word characters: the ASCII letters and the upper quarter of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"

# The automata take one step per symbol, so cap the width of the windows that are searched.
_MAX_WINDOW_WIDTH = 4096

_NEIGHBOUR_SCHEMA = "word string, n_near bigint, best string, best_n bigint"
_NEIGHBOUR_COLUMNS = ["word", "n_near", "best", "best_n"]


def extract_words(
    text: Column | str, min_length: int = 1, letters: str = LETTERS
) -> Column:
    """Return an array of the maximal runs of ``letters`` that are at least ``min_length`` long."""
    return F.regexp_extract_all(text, F.lit(f"[{letters}]{{{min_length},}}"), 0)


def lower_ascii(word: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    lowered = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    # ``translate`` is slow, and most words have no uppercase letters.
    return F.when(word.rlike("[A-Z]"), lowered).otherwise(word)


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Aggregate one row per ``word`` occurrence into a vocabulary (``word``, ``n``)."""
    long_words = occurrences.select("word").filter(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def find_spelling_variants(
    vocabulary: DataFrame, ratio: float = 10, *, partition_words: int = 20_000
) -> DataFrame:
    """Map each word in a vocabulary (``word``, count ``n``) to the form it is a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. The form is the most
    frequent of the word's ``n_near`` neighbours, with ties broken by ascending code-point order.
    Its count ``form_n`` must be at least ``ratio`` times the word's; otherwise both are null. The
    root is the last word in the chain of forms. Each task processes about ``partition_words``
    words at a time.

    Counts of duplicate words are summed. Rows with a null word or a null or non-positive count are
    ignored, as are extra columns. Empty strings and very long words are treated like any other
    word. Empty input returns no rows.
    """
    if ratio <= 1 or partition_words < 2:
        raise ValueError("ratio and partition_words must be greater than 1")
    grouped = vocabulary.filter("word IS NOT NULL AND n > 0").groupBy(
        sanitize_text("word")
    )
    words = materialise(grouped.agg(F.sum("n").cast("long").alias("n")))
    n_words, min_count, max_count = words.agg(
        F.count("*"), F.min("n"), F.max("n")
    ).first()

    matches = _search_partitions(
        _partition_words(words, partition_words),
        math.ceil(4 * n_words / partition_words),
    )
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("best")
    neighbours = matches.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    has_form = -F.col("best.less") >= F.try_multiply("n", F.lit(ratio))
    variants = words.join(neighbours, "word", "left").select(
        *("word", "n", F.zeroifnull("n_near").alias("n_near")),
        F.when(has_form, F.col("best.best")).alias("form"),
        F.when(has_form, -F.col("best.less")).alias("form_n"),
    )
    max_chain_length = (
        math.ceil(math.log(max_count / min_count, ratio)) if n_words else 0
    )
    resolved = _resolve_roots(materialise(variants), max_chain_length)
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")


def _partition_words(words: DataFrame, max_words: int) -> DataFrame:
    """Return one row per word and partition, splitting oversized partitions where possible.

    Each word is a candidate for both the ``shorter`` and the longer side of a pair. The pair's
    first difference lies in ``[first, end)``, which can include the position just past the end of
    the shorter word.
    """
    exploded = words.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) AS shorter"
    )
    pending = exploded.filter("shorter >= 0").selectExpr(
        "*", "0 AS first", "shorter + 1 AS end"
    )
    completed = []
    while True:
        halves = _bisect_windows(pending).withColumn(
            "partition", F.xxhash64(_partition_key())
        )
        capacity = F.expr(
            f"if(end - first > {_MAX_WINDOW_WIDTH}, 1, {max_words}) AS room"
        )
        sizes = halves.filter("end - first > 1").groupBy("partition", capacity).count()
        oversized = materialise(sizes.filter("count > room").select("partition"))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, halves)
        completed.append(
            join_small_aggregate(halves, oversized, ["partition"], "left_anti")
        )
        pending = materialise(
            join_small_aggregate(halves, oversized, ["partition"], "left_semi")
        )


def _bisect_windows(entries: DataFrame) -> DataFrame:
    midpoint = "int((first + end) DIV 2)"
    halves = f"stack(2, first, {midpoint}, {midpoint}, end) AS (first, end)"
    return entries.selectExpr("word", "n", "shorter", halves).filter("first < end")


def _partition_key() -> Column:
    """Build the partition key from the window's position and the prefix and suffix around it."""
    affixes = "left(word, first) || right(word, shorter - end)"
    return F.expr(f"concat_ws(' ', shorter, first, end, {affixes})")


def _search_partitions(entries: DataFrame, n_bundles: int) -> DataFrame:
    """Count neighbours and pick the best per word and partition, without shuffling any pairs."""
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    n_bundles = max(n_bundles, parallelism)
    bundled = entries.withColumn(
        "bundle", F.pmod("partition", n_bundles).cast("int")
    ).drop("partition")
    # Extract the window substrings and keys after the shuffle, so it carries each word only once.
    substrings = bundled.repartitionById(
        min(n_bundles, max(2 * parallelism, n_bundles // 16)), "bundle"
    ).select(
        *("bundle", "word", "n", _partition_key().alias("surroundings")),
        F.expr(
            "substr(word, first + 1, end - first + length(word) - shorter) AS piece"
        ),
        F.expr("end > shorter AS ends_word"),
        F.expr("length(word) = shorter AS is_shorter"),
    )
    return map_groups(substrings, ["bundle"], _find_neighbours, _NEIGHBOUR_SCHEMA)


def _find_neighbours(bundle: pa.Table) -> pa.Table:
    bundle = _filter_candidate_partitions(bundle).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    if not len(bundle):
        return bundle.select(["word", "n", "word", "n"]).rename_columns(
            _NEIGHBOUR_COLUMNS
        )
    is_shorter = bundle["is_shorter"].to_numpy()
    partition_ids = _dense_partition_ids(bundle)
    acceptor = Acceptor.build(partition_ids, *_encode_code_points(bundle))
    rows_by_rank = _argsort_by_path(bundle, partition_ids)
    partition_offsets = sizes_to_offsets(np.bincount(partition_ids))

    n_neighbours = np.zeros(len(partition_ids), np.int64)
    best_rows = np.full(len(partition_ids), len(partition_ids))
    for pair_partitions, ranks in one_edit_pairs(acceptor):
        pairs = rows_by_rank[partition_offsets[pair_partitions] + ranks]
        # Skip pairs of two longer words; they are counted in the partitions for their own length.
        pairs = pairs[:, is_shorter[pairs[1]]]
        np.add.at(n_neighbours, pairs.ravel(), 1)
        np.minimum.at(best_rows, pairs.ravel(), pairs[::-1].ravel())
    has_neighbour = n_neighbours > 0
    best_neighbours = bundle.select(["word", "n"]).take(best_rows[n_neighbours > 0])
    columns = [
        bundle["word"].filter(has_neighbour),
        n_neighbours[has_neighbour],
        *best_neighbours.columns,
    ]
    return pa.table(columns, _NEIGHBOUR_COLUMNS)


def _dense_partition_ids(bundle: pa.Table) -> np.ndarray:
    """Return a dense, zero-based partition id for each row."""
    return (
        bundle["surroundings"].combine_chunks().dictionary_encode().indices.to_numpy()
    )


def _filter_candidate_partitions(bundle: pa.Table) -> pa.Table:
    """Keep the partitions that can contain a pair: a shorter word and at least one other word."""
    partition_ids = _dense_partition_ids(bundle)
    has_shorter = np.bincount(partition_ids, bundle["is_shorter"].to_numpy()) > 0
    return bundle.filter(
        (has_shorter & (np.bincount(partition_ids) > 1))[partition_ids]
    )


def _encode_code_points(bundle: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all substrings, each with its end marker, and their offsets."""
    lengths = pc.utf8_length(bundle["piece"]).to_numpy()
    code_points = np.frombuffer(
        "".join(bundle["piece"].to_numpy()).encode("utf-32-le"), "<u4"
    )
    end_markers = np.where(bundle["ends_word"].to_numpy(), END_OF_WORD, END_OF_PIECE)
    return np.insert(code_points, np.cumsum(lengths), end_markers), sizes_to_offsets(
        lengths + 1
    )


def _argsort_by_path(bundle: pa.Table, partition_ids: np.ndarray) -> np.ndarray:
    """Return row indices sorted by partition and path rank.

    UTF-8 bytes sort in code-point order, and 0xFF sorts like an end marker.
    """
    paths = pc.binary_join_element_wise(bundle["piece"].cast(pa.binary()), b"\xff", b"")
    sort_keys = [("set", "ascending"), ("path", "ascending")]
    return (
        pc.sort_indices(pa.table({"set": partition_ids, "path": paths}), sort_keys)
        .to_numpy()
        .astype(int)
    )


def _resolve_roots(variants: DataFrame, max_chain_length: int) -> DataFrame:
    """Resolve each word's root by pointer jumping over the few words that are themselves forms."""
    edges = variants.filter("form IS NOT NULL").selectExpr(
        "word AS form", "form AS root"
    )
    pointers = edges.join(variants.select("form").distinct(), "form", "left_semi")
    for _ in range(max(max_chain_length - 2, 0).bit_length()):
        pointers = materialise(pointers)
        next_hops = pointers.selectExpr("form AS root", "root AS further")
        joined = skew_join(pointers, next_hops, ["root"], "left")
        pointers = joined.selectExpr("form", "coalesce(further, root) AS root")
    with_form = skew_join(
        variants.filter("form IS NOT NULL"), pointers, ["form"], "left"
    )
    resolved = with_form.unionByName(
        variants.filter("form IS NULL"), allowMissingColumns=True
    )
    return resolved.withColumn("root", F.coalesce("root", "form", "word"))
