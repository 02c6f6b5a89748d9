import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from freightdock.llm.queries import stored_tokens
from freightdock.llm.token_store import StorageLayout, TokenStore
from freightdock.runtime import sql_settings
from tests.compare import collect_tuples


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(spark, odd_docs, vocabulary, tmp_path_factory, request):
    store_dir = tmp_path_factory.mktemp("store")
    store = TokenStore(spark, str(store_dir))
    layout = StorageLayout(request.param, 2048, 512, 2)
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(odd_docs, vocabulary, layout=layout)
    return store, sorted(store_dir.glob("tokens/*.parquet")), request.param


def test_edge_case_rows_are_stored_contiguously_in_id_order(written, odd_rows, ids_of):
    store, files, _ = written
    starts, doc_ids, ids = zip(
        *collect_tuples(store.documents(), "start", "doc_id", "ids")
    )
    assert list(starts) == list(accumulate(map(len, ids[:-1]), initial=0))
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    expected = Counter((doc_id, *ids_of(text)) for doc_id, text in odd_rows)
    assert (
        Counter((doc_id, *token_ids) for doc_id, token_ids in zip(doc_ids, ids))
        == expected
    )
    assert len(files) > 1 and pq.read_table(files)["ids"].to_pylist() == list(ids)


def test_files_use_configured_encoding_row_groups_and_page_indexes(written):
    _, files, encoding = written
    footers = [pq.read_metadata(file) for file in files]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(files)
    expected = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        encoding
    ]
    assert (
        expected
        in max(row_groups, key=lambda group: group.total_byte_size).column(4).encodings
    )
    for chunk in (group.column(i) for group in row_groups for i in (2, 4)):
        assert chunk.has_column_index and chunk.has_offset_index


@pytest.mark.parametrize(
    "first, end", [(0, 1), (700, 9000), (50_000, 50_010), (9, 9), (9, 10**9)]
)
def test_token_range_returns_requested_slice(written, first, end):
    store, files, _ = written
    corpus = [
        token_id for ids in pq.read_table(files)["ids"].to_pylist() for token_id in ids
    ]
    actual = collect_tuples(store.token_range(first, end), "start", "ids")
    assert [token_id for _, ids in actual for token_id in ids] == corpus[first:end]


def test_metadata_query_uses_column_pruning_and_predicate_pushdown(written, capsys):
    written[0].documents().filter("doc_id = 20").drop("ids").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,20)" in plan and "ids:" not in plan


def test_empty_input_writes_empty_store(spark, odd_docs, vocabulary, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(odd_docs.limit(0), vocabulary)
    assert store.documents().isEmpty() and store.token_range(0, 5).isEmpty()


def test_sample_round_trips_through_store(spark, sample_dir, sample, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(sample("documents", "doc_id", "text")):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_tuples(stored_tokens(spark, sample_dir)) == expected
