from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from freightdock.llm import queries
from tests.compare import collect_tuples
from tests.llm.helpers import with_clashing_columns

JOBS = [
    queries.packed_pieces,
    queries.stored_tokens,
    queries.archived_pages,
    queries.toxicity_scores,
    queries.sharded_documents,
    queries.page_texts,
    queries.embedding_duplicates,
    queries.simhash_duplicates,
    queries.nearest_neighbours,
    queries.mixing_rates,
    queries.quality_scores,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, sample, odd_docs, ids_of, tmp_path
):
    edge_case_df = odd_docs.selectExpr("doc_id + 5000 AS doc_id", "text")
    docs = queries.read(spark, sample_dir, "documents").unionByName(
        edge_case_df, allowMissingColumns=True
    )
    results = [with_clashing_columns(docs)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], sample_dir).write.parquet(f"{tmp_path}/{name}")
        results.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert all(result.columns == results[0].columns for result in results[:-1])
    raw, clean, deduped, mixed = (
        collect_tuples(result, "doc_id", "text") for result in results[:-1]
    )

    labels = dict(sample("labels", "doc_id", "toxic"))
    rejected_by_label = Counter(
        labels.get(doc_id) for doc_id, _ in set(raw) - set(clean)
    )
    assert rejected_by_label[0] == 0 and rejected_by_label[1] >= 0.95 * sum(
        labels.values()
    )
    assert len({text for _, text in deduped}) == len(deduped) > 0.85 * len(clean)
    assert set(mixed) < set(deduped) < set(clean) and len(set(mixed)) < len(mixed)
    token_counts_df = (
        results[-1].groupBy("doc_id", "doc_row").sum("length").drop("doc_row")
    )
    assert Counter(collect_tuples(token_counts_df)) == Counter(
        (n, len(ids_of(text))) for n, text in mixed
    )


def test_jobs_return_no_rows_for_empty_tables(spark, sample_dir, tmp_path):
    for table in ("documents", "labels", "pages", "embeddings"):
        queries.read(spark, sample_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), JOBS))
