"""The jobs and the pipeline over tables with nulls and repeats."""

import os

import pytest

import corpus_pipeline
from talentlake.llm import queries

JOBS = ["nearest_vectors", "packed_documents", "best_products", "mixed_sources", "page_text", "document_quality", "stored_token_ids",
        "near_duplicates", "documents_without_recurring_lines", "documents_without_repeated_passages"]


@pytest.mark.parametrize("job", JOBS)
def test_job_covers_its_table(spark, odd_dir, job):
    result = getattr(queries, job)(spark, odd_dir)
    key = result.columns[0]
    source = queries.table(spark, odd_dir, {"page_id": "pages", "query_id": "embeddings"}.get(key, "documents"))
    if key == "query_id":
        assert 0 < result.select(key).distinct().count() <= source.count()
    else:
        assert result.select(key).distinct().count() == source.select(key).distinct().count()


def test_stages_keep_the_columns_of_documents(spark, odd_dir):
    docs = queries.table(spark, odd_dir, "documents")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == columns
    assert docs.count() > 0


def test_packing_needs_one_python_worker_a_task(spark, odd_dir):
    """Tasks with several Python steps in a row hold a worker, with its own memory, for each."""
    packed = corpus_pipeline.pack_sequences(spark, queries.table(spark, odd_dir, "documents"), odd_dir)
    plan = packed._jdf.queryExecution().optimizedPlan().toString().splitlines()
    steps = [i for i, line in enumerate(plan) if "MapInArrow" in line]
    assert steps and all("MapInArrow" not in plan[i + 1] and "MapInArrow" not in plan[i + 2] for i in steps)


def test_pipeline_runs_over_all_documents(spark, data_dir):
    sequences = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.01"))
    lengths = [r["length"] for r in sequences.orderBy("sequence_id").collect()]
    assert len(lengths) > 100 and set(lengths[:-1]) == {2048}
