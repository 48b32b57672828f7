"""Tests for each stage of the corpus pipeline. The insults and email addresses are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from shelfcast.llm.tables import CORPUS_SCHEMAS
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import table_path
from tests.llm.corpus import make_edge_case_documents, generate_prose, table

BENCHMARK_ITEM = generate_prose(25, seed=1000)


def write_folder(spark, folder, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        df = table(spark, tables.get(name, []), CORPUS_SCHEMAS[name])
        df.write.parquet(table_path(str(folder), name))
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {
        n: generate_prose(100, seed=n + 100) + " idiot" * (n >= 60) for n in range(80)
    }
    texts[80] = f"{generate_prose(100, seed=500)} 1 d 1 0 t"
    texts[81] = f"{texts[0]} with a new ending"
    texts[82] = f"{generate_prose(50, seed=501)} {BENCHMARK_ITEM}"
    texts[83] = f"{generate_prose(50, seed=502)} someone@example.com"
    return write_folder(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, t, "en", "web" if n % 16 else "books", len(t)) for n, t in texts.items()
        ],
        labels=[(n, 1, int(n >= 60)) for n in range(80)],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_pipeline_applies_every_stage(spark, corpus_dir):
    rows = corpus_pipeline.run_pipeline(spark, corpus_dir).collect()
    assert {row.doc_id for row in rows} == {*range(60), 83}
    assert [row.position for row in rows] == list(range(len(rows)))
    assert all(row.n_chars == len(row.text) and "@" not in row.text for row in rows)
    book_rows = [row for row in rows if row.source == "books"]
    assert len(book_rows) > len({row.doc_id for row in book_rows}) == 4
    assert abs(len(book_rows) - book_rows[0].weight * len(rows)) < 8


def test_every_stage_handles_edge_case_rows(spark, corpus_dir):
    docs_df = make_edge_case_documents(
        spark, "score", "node", "leaks", "spans", "position"
    )
    docs_df = docs_df.withColumn("n_chars", lit(None).cast("bigint"))
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes, name
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
    assert {row.doc_id for row in docs_df.collect()} == {1, 2, 3, 4, 5, None, 7}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_folder(spark, tmp_path)).collect()
        == []
    )
