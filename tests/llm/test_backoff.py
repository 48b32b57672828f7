"""Tests for Stupid Backoff scoring against a pure-Python reference implementation."""

import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from shelfcast.llm import queries, sql
from shelfcast.llm.backoff import (
    BackoffSettings,
    count_ngrams,
    score_leave_one_out,
    score_documents,
)
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    run_corpus_sql,
)


def generate_short_texts(n_texts: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    words = [*"a a a A b b c d e f".split(), *(f"rare{seed}-{i}" for i in range(3))]
    return [" ".join(rng.choices(words, k=rng.randint(0, 25))) for _ in range(n_texts)]


def reference_score(text: str, corpus: list[str], order: int) -> float:
    counts = Counter()
    for words in (doc.lower().split() for doc in corpus):
        for end in range(1, len(words) + 1):
            counts.update(
                tuple(words[end - n : end]) for n in range(min(order, end) + 1)
            )

    def score(ngram: tuple[str, ...]) -> float:
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]]
        return 0.4 * score(ngram[1:]) if len(ngram) > 1 else 0.5 / max(counts[()], 1)

    words = tuple(text.lower().split())
    return sum(
        math.log10(score(words[:end][-order:])) for end in range(1, len(words) + 1)
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, sql.BACKOFF_SCORES)
    assert_tables_equal(queries.backoff_scores(spark, sample_dir), expected)


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 10_000), (3, 150), (5, 400)])
def test_leave_one_out_scores_match_reference(spark, order, block_bytes):
    texts = [*generate_short_texts(40, seed=1), "only here"]
    settings = BackoffSettings(order, block_bytes=block_bytes)
    rows = collect_by_id(score_leave_one_out(make_documents(spark, texts), settings))
    for doc_id, text in enumerate(texts):
        other_texts = texts[:doc_id] + texts[doc_id + 1 :]
        assert rows[doc_id].log10_score == pytest.approx(
            reference_score(text, other_texts, order)
        )
        assert sum(rows[doc_id].n_matched) == rows[doc_id].n_words == len(text.split())


def test_reloaded_model_scores_unseen_documents(spark, tmp_path):
    corpus = generate_short_texts(30, seed=2)
    texts = generate_short_texts(10, seed=3)
    model = count_ngrams(
        make_documents(spark, corpus), BackoffSettings(block_bytes=300)
    )
    model.table.write.parquet(str(tmp_path / "counts"))
    reloaded_model = replace(model, table=spark.read.parquet(str(tmp_path / "counts")))
    rows = collect_by_id(score_documents(make_documents(spark, texts), reloaded_model))
    assert reloaded_model.table.count() == model.n_shards > 1
    assert [rows[doc_id].log10_score for doc_id in range(10)] == pytest.approx(
        [reference_score(text, corpus, 3) for text in texts]
    )


def test_empty_model_treats_all_words_as_out_of_vocabulary(spark):
    model = count_ngrams(make_documents(spark, []))
    assert score_documents(make_documents(spark, ["a b"]), model).first().n_matched == [
        2,
        0,
        0,
        0,
    ]


def test_handles_edge_case_rows(spark):
    scored_rows = score_leave_one_out(
        make_edge_case_documents(spark, "block", "shard", "n_words")
    ).collect()
    rows = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == 8
    assert {
        (rows[doc_id].n_words, rows[doc_id].log10_score, rows[doc_id].perplexity)
        for doc_id in (1, 2, 3)
    } == {(0, 0.0, None)}
    assert (
        rows[5].n_matched == [0, 1, 1, 78]
        and rows[5].perplexity < rows[None].perplexity
    )
    assert score_leave_one_out(make_documents(spark, [])).collect() == []
    assert score_leave_one_out(make_documents(spark, [None])).first().n_words == 0
