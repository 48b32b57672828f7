"""Tests for deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

import zlib

import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.tables import read_corpus_table
from shelfcast.llm.toxicity import ToxicitySettings, fit_toxicity
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    table,
)

INSULTS = ["idiot", "stupid", "loser", "worthless"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def training(spark):
    clean = [generate_prose(60, seed) for seed in range(160)]
    toxic = [
        f"{generate_prose(30, n + 200)} {INSULTS[n % 4]} {generate_prose(30, n + 300)}"
        for n in range(40)
    ]
    labels = [(n, int(n >= 160)) for n in range(200)] + [
        (0, None),
        (None, 1),
        (1, 7),
        (999, 1),
    ]
    return make_documents(spark, clean + toxic), table(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("the 1d10t", "the idiot"),
        ("$TUP!D and w0rthl3$$", "stupid and worthless"),
        ("the i d i o t of", "the idiot of"),
        ("s t u p i d l o s e r.", "stupid loser."),
        ("l.o.s.e.r and st-up-id", "loser and stupid"),
        ("stuuuuupid worthlesssss iiddiioott", "stupid worthless idiot"),
        ("l 0 s 3 r", "loser"),
        ("st*pid idiot!!", "stupid idiot!!"),
        ("in 1337  the 5.10\nof", "in 1337 the 5.10 of"),
    ],
)
def test_restores_obfuscated_text(model, written, meant):
    assert model.deobfuscator.restore(pa.array([written])).to_pylist() == [meant]


def test_preserves_plain_text_and_does_not_merge_letters_across_documents(spark, model):
    texts = [generate_prose(300, seed=77), "i d", "i o", None]
    rows = model.deobfuscator.transform(make_documents(spark, texts)).collect()
    assert [row.restored for row in rows] == [text or "" for text in texts]


def test_obfuscation_does_not_change_score(spark, model):
    prefix = generate_prose(5000, seed=900)
    texts = [
        f"{prefix} {word}" for word in ("idiot", "1D!0T", "i d i o t", "idiiiiot", "")
    ]
    rows = collect_by_id(model.score(make_documents(spark, texts)))
    assert len({rows[n].score for n in range(4)}) == 1
    assert (rows[0].predicted, rows[4].predicted) == (1, 0)


def test_respects_max_terms_and_max_examples(training):
    assert len(fit_toxicity(*training, ToxicitySettings(max_terms=3)).weights) <= 3
    assert fit_toxicity(*training, ToxicitySettings(max_examples=1)).weights == {}


def test_classifies_held_out_sample_documents(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    toxic_preds, clean_preds = (
        [r.predicted for r in rows if r.held_out and r.toxic == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.6 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.05 * len(clean_preds)


def test_handles_edge_case_rows(spark, model):
    docs_df = make_edge_case_documents(spark, "score", "predicted", "toxic", "restored")
    scored_rows = model.score(docs_df).collect()
    assert len(scored_rows) == 8 and all(0 < row.score < 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if row.doc_id in (1, 2, 3)}) == 1
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and {
        row.score for row in filtered_df.collect()
    } == {"theirs"}
    assert model.score(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(5, 0)], [(5, 1), (5, 0), (1, 1)]])
def test_drops_nothing_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_edge_case_documents(spark, "toxic", "family").filter(
        "doc_id IS DISTINCT FROM 4"
    )
    fitted_model = fit_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert fitted_model.weights == {} and fitted_model.drop_toxic(docs_df).count() == 7
