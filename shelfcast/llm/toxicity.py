"""Toxicity scoring for deobfuscated text.

The classifier is a sparse logistic regression on binary *term* features. A term is either a whole
word, marked by a trailing space, or a word prefix, which acts as a stem and covers inflections not
seen in the labelled data. Features record presence rather than frequency, so an insult is not
diluted by a long surrounding text.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    crc32,
    sqrt,
    try_divide,
    xxhash64,
)

from shelfcast.llm.columns import (
    iter_text_slices,
    unique_column_name,
    with_text_results,
)
from shelfcast.llm.deobfuscation import Deobfuscator, fit_deobfuscator
from shelfcast.llm.words import Words, lengths_to_offsets, mix64, window_hashes
from shelfcast.sources.scratch import checkpoint

THRESHOLD = 0.3

_STEM_LENGTHS = (4, 5, 7)
_FINGERPRINT_WINDOW = 8
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicitySettings:
    """Size limits and regularization strength for the classifier.

    Training uses at most `max_examples` labelled documents, sampled by id hash, and the `max_terms`
    terms most predictive of toxicity. `penalty` is the weight of the elastic net penalty relative
    to the total log-loss over the examples.
    """

    max_examples: int = 30_000
    max_terms: int = 4_096
    penalty: float = 0.5


DEFAULT_TOXICITY = ToxicitySettings()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. The settings bound its size, so it is safe to send to every task."""

    deobfuscator: Deobfuscator
    weights: Mapping[str, float]
    intercept: float

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score`, from 0 to 1, and `predicted`, which is 1 when `score >= threshold`.

        The score depends only on the text, which is not truncated. Null or empty text scores the
        same as text with no known terms. Duplicate rows and null ids are kept, existing output
        columns are overwritten, and empty input gives empty output. No shuffle is needed.
        """
        scored = self._with_score(docs, "score")
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, with all columns unchanged."""
        score_col = unique_column_name(docs, "score")
        return (
            self._with_score(docs, score_col)
            .where(col(score_col) < threshold)
            .drop(score_col)
        )

    def _with_score(self, docs: DataFrame, output_col: str) -> DataFrame:
        terms = pa.array(self.weights, pa.string())
        weights = np.array([*self.weights.values()])

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            text_indices, term_ids, _ = _extract_terms(
                self.deobfuscator.restore(texts), terms
            )
            log_odds = self.intercept + np.bincount(
                text_indices, weights[term_ids], len(texts)
            )
            return {output_col: np.exp(-np.logaddexp(0, -log_odds))}

        return with_text_results(docs, score_batch, f"{output_col} double")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of ids held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = DEFAULT_TOXICITY
) -> ToxicityModel:
    """Fit the deobfuscator on all documents and the classifier on the labelled ones.

    `labels` has `doc_id` and `toxic`. Labels other than 0 or 1, or with no matching document, are
    ignored, and conflicting labels resolve to 1. If either class is missing or no term is
    predictive, every text scores the smoothed toxic rate, which is 0.1 when there are no examples.
    """
    deobfuscator = fit_deobfuscator(docs)
    examples = _build_deobfuscated_examples(
        docs, labels, deobfuscator, settings.max_examples
    )
    n_examples, n_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
    terms = _select_predictive_terms(
        examples, n_toxic / max(n_examples, 1), settings.max_terms
    )
    if not terms:
        return ToxicityModel(
            deobfuscator, {}, np.log((n_toxic + 1) / (n_examples - n_toxic + 9))
        )

    estimator = LogisticRegression(
        labelCol="toxic",
        regParam=settings.penalty / n_examples,
        elasticNetParam=0.3,
        standardization=False,
        maxIter=40,
    )
    model = estimator.fit(_vectorize_terms(examples, terms, n_examples))
    weights = zip(terms, model.coefficients.toArray().tolist(), strict=True)
    return ToxicityModel(deobfuscator, {t: w for t, w in weights if w}, model.intercept)


def _build_deobfuscated_examples(
    docs: DataFrame, labels: DataFrame, deobfuscator: Deobfuscator, limit: int
) -> DataFrame:
    """Return a sample of labelled texts, deobfuscated and deduplicated.

    Near-duplicates count once; otherwise all of their words would look predictive.
    """
    sampled_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )

    def deobfuscate_batch(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        restored = deobfuscator.restore(texts)
        return {"restored": restored, "family": _near_duplicate_fingerprints(restored)}

    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    restored = with_text_results(
        labelled, deobfuscate_batch, "restored string, family bigint"
    )
    return checkpoint(
        restored.groupBy("family", "toxic").agg(F.min("restored").alias("text"))
    )


def _near_duplicate_fingerprints(texts: pa.Array) -> np.ndarray:
    """Fingerprint each text by summing its two smallest distinct shingle hashes.

    Near-duplicates tend to share a fingerprint.
    """
    words = Words.of(texts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for index, hashes in enumerate(np.split(words.hashes(), words.offsets[1:-1])):
        *_, shingle_hashes = window_hashes(hashes, _FINGERPRINT_WINDOW)
        fingerprints[index] = np.unique(mix64(shingle_hashes))[:2].sum()
    return fingerprints.view(np.int64)


def _select_predictive_terms(
    examples: DataFrame, base_rate: float, limit: int
) -> list[str]:
    """Return terms whose toxic rate is well above the base rate, ranked by Wilson lower bound."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                text_indices, term_ids, terms = _extract_terms(batch["text"][row_slice])
                is_toxic = batch["toxic"][row_slice].to_numpy()[text_indices] == 1
                counts = [
                    np.bincount(ids, minlength=len(terms))
                    for ids in (term_ids, term_ids[is_toxic])
                ]
                yield pa.record_batch([terms, *counts], ["term", "n", "n_toxic"])

    counts = (
        examples.mapInArrow(count_terms, "term string, n bigint, n_toxic bigint")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    )
    n, n_toxic, z = col("n"), col("n_toxic"), 2.0
    margin = z * sqrt(try_divide(n_toxic * (n - n_toxic), n) + z * z / 4)
    wilson_lower_bound = (n_toxic + z * z / 2 - margin) / (n + z * z)
    cutoff = base_rate + (1 - base_rate) / 5
    ranked = counts.where(wilson_lower_bound > cutoff).orderBy(
        wilson_lower_bound.desc(), "term"
    )
    return [row.term for row in ranked.limit(limit).collect()]


def _vectorize_terms(
    examples: DataFrame, terms: list[str], n_examples: int
) -> DataFrame:
    vocabulary = pa.array(terms)

    def list_terms(texts: pa.Array) -> dict[str, pa.Array]:
        text_indices, term_ids, _ = _extract_terms(texts, vocabulary)
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return {"terms": pa.ListArray.from_arrays(offsets, vocabulary.take(term_ids))}

    tokenized = with_text_results(examples, list_terms, "terms array<string>").select(
        "toxic", "terms"
    )
    n_partitions = 1 + n_examples // _EXAMPLES_PER_TASK
    vectorizer = CountVectorizerModel.from_vocabulary(
        terms, "terms", "features", binary=True
    )
    return vectorizer.transform(checkpoint(tokenized.repartition(n_partitions)))


def _extract_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the sorted, distinct (text index, term id) pairs as two arrays, plus the terms.

    The terms are `vocabulary` if given, or else all terms found in the texts.
    """
    words = Words.of(texts)
    words = words.respelled(
        pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM]+", " ")
    )
    whole_words = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), "", " "
    )
    forms = [
        whole_words,
        *[pc.utf8_slice_codeunits(whole_words, 0, length) for length in _STEM_LENGTHS],
    ]
    terms = pa.concat_arrays(forms).unique() if vocabulary is None else vocabulary
    text_indices = words.owners()
    pairs = []
    n_terms = max(len(terms), 1)
    for form in forms:
        term_ids = pc.index_in(form, terms).fill_null(-1).to_numpy()[words.ids]
        pairs.append(
            pd.unique(text_indices[term_ids >= 0] * n_terms + term_ids[term_ids >= 0])
        )
    return *np.divmod(np.unique(np.concatenate(pairs)), n_terms), terms
