"""Predefined queries over the corpus tables in a data directory, one per operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat_ws,
    get,
    length,
    lit,
    raise_error,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from shelfcast.llm.backoff import score_leave_one_out
from shelfcast.llm.columns import use_small_batches
from shelfcast.llm.compression import assess_quality, calibrate_bands
from shelfcast.llm.decontamination import find_leaks
from shelfcast.llm.main_text import fit_content_model
from shelfcast.llm.mixing import mix_sources, tempered_weights
from shelfcast.llm.near_duplicates import find_near_duplicates
from shelfcast.llm.pii import find_personal_data
from shelfcast.llm.pii_mentions import FORMATS
from shelfcast.llm.tables import read_corpus_table
from shelfcast.llm.toxicity import fit_toxicity, is_held_out
from shelfcast.llm.warc import read_warc, resolve_revisits, write_warc
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.sources.scratch import materialize, create_scratch_path


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, compression ratio and quality filter result.

    The bands are calibrated on documents labelled as good, excluding the 25% holdout set.
    """
    use_small_batches(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    good_ids = materialize_lookup(
        train_labels.filter(col("quality") == 1).select("doc_id")
    )
    return assess_quality(
        docs, calibrate_bands(docs.join(good_ids, "doc_id", "semi"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "ratio",
        "band_fault",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout labels."""
    use_small_batches(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = fit_toxicity(docs, train_labels).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents."""
    use_small_batches(spark)
    return score_leave_one_out(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "log10_score",
        "perplexity",
        *[
            col("n_matched")[order].alias(name)
            for order, name in enumerate(
                ["n_unknown", "n_unigrams", "n_bigrams", "n_trigrams"]
            )
        ],
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's serialized PII spans, with counts and a digest of format matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", parts)

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in FORMATS
        ],
        sha2(serialize_spans(filter_spans(*FORMATS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a read order for all documents that upweights small sources."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    use_small_batches(spark)
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    use_small_batches(spark)
    pages = read_corpus_table(spark, data_dir, "pages")
    n_chars = length("text").cast("bigint").alias("n_chars")
    return (
        fit_content_model(pages)
        .extract(pages)
        .select("page_id", "url", "text", n_chars)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document and report the item with the highest coverage."""
    use_small_batches(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    annotated = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    coverages = col("leaks.coverage")
    top_leak = get(
        "leaks", array_position(coverages, array_max(coverages)).cast("int") - 1
    )
    return annotated.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("bigint").alias("n_items"),
        *[top_leak[name].alias(name) for name in ("item_id", "coverage", "n_changed")],
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back their metadata. A corrupt record raises an error."""
    use_small_batches(spark)
    warc_dir = create_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    records = resolve_revisits(
        materialize(read_warc(spark, warc_dir, with_payload=False))
    )
    error = raise_error(concat_ws(" ", "problem", lit("in"), "file"))
    verified_digest = when(col("problem").isNull(), col("payload_digest")).otherwise(
        error
    )
    return records.select(
        "page_id",
        "payload_bytes",
        substring_index(verified_digest, ":", -1).alias("payload_digest"),
        "record_type",
        col("original_id").alias("refers_to"),
    )
