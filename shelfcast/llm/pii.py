"""Detect and redact personally identifiable information (PII) by format or by context.

*Seeds* are known PII values: valid emails, IP addresses, card and phone numbers, values assigned to
a keyword like "password", and any supplied by the caller. The context tokens around a mention form
its *patterns*, and patterns and values form a bipartite graph. Confidence propagates iteratively
over the graph, as in Agichtein and Gravano's Snowball (2000): a pattern is trusted if it mostly
matches PII, and a value is PII if trusted patterns match it. For example, "call me on _" finds
numbers in formats that no rule covers, which in turn yield new patterns.

Edges are deduplicated, so duplicate texts add no weight. Only DataFrame operations are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    zeroifnull,
)

from shelfcast.llm.columns import (
    evaluate_once,
    unique_column_name,
    with_document_result,
)
from shelfcast.llm.pii_mentions import IDENTIFIER, KINDS, find_mentions
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.sources.scratch import checkpoint

# Non-identifying values: dates, times, decimals, year ranges, round numbers and measurements.
_NON_PII_PATTERN = (
    r"^([0-9]{4}([-/.][0-9]{1,2}){2}|([0-9]{1,2}[-/.:]){2}[0-9]{2,4}|[0-9]+\.[0-9]+"
    r"|[12][0-9]{3}-[12][0-9]{3}|[0-9]{1,3}( ?000)+|[0-9.]+-?[a-z]+)$"
)
_CONTEXT_TOKEN_PATTERN = r"\p{L}+|[0-9]+|\S"
# Number of (left, right) context tokens in each of a mention's patterns.
_PATTERN_SHAPES = ((3, 0), (2, 0), (1, 1), (0, 2))


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings that control confidence propagation.

    A pattern's confidence is the fraction of its values that are PII, smoothed by adding one
    non-PII value. An unclassified value counts against it with a weight of only `unknown_weight`.
    A value's confidence is the probability that at least one of its trusted patterns is correct,
    times `decay`. At least `min_trusted_share` of its patterns must be trusted, which avoids
    flagging words that occur in many contexts. Patterns and values below `min_confidence` are
    dropped.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    decay: float = 0.95
    min_trusted_share: float = 0.05

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise ValueError("bootstrapping needs at least one iteration")


DEFAULT_BOOTSTRAPPING = BootstrapSettings()


@dataclass(frozen=True)
class PiiFindings:
    """The trusted `patterns`, with confidence scores, and PII `mentions` found in a corpus."""

    patterns: DataFrame
    mentions: DataFrame


def bootstrap(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = DEFAULT_BOOTSTRAPPING,
) -> PiiFindings:
    """Learn context patterns from the corpus and detect PII. `seeds` needs a `value` column.

    Once a value is classified as PII, all of its mentions are flagged regardless of context.
    """
    mentions = checkpoint(find_mentions(docs))
    edges = checkpoint(_build_pattern_edges(mentions, seeds))
    values = (
        edges.filter("is_seed").select("value", lit(1.0).alias("confidence")).distinct()
    )
    for _ in range(settings.iterations):
        patterns = materialize_lookup(
            _score_patterns(edges, materialize_lookup(values), settings)
        )
        values = _score_values(edges, patterns, settings)
    return PiiFindings(patterns, mentions.join(materialize_lookup(values), "value"))


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = DEFAULT_BOOTSTRAPPING,
) -> DataFrame:
    """Add PII `spans` (`kind`, `start`, `end`, `confidence`), sorted by kind, then start.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans of different formats
    may overlap, but a discovered identifier never overlaps another span. A null or empty text has
    no spans. Duplicate rows and rows without an id are annotated too. An existing `spans` column
    is replaced, and empty input produces empty output.
    """
    kind_rank = array_position(lit(list(KINDS)), col("kind"))
    ranked_span = struct(
        kind_rank, struct("kind", "start", "end", "confidence").alias("span")
    )
    mentions_by_doc = bootstrap(docs, seeds, settings).mentions.groupBy("document")
    spans = mentions_by_doc.agg(
        sort_array(collect_list(ranked_span))["span"].alias("spans")
    )
    return with_document_result(docs, spans, "spans")


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = DEFAULT_BOOTSTRAPPING,
) -> DataFrame:
    """Mask each `find_personal_data` span in `text` with its kind, such as "[EMAIL]".

    Overlapping spans are merged and take the kind of the first. All rows and all other columns are
    preserved. Texts without PII, including nulls, are unchanged.
    """
    window = Window.partitionBy("document").orderBy("start_byte", "kind")
    prev_end = F.max("end_byte").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span = struct("start_byte", "kind", "resume", "end_byte")
    spans_col = unique_column_name(docs, "cuts")
    spans_by_doc = (
        bootstrap(docs, seeds, settings)
        .mentions.withColumn("resume", zeroifnull(prev_end))
        .groupBy("document")
        .agg(sort_array(collect_list(span)).alias(spans_col))
    )
    # Slicing bytes takes constant time, whereas a string is rescanned from the start per slice.
    redacted = evaluate_once(
        col("text").cast("binary"), lambda text: _mask_spans(text, col(spans_col))
    )
    return (
        with_document_result(docs, spans_by_doc, spans_col)
        .withColumn("text", when(size(spans_col) > 0, redacted).otherwise(col("text")))
        .drop(spans_col)
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def mask_segment(span: Column) -> Column:
        prefix = substr(text, span.resume + 1, span.start_byte - span.resume).cast(
            "string"
        )
        masked = concat(prefix, lit("["), upper(span.kind), lit("]"))
        return when(span.start_byte >= span.resume, masked)

    suffix = substr(text, array_max(spans["end_byte"]) + 1).cast("string")
    return concat(array_join(transform(spans, mask_segment), ""), suffix)


def _build_pattern_edges(mentions: DataFrame, seeds: DataFrame | None) -> DataFrame:
    is_seed = (col("kind") != IDENTIFIER) | col("is_assigned")
    if seeds is not None:
        seed_values = seeds.select("value", lit(True).alias("listed")).distinct()
        mentions = mentions.join(materialize_lookup(seed_values), "value", "left")
        is_seed |= col("listed").isNotNull()

    def tokenize(context_col: str) -> Column:
        normalized = regexp_replace(lower(context_col), "[0-9]+", "0")
        return regexp_extract_all(normalized, lit(_CONTEXT_TOKEN_PATTERN), 0)

    patterns = [
        concat_ws(
            " ",
            reverse(F.slice("before", 1, n_left)),
            lit("_"),
            F.slice("after", 1, n_right),
        )
        for n_left, n_right in _PATTERN_SHAPES
    ]
    return (
        mentions.withColumns(
            {"before": reverse(tokenize("left")), "after": tokenize("right")}
        )
        .withColumn("is_seed", is_seed)
        .withColumn("pattern", explode(array(*patterns)))
        .groupBy("pattern", "value")
        .agg(bool_or("is_seed").alias("is_seed"))
        .withColumn("is_ordinary", col("value").rlike(_NON_PII_PATTERN))
    )


def _score_patterns(
    edges: DataFrame, values: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Score patterns and return the trusted ones.

    A pattern must contain a word, because punctuation alone does not predict the adjacent value.
    """
    pii_weight = zeroifnull("confidence")
    penalty = (1 - pii_weight) * when(col("is_ordinary"), 1.0).otherwise(
        settings.unknown_weight
    )
    return (
        edges.filter(col("pattern").rlike(r"\p{L}"))
        .join(values, "value", "left")
        .groupBy("pattern")
        .agg(
            (F.sum(pii_weight) / (F.sum(pii_weight + penalty) + 1)).alias("confidence")
        )
        .transform(_filter_by_confidence, settings)
    )


def _score_values(
    edges: DataFrame, patterns: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    noisy_or = 1 - product(1 - col("confidence"))
    has_support = count("confidence") >= settings.min_trusted_share * count("*")
    confidence = when(bool_or("is_seed"), 1.0).when(
        has_support & ~bool_or("is_ordinary"), settings.decay * noisy_or
    )
    return (
        edges.join(patterns, "pattern", "left")
        .groupBy("value")
        .agg(confidence.alias("confidence"))
        .transform(_filter_by_confidence, settings)
    )


def _filter_by_confidence(scored: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Keep rows with a confidence of at least `min_confidence`.

    Rounding prevents floating-point summation order from affecting scores exactly at the threshold.
    """
    rounded = scored.withColumn("confidence", F.round("confidence", 9))
    return rounded.filter(col("confidence") >= settings.min_confidence)
