"""Extract the main text of web pages using a graphical model over the DOM tree.

A text block is labelled 1 if it belongs to the article, and an element if it contains such a block.
Parent-child potentials propagate evidence: long paragraphs raise the probability of their container
and therefore of its short blocks, while a comment section lowers it even for well-formed prose.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, broadcast, col, lit, struct, xxhash64

from shelfcast.llm.columns import with_text_results
from shelfcast.llm.dom import Forest
from shelfcast.llm.dom_features import classify_by_markup, node_features
from shelfcast.llm.layouts import generate_page
from shelfcast.llm.tree_model import Trees, fit_weights, node_marginals
from shelfcast.llm.words import lengths_to_offsets

_EXAMPLE_SCHEMA = "parents array<int>, depths array<int>, features array<float>, labels array<boolean>"


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and hyperparameters for training.

    Training uses at most `max_pages` pages, sampled by a hash of their id, plus `layouts_per_page`
    synthetic layouts of each. Trees with more than `max_nodes` nodes are skipped.
    """

    max_pages: int = 250
    layouts_per_page: int = 5
    max_nodes: int = 1000
    penalty: float = 1.0
    steps: int = 100


DEFAULT_TRAINING = TrainingSettings()


@dataclass(frozen=True)
class ContentModel:
    """A fitted main text extraction model.

    `weights` holds the few hundred weights of the potentials, or None without training examples.
    """

    weights: np.ndarray | None

    def extract(self, pages: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `text` and `blocks` from the `html` blocks whose marginal is at least `threshold`.

        Character references are decoded and whitespace is collapsed. `blocks` lists the blocks in
        page order, and `text` joins them with spaces. A model without weights keeps every
        visible block.

        Null or empty pages produce empty text. Pages are never truncated by length or depth.
        Duplicate rows and null ids are preserved, existing output columns are overwritten, and
        empty input produces empty output. No shuffle is required.
        """

        def extract_blocks(htmls: pa.Array) -> dict[str, list]:
            forest = Forest.parse(htmls.to_pylist())
            return {
                "blocks": _blocks_per_page(forest, self.marginals(forest) >= threshold)
            }

        extracted = with_text_results(
            pages, extract_blocks, "blocks array<string>", "html"
        )
        return extracted.withColumn("text", array_join("blocks", " "))

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the probability that each node is or contains main content."""
        if self.weights is None:
            return np.ones(len(forest.tags))
        trees = Trees(forest.parents, forest.depths)
        return node_marginals(trees, node_features(forest), self.weights)


def fit_content_model(
    pages: DataFrame,
    label_col: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> ContentModel:
    """Fit the potentials on a bounded sample of pages with `page_id` and `html`.

    `label_col` names a column of each page's main text blocks, which is null for unlabelled pages.
    If omitted, labels are inferred for pages where a single article element contains most of the
    non-boilerplate text. Trees are built on the executors; only their features are collected.
    """
    page_ids = pages.select("page_id").distinct()
    sampled_ids = page_ids.orderBy(xxhash64("page_id"), "page_id").limit(
        settings.max_pages
    )
    label_expr = col(label_col) if label_col else lit(None).cast("array<string>")
    sample = (
        pages.select(
            "page_id", struct("html", label_expr.alias("content")).alias("page")
        )
        .join(broadcast(sampled_ids), "page_id")
        .groupBy("page_id")
        .agg(F.max("page").alias("page"))
        .select("page_id", "page.*")
    )

    def to_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            variants = _labelled_variants(
                page["html"] or "", page["content"], not label_col, settings
            )
            for index, (forest, content) in enumerate(variants):
                if len(forest.tags) <= settings.max_nodes:
                    yield _build_example(
                        f"{page['page_id']}/{index}", forest, set(content)
                    )

    examples = (
        sample.mapInArrow(to_examples, f"name string, {_EXAMPLE_SCHEMA}")
        .toArrow()
        .sort_by("name")
    )
    if not len(examples):
        return ContentModel(None)
    parents, depths, features, labels = (
        column.combine_chunks() for column in examples.columns[1:]
    )
    tree_sizes = np.asarray(parents.value_lengths())
    local_parents = np.asarray(parents.flatten())
    global_parents = np.where(
        local_parents < 0,
        -1,
        local_parents + np.repeat(lengths_to_offsets(tree_sizes)[:-1], tree_sizes),
    )
    return ContentModel(
        fit_weights(
            Trees(global_parents, np.asarray(depths.flatten())),
            np.asarray(features.flatten()).reshape(len(local_parents), -1),
            np.asarray(labels.flatten()),
            settings.penalty,
            settings.steps,
        )
    )


def _labelled_variants(
    html: str, content: list[str] | None, infer_labels: bool, settings: TrainingSettings
) -> Iterator[tuple[Forest, list[str]]]:
    forest = Forest.parse([html])
    content = _extract_content_from_markup(forest) if infer_labels else content
    if content is not None:
        yield forest, content
    if words := " ".join(forest.texts).split():
        for index in range(settings.layouts_per_page):
            variant_html, content = generate_page(
                words, zlib.crc32(html.encode(), index)
            )
            yield Forest.parse([variant_html]), content


def _extract_content_from_markup(forest: Forest) -> list[str] | None:
    is_boilerplate, _ = classify_by_markup(forest)
    is_candidate = ~forest.within(is_boilerplate)
    lengths = forest.lengths
    is_article = (forest.tags == "article") & is_candidate
    in_article = forest.within(is_article) & is_candidate
    if (
        is_article.sum() != 1
        or 2 * lengths[in_article].sum() < lengths[is_candidate].sum()
    ):
        return None
    return _blocks_per_page(forest, in_article)[0]


def _build_example(name: str, forest: Forest, content: set[str]) -> pa.RecordBatch:
    labels = forest.holds([bool(text) and text in content for text in forest.texts])
    return pa.record_batch(
        {
            "name": [name],
            "parents": [forest.parents.astype(np.int32)],
            "depths": [forest.depths.astype(np.int32)],
            "features": [node_features(forest).ravel()],
            "labels": [labels],
        }
    )


def _blocks_per_page(forest: Forest, mask: np.ndarray) -> list[list[str]]:
    blocks = [[] for _ in forest.roots]
    for node, page in zip(np.flatnonzero(mask).tolist(), forest.pages()[mask].tolist()):
        if forest.texts[node]:
            blocks[page].append(forest.texts[node])
    return blocks
