"""Property-based tests that executor-side code accepts any text and is independent of batching.

Inputs are generated from markup fragments and unusual characters.
"""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.deobfuscation import NoisyChannel, Deobfuscator
from shelfcast.llm.dom import Forest
from shelfcast.llm.dom_features import node_features
from shelfcast.llm.odd_sketches import SimilaritySettings, compute_signatures
from shelfcast.llm.templates import Templates
from shelfcast.llm.text_statistics import text_statistics

TAGS = "a b p li ul td tr table h1 div article nav svg script title br span".split()
MARKUP = [
    *[
        template.format(tag)
        for tag in TAGS
        for template in ("<{}>", "</{}>", "<{} hidden>", "<{} id=ad/>")
    ],
    *[
        "<!--",
        "-->",
        "<![",
        "<!",
        "<?",
        "</",
        "<",
        ">",
        "&#x",
        "&amp",
        "some words ",
        " ",
    ],
]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "a",
    "aaa",
    "B",
    "1",
    "$",
    ".",
    "İ",
    "ß",
    "\u0301",
    "\x00",
    "½",
    "km",
]
DEOBFUSCATOR = Deobfuscator(
    np.random.default_rng(1).poisson(0.1, 28**4), NoisyChannel()
)

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def batches(fragments: list[str]) -> st.SearchStrategy[list[str]]:
    fragment = (
        st.sampled_from(fragments) | st.sampled_from(fragments) | st.text(max_size=2)
    )
    return st.lists(
        st.lists(fragment, max_size=40).map("".join), min_size=1, max_size=3
    )


@hypothesis_settings
@given(batches(MARKUP))
def test_any_page_parses_to_valid_tree_with_batch_independent_features(pages):
    forest = Forest.parse(pages)
    children = np.flatnonzero(forest.parents >= 0)
    assert len(forest.roots) == len(pages)
    assert (
        forest.depths[children] == forest.depths[forest.parents[children]] + 1
    ).all()
    assert (forest.ends[children] <= forest.ends[forest.parents[children]]).all()
    per_page_features = np.concatenate(
        [node_features(Forest.parse([page])) for page in pages]
    )
    assert np.array_equal(node_features(forest), per_page_features)


@hypothesis_settings
@given(batches(TEXT_FRAGMENTS))
def test_text_results_are_batch_independent(texts):
    def process_batch(batch: list[str]) -> list[dict]:
        array = pa.array(batch)
        columns = {
            "restored": DEOBFUSCATOR.restore(array),
            "n_tokens": Templates.of(array).tokens.lengths,
            **text_statistics(array),
            **compute_signatures(array, SimilaritySettings()),
        }
        return pa.table(columns).to_pylist()

    assert process_batch(texts) == [process_batch([text])[0] for text in texts]
