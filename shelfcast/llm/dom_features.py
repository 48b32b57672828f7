"""Markup, text and layout features for classifying DOM nodes as content or boilerplate."""

import re
from collections.abc import Collection

import numpy as np

from shelfcast.llm.dom import TEXT, Forest

# Common class, id and role keywords for each type of boilerplate.
BOILERPLATE_NAMES = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar".split(),
    "header": "header masthead topbar banner".split(),
    "footer": "footer foot contentinfo copyright legal".split(),
    "sidebar": "sidebar side aside rail widget complementary related recommended popular".split(),
    "notice": "notice cookie cookies consent gdpr alert popup modal dialog newsletter".split(),
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo".split(),
    "form": "form search login signup subscribe".split(),
    "comments": "comment comments reply replies respond responses discussion".split(),
    "extras": "share sharing social byline meta tags".split(),
}
CONTENT_NAMES = "article content main post entry story body text".split()

_TAG_GROUPS = (
    (TEXT,),
    ("article", "main"),
    ("h1",),
    ("h2", "h3", "h4", "h5", "h6"),
    ("p",),
    ("blockquote", "pre"),
    ("ul", "ol", "dl"),
    ("li", "dd", "dt"),
    ("table", "tr", "td", "th", "caption"),
    ("figure", "figcaption"),
)
_BOILERPLATE_TAGS = ("aside", "dialog", "footer", "form", "header", "menu", "nav")
_BOILERPLATE_WORDS = frozenset(
    word for words in BOILERPLATE_NAMES.values() for word in words
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes describe the layout or a post's topic rather than the element itself.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_BOILERPLATE_PHRASE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|advertisement|sponsored|sign in|subscribe"
)
_MAX_NOTICE_LENGTH = 300
_MAX_BYLINE_LENGTH = 120
_MIN_PROSE_LENGTH = 25


def node_features(forest: Forest) -> np.ndarray:
    """Return one feature vector per node, scaled to roughly [0, 1]. Pages are independent."""
    is_boilerplate, is_content = classify_by_markup(forest)
    in_boilerplate = forest.within(is_boilerplate)
    bias = np.ones(len(forest.tags))
    non_link_chars = forest.subtree_sums(forest.lengths - forest.linked)
    page_fraction = non_link_chars / np.maximum(forest.of_page(non_link_chars), 1)
    default_features = [
        bias,
        page_fraction,
        *_markup_features(forest, is_content & ~in_boilerplate),
        *_text_features(forest),
        *_layout_features(forest, in_boilerplate),
    ]
    # Prose is a much weaker signal inside boilerplate markup, so those nodes get separate weights.
    boilerplate_features = [bias, page_fraction, is_boilerplate, forest.tags == TEXT]
    groups = [
        (default_features, ~in_boilerplate),
        (boilerplate_features, in_boilerplate),
    ]
    return np.concatenate(
        [np.array(features, np.float32) * mask for features, mask in groups]
    ).T


def classify_by_markup(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return (boilerplate, content) masks based on each node's tag and names.

    A page wrapper may be a form or be named after its sidebar, so an element is not boilerplate if
    it contains nearly all the text, or an `h1` and most of the text. Article headers are also
    exempt.
    """
    tokens_by_names = {names: _tokenize_names(names) for names in set(forest.names)}

    def match_markup(tags: Collection[str], keywords: Collection[str]) -> np.ndarray:
        matched = {
            names
            for names, tokens in tokens_by_names.items()
            if not tokens.isdisjoint(keywords)
        }
        return np.isin(forest.tags, tags) | [names in matched for names in forest.names]

    is_boilerplate = match_markup(_BOILERPLATE_TAGS, _BOILERPLATE_WORDS)
    is_content = match_markup(("article", "main"), CONTENT_NAMES)
    n_chars = forest.subtree_sums(forest.lengths)
    page_fraction = n_chars / np.maximum(forest.of_page(n_chars), 1)
    in_content = forest.within(
        is_content & (page_fraction < 0.98) | (forest.tags == "article")
    )
    may_be_article_header = in_content & (
        forest.subtree_sums(forest.linked) < 0.3 * n_chars
    )
    has_h1 = forest.holds(forest.tags == "h1")
    is_boilerplate &= ~(
        (page_fraction >= 0.98)
        | has_h1 & ((page_fraction > 0.5) | may_be_article_header)
    )
    return is_boilerplate, is_content & ~is_boilerplate


def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
    )


def _markup_features(forest: Forest, is_content: np.ndarray) -> list[np.ndarray]:
    tag_masks = [np.isin(forest.tags, group) for group in _TAG_GROUPS]
    return [
        *tag_masks,
        is_content,
        forest.within(is_content),
        forest.of_page(forest.holds(is_content)),
    ]


def _text_features(forest: Forest) -> list[np.ndarray]:
    """Compute each subtree's text size and its link, sentence and boilerplate phrase densities."""
    n_chars = forest.subtree_sums(forest.lengths)
    n_blocks = forest.subtree_sums(forest.tags == TEXT)
    is_sentence = [text.endswith((".", "!", "?", "。")) for text in forest.texts]
    is_boilerplate_text = [
        0 < len(text) <= _MAX_NOTICE_LENGTH
        and bool(_BOILERPLATE_PHRASE_PATTERN.search(text.lower()))
        for text in forest.texts
    ]
    return [
        n_chars == 0,
        n_blocks == 1,
        np.log1p(np.minimum(n_chars, 2000)) / 8,
        forest.subtree_sums(forest.linked) / np.maximum(n_chars, 1),
        forest.subtree_sums(is_sentence) / np.maximum(n_blocks, 1),
        forest.subtree_sums(forest.lengths * is_boilerplate_text)
        / np.maximum(n_chars, 1),
    ]


def _layout_features(forest: Forest, in_boilerplate: np.ndarray) -> list[np.ndarray]:
    """Compute features for each node's position relative to three page landmarks.

    The *body* is the element with the most prose, directly or in child paragraphs. The *headline*
    is the last `h1`, since the site name precedes the article title. The *container* is the
    headline's nearest ancestor with more prose than a byline.
    """
    tags, page_ids = forest.tags, forest.pages()
    nodes = np.arange(len(tags))
    n_blocks = forest.subtree_sums(tags == TEXT)
    parents = np.where(forest.parents < 0, nodes, forest.parents)
    non_link_chars = (forest.lengths - forest.linked) * ~in_boilerplate
    prose_chars = non_link_chars * (forest.lengths >= _MIN_PROSE_LENGTH)

    is_paragraph = (tags == "p") | (n_blocks == 1) & (tags != "td")
    prose_scores = np.bincount(
        np.where(is_paragraph[parents], parents[parents], parents),
        prose_chars,
        len(tags),
    )
    max_score = np.maximum(np.maximum.reduceat(prose_scores, forest.roots), 1)[page_ids]
    body = _last_marked_per_page(prose_scores == max_score, page_ids)
    headline = _last_marked_per_page(
        (tags == "h1") & forest.holds(non_link_chars > 0), page_ids
    )
    non_headline_chars = forest.subtree_sums(prose_chars * ~forest.within(headline))
    has_enough_prose = non_headline_chars >= np.minimum(max_score, _MAX_BYLINE_LENGTH)
    container = _last_marked_per_page(
        forest.holds(headline) & has_enough_prose, page_ids
    )

    # Comments and teasers may also be article elements, so only count those containing a landmark.
    landmark = np.where(forest.of_page(forest.holds(headline)), headline, body)
    is_main_article = (tags == "article") & forest.holds(landmark)
    # Comments and teasers tend to start with a name or link, and lists of them with a subheading.
    text_nodes = np.append(np.flatnonzero(tags == TEXT), 0)
    first_text = text_nodes[np.searchsorted(text_nodes[:-1], nodes)]
    first_tag = np.where(n_blocks > 1, tags[parents[first_text]], "")
    has_byline = (
        np.isin(n_blocks, (2, 3))
        & (non_link_chars[first_text] < _MIN_PROSE_LENGTH)
        & (first_tag != "h1")
    )
    has_subheading = np.isin(first_tag, ("h3", "h4", "h5", "h6")) & ~forest.holds(
        body | headline
    )
    return [
        prose_scores / max_score,
        prose_scores[parents] / max_score,
        forest.within(has_byline),
        forest.within(has_subheading),
        forest.within((tags == "section") & (prose_scores > 0)),
        forest.within((tags == "article") & ~is_main_article),
        forest.within(is_main_article),
        forest.holds(is_main_article),
        forest.of_page(forest.holds(is_main_article)),
        *[
            feature
            for mask in (body, headline, container)
            for feature in _landmark_features(forest, mask)
        ],
    ]


def _last_marked_per_page(mask: np.ndarray, page_ids: np.ndarray) -> np.ndarray:
    nodes = np.flatnonzero(mask)
    is_last = np.zeros(len(mask), bool)
    is_last[nodes[np.diff(page_ids[nodes], append=-1) != 0]] = True
    return is_last


def _landmark_features(forest: Forest, landmark: np.ndarray) -> list[np.ndarray]:
    """Flag pages with the landmark, and nodes that contain it or are in, before or beside it."""
    nodes = np.arange(len(landmark))
    is_parent = np.isin(nodes, forest.parents[landmark])
    return [
        forest.of_page(forest.holds(landmark)),
        forest.holds(landmark),
        forest.within(landmark),
        forest.ends <= forest.of_page(forest.subtree_sums(nodes * landmark)),
        is_parent[forest.parents] & (forest.parents >= 0),
        forest.within(is_parent),
    ]
