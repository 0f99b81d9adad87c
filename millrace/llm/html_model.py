"""A conditional random field (CRF) that labels each DOM node as content or boilerplate.

A node's features determine its log odds of being content. A table of pairwise potentials for each
pair of node kinds couples it to its parent. Because the graph is a tree, one upward and one
downward sum-product pass give exact marginals, and therefore the exact likelihood gradient.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy

from millrace.llm.html_tree import (
    ARTICLE,
    BOX,
    FURNITURE,
    HEADING,
    MAIN,
    NAMED_ARTICLE,
    NAMED_FURNITURE,
    PARAGRAPH,
    TEXT,
    TITLE,
    Forest,
)
from millrace.llm.training import minimize, sigmoid

# Page zones inferred from markup. A wrapper contains the article and may also contain menus.
_ZONES = range(5)
UNMARKED, IN_ARTICLE, IN_WRAPPER, BESIDE_ARTICLE, IN_FURNITURE = _ZONES

_KIND_COUNT = BOX + 1
# Maximum number of distinct values per feature. Each value has its own weight in each zone.
_VALUES = 16
_FEATURES = 11
# Maximum number of blocks, such as an author and a date, between a title and its article.
_BYLINE_BLOCKS = 2


def classify_zones(forest: Forest) -> numpy.ndarray:
    """Assign each node a zone from markup hints, ignoring hints that the page's text contradicts.

    A name like "has-sidebar" is ignored on an element that wraps the title and most of the text,
    and one like "content" is ignored on an element with little of the text. If an article has a
    title, untitled articles are treated as teasers or comments unless they are much longer.
    """
    hints = forest.claims
    non_link_chars = forest.chars - forest.link_chars
    subtree_chars = forest.gathered(non_link_chars)
    has_title = forest.gathered(forest.kinds == TITLE) > 0
    wraps_page = has_title & (2 * subtree_chars > forest.page_max(subtree_chars))
    wraps_page |= forest.gathered(hints == MAIN) > 0
    has_boilerplate_name = (hints == NAMED_FURNITURE) & ~wraps_page
    is_boilerplate = forest.inherited((hints == FURNITURE) | has_boilerplate_name)

    subtree_chars = forest.gathered(non_link_chars * ~is_boilerplate)
    is_too_short = (hints == NAMED_ARTICLE) & (
        3 * subtree_chars < forest.page_max(subtree_chars)
    )
    max_titled_chars = forest.page_max(subtree_chars * (has_title & (hints == ARTICLE)))
    is_too_short |= (
        (hints == ARTICLE) & ~has_title & (subtree_chars < 3 * max_titled_chars)
    )
    priority = hints * ((hints <= ARTICLE) & ~is_boilerplate & ~is_too_short)
    max_priority = forest.page_max(priority)
    is_outside = ~forest.inherited(priority == max_priority)
    # A title that is both in boilerplate and outside the article is the site name.
    is_detached_title = _find_titles_above_articles(
        forest, ~is_boilerplate & ~is_outside
    ) & (is_boilerplate != is_outside)
    is_detached_title &= max_priority > 0
    return numpy.select(
        [
            is_boilerplate & ~is_detached_title,
            max_priority == 0,
            is_outside & ~is_detached_title,
            max_priority == ARTICLE,
        ],
        [IN_FURNITURE, UNMARKED, BESIDE_ARTICLE, IN_ARTICLE],
        IN_WRAPPER,
    )


def _find_titles_above_articles(
    forest: Forest, is_in_article: numpy.ndarray
) -> numpy.ndarray:
    """Return a mask of nodes containing only the title just above an article with no lead heading."""
    is_text = forest.kinds == TEXT
    parent_kinds = forest.kinds[forest.parents]
    positions = is_text.cumsum()
    is_article_text = is_text & is_in_article
    article_start = -forest.page_max(
        numpy.where(is_article_text, -positions, -numpy.inf)
    )
    is_headline = (parent_kinds == TITLE) | (
        (parent_kinds == HEADING) & (positions == article_start)
    )
    is_above = (positions < article_start) & (
        positions >= article_start - 1 - _BYLINE_BLOCKS
    )
    is_title = is_text & (parent_kinds == TITLE) & (forest.link_chars == 0) & is_above
    is_title &= positions == forest.page_max(positions * is_title)
    is_title &= ~forest.page_max(is_article_text & is_headline)
    return (forest.gathered(is_title) == 1) & (forest.gathered(is_text) == 1)


def node_features(forest: Forest) -> numpy.ndarray:
    """Return the weight indices of each node's active features.

    Unmarked nodes use all structural features. Nodes in a wrapper use only link density.
    """
    kinds, parents = forest.kinds, forest.parents
    non_link_chars = forest.chars - forest.link_chars
    subtree_chars = forest.gathered(forest.chars)
    zones = classify_zones(forest)

    # Measure the prose that each element contains directly or in its child paragraphs.
    containers = numpy.where(kinds[parents] == PARAGRAPH, parents[parents], parents)
    is_prose = (zones != IN_FURNITURE) & (kinds[parents] != TITLE)
    prose_chars = numpy.bincount(containers, non_link_chars * is_prose, len(kinds))
    prose_blocks = numpy.bincount(
        containers, is_prose & (non_link_chars > forest.link_chars), len(kinds)
    )
    has_most_prose = (prose_chars > 0) & (prose_chars == forest.page_max(prose_chars))
    is_title = (kinds == TITLE) & (forest.gathered(non_link_chars) > 0)
    has_title = numpy.bincount(parents, is_title, len(kinds)) > 0
    positions = numpy.arange(len(kinds))
    is_in_prose = forest.inherited(has_most_prose)
    wraps_prose = forest.gathered(has_most_prose) > 0
    is_before_prose = positions < forest.page_max(positions * has_most_prose)
    ends_sentence = numpy.zeros(len(kinds), bool)
    ends_sentence[kinds == TEXT] = [block[-1] in '.!?…。"”' for block in forest.blocks]
    has_copyright = numpy.zeros(len(kinds), bool)
    has_copyright[kinds == TEXT] = ["©" in block for block in forest.blocks]

    structural_features = [
        numpy.ceil(
            4 * forest.gathered(forest.link_chars) / numpy.maximum(subtree_chars, 1)
        ),
        numpy.where(kinds == TEXT, _KIND_COUNT + kinds[parents], kinds),
        numpy.where(kinds == BOX, numpy.ceil(numpy.log2(prose_blocks + 1)) + 1, 0),
        numpy.log2(subtree_chars + 1) // 1.5,
        numpy.ceil(
            5 * subtree_chars / numpy.maximum(forest.page_max(subtree_chars), 1)
        ),
        is_in_prose + 2 * forest.inherited(has_title) + 4 * forest.page_max(has_title),
        numpy.select([is_in_prose, wraps_prose, is_before_prose], [0, 1, 2], 3),
        numpy.log2(forest.gathered(kinds == PARAGRAPH) + 1),
        ends_sentence,
        has_copyright,
    ]
    values = numpy.minimum(
        numpy.column_stack([zones, *structural_features]), _VALUES - 1
    ).astype(numpy.int64)
    values[zones != UNMARKED, 2:] = 0
    values[(zones != UNMARKED) & (zones != IN_WRAPPER), 1] = 0
    return values + _VALUES * (numpy.arange(_FEATURES) + _FEATURES * zones[:, None])


@dataclass(frozen=True)
class ContentModel:
    """CRF feature weights, and log potentials indexed by the kinds and states of parent and child."""

    weights: numpy.ndarray
    potentials: numpy.ndarray

    def marginals(self, forest: Forest) -> numpy.ndarray:
        """Return each node's marginal probability of being content."""
        log_odds = self.weights[node_features(forest)].sum(1)
        _, edge_marginals = sum_product(
            forest, log_odds, self.potentials[_edge_kinds(forest)]
        )
        return edge_marginals[:, :, 1].sum(1)


def _edge_kinds(forest: Forest) -> numpy.ndarray:
    return forest.kinds[forest.parents] * _KIND_COUNT + forest.kinds


def sum_product(
    forest: Forest, log_odds: numpy.ndarray, potentials: numpy.ndarray
) -> tuple[float, numpy.ndarray]:
    """Return the log normalizer and the joint marginals, indexed by node, parent state and state.

    ``potentials`` has the same layout; its entries for root nodes are ignored.
    """
    # Log weight of each node's subtree, conditioned on the node's state.
    subtree_scores = numpy.column_stack([numpy.zeros(len(log_odds)), log_odds])
    conditionals = numpy.empty((len(log_odds), 2, 2))
    for nodes in reversed(forest.levels):
        log_joint = potentials[nodes] + subtree_scores[nodes, None, :]
        message = numpy.logaddexp(log_joint[:, :, 0], log_joint[:, :, 1])
        conditionals[nodes] = numpy.exp(log_joint - message[:, :, None])
        numpy.add.at(subtree_scores, forest.parents[nodes], message)

    is_root = forest.depths == 0
    content_prob = sigmoid(subtree_scores[is_root, 1] - subtree_scores[is_root, 0])
    edge_marginals = numpy.zeros_like(conditionals)
    edge_marginals[is_root, 0, 0], edge_marginals[is_root, 1, 1] = (
        1 - content_prob,
        content_prob,
    )
    for nodes in forest.levels:
        edge_marginals[nodes] = (
            edge_marginals[forest.parents[nodes]].sum(1)[:, :, None]
            * conditionals[nodes]
        )
    return (
        numpy.logaddexp(subtree_scores[is_root, 0], subtree_scores[is_root, 1]).sum(),
        edge_marginals,
    )


def fit_content_model(
    forest: Forest, is_content: numpy.ndarray, l2_penalty: float
) -> ContentModel:
    """Fit the CRF by maximizing the regularized likelihood of the text block labels.

    An element is labelled as content if most of its text is content.
    """
    content_chars = numpy.zeros_like(forest.chars)
    content_chars[forest.kinds == TEXT] = (
        forest.chars[forest.kinds == TEXT] * is_content
    )
    states = (
        2 * forest.gathered(content_chars) > forest.gathered(forest.chars)
    ).astype(int)
    features = node_features(forest)
    edge_kinds = _edge_kinds(forest)
    is_child = forest.depths > 0
    observed = numpy.zeros((len(states), 2, 2))
    observed[numpy.arange(len(states)), states[forest.parents], states] = 1
    weight_count = len(_ZONES) * _FEATURES * _VALUES
    potentials_shape = (_KIND_COUNT**2, 2, 2)
    potential_idx = (4 * edge_kinds[is_child, None] + numpy.arange(4)).ravel()

    def unpack_params(params: numpy.ndarray) -> ContentModel:
        return ContentModel(
            params[:weight_count], params[weight_count:].reshape(potentials_shape)
        )

    def loss_and_gradient(params: numpy.ndarray) -> tuple[float, numpy.ndarray]:
        model = unpack_params(params)
        log_odds = model.weights[features].sum(1)
        potentials = model.potentials[edge_kinds]
        log_normalizer, expected = sum_product(forest, log_odds, potentials)
        residuals = expected - observed
        log_odds_gradient = residuals[:, :, 1].sum(1).repeat(_FEATURES)
        gradients = (
            numpy.bincount(features.ravel(), log_odds_gradient, weight_count),
            numpy.bincount(
                potential_idx, residuals[is_child].ravel(), model.potentials.size
            ),
        )
        score = log_odds @ states + (potentials * observed)[is_child].sum()
        return log_normalizer - score, numpy.concatenate(gradients)

    return unpack_params(
        minimize(
            loss_and_gradient,
            numpy.zeros(weight_count + math.prod(potentials_shape)),
            l2_penalty,
            50,
        )
    )
