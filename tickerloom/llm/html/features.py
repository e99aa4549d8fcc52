"""DOM node features for the main text classifier."""

import numpy as np

from tickerloom.llm.html.dom import CUE_BITS, TAGS_BY_KIND, DomForest, is_boilerplate


def node_features(forest: DomForest) -> np.ndarray:
    """Return density, position, sibling, tag and cue features, shaped (n_features, n_nodes)."""
    nodes = np.arange(len(forest))
    parent = forest.parent
    root = np.repeat(forest.roots, forest.end[forest.roots] - forest.roots)
    kinds = {name: forest.is_kind(name) for name in TAGS_BY_KIND}
    own_chars = np.fromiter(map(len, forest.texts), np.int64, len(forest))
    own_prose = own_chars - forest.link_chars
    chars, prose, n_texts = map(
        forest.subtree_sum, (own_chars, own_prose, kinds["text"])
    )
    link_density = 1 - (prose + 1) / (chars + 1)
    page_share = prose / (prose[root] + 1)
    depth = forest.path_sum(np.ones(len(forest)))
    # Text nodes use the features and tree position of their enclosing element.
    element = np.where(kinds["text"], parent, nodes)
    container = parent[element]

    density = [chars, n_texts, chars / (forest.end - nodes), link_density, page_share]
    for ancestor in (element, container, parent[container]):
        density += [n_texts[ancestor], link_density[ancestor], page_share[ancestor]]

    n_headlines = forest.subtree_sum(kinds["headline"])
    prose_before = np.cumsum(own_prose) - own_prose
    headlines_before = np.cumsum(kinds["headline"])
    headline_container = forest.nearest(n_headlines > 0)
    position = [
        depth,
        (prose_before - prose_before[root]) / (prose[root] + 1),
        (prose_before + prose - prose_before[root]) / (prose[root] + 1),
        headlines_before - headlines_before[root],
        n_headlines,
        depth - depth[headline_container],
        page_share[headline_container],
        link_density[headline_container],
    ]

    is_child = parent != nodes
    n_siblings = np.bincount(parent, is_child, len(forest))[parent]
    parent_kind_key = parent * len(TAGS_BY_KIND) + forest.kind
    following = np.where(forest.end < forest.end[parent], forest.end, -1)
    preceding = np.full(len(forest), -1)
    preceding[following[following >= 0]] = nodes[following >= 0]
    max_child_prose = np.zeros(len(forest), np.int64)
    np.maximum.at(max_child_prose, parent, prose * is_child)
    siblings = [
        n_siblings,
        np.bincount(parent_kind_key)[parent_kind_key] / (n_siblings + 1),
        np.bincount(parent, prose * kinds["paragraph"], len(forest))[parent]
        / (prose[parent] + 1),
        (prose + 1) / (max_child_prose[parent] + 1),
        *(
            np.where(sibling >= 0, chars[sibling], -1)
            for sibling in (preceding, following)
        ),
        *(
            np.where(sibling >= 0, link_density[sibling], -1)
            for sibling in (preceding, following)
        ),
    ]

    tags = [kinds["text"], *(is_kind[element] for is_kind in list(kinds.values())[1:])]
    cues = _cue_features(forest, root, depth, page_share)
    return np.array(
        [
            *density,
            *position,
            *(feature[element] for feature in siblings),
            *tags,
            *cues,
        ],
        "f4",
    )


def _cue_features(
    forest: DomForest, root: np.ndarray, depth: np.ndarray, page_share: np.ndarray
) -> list[np.ndarray]:
    """Return cue features, including the page share of the nearest element per cue (-1 if none).

    A cue such as "has-sidebar" is a weak signal when its element wraps most of the page.
    """
    is_article, *other_masks = (forest.cues & bit > 0 for bit in CUE_BITS.values())
    masks = [is_article, is_boilerplate(forest.cues), *other_masks]
    nearest = [forest.nearest(mask) for mask in masks]
    nearest_article, nearest_boilerplate = nearest[:2]
    n_articles = forest.subtree_sum(is_article)
    n_headlines = forest.subtree_sum(forest.is_kind("headline"))
    return [
        *(
            np.where(mask[idx], page_share[idx], -1)
            for mask, idx in zip(masks, nearest)
        ),
        depth[nearest_boilerplate] - depth[nearest_article],
        forest.path_sum(
            is_boilerplate(forest.cues) & (n_articles == 0) & (n_headlines == 0)
        ),
        n_articles,
        n_articles[root],
    ]
