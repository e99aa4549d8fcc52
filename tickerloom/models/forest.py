"""Small random forests, grown inside a task.

One forest per ticker and fold means millions of fits on about a thousand rows each, which is far
too little work for an MLlib job. The method is MLlib's all the same: a Poisson bootstrap, splits
chosen from histograms of binned features, and all trees growing together, a level at a time.

Within a level, the nodes of all trees are numbered together. If a level has ``n`` nodes, the
children of its node ``i`` are the nodes ``i`` (left) and ``i + n`` (right) of the next.

Counting takes most of the time. The rows are therefore laid out once per feature, by label and then
by value, where the counts left of all splits are running totals. Neighbouring folds share a layout
and grow as if they were one forest, in which the fold is the fastest part of a tree's number.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, combinations, pairwise, zip_longest
from typing import ClassVar, NamedTuple

import numpy as np

BINS = 64

# The bin of the rows that a fold doesn't train on. It lies on neither side of any split.
UNSEEN = 255

# More folds at a time share more work, but the earliest has to pass over more unseen rows.
FOLDS_AT_ONCE = 16

# Offers are counted in portions of about this many bytes, which stay in the CPU's cache.
PORTION_BYTES = 300_000

# Above zero, but below any gain that counts of rows can give.
NO_GAIN = np.finfo(np.float32).tiny

# A word holds the copies of eight rows. Multiplied by ones, each byte is the total up to itself.
WORD = np.dtype("<u8")
ONE_PER_BYTE = np.uint64(0x0101010101010101)


class ForestModel(NamedTuple):
    """The splits of all levels one after another, and the leaves of the last.

    A node that doesn't split has an infinite threshold, and passes all rows to the left.
    """

    split_features: np.ndarray
    thresholds: np.ndarray
    up_shares: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """For each row, the mean over all trees of its leaf's share of label 1."""
        return predict_blocks([self], [features])


def predict_blocks(
    models: Sequence[ForestModel], blocks: Sequence[np.ndarray]
) -> np.ndarray:
    """What each of one learner's models predicts for its own block of rows, all in one descent."""
    split_features, thresholds, up_shares = map(np.concatenate, zip(*models))
    n_splits = len(models[0].thresholds)
    n_leaves = len(models[0].up_shares)
    n_trees = n_nodes = n_leaves - n_splits
    features = np.concatenate(blocks)
    node = np.arange(n_trees)
    row_start = np.arange(0, features.size, features.shape[1])[:, None]
    model = np.arange(len(models)).repeat([len(block) for block in blocks])[:, None]
    while n_nodes < n_leaves:
        split = node + (model * n_splits + n_nodes - n_trees)
        goes_right = features.take(
            row_start + split_features.take(split)
        ) > thresholds.take(split)
        node = node + n_nodes * goes_right
        n_nodes = 2 * n_nodes
    return up_shares.take(node + model * n_leaves).mean(axis=1)


class _FoldBatch(NamedTuple):
    """Neighbouring folds' rows in one layout per feature: the falls by value, then the rises.

    ``copies``, the bootstrap samples, is by layout, tree and place; their sums fit ``count_type``.
    ``bins`` is by layout, fold, the side from which they are counted, feature and place. ``edges``
    is by fold, feature and bin, and ``ends``, the place of a bin's last row, by layout, fold, label
    and bin. ``up_shares`` is each fold's share of label 1.
    """

    copies: np.ndarray
    count_type: np.dtype
    bins: np.ndarray
    edges: np.ndarray
    ends: np.ndarray
    up_shares: np.ndarray


class _TreeLevel(NamedTuple):
    """A level's splits and its children's shares of label 1, by fold, node in a tree and tree."""

    split_features: np.ndarray
    thresholds: np.ndarray
    up_shares: np.ndarray


@dataclass(frozen=True)
class Forest:
    """The learner for one ticker's folds: bootstrap samples and Gini splits.

    A row's random draws depend only on ``seed`` and its position, so a fold gets the same forest
    in whichever task it runs and whichever other folds run with it.
    """

    num_trees: int = 100
    max_depth: int = 3
    features_per_split: int = 2
    seed: int = 42
    _draws: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    model_type: ClassVar[type] = ForestModel

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= 8:
            raise ValueError(f"max_depth must be between 1 and 8, not {self.max_depth}")

    def fit(
        self, features: np.ndarray, labels: np.ndarray, cuts: Sequence[int]
    ) -> list[ForestModel]:
        """One forest for each of the rising ``cuts``, trained on that many leading rows."""
        return fit_forests([self], features, labels, cuts)[0]

    def _draw(
        self, n_features: int, n_rows: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Each level's offers by offer, node and tree, and the copies of each row by tree."""
        random = np.random.default_rng(self.seed)
        offers = self._draw_offers(random, n_features)
        copies = random.poisson(1, (n_rows, self.num_trees)).astype(np.uint8)
        return [
            each.reshape(len(each), -1, self.num_trees) for each in offers
        ], copies.T

    def _draw_offers(
        self, random: np.random.Generator, n_features: int
    ) -> list[np.ndarray]:
        """For each level, the features among which its nodes may choose, by offer and node.

        Every fold uses the same draws, so a lucky feature would be favoured everywhere. The
        possible choices are therefore dealt out at random but equally often.
        """
        choices = list(combinations(range(n_features), self.features_per_split))
        level_sizes = (self.num_trees * 2**level for level in range(self.max_depth))
        return [
            random.permutation(choices)[random.permutation(size) % len(choices)].T
            for size in level_sizes
        ]


def fit_forests(
    forests: Sequence[Forest],
    features: np.ndarray,
    labels: np.ndarray,
    cuts: Sequence[int],
    to_score: Sequence[np.ndarray | None] | None = None,
) -> list[list[ForestModel]]:
    """What :meth:`Forest.fit` gives for each of ``forests``, with all their trees grown together.

    ``to_score`` may give, for a cut, the features of the only rows that its models will be asked
    about. A node that none of them reaches can't change their answers, and is then left unsplit.
    """
    if not forests:
        return []
    deepest_first = sorted(dict.fromkeys(forests), key=lambda forest: -forest.max_depth)
    offers, copies = _get_random_draws(deepest_first, features.shape[1], cuts[-1])
    ends = accumulate((forest.num_trees for forest in deepest_first), initial=0)
    trees_of = {
        forest: slice(*span) for forest, span in zip(deepest_first, pairwise(ends))
    }
    models = {forest: [] for forest in forests}
    to_score = to_score or [None] * len(cuts)
    for start in range(0, len(cuts), FOLDS_AT_ONCE):
        together = slice(start, start + FOLDS_AT_ONCE)
        folds = _build_fold_batch(features, labels, copies, np.asarray(cuts[together]))
        levels = list(_grow_trees(folds, offers, to_score[together]))
        for forest, trees in trees_of.items():
            split_features, thresholds, up_shares = zip(*levels[: forest.max_depth])
            parts = (split_features, thresholds, up_shares[-1:])
            own = (np.hstack([level[:, :, trees] for level in part]) for part in parts)
            models[forest] += map(
                ForestModel, *(part.reshape(len(part), -1) for part in own)
            )
    return [models[forest] for forest in forests]


def _get_random_draws(
    forests: list[Forest], n_features: int, n_rows: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """All trees' draws for at least ``n_rows`` rows, which a task reuses from ticker to ticker."""
    kept = forests[0]._draws
    key = (repr(forests), n_features)
    if key not in kept or kept[key][1].shape[1] < n_rows:
        capacity = 2 ** int(n_rows).bit_length()
        offers, copies = zip(
            *(forest._draw(n_features, capacity) for forest in forests)
        )
        # A forest with fewer offers than the others repeats its own, which changes no choice.
        offer = np.arange(max(forest.features_per_split for forest in forests))
        by_level = [
            np.dstack(
                [
                    own.take(offer, axis=0, mode="wrap")
                    for own in level
                    if own is not None
                ]
            )
            for level in zip_longest(*offers)
        ]
        kept[key] = by_level, np.ascontiguousarray(np.vstack(copies))
    return kept[key]


def _build_fold_batch(
    features: np.ndarray, labels: np.ndarray, copies: np.ndarray, cuts: np.ndarray
) -> _FoldBatch:
    """Sort and bin the rows of the folds with these ``cuts``."""
    n_rows = int(cuts[-1])
    n_features = features.shape[1]
    values = features[:n_rows].T
    is_up = labels[:n_rows] != 0
    feature = np.arange(n_features)[:, None]
    by_value = np.argsort(values)
    edges, n_left = _compute_bins(values[feature, by_value], by_value, cuts)
    up_left = np.pad(is_up[by_value].cumsum(axis=1), [(0, 0), (1, 0)])[feature, n_left]
    ends = np.stack([n_left - up_left, np.count_nonzero(~is_up) + up_left]).swapaxes(
        0, 2
    )

    # An unseen extra row comes first, for leading empty bins to end on, and fills the last word.
    layouts = by_value[feature, is_up[by_value].argsort(kind="stable")]
    filling = [(0, 0), (1, -(n_rows + 1) % WORD.itemsize)]
    layouts = np.pad(layouts, filling, constant_values=n_rows)

    every_bin = np.tile(np.arange(BINS, dtype=np.uint8), len(cuts) * n_features)
    in_order = every_bin.repeat(np.diff(n_left, prepend=0).ravel())
    by_row = np.empty((len(cuts), n_features, n_rows + 1), np.uint8)
    by_row[:, feature, by_value] = in_order.reshape(-1, n_features, n_rows)
    for cut, own in zip(cuts, by_row):
        own[:, cut:] = UNSEEN
    from_left = _reorder_by_layout(by_row, layouts)
    # Counted from the right, an unseen row wraps around and is again beyond the last bin.
    bins = np.stack([from_left, BINS - 1 - from_left], axis=2)

    copies = copies[:, :n_rows]
    count_type = np.min_scalar_type(copies.sum(axis=1).max())
    up_shares = is_up.cumsum()[cuts - 1] / cuts
    return _FoldBatch(
        _reorder_by_layout(copies, layouts), count_type, bins, edges, ends, up_shares
    )


def _reorder_by_layout(by_row: np.ndarray, layouts: np.ndarray) -> np.ndarray:
    """An array whose last axis is the row, once per layout and with the rows in their places."""
    placed = np.moveaxis(by_row, -1, 0).take(layouts, axis=0, mode="clip")
    return np.ascontiguousarray(np.moveaxis(placed, 1, -1))


def _compute_bins(
    ordered: np.ndarray, positions: np.ndarray, cuts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """By fold, feature and bin, its upper edge and how many of the sorted values don't exceed it.

    Only the values whose ``positions`` are before a fold's cut decide its edges. With a weak signal
    the best splits tend to cut off a few extreme rows, so the bins get narrower towards both ends,
    down to a single row.
    """
    steps, sizes = np.arange(1, BINS), cuts[:, None]
    quantiles = steps**2 / (steps**2 + steps[::-1] ** 2)
    ranks = steps + np.rint(quantiles * np.maximum(sizes - BINS, 0)).astype(int)
    edges = np.full((len(cuts), len(ordered), BINS), np.inf)
    for cut, above, own in zip(cuts, np.minimum(ranks, sizes - 1), edges):
        known = ordered[positions < cut].reshape(-1, cut)
        own[:, :-1] = known.take(above - 1, axis=1) / 2 + known.take(above, axis=1) / 2
    by_feature = zip(ordered, edges.swapaxes(0, 1))
    return edges, np.stack(
        [values.searchsorted(own, "right") for values, own in by_feature], 1
    )


def _grow_trees(
    folds: _FoldBatch, offers: list[np.ndarray], to_score: Sequence[np.ndarray | None]
) -> Iterator[_TreeLevel]:
    """Grow all folds' trees.

    Each of the ``nodes`` to split has one step in ``paths`` per split above it. A step is a side
    and a feature as one number, and how many bins from that side lead towards the node.
    """
    n_folds, n_features, _ = folds.edges.shape
    nodes = np.arange(offers[0][0].size * n_folds)
    paths = np.empty((2, 0, len(nodes)), np.int32)
    sides = np.stack(
        [_split_side_bitmasks(*fold) for fold in zip(to_score, folds.edges)], axis=1
    )
    reach = ~np.zeros(len(nodes), np.uint64)
    for offered, following in pairwise([*offers, None]):
        n_nodes, n_trees = offered[0].size * n_folds, offered.shape[2]
        within_fold, fold = np.divmod(nodes, n_folds)
        choices = offered.reshape(len(offered), -1).take(within_fold, axis=1)
        feature, last_left_bin, (n_child, n_up) = _best_splits(
            folds, fold, within_fold % n_trees, paths, choices
        )
        split = (fold * n_features + feature) * BINS + last_left_bin
        children = np.concatenate([nodes, nodes + n_nodes])

        # With very few rows a tree's sample can be empty. It then answers with the overall share.
        up_shares = np.where(
            n_child > 0, n_up / np.maximum(n_child, 1), folds.up_shares[fold]
        )
        unreached = np.full(2 * n_nodes, np.nan)
        level = _TreeLevel(np.zeros(n_nodes, int), np.full(n_nodes, np.inf), unreached)
        level.split_features[nodes], level.thresholds[nodes] = (
            feature,
            folds.edges.take(split),
        )
        level.up_shares[children] = up_shares.ravel()
        yield _TreeLevel(
            *(part.reshape(-1, n_trees, n_folds).transpose(2, 0, 1) for part in level)
        )
        if following is None:
            return

        n_deeper = following.shape[2] * n_folds
        within_tree, tree = np.divmod(children, n_trees * n_folds)
        reach = (reach & sides.reshape(2, -1).take(split, axis=1)).ravel()
        goes_on = np.flatnonzero((tree < n_deeper) & (reach > 0))
        left = [feature, last_left_bin + 1]
        right = [n_features + feature, BINS - 1 - last_left_bin]
        step = np.hstack([left, right], dtype=paths.dtype)[:, None]
        paths = np.hstack([np.tile(paths, 2), step]).take(goes_on, axis=2)
        nodes = (within_tree * n_deeper + tree)[goes_on]
        reach = reach[goes_on]


def _split_side_bitmasks(rows: np.ndarray | None, edges: np.ndarray) -> np.ndarray:
    """By side, feature and bin, a bit for each of the ``rows`` that this split sends to that side.

    More than 64 rows share bits, which at worst has a node split that none of them reaches.
    """
    if rows is None:
        return np.ones((2, *edges.shape), np.uint64)
    bits = 1 << np.arange(len(rows), dtype=np.uint64)[:, None, None] % 64
    goes_right = rows[:, :, None] > edges
    return np.bitwise_or.reduce(np.array([~goes_right, goes_right]) * bits, axis=1)


def _best_splits(
    folds: _FoldBatch,
    fold: np.ndarray,
    tree: np.ndarray,
    paths: np.ndarray,
    offered: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's split with the greatest Gini gain. Ties go to the first bin, then offer.

    Returns the feature, the last bin that goes left, and the rows and rises by side and node.
    """
    (n_folds, n_features, _), n_nodes = folds.edges.shape, len(fold)
    # The offers of one feature in one fold share their layout and bins, and are counted together.
    groups = (offered * n_folds + fold).ravel()
    in_order = groups.astype(np.min_scalar_type(n_folds * n_features)).argsort(
        kind="stable"
    )
    node = np.tile(np.arange(n_nodes), len(offered))[in_order]
    layout = offered.take(in_order)
    starts = np.r_[0, np.bincount(groups).cumsum()]
    if not paths.shape[1]:
        # A root gets a step that takes all bins, and so leaves out just the unseen rows.
        paths = np.broadcast_to([[[0]], [[BINS]]], (2, 1, n_nodes))
    tested, n_bins = paths.take(node, axis=2)
    tested = groups[in_order] * 2 * n_features + tested
    n_bins = n_bins.astype(np.uint8)[:, :, None]
    sample = layout * folds.copies.shape[1] + tree[node]

    n_places = folds.copies.shape[2]
    samples = folds.copies.reshape(-1, n_places)
    bins = folds.bins.reshape(-1, n_places)
    ends = folds.ends.reshape(-1, 2 * BINS)
    _, firsts = np.unique(starts[:-1] * n_places // PORTION_BYTES, return_index=True)
    found, starts = [], starts.tolist()
    for first, last in pairwise([*firsts.tolist(), len(starts) - 1]):
        bounds = starts[first : last + 1]
        own = slice(bounds[0], bounds[-1])
        held = samples.take(sample[own], axis=0)
        for step in range(len(tested)):
            held *= (bins.take(tested[step, own], axis=0) < n_bins[step, own]).view(
                np.uint8
            )
        found.append(
            _find_best_splits(
                _cumulative_bin_counts(held, bounds, ends[first:last], folds.count_type)
            )
        )

    column = np.empty_like(in_order)
    column[in_order] = np.arange(offered.size)
    gain, last_left_bin, left, whole = (np.hstack(part) for part in zip(*found))
    gain, last_left_bin = (
        part[column].reshape(offered.shape) for part in (gain, last_left_bin)
    )
    offer = np.where(gain == gain.max(axis=0), last_left_bin, BINS).argmin(axis=0)
    chosen = offer * n_nodes + np.arange(n_nodes)
    left, whole = (part.take(column[chosen], axis=1) for part in (left, whole))
    sizes = np.stack([left, whole - left], axis=1, dtype=float)
    return offered.take(chosen), last_left_bin.take(chosen), sizes


def _cumulative_bin_counts(
    held: np.ndarray, bounds: list[int], ends: np.ndarray, count_type: np.dtype
) -> np.ndarray:
    """The rows and the rises up to each bin, by bin and offer.

    ``held``, which is used up, has each offer's copies of each row in its feature's layout. The
    offers between two neighbouring ``bounds`` have the same feature and fold, and so the same ends.
    """
    n_offers, size = len(held), WORD.itemsize
    words, by_place = held.view(WORD), held.T
    words *= ONE_PER_BYTE
    before = np.zeros((words.shape[1], n_offers + -n_offers % size), count_type)
    before[1:, :n_offers] = by_place[size - 1 : -1 : size]
    # No total outgrows its type, so those of several offers can be added up as one word.
    before = np.add.accumulate(before.view(np.uint64)).view(count_type)

    whole_words, last_word = [], []
    for places, word, (start, stop) in zip(ends, ends // size, pairwise(bounds)):
        own = slice(start - bounds[0], stop - bounds[0])
        whole_words.append(before[:, own].take(word, axis=0))
        last_word.append(by_place[places, own])
    counts = np.concatenate(whole_words, axis=1)
    counts += np.concatenate(last_word, axis=1, out=np.empty_like(counts))
    counts = counts.reshape(2, BINS, n_offers)
    n_left, up_left = counts[0], counts[1]
    # The rises lie behind all falls.
    up_left -= n_left[-1]
    n_left += up_left
    return counts


def _find_best_splits(
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each offer's best gain and its first bin; the rows and rises up to there; and all of them.

    Without any gain it is the last bin, which passes all rows to the left.
    """
    n_offers = counts.shape[2]
    whole = counts[:, -1].astype(np.float32)
    n_left = counts[0].astype(np.float32)
    gain = counts[1].astype(np.float32)
    # For two classes this is the fall in Gini impurity, up to a factor that a node's splits share.
    spread = n_left * whole[1]
    gain *= whole[0]
    gain -= spread
    np.square(gain, out=gain)
    np.subtract(whole[0], n_left, out=spread)
    spread *= n_left
    # A split with an empty side gives 0 / 0, which fmax passes over.
    with np.errstate(invalid="ignore"):
        gain /= spread
    best = np.fmax.reduce(gain, initial=NO_GAIN)
    attained = (gain == best).ravel().nonzero()[0]
    first = np.arange(gain.size - n_offers, gain.size)
    np.minimum.at(first, attained % n_offers, attained)
    return (
        best,
        first // n_offers,
        counts.reshape(2, gain.size).take(first, axis=1),
        whole,
    )
