"""Pairwise correlations and correlation groups for tickers that share a watchlist.

To avoid a pairwise join of daily rows, each ticker's returns are shuffled as a single array.
Watchlists are split into tiles of bounded size, and a task computes all correlations in a tile
with a few matrix multiplications.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.cluster import stage_as_parquet
from tickerloom.functions.aggregates import alias_columns
from tickerloom.functions.numeric import EPSILON
from tickerloom.operators.components import find_component_roots
from tickerloom.operators.groups import map_groups
from tickerloom.operators.returns import filter_usable_bars
from tickerloom.operators.skew import (
    TILE_KEY,
    fan_out_join,
    salted_lookup_join,
    with_tiles,
)
from tickerloom.operators.watchlists import (
    BLOCK_TICKERS,
    distinct_members,
    filter_watched_tickers,
    return_arrays,
)

MIN_SHARED_DAYS = 200

# Below this ratio of centred to raw sum of squares, cancellation loses too much precision.
CANCELLATION_LIMIT = 1e-4

PAIR_SCHEMA = "one string, other string, n_days bigint, correlation double"


def watchlist_correlations(
    watchlists: DataFrame,
    prices: DataFrame,
    min_days: int = MIN_SHARED_DAYS,
    min_correlation: float | None = None,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Correlate daily returns for pairs that share a watchlist and at least ``min_days`` dates.

    Output size is quadratic in watchlist length. If ``min_correlation`` is set, pairs below it
    are filtered out inside the tasks, before being materialised as rows.
    """
    series = return_arrays(filter_watched_tickers(watchlists, prices)).where(
        F.size("days") >= min_days
    )
    tiles = with_tiles(
        distinct_members(watchlists), ["list_id"], "ticker", block_tickers
    )
    pairs = map_groups(
        fan_out_join(
            stage_as_parquet(tiles, "list-tiles"), series, "ticker", spread_by="list_id"
        ),
        ["list_id", *TILE_KEY],
        lambda tile: _correlate_tile(tile, min_days, min_correlation),
        PAIR_SCHEMA,
        order=["ticker"],
    )
    pair_key = alias_columns(
        ticker_a=F.least("one", "other"), ticker_b=F.greatest("one", "other")
    )
    agg_exprs = alias_columns(n_days=F.max("n_days"), correlation=F.max("correlation"))
    return pairs.groupBy(*pair_key).agg(*agg_exprs)


def correlation_groups(
    watchlists: DataFrame,
    prices: DataFrame,
    min_correlation: float = 0.8,
    min_days: int = MIN_SHARED_DAYS,
) -> DataFrame:
    """Assign each watched ticker to its connected component in the correlation graph.

    Edges are pairs that reach ``min_correlation``. Each group is identified by its alphabetically
    first ticker. A ticker with no edges forms a singleton group.
    """
    edges = watchlist_correlations(watchlists, prices, min_days, min_correlation)
    non_root_nodes = find_component_roots(edges, "ticker_a", "ticker_b")
    group_sizes = non_root_nodes.groupBy("root").agg((F.count("*") + 1).alias("size"))
    memberships = salted_lookup_join(
        non_root_nodes, group_sizes, ["root"], spread_by="node"
    ).unionByName(group_sizes.withColumn("node", F.col("root")))
    watched_tickers = filter_watched_tickers(
        watchlists, filter_usable_bars(prices).select("ticker").distinct()
    )
    return watched_tickers.join(
        memberships, F.col("ticker") == F.col("node"), "left"
    ).select(
        "ticker",
        *alias_columns(
            group_ticker=F.coalesce("root", "ticker"),
            group_size=F.coalesce("size", F.lit(1)),
        ),
    )


def tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a square boolean mask that selects each row pair assigned to this tile once."""
    block = tile["block"].to_numpy()
    low_block, high_block = (tile[name][0].as_py() for name in TILE_KEY)
    rank = np.arange(len(block)) if low_block == high_block else block
    return rank[:, None] < rank


def _correlate_tile(
    tile: pa.Table, min_days: int, min_correlation: float | None
) -> pa.Table:
    returns, present = _return_matrix(tile)
    n_days = present @ present.T
    left, right = np.nonzero(tile_pair_mask(tile) & (n_days >= min_days))
    correlation = _pairwise_correlation(
        returns, present, n_days[left, right], left, right
    )
    selection = (
        slice(None) if min_correlation is None else correlation >= min_correlation
    )
    left, right = left[selection], right[selection]
    return pa.table(
        {
            "one": tile["ticker"].take(left),
            "other": tile["ticker"].take(right),
            "n_days": n_days[left, right].astype(np.int64),
            "correlation": pa.array(correlation[selection], from_pandas=True),
        }
    )


def _return_matrix(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Build two ticker-by-date matrices: zero-filled returns and a 0/1 presence mask."""
    days = tile["days"].combine_chunks()
    unique_days, col_idx = np.unique(days.flatten().to_numpy(), return_inverse=True)
    row_idx = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    returns, present = np.zeros((2, len(days), len(unique_days)))
    returns[row_idx, col_idx] = tile["returns"].combine_chunks().flatten().to_numpy()
    present[row_idx, col_idx] = 1
    return returns, present


def _pairwise_correlation(
    returns: np.ndarray,
    present: np.ndarray,
    n_days: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compute each pair's correlation on overlapping dates; NaN if either side is constant."""
    pair_indices = np.stack([left, right]), np.stack([right, left])
    sums = (returns @ present.T)[pair_indices]
    sum_sq = (returns**2 @ present.T)[pair_indices]
    centred_sum_sq = sum_sq - sums**2 / n_days
    co_moment = (returns @ returns.T)[left, right] - sums.prod(axis=0) / n_days

    for pair in np.flatnonzero(
        (centred_sum_sq < CANCELLATION_LIMIT * sum_sq).any(axis=0)
    ):
        rows = [left[pair], right[pair]]
        aligned_returns = returns[rows][:, present[rows].all(axis=0)]
        centred = aligned_returns - aligned_returns.mean(axis=1, keepdims=True)
        centred_sum_sq[:, pair], co_moment[pair] = (centred**2).sum(axis=1), centred[
            0
        ] @ centred[1]

    has_variance = (centred_sum_sq >= EPSILON**2 * np.maximum(n_days - 1, 1)).all(
        axis=0
    )
    return co_moment / np.where(
        has_variance, np.sqrt(centred_sum_sq).prod(axis=0), np.nan
    )
