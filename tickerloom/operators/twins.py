"""Find highly correlated tickers with locality-sensitive hashing (LSH), avoiding an all-pairs join.

The correlation of two series is the cosine of the angle between them once they are centred, and a
random hyperplane separates them with a probability of that angle over pi (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002). The search has three steps:

1. Hash each ticker-year into a sketch of ``SKETCH_BITS`` bits, one per hyperplane. Each band of
   these bits assigns it to a bucket, and only tickers that share a bucket are compared.
2. Within each bucket, compare sketches to select candidate pairs.
3. Join the returns of the candidate tickers only, and compute exact correlations.

Oversized buckets are split into tiles, never truncated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.cluster import checkpoint
from tickerloom.functions.aggregates import alias_columns
from tickerloom.functions.numeric import is_finite
from tickerloom.operators.benchmark import benchmark_bars
from tickerloom.operators.correlations import tile_pair_mask
from tickerloom.operators.groups import map_groups
from tickerloom.operators.returns import daily_returns
from tickerloom.operators.skew import TILE_KEY, with_tiles

SKETCH_BITS = 512
MAX_DAYS_PER_YEAR = 366

# Unrelated tickers still move with the market. Bands are sized for this baseline correlation.
BACKGROUND_CORRELATION = 0.3

# Minimum bits per band, so that small and large inputs follow the same code path.
MIN_BAND_BITS = 6

BUCKET_KEY = ("year", "band", "bucket")


def find_correlated_pairs(
    prices: DataFrame,
    benchmark: str,
    at_least: float = 0.9,
    min_days: int = 100,
    miss_rate: float = 0.005,
    bucket_tickers: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Find, per year, the ticker pairs whose daily return correlation is ``at_least`` or higher.

    Correlations are exact, so there are no false positives. The false negative rate is about
    ``miss_rate`` at the threshold and lower above it. Band length grows with the ticker count, so
    that a ticker collides with about ``bucket_tickers`` others per band.
    """
    spark = prices.sparkSession
    series = checkpoint(yearly_series(prices, benchmark, min_days))
    max_tickers = series.groupBy("year").count().agg(F.max("count")).head()[0] or 1
    search = _LshSearch.sized_for(
        max_tickers / bucket_tickers, at_least, miss_rate, seed
    )

    sketch_schema = "year int, ticker string, sketch binary, buckets array<bigint>"
    sketches = checkpoint(series.mapInArrow(search.sketch, sketch_schema))
    members = sketches.select(
        "*", F.posexplode("buckets").alias("band", "bucket")
    ).drop("buckets")
    tiles = with_tiles(members, BUCKET_KEY, "ticker", 2 * bucket_tickers)
    group_keys = (*BUCKET_KEY, *TILE_KEY)
    candidates = map_groups(tiles, group_keys, search.shortlist, tiles.schema)
    pairs = map_groups(
        candidates.join(series, ["year", "ticker"]),
        group_keys,
        search.verify,
        "year int, one string, other string, correlation double",
        order=["ticker"],
    )
    pair_cols = alias_columns(
        ticker_a=F.least("one", "other"), ticker_b=F.greatest("one", "other")
    )
    return pairs.select("year", *pair_cols, "correlation")


def yearly_series(prices: DataFrame, benchmark: str, min_days: int) -> DataFrame:
    """Collect ``returns`` per ticker and year on the benchmark's trading days.

    Incomplete and constant series are dropped.
    """
    year_days = F.count("*").over(Window.partitionBy("ticker", F.year("trade_date")))
    calendar = (
        daily_returns(benchmark_bars(prices, benchmark))
        .filter(F.isnotnull("daily_return"))
        .select(
            "trade_date", *alias_columns(year=F.year("trade_date"), year_days=year_days)
        )
        .filter(F.col("year_days") >= min_days)
    )
    points = F.sort_array(F.collect_list(F.struct("trade_date", "daily_return")))
    return (
        daily_returns(prices)
        .filter(is_finite("daily_return"))
        .join(F.broadcast(calendar), "trade_date")
        .groupBy("year", "ticker", "year_days")
        .agg(points["daily_return"].alias("returns"))
        .filter(F.size("returns") == F.col("year_days"))
        .filter(F.array_min("returns") < F.array_max("returns"))
        .drop("year_days")
    )


@dataclass(frozen=True)
class _LshSearch:
    """Executor-side LSH steps. ``bands`` holds each band's bit positions in the sketch."""

    at_least: float
    bands: np.ndarray
    seed: int

    @classmethod
    def sized_for(
        cls, reduction_factor: float, at_least: float, miss_rate: float, seed: int
    ) -> _LshSearch:
        """Size the bands to prune unrelated pairs by ``reduction_factor`` within ``miss_rate``."""
        required_bits = math.log(reduction_factor) / -math.log(
            _collision_probability(BACKGROUND_CORRELATION)
        )
        band_bits = max(math.ceil(required_bits), MIN_BAND_BITS)
        band_miss_rate = max(
            1 - _collision_probability(at_least) ** band_bits, miss_rate
        )
        n_bands = math.ceil(math.log(miss_rate) / math.log(band_miss_rate))
        rng = np.random.default_rng([seed, band_bits])
        bands = [
            rng.choice(SKETCH_BITS, band_bits, replace=False) for _ in range(n_bands)
        ]
        return cls(at_least, np.stack(bands), seed)

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map each series to its sketch and its bucket in every band."""
        hyperplanes = np.random.default_rng(self.seed).normal(
            size=(MAX_DAYS_PER_YEAR, SKETCH_BITS)
        )
        bit_weights = 1 << np.arange(self.bands.shape[1])
        for batch in batches:
            bits = _unit_vectors(batch["returns"]) @ hyperplanes > 0
            buckets = np.stack(
                [bits[:, band] @ bit_weights for band in self.bands], axis=1
            )
            yield pa.record_batch(
                {
                    "year": batch["year"],
                    "ticker": batch["ticker"],
                    "sketch": pa.array(
                        map(bytes, np.packbits(bits, axis=1)), pa.binary()
                    ),
                    "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
                }
            )

    def shortlist(self, tile: pa.Table) -> pa.Table:
        """Return the rows of a tile that belong to a candidate pair."""
        return tile.take(np.union1d(*self._likely_pairs(tile)))

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return the candidate pairs of a tile whose exact correlation meets the threshold."""
        left, right = self._likely_pairs(tile)
        vectors = _unit_vectors(tile["returns"].combine_chunks())
        correlation = (vectors @ vectors.T)[left, right]
        is_match = correlation >= self.at_least
        return pa.table(
            {
                "year": tile["year"].take(left[is_match]),
                "one": tile["ticker"].take(left[is_match]),
                "other": tile["ticker"].take(right[is_match]),
                "correlation": correlation[is_match].clip(max=1.0),
            }
        )

    def _likely_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs with similar sketches that did not collide in an earlier band."""
        packed = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8)
        bits = np.unpackbits(packed).reshape(-1, SKETCH_BITS)
        signs = 2 * bits.astype(np.float32) - 1
        similarity = (signs @ signs.T / SKETCH_BITS + 1) / 2
        expected = _collision_probability(self.at_least)
        four_sigma = 4 * math.sqrt(expected * (1 - expected) / SKETCH_BITS)
        left, right = np.nonzero(
            tile_pair_mask(tile) & (similarity >= expected - four_sigma)
        )

        bit_weights = 1 << np.arange(self.bands.shape[1])
        for band in self.bands[: tile["band"][0].as_py()]:
            bucket = bits[:, band] @ bit_weights
            is_new = bucket[left] != bucket[right]
            left, right = left[is_new], right[is_new]
        return left, right


def _collision_probability(correlation: float) -> float:
    """Return the probability that two series with this correlation agree on a sketch bit."""
    return 1 - math.acos(correlation) / math.pi


def _unit_vectors(series: pa.ListArray) -> np.ndarray:
    """Mean-centre and L2-normalize each series, zero-padded to a full year."""
    lengths = series.value_lengths().to_numpy()[:, None]
    mask = np.arange(MAX_DAYS_PER_YEAR) < lengths
    vectors = np.zeros(mask.shape)
    vectors[mask] = series.flatten().to_numpy()
    centred = (vectors - vectors.sum(axis=1, keepdims=True) / lengths) * mask
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)
