"""Monthly compositing of an observation cube: radiometry, indices, exact median, storage types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.indices import INDICES, in_range
from verdant.functions.radiometry import (
    in_reflectance_range,
    quantize_band,
    quantize_index,
    remove_offset,
)
from verdant.operators.raster import BANDS

INDEX_NAMES = tuple(name for name, _, _ in INDICES)
VARIABLES = BANDS + INDEX_NAMES


def _keep_other(df: DataFrame, replaced: tuple[str, ...]) -> list[str]:
    return [c for c in df.columns if c not in replaced]


def baseline_offset(obs: DataFrame) -> DataFrame:
    """Remove the +1000 DN offset from every band of observations after the cutover."""
    return obs.select(*_keep_other(obs, BANDS),
                      *[remove_offset(F.col(b), F.col("acquired_at")).alias(b) for b in BANDS])


def reflectance_range(obs: DataFrame) -> DataFrame:
    """Keep, band by band, values in (0, 12000]; rows are never dropped."""
    return obs.select(*_keep_other(obs, BANDS), *[in_reflectance_range(F.col(b)).alias(b) for b in BANDS])


def with_indices(obs: DataFrame) -> DataFrame:
    """Add ndvi, evi and psri2 per observation, each limited to its valid range."""
    return obs.select("*", *[in_range(fn(), lo, hi).alias(name) for name, fn, (lo, hi) in INDICES])


def exact_median(values: Column) -> Column:
    """Exact median of an array: the middle of the sorted non-NULL values, or the mean of
    the two middle ones; NULL when there are none."""
    s = F.sort_array(values)
    n = F.size(s)
    lo = F.get(s, F.floor((n - 1) / 2).cast("int")).cast("double")
    hi = F.get(s, F.floor(n / 2).cast("int")).cast("double")
    return F.when(n > 0, (lo + hi) / 2.0)


def temporal_median(obs: DataFrame, keys: list[str], variables: tuple[str, ...] = VARIABLES) -> DataFrame:
    """Per pixel key, the exact median of each variable over all observations.

    ``collect_list`` skips NULLs; pixels whose values are all NULL still get a row. Groups
    are the few observations of one pixel and month, so sorting small arrays beats a
    general percentile aggregate.
    """
    lists = obs.groupBy(*keys).agg(*[F.collect_list(v).alias(v) for v in variables])
    return lists.select(*keys, *[exact_median(F.col(v)).alias(v) for v in variables])


def quantize(medians: DataFrame) -> DataFrame:
    """Bands to int by truncation (nodata 0); indices x1000 half-to-even as short (nodata -32768)."""
    return medians.select(
        *[c for c in medians.columns if c not in VARIABLES],
        *[quantize_band(F.col(b)).alias(b) for b in BANDS if b in medians.columns],
        *[quantize_index(F.col(i)).alias(i) for i in INDEX_NAMES if i in medians.columns],
    )


def composite(cube: DataFrame, keys: list[str]) -> DataFrame:
    """Offset, range filter, indices, exact median and storage types of an observation cube."""
    obs = with_indices(reflectance_range(baseline_offset(cube)))
    return quantize(temporal_median(obs, keys))
