"""Per-band radiometric rules: processing-baseline offset, valid range, quantisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scenes acquired strictly after this instant (UTC) carry a +1000 DN offset.
OFFSET_CUTOVER = dt.datetime(2022, 1, 25, 0, 0, 0)
OFFSET_DN = 1000
# Valid reflectance, in DN: 0 < v <= 12000.
REFLECTANCE_MAX = 12000
# Nodata of stored bands (uint16) and stored indices (int16, scaled by 1000).
BAND_NODATA = 0
INDEX_NODATA = -32768
INDEX_SCALE = 1000


def cutover_literal() -> Column:
    return F.to_timestamp(F.lit(OFFSET_CUTOVER.strftime("%Y-%m-%d %H:%M:%S")))


def remove_offset(band: Column, acquired_at: Column) -> Column:
    """After the cutover, v - 1000 where v > 1000 and NULL otherwise; unchanged before."""
    shifted = F.when(band > OFFSET_DN, band - OFFSET_DN)
    return F.when(acquired_at > cutover_literal(), shifted).otherwise(band)


def in_reflectance_range(band: Column) -> Column:
    """The value if 0 < v <= 12000, else NULL; nothing is clamped."""
    return F.when((band > 0) & (band <= REFLECTANCE_MAX), band)


def quantize_band(median: Column) -> Column:
    """Truncate a band median to an integer; NULL becomes nodata 0."""
    return F.coalesce(F.floor(median).cast("int"), F.lit(BAND_NODATA))


def quantize_index(median: Column) -> Column:
    """Scale an index by 1000, round half to even, store as short; NULL becomes -32768."""
    return F.coalesce(F.rint(median * INDEX_SCALE).cast("short"), F.lit(INDEX_NODATA).cast("short"))
