"""Map rendering of stored composites: true-colour stretch and NDVI colour ramp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.radiometry import INDEX_NODATA

# True-colour display range in DN.
RGB_LOW, RGB_HIGH = 200, 3000

# NDVI colour ramp: colours at stored NDVI 0, 100, ..., 1000 (brown, yellow, dark green).
NDVI_STOPS = ("#8F3F20", "#A35F18", "#B88512", "#CEAC0E", "#E5D609", "#FFFF0C",
              "#C3DE09", "#88B808", "#529400", "#237100", "#114D04")
NDVI_STEP = 100


def stretch(v: Column) -> Column:
    """floor(255 * (clamp(v, 200, 3000) - 200) / 2800)."""
    clamped = F.least(F.greatest(v, F.lit(RGB_LOW)), F.lit(RGB_HIGH))
    return F.floor(255 * (clamped - RGB_LOW) / (RGB_HIGH - RGB_LOW)).cast("int")


def rgb_stretch(composites: DataFrame) -> DataFrame:
    """True-colour bytes; a pixel with any nodata channel is transparent black."""
    opaque = (F.col("b04") != 0) & (F.col("b03") != 0) & (F.col("b02") != 0)

    def chan(b: str) -> Column:
        return F.when(opaque, stretch(F.col(b))).otherwise(F.lit(0))

    return composites.select("epsg", "year_month", "row", "col", chan("b04").alias("red"),
                             chan("b03").alias("green"), chan("b02").alias("blue"),
                             F.when(opaque, F.lit(255)).otherwise(F.lit(0)).alias("alpha"))


def _channel(shift: int) -> list[int]:
    return [(int(c[1:], 16) >> shift) & 0xFF for c in NDVI_STOPS]


def ndvi_colour(v: Column) -> tuple[Column, Column]:
    """(colour '#RRGGBB', alpha) of stored NDVI; linear between stops, rounded half up."""
    last = len(NDVI_STOPS) - 1
    i = F.least(F.floor(v / NDVI_STEP).cast("int"), F.lit(last - 1))
    rem = F.least(v - i * NDVI_STEP, F.lit(NDVI_STEP))

    def interp(shift: int) -> Column:
        stops = F.array(*[F.lit(x) for x in _channel(shift)])
        lo, hi = F.get(stops, i), F.get(stops, i + 1)
        return F.floor((lo * NDVI_STEP + (hi - lo) * rem + NDVI_STEP // 2) / NDVI_STEP).cast("int")

    visible = (v >= 0) & (v != INDEX_NODATA)
    colour = F.format_string("#%02X%02X%02X", interp(16), interp(8), interp(0))
    return (F.when(visible, colour).otherwise(F.lit("#000000")),
            F.when(visible, F.lit(255)).otherwise(F.lit(0)))


def ndvi_color_ramp(composites: DataFrame) -> DataFrame:
    colour, alpha = ndvi_colour(F.col("ndvi").cast("int"))
    return composites.select("epsg", "year_month", "row", "col", colour.alias("colour"), alpha.alias("alpha"))
