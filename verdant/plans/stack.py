"""Monthly medians of zone pixels from stacks of whole cells.

All blocks of a 320 m cell meet in one group, as the block shuffle left them. There they become
arrays of (time, band, row, column), and fusing, averaging, masking, radiometry, indices and the median
each take one array operation for the whole cell and all its months. The results equal those of
the per-pixel expressions in :mod:`verdant.operators.composite`.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.indices import INDICES
from verdant.functions.radiometry import OFFSET_CUTOVER, OFFSET_DN, REFLECTANCE_MAX
from verdant.operators.composite import VARIABLES
from verdant.operators.raster import ABSENT, BANDS, MASKED_CLASSES
from verdant.sources.blocks import CELL20, CELL_M, TEN_M, TWENTY_M

CUTOVER = int(OFFSET_CUTOVER.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
RANGES = {name: limits for name, _, limits in INDICES}
ROWS = ("epsg int, year_month string, cell_r int, cell_c int, row int, col int, "
        + ", ".join(f"{v} double" for v in VARIABLES))


def rasters(cell: dict, pixels: np.ndarray, starts: np.ndarray, time: np.ndarray, n_times: int, codes: tuple[str, ...], res: int,
            corner: tuple[int, int], shape: tuple[int, int] = (1, 1)) -> np.ndarray:
    """Fused rasters (time, band, row, column): the first value that is not 0 in ``fuse_rank`` order, 0 where a
    block has none, and ABSENT where there is no block. Of several cells, ``corner`` is the first and ``shape``
    the number of rows and columns of cells."""
    side = CELL_M // res
    out = np.full((n_times * len(codes) * shape[0] * shape[1], side, side), ABSENT, np.int32)
    band = np.full(len(time), -1)
    for i, code in enumerate(codes):
        band[(cell["band"] == code) & (cell["res"] == res)] = i
    used = np.flatnonzero(band >= 0)
    place = ((time * len(codes) + band) * shape[0] + cell["cell_r"] - corner[0]) * shape[1] + cell["cell_c"] - corner[1]
    alone = np.bincount(place[used], minlength=len(out))[place[used]] == 1
    whole = used[alone & (cell["height"][used] == side) & (cell["width"][used] == side)]
    if len(whole):
        out[place[whole]] = pixels[starts[whole, None] + np.arange(side * side)].reshape(-1, side, side)
    rest = np.setdiff1d(used, whole)
    for i in rest[np.argsort(cell["fuse_rank"][rest], kind="stable")].tolist():
        height, width = int(cell["height"][i]), int(cell["width"][i])
        r, c = int(cell["row0"][i]) % side, int(cell["col0"][i]) % side
        seen = out[place[i], r:r + height, c:c + width]
        seen[:] = np.where(seen > 0, seen, pixels[starts[i]:starts[i] + height * width].reshape(height, width))
    grid = out.reshape(n_times, len(codes), *shape, side, side).swapaxes(3, 4)
    return grid.reshape(n_times, len(codes), shape[0] * side, shape[1] * side)


def average(ten: np.ndarray) -> np.ndarray:
    """2 x 2 groups: the mean of their values rounded down, 0 without any, ABSENT where none is covered."""
    quads = ten.reshape(*ten.shape[:2], ten.shape[2] // 2, 2, ten.shape[3] // 2, 2)
    n = (quads > 0).sum(axis=(3, 5))
    total = np.where(quads > 0, quads, 0).sum(axis=(3, 5))
    return np.where((quads == ABSENT).all(axis=(3, 5)), ABSENT, total // np.maximum(n, 1))


def observations(cell: dict, pixels: np.ndarray, starts: np.ndarray, time: np.ndarray, n_times: int, corner: tuple[int, int],
                 shape: tuple[int, int] = (1, 1)) -> tuple[np.ndarray, np.ndarray]:
    """Masked 20 m bands (band, time, row, column), 0 where missing, and where blocks of both resolutions lie."""
    ten = average(rasters(cell, pixels, starts, time, n_times, TEN_M, 10, corner, shape))
    twenty = rasters(cell, pixels, starts, time, n_times, TWENTY_M, 20, corner, shape)
    covered = (ten != ABSENT).any(axis=1) & (twenty != ABSENT).any(axis=1)
    clear = covered & ~np.isin(twenty[:, TWENTY_M.index("SCL")], MASKED_CLASSES)
    source = {c.lower(): raster[:, i] for raster, codes in ((ten, TEN_M), (twenty, TWENTY_M)) for i, c in enumerate(codes)}
    return np.stack([np.where(clear, np.maximum(source[b], 0), 0) for b in BANDS]), covered


def _ratio(top: np.ndarray, bottom: np.ndarray, limits: tuple[float, float]) -> np.ndarray:
    value = np.divide(top, bottom, out=np.full_like(top, np.nan), where=bottom != 0)
    return np.where((value >= limits[0]) & (value <= limits[1]), value, np.nan)


def variables(observed: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Valid reflectances and indices of ``observed`` (band, time, ...), taken at ``times``; NaN where missing."""
    values = observed - np.where(times > CUTOVER, OFFSET_DN, 0)
    values = np.where((observed > 0) & (values > 0) & (values <= REFLECTANCE_MAX), values, np.nan)
    b02, b03, b04, b05, b07, b8a = values
    indices = {"ndvi": _ratio(b8a - b04, b8a + b04, RANGES["ndvi"]),
               "evi": _ratio(5.0 * (b8a - b04), 2 * b8a + 12 * b04 - 15 * b02 + 20000, RANGES["evi"]),
               "psri2": _ratio(b05 - b03, b07, RANGES["psri2"])}
    return np.stack([{**dict(zip(BANDS, values)), **indices}[v] for v in VARIABLES])


def median(values: np.ndarray) -> np.ndarray:
    """Exact median over axis 1 without missing values; missing if there are none."""
    ordered = np.sort(values, axis=1)  # missing values go last
    n = (~np.isnan(ordered)).sum(axis=1, keepdims=True)
    last = ordered.shape[1] - 1
    low, high = (np.take_along_axis(ordered, np.clip(at, 0, last), axis=1) for at in ((n - 1) // 2, n // 2))
    return ((low + high) / 2)[:, 0]


def _cell_medians(table: pa.Table) -> pa.Table:
    lists = table["pixels"].combine_chunks()
    pixels, starts = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()[:-1]
    cell = {c: table[c].to_numpy() for c in ("epsg", "cell_r", "cell_c", "taken", "year_month", "fuse_rank", "band", "res", "row0", "col0", "height", "width")}
    times, first, time = np.unique(cell["taken"], return_index=True, return_inverse=True)
    observed, covered = observations(cell, pixels, starts, time, len(times), (cell["cell_r"][0], cell["cell_c"][0]))
    values, months, found = variables(observed, times[:, None, None]), cell["year_month"][first], []
    for month in sorted(set(months.tolist())):
        at = months == month
        row, col = np.nonzero(covered[at].any(axis=0))
        medians = median(values[:, at])[:, row, col]
        keys = {"epsg": cell["epsg"][0], "year_month": month, "cell_r": cell["cell_r"][0], "cell_c": cell["cell_c"][0]}
        found.append(pa.table({
            **{k: pa.repeat(pa.scalar(v.item() if hasattr(v, "item") else v, pa.string() if k == "year_month" else pa.int32()), len(row)) for k, v in keys.items()},
            "row": (cell["cell_r"][0] * CELL20 + row).astype(np.int32), "col": (cell["cell_c"][0] * CELL20 + col).astype(np.int32),
            **{v: pa.array(m, mask=np.isnan(m)) for v, m in zip(VARIABLES, medians)}}))
    return pa.concat_tables(found)


def monthly_medians(blocks: DataFrame) -> DataFrame:
    """Median of every band and index for each pixel and month of the zone.

    ``blocks`` are those of the selected scenes, cut to cells (:func:`verdant.sources.blocks.scene_blocks`).
    A pixel has a row if blocks of both resolutions cover it at some time of the month; a variable
    without a valid observation is NULL.
    """
    rows = blocks.select("epsg", "year_month", "cell_r", "cell_c", F.unix_micros("acquired_at").alias("taken"), "fuse_rank", "band",
                         "res", "row0", "col0", "height", "width", "pixels")
    return rows.groupBy("epsg", "cell_r", "cell_c").applyInArrow(_cell_medians, ROWS)
