"""Reference SQL (DuckDB) for per-scene raster alignment, fusing and mosaics."""

from verdant.sources.blocks_sql import PIXELS
from verdant.sources.catalog_sql import ENTRIES

TEN = "('B02', 'B03', 'B04')"
TWENTY = "('B05', 'B07', 'B8A', 'SCL')"

RESAMPLED = """ra AS (SELECT scene_id, band, epsg, row // 2 AS row20, col // 2 AS col20,
       CAST(floor(avg(value)) AS INTEGER) AS value FROM px WHERE res = 10 GROUP BY ALL)"""

# Both band groups on the 20 m lattice, clipped to the intersection of their extents.
CLIPPED = f"""g10 AS (SELECT scene_id, band, row20 AS row, col20 AS col, value FROM ra WHERE band IN {TEN}),
g20 AS (SELECT scene_id, band, row, col, value FROM px WHERE band IN {TWENTY}),
x10 AS (SELECT scene_id, min(row) rlo, max(row) rhi, min(col) clo, max(col) chi FROM g10 GROUP BY scene_id),
x20 AS (SELECT scene_id, min(row) rlo, max(row) rhi, min(col) clo, max(col) chi FROM g20 GROUP BY scene_id),
ext AS (SELECT x10.scene_id, greatest(x10.rlo, x20.rlo) rlo, least(x10.rhi, x20.rhi) rhi,
               greatest(x10.clo, x20.clo) clo, least(x10.chi, x20.chi) chi FROM x10 JOIN x20 USING (scene_id)),
clip AS (SELECT r.* FROM (SELECT * FROM g10 UNION ALL SELECT * FROM g20) r JOIN ext USING (scene_id)
         WHERE r.row BETWEEN ext.rlo AND ext.rhi AND r.col BETWEEN ext.clo AND ext.chi)"""

MERGED = f"""mg AS (SELECT scene_id, row, col,
       max(value) FILTER (WHERE band = 'B02') AS b02, max(value) FILTER (WHERE band = 'B03') AS b03,
       max(value) FILTER (WHERE band = 'B04') AS b04, max(value) FILTER (WHERE band = 'B05') AS b05,
       max(value) FILTER (WHERE band = 'B07') AS b07, max(value) FILTER (WHERE band = 'B8A') AS b8a,
       max(value) FILTER (WHERE band = 'SCL') AS scl
FROM clip GROUP BY scene_id, row, col
HAVING bool_or(band IN {TEN}) AND bool_or(band IN {TWENTY}))"""


def _masked(b: str) -> str:
    return f"CASE WHEN scl IN (3, 7, 8, 9, 10, 11) THEN NULL ELSE {b} END AS {b}"


RESAMPLE_AVERAGE_SQL = f"""WITH {PIXELS}, {RESAMPLED}
SELECT scene_id, band, epsg, row20, col20, value FROM ra"""

DOWNSAMPLE_BINNING_SQL = f"""WITH {PIXELS},
ten AS (SELECT scene_id, band, row, col, coalesce(value, 0) AS value FROM px WHERE res = 10),
o AS (SELECT scene_id, band, min(row) r0, min(col) c0 FROM ten GROUP BY ALL)
SELECT scene_id, band, CAST((row - r0) // 2 AS INTEGER) AS bin_row, CAST((col - c0) // 2 AS INTEGER) AS bin_col,
       CAST(floor(avg(value) + 0.5) AS INTEGER) AS value
FROM ten JOIN o USING (scene_id, band) GROUP BY ALL HAVING count(*) = 4"""

EXTENT_CLIP_SQL = f"""WITH {PIXELS}, {RESAMPLED}, {CLIPPED}
SELECT scene_id, band, row, col, value FROM clip"""

BAND_MERGE_SQL = f"""WITH {PIXELS}, {RESAMPLED}, {CLIPPED}, {MERGED}
SELECT scene_id, row, col, b02, b03, b04, b05, b07, b8a, scl FROM mg"""

SCL_MASK_SQL = f"""WITH {PIXELS}, {RESAMPLED}, {CLIPPED}, {MERGED}
SELECT scene_id, row, col, {", ".join(_masked(b) for b in ("b02", "b03", "b04", "b05", "b07", "b8a"))} FROM mg"""

FUSE_SAME_TIME_SQL = f"""WITH {ENTRIES}, {PIXELS}
SELECT px.epsg, timezone('UTC', e.acquired_at) AS acquired_at, band, res, row, col,
       arg_min(value, px.scene_id) FILTER (WHERE value IS NOT NULL) AS value, count(*) AS n_scenes
FROM px JOIN e USING (scene_id) GROUP BY ALL"""

MOSAIC_SQL = f"""WITH {ENTRIES}, {PIXELS}
SELECT px.epsg, res, band, CAST(timezone('UTC', e.acquired_at) AS DATE) AS day, row, col,
       CAST(coalesce(max(value), 0) AS INTEGER) AS value
FROM px JOIN e USING (scene_id) GROUP BY ALL"""

STACK_CUBES_SQL = f"""WITH {ENTRIES},
sets AS (SELECT b.epsg, strftime(timezone('UTC', e.acquired_at), '%Y-%m') AS year_month, b.scene_id,
                list(DISTINCT b.band) AS bands
         FROM band_blocks b JOIN e USING (scene_id) WHERE len(b.pixels) = b.height * b.width GROUP BY ALL),
g AS (SELECT epsg, year_month, list(bands) AS sets, count(*) AS n FROM sets GROUP BY ALL)
SELECT epsg, year_month, 'intersection' AS mode, list_sort(list_reduce(sets, lambda a, b: list_intersect(a, b))) AS bands,
       n AS n_scenes FROM g
UNION ALL
SELECT epsg, year_month, 'union', list_sort(list_distinct(flatten(sets))), n FROM g"""
