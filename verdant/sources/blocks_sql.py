"""Reference SQL (DuckDB) for the band load plan and block decoding."""

from verdant.sources.catalog_sql import ENTRIES

BAND_LOAD_PLAN_SQL = f"""WITH {ENTRIES},
a AS (SELECT scene_id, epsg, unnest(assets) AS a, unnest(range(len(assets))) AS i FROM e)
SELECT scene_id, a.key AS band, CASE WHEN a.key IN ('B02', 'B03', 'B04') THEN 10 ELSE 20 END AS res, epsg, a.href AS href
FROM a WHERE a.key IN ('B02', 'B03', 'B04', 'B05', 'B07', 'B8A', 'SCL')
QUALIFY row_number() OVER (PARTITION BY scene_id, a.key ORDER BY i) = 1"""

# Well-formed blocks of catalogued scenes, each once, decoded to one row per pixel.
PIXELS = """blk AS (SELECT * FROM band_blocks
         WHERE len(pixels) = height * width AND scene_id IN (SELECT scene_id FROM scene_items)
         QUALIFY row_number() OVER (PARTITION BY scene_id, band, row0, col0 ORDER BY scene_id) = 1),
px AS (SELECT scene_id, band, epsg, res, CAST(row0 + i // width AS INTEGER) AS row,
              CAST(col0 + i % width AS INTEGER) AS col, nullif(v, 0) AS value
       FROM (SELECT *, unnest(pixels) AS v, unnest(range(len(pixels))) AS i FROM blk))"""

RASTER_SCAN_SQL = f"""WITH {PIXELS}
SELECT scene_id, band, epsg, res, row, col, value FROM px"""
