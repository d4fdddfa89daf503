"""Reference SQL (DuckDB) for tile search boxes and target grids."""

TILE_BOUNDS_SQL = """WITH p AS (SELECT tile_id, tile_x, tile_y, unnest(flatten(geometry)) AS pt FROM grid_tiles)
SELECT tile_id, min(pt.lon) - 0.025 AS lon_min, min(pt.lat) - 0.025 AS lat_min,
       max(pt.lon) + 0.025 AS lon_max, max(pt.lat) + 0.025 AS lat_max, 3035 AS epsg,
       4943980.0 + 48000.0 * tile_x AS x0, 1247980.0 + 48000.0 * (tile_y + 1) AS y0, 20 AS res, 2400 AS width, 2400 AS height
FROM p GROUP BY tile_id, tile_x, tile_y"""
