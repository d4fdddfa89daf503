"""Reference SQL (DuckDB) for scene eligibility and the selection per MGRS square."""

from verdant.sources.catalog_sql import ENTRIES, STATUS

ELIGIBLE = """el AS (SELECT scene_id, strftime(timezone('UTC', acquired_at), '%Y-%m') AS year_month, mgrs_tile, epsg,
       timezone('UTC', acquired_at) AS acquired_at, cloud_cover, nodata_pct
FROM e WHERE collection = 'sentinel-2-l2a' AND cloud_cover < 70 AND nodata_pct < 33)"""

# Refined-or-all per (square, month), then the ten least cloudy, newest first on ties.
SELECTION = """s0 AS (SELECT el.*, coalesce(st.status = 'REFINED', false) AS refined FROM el LEFT JOIN st USING (scene_id)),
s1 AS (SELECT *, bool_or(refined) OVER (PARTITION BY mgrs_tile, year_month) AS any_ref FROM s0),
s2 AS (SELECT *, CASE WHEN any_ref THEN 'REFINED' ELSE 'NOTREFINED' END AS refinement FROM s1 WHERE refined OR NOT any_ref),
sel AS (SELECT *, CAST(row_number() OVER (PARTITION BY mgrs_tile, year_month
                   ORDER BY cloud_cover, acquired_at DESC, scene_id) AS INTEGER) AS rank FROM s2 QUALIFY rank <= 10)"""

SCENE_FILTER_SQL = f"""WITH {ENTRIES}, {ELIGIBLE}
SELECT scene_id, year_month, mgrs_tile, acquired_at, cloud_cover, nodata_pct FROM el"""

SQUARE_SCENE_SELECTION_SQL = f"""WITH {ENTRIES}, {STATUS}, {ELIGIBLE}, {SELECTION}
SELECT mgrs_tile, year_month, scene_id, epsg, acquired_at, rank, refinement FROM sel"""
