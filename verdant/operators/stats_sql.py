"""Reference SQL (DuckDB) for block and scene quality statistics."""

from verdant.sources.blocks_sql import PIXELS
from verdant.sources.catalog_sql import ENTRIES

BLOCK_QUALITY_AUDIT_SQL = """WITH k AS (SELECT scene_id, band, row0, col0, count(*) AS n,
              count(*) FILTER (WHERE len(pixels) <> height * width) AS bad
       FROM band_blocks GROUP BY ALL),
s AS (SELECT scene_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n) - count(*) AS BIGINT) AS n_repeated,
             CAST(sum(bad) AS BIGINT) AS n_malformed, list(DISTINCT band) AS bands FROM k GROUP BY scene_id)
SELECT scene_id, n_rows, n_repeated, n_malformed,
       list_sort(list_filter(['B02', 'B03', 'B04', 'B05', 'B07', 'B8A', 'SCL'], lambda b: NOT list_contains(bands, b))) AS missing_bands,
       scene_id IN (SELECT scene_id FROM scene_items) AS in_catalogue
FROM s"""

SCENE_CLOUD_CHECK_SQL = f"""WITH {ENTRIES}, {PIXELS},
c AS (SELECT scene_id, count(value) AS n_valid, count(*) FILTER (WHERE value IN (8, 9, 10)) AS cloud,
             count(*) FILTER (WHERE value = 3) AS shadow FROM px WHERE band = 'SCL' GROUP BY scene_id)
SELECT c.scene_id, n_valid, CASE WHEN n_valid > 0 THEN 100.0 * cloud / n_valid END AS cloud_pct,
       CASE WHEN n_valid > 0 THEN 100.0 * shadow / n_valid END AS shadow_pct, e.cloud_cover AS declared,
       CASE WHEN n_valid > 0 THEN 100.0 * cloud / n_valid END - e.cloud_cover AS diff
FROM c JOIN e USING (scene_id)"""
