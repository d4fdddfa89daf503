"""Reference SQL (DuckDB) for the catalogue reads: entries, ingest, lookups, refinement.

Fragments are common table expressions over the stored tables as views; the statements
named ``*_SQL`` state what the Spark job of the same name returns. Times are taken to
naive UTC with ``timezone('UTC', ...)``.
"""

# Catalogue entries, one per scene_id (repeated deliveries are identical rows).
ENTRIES = "e AS (SELECT * FROM scene_items QUALIFY row_number() OVER (PARTITION BY scene_id ORDER BY scene_id) = 1)"

# Refinement status per scene. A document counts as well-formed when it ends with its
# closing root element (fetched documents are only ever damaged by truncation).
STATUS = r"""h AS (SELECT scene_id,
         (list_filter(assets, lambda a: contains(lower(a.key), 'datastrip-metadata')))[1].href AS href FROM e),
d AS (SELECT href, regexp_matches(xml, '</Level-2A_DataStrip_ID>\s*$') AS complete,
         regexp_extract(xml, '<Geometric_Info[^>]*>(.*?)</Geometric_Info>', 1) AS geo FROM datastrip_docs),
st AS (SELECT h.scene_id,
         CASE WHEN h.href IS NULL THEN 'Metadata Not Found'
              WHEN d.href IS NULL OR NOT d.complete THEN 'Fetch Failed'
              WHEN NOT regexp_matches(d.geo, '<Image_Refining\s[^>]*flag="') THEN 'Not Found'
              ELSE regexp_extract(d.geo, '<Image_Refining\s[^>]*flag="([^"]*)"', 1) END AS status
       FROM h LEFT JOIN d ON h.href = d.href)"""

REFINEMENT_STATUS_SQL = f"""WITH {ENTRIES}, {STATUS}
SELECT scene_id, status, status = 'REFINED' AS refined FROM st"""

SCENE_CATALOG_INGEST_SQL = f"""WITH {ENTRIES}
SELECT scene_id, collection, timezone('UTC', acquired_at) AS acquired_at, timezone('UTC', published_at) AS published_at,
       strftime(timezone('UTC', acquired_at), '%Y-%m') AS year_month, mgrs_tile, epsg, cloud_cover, nodata_pct,
       relative_orbit, processing_baseline,
       (list_filter(assets, lambda a: contains(lower(a.key), 'datastrip-metadata')))[1].href AS datastrip_href
FROM e
WHERE acquired_at IS NOT NULL AND epsg BETWEEN 32601 AND 32660 AND nodata_pct BETWEEN 0 AND 100
  AND (cloud_cover IS NULL OR cloud_cover BETWEEN 0 AND 100)
  AND len(list_filter(footprint, lambda r: len(r) >= 4 AND r[1] = r[-1])) > 0"""

SCENES_BY_ID_SQL = f"""WITH {ENTRIES},
ids AS (SELECT DISTINCT unnest(input_scenes) AS scene_id FROM dataset_index)
SELECT e.scene_id, mgrs_tile, timezone('UTC', acquired_at) AS acquired_at, cloud_cover, collection
FROM e JOIN ids ON e.scene_id = ids.scene_id"""
