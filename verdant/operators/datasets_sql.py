"""Reference SQL (DuckDB) for the dataset index, products and map layers."""

PRODUCT = "'s2_l2a_median_composite'"

LOCATION_REWRITE_SQL = """WITH r AS (SELECT dataset_id, uri,
       CASE WHEN starts_with(uri, 'file:///mnt/eo/') THEN 'file:////nas/eo/' || substr(uri, length('file:///mnt/eo/') + 1)
            ELSE uri END AS m FROM dataset_index)
SELECT dataset_id, uri, CASE WHEN ends_with(m, ':1') THEN substr(m, 1, length(m) - 2) ELSE m END AS new_uri FROM r"""

DATASET_SEARCH_SQL = f"""SELECT dataset_id, product, year_month, region_code, uri FROM dataset_index
WHERE archived_at IS NULL AND uri IS NOT NULL"""

PRODUCT_MEASUREMENTS_SQL = """WITH m AS (SELECT * FROM product_bands
           QUALIFY row_number() OVER (PARTITION BY product, name ORDER BY name) = 1)
SELECT DISTINCT product, unnest(list_concat([name], coalesce(aliases, []))) AS alias, name, dtype, nodata, units, scale_factor
FROM m"""

DATASET_REGISTER_SQL = """WITH c AS (SELECT d.*,
       CASE WHEN d.product NOT IN (SELECT product FROM product_bands) THEN 'unknown_product'
            WHEN uri IS NULL THEN 'no_location' WHEN archived_at IS NOT NULL THEN 'archived'
            WHEN region_code <> replace(tile_id, '_', '') THEN 'bad_region' END AS early
FROM dataset_index d)
SELECT dataset_id, coalesce(early, CASE WHEN row_number() OVER (PARTITION BY product, tile_id, year_month, early IS NULL
                                       ORDER BY indexed_at, dataset_id) > 1 THEN 'duplicate' ELSE 'accepted' END) AS status
FROM c"""

DATASET_INDEX_UPSERT_SQL = """SELECT product, tile_id, year_month, dataset_id, uri, timezone('UTC', indexed_at) AS indexed_at
FROM dataset_index WHERE archived_at IS NULL
QUALIFY row_number() OVER (PARTITION BY product, tile_id, year_month ORDER BY indexed_at DESC, dataset_id DESC) = 1"""

LAYER_EXTENTS_SQL = """WITH l AS (SELECT * FROM dataset_index WHERE archived_at IS NULL AND uri IS NOT NULL),
env AS (SELECT tile_id, min(p.lon) AS xmin, min(p.lat) AS ymin, max(p.lon) AS xmax, max(p.lat) AS ymax
        FROM (SELECT tile_id, unnest(flatten(geometry)) AS p FROM grid_tiles) GROUP BY tile_id)
SELECT product, list_sort(list(DISTINCT CAST(year_month || '-01' AS DATE))) AS dates, count(*) AS n_datasets,
       min(xmin) AS lon_min, min(ymin) AS lat_min, max(xmax) AS lon_max, max(ymax) AS lat_max
FROM l LEFT JOIN env USING (tile_id) GROUP BY product"""
