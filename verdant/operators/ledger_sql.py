"""Reference SQL (DuckDB) for the task ledger."""

TASK_FILE = r"^compgen_(\d{4})(\d{2})_(x\d{2,})_(y\d{2,})\.geojson$"

PARSED = rf"""t AS (SELECT line_no, regexp_replace(line, '\s+$', '') AS t FROM task_ledger),
s AS (SELECT line_no,
        CASE WHEN strpos(t, chr(9)) > 0 THEN substr(t, 1, strpos(t, chr(9)) - 1) ELSE t END AS path,
        CASE WHEN strpos(t, chr(9)) > 0
             THEN nullif(regexp_replace(substr(t, strpos(t, chr(9)) + 1), '^\s+|\s+$', '', 'g'), '') END AS reason
      FROM t),
f AS (SELECT line_no, regexp_extract(path, '([^/\\]*)$', 1) AS f, reason FROM s),
parsed AS (SELECT line_no, regexp_extract(f, '{TASK_FILE}', 3) || '_' || regexp_extract(f, '{TASK_FILE}', 4) AS tile_id,
                  regexp_extract(f, '{TASK_FILE}', 1) || '-' || regexp_extract(f, '{TASK_FILE}', 2) AS year_month, reason
           FROM f WHERE regexp_matches(f, '{TASK_FILE}'))"""

LEDGER_PARSE_SQL = f"WITH {PARSED}\nSELECT line_no, tile_id, year_month, reason FROM parsed"

LEDGER_RECONCILE_SQL = f"""WITH {PARSED},
done AS (SELECT tile_id, year_month, min(line_no) AS first_line_no FROM parsed WHERE reason IS NULL GROUP BY ALL),
reg AS (SELECT DISTINCT tile_id, year_month FROM dataset_index
        WHERE product = 's2_l2a_median_composite' AND archived_at IS NULL AND uri IS NOT NULL)
SELECT tile_id, year_month, first_line_no, 'not_indexed' AS reason FROM done
WHERE NOT EXISTS (SELECT 1 FROM reg WHERE reg.tile_id = done.tile_id AND reg.year_month = done.year_month)"""
