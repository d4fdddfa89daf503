"""Reference SQL (DuckDB) for the zone cube and the monthly zone composite chain."""

from verdant.operators.selection_sql import ELIGIBLE, SELECTION
from verdant.sources.blocks_sql import PIXELS
from verdant.sources.catalog_sql import ENTRIES, STATUS

BANDS = ("b02", "b03", "b04", "b05", "b07", "b8a")
INDICES = ("ndvi", "evi", "psri2")


def _cols(fmt: str, names=BANDS) -> str:
    return ", ".join(fmt.format(b=b) for b in names)


# Selected scenes fused per (zone, time), resampled, clipped, merged and masked.
CUBE = f"""spx AS (SELECT px.*, sel.acquired_at FROM px JOIN sel USING (scene_id)),
fu AS (SELECT epsg, acquired_at, band, res, row, col,
              arg_min(value, scene_id) FILTER (WHERE value IS NOT NULL) AS value FROM spx GROUP BY ALL),
z10 AS (SELECT epsg, acquired_at, band, row // 2 AS row, col // 2 AS col, CAST(floor(avg(value)) AS INTEGER) AS value
        FROM fu WHERE res = 10 AND band IN ('B02', 'B03', 'B04') GROUP BY ALL),
z20 AS (SELECT epsg, acquired_at, band, row, col, value FROM fu WHERE band IN ('B05', 'B07', 'B8A', 'SCL')),
e10 AS (SELECT epsg, acquired_at, min(row) rlo, max(row) rhi, min(col) clo, max(col) chi FROM z10 GROUP BY ALL),
e20 AS (SELECT epsg, acquired_at, min(row) rlo, max(row) rhi, min(col) clo, max(col) chi FROM z20 GROUP BY ALL),
zx AS (SELECT e10.epsg, e10.acquired_at, greatest(e10.rlo, e20.rlo) rlo, least(e10.rhi, e20.rhi) rhi,
              greatest(e10.clo, e20.clo) clo, least(e10.chi, e20.chi) chi FROM e10 JOIN e20 USING (epsg, acquired_at)),
zc AS (SELECT r.* FROM (SELECT * FROM z10 UNION ALL SELECT * FROM z20) r JOIN zx USING (epsg, acquired_at)
       WHERE r.row BETWEEN zx.rlo AND zx.rhi AND r.col BETWEEN zx.clo AND zx.chi),
zm AS (SELECT epsg, acquired_at, row, col,
       {_cols("max(value) FILTER (WHERE band = upper('{b}')) AS {b}")},
       max(value) FILTER (WHERE band = 'SCL') AS scl
       FROM zc GROUP BY epsg, acquired_at, row, col
       HAVING bool_or(band IN ('B02', 'B03', 'B04')) AND bool_or(band IN ('B05', 'B07', 'B8A', 'SCL'))),
cube AS (SELECT epsg, acquired_at, strftime(acquired_at, '%Y-%m') AS year_month, row, col,
         {_cols("CASE WHEN scl IN (3, 7, 8, 9, 10, 11) THEN NULL ELSE {b} END AS {b}")} FROM zm)"""

HEAD = f"WITH {ENTRIES}, {STATUS}, {ELIGIBLE}, {SELECTION}, {PIXELS}, {CUBE}"

OFFSET = f"""off AS (SELECT epsg, acquired_at, year_month, row, col,
  {_cols("CASE WHEN acquired_at > TIMESTAMP '2022-01-25 00:00:00' THEN CASE WHEN {b} > 1000 THEN {b} - 1000 END ELSE {b} END AS {b}")}
  FROM cube)"""

RANGED = f"""rng AS (SELECT epsg, acquired_at, year_month, row, col,
  {_cols("CASE WHEN {b} > 0 AND {b} <= 12000 THEN {b} END AS {b}")} FROM off)"""

# Indices per observation in double, NULL on a zero denominator, then range-limited.
INDEXED = """ix0 AS (SELECT *, b8a / 10000.0 AS n_, b04 / 10000.0 AS r_, b02 / 10000.0 AS b_ FROM rng),
ix1 AS (SELECT *,
  CASE WHEN CAST(b8a AS DOUBLE) + CAST(b04 AS DOUBLE) <> 0
       THEN (CAST(b8a AS DOUBLE) - CAST(b04 AS DOUBLE)) / (CAST(b8a AS DOUBLE) + CAST(b04 AS DOUBLE)) END AS ndvi0,
  CASE WHEN 2 * b8a + 12 * b04 - 15 * b02 + 20000 <> 0 THEN 2.5 * (n_ - r_) / (n_ + 6.0 * r_ - 7.5 * b_ + 1.0) END AS evi0,
  CASE WHEN CAST(b07 AS DOUBLE) <> 0 THEN CAST(b05 - b03 AS DOUBLE) / CAST(b07 AS DOUBLE) END AS psri0 FROM ix0),
obs AS (SELECT epsg, acquired_at, year_month, row, col, b02, b03, b04, b05, b07, b8a,
  CASE WHEN ndvi0 BETWEEN -1 AND 1 THEN ndvi0 END AS ndvi, CASE WHEN evi0 BETWEEN -1 AND 1 THEN evi0 END AS evi,
  CASE WHEN psri0 BETWEEN -1 AND 4 THEN psri0 END AS psri2 FROM ix1)"""


def _median(v: str) -> str:
    s = f"list_sort(list(CAST({v} AS DOUBLE)) FILTER (WHERE {v} IS NOT NULL))"
    return (f"CASE WHEN count({v}) > 0 THEN ({s}[(count({v}) - 1) // 2 + 1] + {s}[count({v}) // 2 + 1]) / 2.0 END AS {v}")


# Exact median of the non-NULL values: the middle one, or the mean of the two middle ones.
MEDIAN = f"""med AS (SELECT epsg, year_month, row, col, {", ".join(_median(v) for v in BANDS + INDICES)}
  FROM obs GROUP BY epsg, year_month, row, col)"""

QUANT = f"""qz AS (SELECT epsg, year_month, row, col,
  {_cols("CAST(coalesce(floor({b}), 0) AS INTEGER) AS {b}")},
  {_cols("coalesce(CAST(round_even({b} * 1000, 0) AS SMALLINT), CAST(-32768 AS SMALLINT)) AS {b}", INDICES)} FROM med)"""

CHAIN = f"{HEAD}, {OFFSET}, {RANGED}, {INDEXED}, {MEDIAN}, {QUANT}"
OBS_KEY = "epsg, acquired_at, row, col"

ZONE_CUBE_SQL = f"{HEAD}\nSELECT epsg, acquired_at, year_month, row, col, {_cols('{b}')} FROM cube"
BASELINE_OFFSET_SQL = f"{HEAD}, {OFFSET}\nSELECT {OBS_KEY}, {_cols('{b}')} FROM off"
REFLECTANCE_RANGE_SQL = f"{HEAD}, {OFFSET}, {RANGED}\nSELECT {OBS_KEY}, {_cols('{b}')} FROM rng"
NDVI_SQL = f"{HEAD}, {OFFSET}, {RANGED}, {INDEXED}\nSELECT {OBS_KEY}, ndvi0 AS ndvi FROM ix1"
EVI_SQL = f"{HEAD}, {OFFSET}, {RANGED}, {INDEXED}\nSELECT {OBS_KEY}, evi0 AS evi FROM ix1"
PSRI2_SQL = f"{HEAD}, {OFFSET}, {RANGED}, {INDEXED}\nSELECT {OBS_KEY}, psri0 AS psri2 FROM ix1"
INDEX_RANGE_SQL = f"{HEAD}, {OFFSET}, {RANGED}, {INDEXED}\nSELECT {OBS_KEY}, ndvi, evi, psri2 FROM obs"
TEMPORAL_MEDIAN_SQL = (f"{HEAD}, {OFFSET}, {RANGED}, {INDEXED}, {MEDIAN}\n"
                       f"SELECT epsg, year_month, row, col, {_cols('{b}', BANDS + INDICES)} FROM med")
QUANTIZE_BANDS_SQL = f"{CHAIN}\nSELECT epsg, year_month, row, col, {_cols('{b}')} FROM qz"
QUANTIZE_INDICES_SQL = f"{CHAIN}\nSELECT epsg, year_month, row, col, ndvi, evi, psri2 FROM qz"
ZONE_MONTHLY_COMPOSITE_SQL = f"{CHAIN}\nSELECT epsg, year_month, row, col, {_cols('{b}', BANDS + INDICES)} FROM qz"

CLEAR_OBSERVATION_COUNT_SQL = f"""{HEAD}, {OFFSET}, {RANGED}
SELECT epsg, year_month, row, col, count(*) AS n_obs,
       count(*) FILTER (WHERE {" OR ".join(f"{b} IS NOT NULL" for b in BANDS)}) AS n_clear,
       count(*) FILTER (WHERE {" OR ".join(f"{b} IS NOT NULL" for b in BANDS)}) / count(*) AS clear_share
FROM rng GROUP BY epsg, year_month, row, col"""

PREVIEW_STRETCH_SQL = f"""{HEAD}, {OFFSET}
SELECT epsg, year_month, quantile_cont(b04, 0.02) AS p02, quantile_cont(b04, 0.98) AS p98, count(b04) AS n_values
FROM off GROUP BY epsg, year_month"""

ALIGN_TIMES_SQL = f"""{HEAD},
t AS (SELECT DISTINCT year_month, acquired_at FROM cube),
p AS (SELECT DISTINCT epsg, year_month, row, col FROM cube)
SELECT p.epsg, p.year_month, t.acquired_at, p.row, p.col, {_cols('c.{b}')}
FROM p JOIN t USING (year_month)
LEFT JOIN cube c ON c.epsg = p.epsg AND c.acquired_at = t.acquired_at AND c.row = p.row AND c.col = p.col"""

NDVI_MONTHLY_ANOMALY_SQL = f"""{CHAIN},
v AS (SELECT epsg, year_month, row, col, ndvi FROM qz WHERE ndvi <> -32768)
SELECT epsg, year_month, row, col, ndvi,
       avg(ndvi) OVER w AS mean_ndvi, ndvi - avg(ndvi) OVER w AS anomaly, count(*) OVER w AS n_years
FROM v WINDOW w AS (PARTITION BY epsg, row, col, substr(year_month, 6, 2))"""

RGB_STRETCH_SQL = f"""{CHAIN},
o AS (SELECT *, b04 <> 0 AND b03 <> 0 AND b02 <> 0 AS opaque FROM qz)
SELECT epsg, year_month, row, col,
  {", ".join(f"CASE WHEN opaque THEN CAST(floor(255 * (least(greatest({b}, 200), 3000) - 200) / 2800) AS INTEGER) ELSE 0 END AS {c}"
             for b, c in (("b04", "red"), ("b03", "green"), ("b02", "blue")))},
  CASE WHEN opaque THEN 255 ELSE 0 END AS alpha FROM o"""

# Colour stops of stored NDVI 0, 100, ..., 1000.
NDVI_STOPS_SQL = "['8F3F20', 'A35F18', 'B88512', 'CEAC0E', 'E5D609', 'FFFF0C', 'C3DE09', '88B808', '529400', '237100', '114D04']"


def _chan(k: int) -> str:
    def at(idx: str) -> str:
        return f"CAST(('0x' || substr(s[{idx}], {2 * k + 1}, 2)) AS INTEGER)"
    lo, hi = at("i + 1"), at("i + 2")
    return f"CAST(floor(({lo} * 100 + ({hi} - {lo}) * rem + 50) / 100) AS INTEGER)"


NDVI_COLOR_RAMP_SQL = f"""{CHAIN},
c AS (SELECT epsg, year_month, row, col, CAST(ndvi AS INTEGER) AS v, {NDVI_STOPS_SQL} AS s FROM qz),
c2 AS (SELECT *, least(v // 100, 9) AS i FROM c),
c3 AS (SELECT *, least(v - i * 100, 100) AS rem FROM c2)
SELECT epsg, year_month, row, col,
  CASE WHEN v >= 0 THEN printf('#%02X%02X%02X', {_chan(0)}, {_chan(1)}, {_chan(2)}) ELSE '#000000' END AS colour,
  CASE WHEN v >= 0 THEN 255 ELSE 0 END AS alpha FROM c3"""
