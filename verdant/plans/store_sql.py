"""Reference SQL (DuckDB) for composite storage blocks and reading them back."""

from verdant.plans.zone_sql import CHAIN

VARIABLES = (("b02", 0), ("b03", 0), ("b04", 0), ("b05", 0), ("b07", 0), ("b8a", 0),
             ("ndvi", -32768), ("evi", -32768), ("psri2", -32768))

LONG = "lg AS (" + " UNION ALL ".join(
    f"SELECT epsg, year_month, '{v}' AS variable, row, col, CAST({v} AS INTEGER) AS value, {nd} AS nodata FROM qz"
    for v, nd in VARIABLES) + ")"

# 16 x 16 row-major blocks; positions without a composite pixel hold the nodata value.
BLOCKS = f"""{LONG},
bk AS (SELECT epsg, year_month, variable, CAST(row // 16 * 16 AS INTEGER) AS row0, CAST(col // 16 * 16 AS INTEGER) AS col0,
              list((row - row // 16 * 16) * 16 + (col - col // 16 * 16)) AS ks, list(value) AS vs, any_value(nodata) AS nd
       FROM lg GROUP BY epsg, year_month, variable, row // 16, col // 16),
wb AS (SELECT epsg, year_month, variable, row0, col0,
              list_transform(range(256), lambda i: coalesce(vs[list_position(ks, i)], nd)) AS "values", nd FROM bk)"""

COMPOSITE_WRITE_SQL = f"""{CHAIN}, {BLOCKS}
SELECT epsg, year_month, variable, row0, col0, "values" FROM wb"""

COMPOSITE_LOAD_SQL = f"""{CHAIN}, {BLOCKS},
ex AS (SELECT epsg, year_month, variable, row0, col0, nd, unnest("values") AS v, unnest(range(256)) AS i FROM wb)
SELECT epsg, year_month, variable, CAST(row0 + i // 16 AS INTEGER) AS row, CAST(col0 + i % 16 AS INTEGER) AS col,
       CASE WHEN v <> nd THEN v END AS value FROM ex"""
