"""Reference SQL of the queries whose result plain SQL can state, keyed by query name.

Each statement runs in DuckDB over the stored tables registered as views under their
own names; the test suite compares it with the Spark job of the same name. The SQL
lives beside each job's operators; this module only collects it.
"""

from verdant.operators import datasets_sql, grid_sql, ledger_sql, raster_sql, selection_sql, stats_sql
from verdant.plans import store_sql, zone_sql
from verdant.sources import blocks_sql, catalog_sql

_MODULES = (catalog_sql, blocks_sql, selection_sql, raster_sql, stats_sql, zone_sql, store_sql,
            datasets_sql, ledger_sql, grid_sql)

ORACLE_SQL: dict[str, str] = {
    name[:-4].lower(): getattr(m, name) for m in _MODULES for name in dir(m) if name.endswith("_SQL")
    and name != "NDVI_STOPS_SQL"
}
