"""Every query with reference SQL equals its DuckDB result on the stored tables."""

import pytest

from compare import diff, duck, spark_rows, sql_rows
from verdant import jobs
from verdant.oracles import ORACLE_SQL

# The selection and composite chain also runs on the copy with nulls and repeats.
ODD = ["refinement_status", "square_scene_selection", "zone_cube", "zone_monthly_composite", "raster_scan",
       "block_quality_audit", "scene_catalog_ingest", "ledger_parse", "dataset_register", "product_measurements",
       "composite_load", "scene_cloud_check"]


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql_sf001(spark, tables, name):
    d = tables("sf0.01")
    df = getattr(jobs, name)(spark, d)
    a = spark_rows(df, df.columns)
    b = sql_rows(duck(d), ORACLE_SQL[name], df.columns)
    assert a == b, diff(a, b)


@pytest.mark.parametrize("name", ODD)
def test_matches_sql_odd(spark, tables, name):
    d = tables("odd")
    df = getattr(jobs, name)(spark, d)
    a = spark_rows(df, df.columns)
    b = sql_rows(duck(d), ORACLE_SQL[name], df.columns)
    assert a == b, diff(a, b)
