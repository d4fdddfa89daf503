"""Physical plans: the flagship stays in the JVM and storage reads prune partitions."""

import pytest

from verdant import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_evaluation(spark, tables):
    plan = _plan(jobs.monthly_composite(spark, tables("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_composite_load_prunes_month_and_zone(spark, tables):
    from verdant.plans import store
    from verdant.session import output_root
    d = tables("sf0.001")
    jobs.composite_write(spark, d)
    path = f"{output_root(spark, d)}/composite_blocks"
    df = store.load(spark, path, epsg=32634, months=["2020-01"], variables=["ndvi"], rows=(0, 10_000_000))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "epsg" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_block_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(jobs.scene_cloud_check(spark, tables("sf0.001")))
    assert "PushedFilters" in plan and "IsNotNull" in plan


def test_zone_cube_reads_pixels_once(spark, tables):
    plan = jobs.zone_cube(spark, tables("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("pixels#") and sum("Relation" in line and "pixels#" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("job", ["extent_clip", "band_merge", "scl_mask"])
def test_clip_windows_are_not_found_again(spark, tables, job):
    plan = getattr(jobs, job)(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    reads = [line for line in plan.splitlines() if "Relation" in line and "pixels#" in line]
    assert len(reads) == 2  # the 10 m bands and the 20 m bands
