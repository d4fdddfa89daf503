"""Files of input scenes, and composites recomputed after late scenes."""

from verdant import jobs
from verdant.plans.backfill import registrations
from verdant.session import state_root

TASK = ("tile_id", "year_month")


def test_scene_lists_hold_the_chosen_scenes(spark, tables):
    d = tables("sf0.01")
    want = {(r.tile_id, r.year_month): r.input_scenes for r in jobs.scene_lineage(spark, d).collect()}
    platform = {r.scene_id: r.platform for r in jobs._entries(spark, d).collect()}
    got = jobs.lineage_files(spark, d).collect()
    assert len(got) == len(want) > 0
    for r in got:
        scenes = want[r.tile_id, r.year_month]
        assert r.content == "".join(s + "\n" for s in scenes)
        assert r.platforms == sorted({platform[s] for s in scenes} - {None})
        x, y = r.tile_id.split("_")
        year, month = r.year_month.split("-")
        assert r.path == f"composites/{x}/{y}/{year}/{month}/01/S2L2A_medcomp_{x}{y}_{year}{month}_IncludedScenes.txt"


def test_late_scenes_replace_a_registration_once(spark, tables):
    d = tables("sf0.1")
    first = jobs.late_scene_recompute(spark, d).collect()
    old = {r.dataset_id: set(r.input_scenes or []) for r in jobs._index(spark, d).collect()}
    assert {r.dataset_id for r in first} == {r.dataset_id for r in jobs.late_scene_detection(spark, d).collect()}
    for r in first:
        new = set(r.new_inputs)
        assert (r.n_added, r.n_dropped) == (len(new - old[r.dataset_id]), len(old[r.dataset_id] - new))
        assert r.status == ("recomputed" if new != old[r.dataset_id] else "unchanged")
    changed = {(r.tile_id, r.year_month): r for r in first if r.status == "recomputed"}
    assert changed
    state = state_root(spark, d)
    new = [r for r in registrations(spark, state).collect() if (r.tile_id, r.year_month) in changed]
    assert {(r.tile_id, r.year_month): r.input_scenes for r in new} == {k: r.new_inputs for k, r in changed.items()}
    assert all(spark.read.parquet(r.uri).count() > 0 for r in new)
    live = [r for r in jobs._registrations(spark, d).collect()
            if (r.tile_id, r.year_month) in changed and r.archived_at is None and r.uri and r.product == new[0].product]
    assert {r.dataset_id for r in live} == {r.dataset_id for r in new}
    again = jobs.late_scene_recompute(spark, d).collect()
    assert sorted(again) == sorted(first)
    assert registrations(spark, state).count() == len(new)
