"""Jobs that keep state: reruns add nothing and return the same answer."""

import os

from pyspark.sql import functions as F

from verdant import jobs


def test_backfill_default_tasks(spark, tables):
    d = tables("sf0.001")
    out = jobs.incremental_backfill(spark, d)
    assert out.count() == jobs.tile_month_tasks(spark, d).count()
    assert {r.status for r in out.collect()} <= {"skipped", "no_scenes", "written"}


def test_backfill_rerun_skips_everything_written(spark, tables):
    from verdant.plans.backfill import registrations
    from verdant.session import state_root
    d = tables("sf0.01")
    # Tasks where scenes exist (derived from the tables), plus months without any scene.
    with_scenes = jobs.scene_tile_join(spark, d).select("tile_id", "year_month").distinct()
    empty = with_scenes.select("tile_id", F.lit("2019-12").alias("year_month")).distinct()
    tasks = with_scenes.unionByName(empty)
    first = {(r.tile_id, r.year_month): (r.status, r.n_scenes) for r in
             jobs.incremental_backfill(spark, d, tasks=tasks).collect()}
    written = {k for k, v in first.items() if v[0] == "written"}
    assert written and all(first[k][1] > 0 for k in written)
    assert all(v == ("no_scenes", 0) for k, v in first.items() if k[1] == "2019-12")
    regs = registrations(spark, state_root(spark, d))
    assert {(r.tile_id, r.year_month) for r in regs.collect()} == written
    second = {(r.tile_id, r.year_month): r.status for r in jobs.incremental_backfill(spark, d, tasks=tasks).collect()}
    assert all(second[k] == "skipped" for k in written) and "written" not in second.values()
    assert registrations(spark, state_root(spark, d)).count() == len(written)
    # Every registration points into one attempt folder; a task whose scenes have no pixels
    # inside its tile stores a block of nodata for each variable.
    roots = {r.uri.split("/year_month=")[0] for r in regs.collect()}
    assert len(roots) == 1
    stored = spark.read.parquet(roots.pop())
    per_task = stored.groupBy("tile_id", "year_month").agg(F.countDistinct("variable").alias("n")).collect()
    assert per_task and all(r.n == 9 for r in per_task)
    assert {(r.tile_id, r.year_month) for r in per_task} <= written


def test_feature_export_writes_once(spark, tables):
    d = tables("sf0.001")
    a = sorted(r.feature for r in jobs.feature_export(spark, d).collect())
    b = sorted(r.feature for r in jobs.feature_export(spark, d).collect())
    assert a == b and len(a) == 6400
    f = jobs.feature_export(spark, d).where(F.col("tile_id") == "x00_y00").first().feature
    assert '"tile_ids":"x00_y00"' in f and '"type":"Polygon"' in f


def test_index_upsert_is_idempotent(spark, tables):
    d = tables("sf0.1")
    a = sorted(jobs.dataset_index_upsert(spark, d).collect())
    b = sorted(jobs.dataset_index_upsert(spark, d).collect())
    assert a == b


def test_arrival_monitor_matches_batch_and_restarts(spark, tables):
    from verdant.streaming.arrivals import arrival_counts
    d = tables("sf0.1")
    batch = sorted(arrival_counts(spark.read.parquet(d + "/scene_items.parquet").dropDuplicates(["scene_id"])).collect())
    assert sorted(jobs.scene_arrival_monitor(spark, d).collect()) == batch
    assert sorted(jobs.scene_arrival_monitor(spark, d).collect()) == batch


def test_backfill_stopped_before_registration_is_redone(spark, tables, monkeypatch):
    import pytest

    from verdant.plans import backfill as bf
    from verdant.session import state_root
    d = tables("odd")
    tasks = jobs.scene_tile_join(spark, d).select("tile_id", "year_month").distinct()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped after writing files")

    with monkeypatch.context() as m:
        m.setattr(bf, "register_rows", stop)
        with pytest.raises(RuntimeError):
            jobs.incremental_backfill(spark, d, tasks=tasks)
    assert bf.registrations(spark, state_root(spark, d)).count() == 0
    rerun = jobs.incremental_backfill(spark, d, tasks=tasks).collect()
    written = {(r.tile_id, r.year_month) for r in rerun if r.status == "written"}
    assert written == {(r.tile_id, r.year_month) for r in tasks.collect()}
    assert bf.registrations(spark, state_root(spark, d)).count() == len(written)


def test_arrival_monitor_over_files_arriving_by_month(spark, tables, tmp_path):
    from verdant.streaming.arrivals import arrival_counts
    d = tables("sf0.1")
    items = spark.read.parquet(d + "/scene_items.parquet")
    # The catalogue as a folder of files, one per publication month, written in arrival
    # order, so the stream runs several micro-batches and keeps its counts in state.
    root = tmp_path / "tables"
    months = sorted(r.m for r in items.select(F.date_format("published_at", "yyyy-MM").alias("m")).distinct().collect())
    for i, m in enumerate(months):
        (items.where(F.date_format("published_at", "yyyy-MM") == m).coalesce(1)
         .write.mode("append").parquet(str(root / "scene_items.parquet")))
    batch = sorted(arrival_counts(items.dropDuplicates(["scene_id"])).collect())
    assert sorted(jobs.scene_arrival_monitor(spark, str(root), batch_bytes=1).collect()) == batch


def test_arrival_monitor_takes_small_files_together(spark, tables, tmp_path):
    from verdant.session import state_root
    items = spark.read.parquet(tables("sf0.01") + "/scene_items.parquet")
    items.repartition(6).write.parquet(str(tmp_path / "scene_items.parquet"))
    assert jobs.scene_arrival_monitor(spark, str(tmp_path)).count()
    snapshots = os.listdir(f"{state_root(spark, str(tmp_path))}/arrivals/snapshots")
    assert len([s for s in snapshots if s.startswith("batch=")]) == 1


def test_arrival_monitor_over_unsorted_files_and_a_restart(spark, tables, tmp_path):
    from verdant.streaming.arrivals import arrival_counts
    items = spark.read.parquet(tables("sf0.1") + "/scene_items.parquet")
    root = tmp_path / "tables"
    part = F.pmod(F.hash("scene_id"), F.lit(4))
    for stop in (2, 4):
        for k in range(stop - 2, stop):
            items.where(part == k).coalesce(1).write.mode("append").parquet(str(root / "scene_items.parquet"))
        counts = jobs.scene_arrival_monitor(spark, str(root)).collect()
        assert sorted(counts) == sorted(arrival_counts(items.where(part < stop).dropDuplicates(["scene_id"])).collect())


def test_documents_and_stac_items(spark, tables):
    import json
    d = tables("sf0.01")
    docs = {r.dataset_id: r for r in jobs.dataset_documents(spark, d).collect()}
    times = {(r.tile_id, r.year_month): r for r in jobs.composite_time_range(spark, d).collect()}
    assert docs and len({(r.tile_id, r.year_month) for r in docs.values()}) == len(docs)
    for r in docs.values():
        doc = json.loads(r.document)
        assert doc["id"] == r.dataset_id and doc["product"]["name"] == "s2_l2a_median_composite"
        props = doc["properties"]
        assert props["datetime"] == r.year_month + "-01T00:00:00Z"
        t = times[(r.tile_id, r.year_month)]
        assert props["dtr:start_datetime"] == t.start_date.isoformat() + "T00:00:00Z"
        assert props["dtr:end_datetime"] == t.end_date.isoformat() + "T23:59:59Z"
        assert props["odc:region_code"] == r.tile_id.replace("_", "")
        # Measurement paths are bound by name, whatever the listing order.
        assert doc["measurements"]["NDVI"]["path"].endswith("_NDVI.tif")
        assert doc["measurements"]["EVI"]["path"].endswith("_EVI.tif")
        assert doc["grids"]["default"]["shape"] == [2400, 2400]
    items = {r.dataset_id: json.loads(r.item) for r in jobs.stac_export(spark, d).collect()}
    assert set(items) == set(docs)
    for i in items.values():
        assert i["type"] == "Feature" and i["properties"]["proj:epsg"] == 3035 and i["properties"]["proj:shape"] == [2400, 2400]
        assert i["links"][0]["rel"] == "self" and i["links"][0]["href"].endswith(".stac-item.json")
    again = {r.dataset_id for r in jobs.dataset_documents(spark, d).collect()}
    assert again == set(docs)


def test_runs_at_once_register_each_dataset_once(spark, tables, tmp_path, monkeypatch):
    from concurrent.futures import ThreadPoolExecutor

    from verdant.plans import store
    from verdant.session import state_root

    def add(first, last, path):
        store.append_new(spark, spark.range(first, last).withColumnRenamed("id", "k"), path, "k")

    def stored(path):
        return sorted(r.k for r in store.read_appended(spark, path).collect())

    # Another run finishes between this run's look at the table and its commit.
    path, commit, others = str(tmp_path / "between"), store._commit, [(5, 15), (12, 20)]

    def late(*args):
        if others:
            add(*others.pop(), path)
        return commit(*args)
    monkeypatch.setattr(store, "_commit", late)
    add(0, 10, path)
    assert stored(path) == list(range(20))
    monkeypatch.undo()
    path = str(tmp_path / "threads")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: add(i, i + 10, path), range(0, 12, 3)))
    assert stored(path) == list(range(19))

    d = tables("sf0.001")
    accepted = sorted(r.dataset_id for _ in range(2) for r in [*jobs.dataset_register(spark, d).where("status = 'accepted'").collect()])
    kept = sorted(r.dataset_id for r in store.read_appended(spark, f"{state_root(spark, d)}/registered").collect())
    assert kept == sorted(set(accepted)) and len(accepted) == 2 * len(kept)


def test_every_link_of_the_catalogue_leads_to_its_file(spark, tables):
    import json
    d = tables("sf0.01")
    items = {r.dataset_id: json.loads(r.item) for r in jobs.stac_export(spark, d).collect()}
    seen, todo = {}, [next(link["href"] for link in next(iter(items.values()))["links"] if link["rel"] == "root")]
    while todo:
        href = todo.pop()
        if href not in seen:
            with open(href.removeprefix("file:")) as f:
                seen[href] = json.load(f)
            links = seen[href]["links"]
            assert [link["href"] for link in links if link["rel"] == "self"] == [href]
            todo += [link["href"] for link in links]
    found = {f["id"]: f for f in seen.values() if f["type"] == "Feature"}
    assert found == items
    # Each item names the satellites of its input scenes, and the collection names them all.
    platform = {r.scene_id: r.platform for r in spark.read.parquet(f"{d}/scene_items.parquet").collect()}
    for i in items.values():
        used = sorted({platform[s] for s in i["properties"]["composite:input"]} - {None})
        assert i["properties"].get("platform") == (",".join(used) or None)
    (whole,) = [f for f in seen.values() if f["type"] == "Collection"]
    assert set(whole["summaries"]["platform"]) == {p for i in items.values() for p in i["properties"].get("platform", "").split(",") if p}
    assert {f["id"] for f in seen.values() if f["type"] == "Catalog"} == {
        f"{i['collection']}-{i['properties']['datetime'][:7]}" for i in items.values()}


def test_backfill_stopped_before_the_ledger_loses_no_line(spark, tables, monkeypatch):
    import pytest

    from verdant.plans import backfill as bf
    from verdant.session import state_root
    d = tables("sf0.001")
    tasks = jobs.scene_tile_join(spark, d).select("tile_id", "year_month").distinct()
    calls = []

    def stop(spark, state):
        calls.append(state)
        if len(calls) > 1:  # the first call mends what an earlier run left
            raise RuntimeError("stopped after registration")

    with monkeypatch.context() as m:
        m.setattr(bf, "append_ledger", stop)
        with pytest.raises(RuntimeError):
            jobs.incremental_backfill(spark, d, tasks=tasks)
    state = state_root(spark, d)
    assert bf.registrations(spark, state).count() > 0
    jobs.incremental_backfill(spark, d, tasks=tasks)
    jobs.incremental_backfill(spark, d, tasks=tasks)
    lines = sorted(r.value for r in spark.read.text(f"{state}/ledger").collect())
    assert lines == sorted(r.value for r in bf.ledger_lines(bf.registrations(spark, state), f"{state}/tasks").collect())


def test_a_new_version_leaves_earlier_readers_and_other_partitions_alone(spark, tmp_path):
    from verdant.plans import store
    path = str(tmp_path / "blocks")

    def blocks(*rows):
        return spark.createDataFrame([(e, m, "ndvi", 0, 0, [v]) for e, m, v in rows],
                                     "epsg int, year_month string, variable string, row0 int, col0 int, values array<int>")

    def values(df):
        return {(r.epsg, r.year_month): r["values"][0] for r in df.collect()}

    assert values(store.read_blocks(spark, path)) == {}
    store.write_version(spark, blocks((32634, "2020-01", 1), (32634, "2020-02", 2)), path)
    first = store.read_blocks(spark, path)
    kept = set(first.where("year_month = '2020-02'").inputFiles())
    store.write_version(spark, blocks((32634, "2020-01", 3), (32635, "2020-01", 4)), path)
    assert values(first) == {(32634, "2020-01"): 1, (32634, "2020-02"): 2}
    second = store.read_blocks(spark, path)
    assert values(second) == {(32634, "2020-01"): 3, (32634, "2020-02"): 2, (32635, "2020-01"): 4}
    assert kept <= set(second.inputFiles())
