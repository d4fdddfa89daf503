"""Spatial joins against brute force: every pair tested in plain Python."""

import datetime as dt

from verdant import jobs


def _seg_meet(p1, p2, q1, q2):
    def orient(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    d1, d2, d3, d4 = orient(q1, q2, p1), orient(q1, q2, p2), orient(p1, p2, q1), orient(p1, p2, q2)
    boxes = (min(p1[0], p2[0]) <= max(q1[0], q2[0]) and min(q1[0], q2[0]) <= max(p1[0], p2[0])
             and min(p1[1], p2[1]) <= max(q1[1], q2[1]) and min(q1[1], q2[1]) <= max(p1[1], p2[1]))
    return d1 * d2 <= 0 and d3 * d4 <= 0 and boxes


def _inside(pt, rings):
    x, y = pt
    n = 0
    for ring in rings:
        for a, b in zip(ring, ring[1:]):
            if (a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0]:
                n += 1
    return n % 2 == 1


def meet(pa, pb):
    ea = [(a, b) for r in pa for a, b in zip(r, r[1:])]
    eb = [(a, b) for r in pb for a, b in zip(r, r[1:])]
    if any(_seg_meet(a, b, c, d) for a, b in ea for c, d in eb):
        return True
    return any(_inside(p, pb) for r in pa for p in r) or any(_inside(p, pa) for r in pb for p in r)


def _poly(g):
    return [[(p["lon"], p["lat"]) for p in ring] for ring in g]


def test_scene_tile_join_brute_force(spark, tables):
    d = tables("sf0.01")
    got = {(r.tile_id, r.year_month, r.scene_id) for r in jobs.scene_tile_join(spark, d).collect()}
    scenes = {r.scene_id: r for r in spark.read.parquet(d + "/scene_items.parquet").collect()}
    tiles = spark.read.parquet(d + "/grid_tiles.parquet").collect()
    expected = set()
    for s in scenes.values():
        if not (s.collection == "sentinel-2-l2a" and s.cloud_cover is not None and s.cloud_cover < 70
                and s.nodata_pct < 33):
            continue
        fp = _poly([[r.asDict() for r in ring] for ring in s.footprint])
        ym = s.acquired_at.astimezone(dt.timezone.utc).strftime("%Y-%m") if s.acquired_at.tzinfo else s.acquired_at.strftime("%Y-%m")
        for t in tiles:
            pts = [p for ring in t.geometry for p in ring]
            lo_x, hi_x = min(p.lon for p in pts) - 0.025, max(p.lon for p in pts) + 0.025
            lo_y, hi_y = min(p.lat for p in pts) - 0.025, max(p.lat for p in pts) + 0.025
            box = [[(lo_x, lo_y), (hi_x, lo_y), (hi_x, hi_y), (lo_x, hi_y), (lo_x, lo_y)]]
            if meet(fp, box):
                expected.add((t.tile_id, ym, s.scene_id))
    assert got == expected


def test_aoi_tile_cover_brute_force(spark, tables):
    d = tables("sf0.01")
    got = {r.tile_id: r.n_areas for r in jobs.aoi_tile_cover(spark, d).collect()}
    areas = [r for r in spark.read.parquet(d + "/aoi_areas.parquet").collect() if r.geometry is not None]
    tiles = spark.read.parquet(d + "/grid_tiles.parquet").collect()
    expected = {}
    for t in tiles:
        tp = _poly([[p.asDict() for p in ring] for ring in t.geometry])
        tx = [p[0] for r in tp for p in r]
        ty = [p[1] for r in tp for p in r]
        ids = set()
        for a in areas:
            ap = _poly([[p.asDict() for p in ring] for ring in a.geometry])
            ax = [p[0] for r in ap for p in r]
            ay = [p[1] for r in ap for p in r]
            # Disjoint envelopes cannot meet; this only skips hopeless pairs.
            if max(ax) < min(tx) or max(tx) < min(ax) or max(ay) < min(ty) or max(ty) < min(ay):
                continue
            if meet(tp, ap):
                ids.add(a.aoi_id)
        if ids:
            expected[t.tile_id] = len(ids)
    assert got == expected


def test_tile_selection_rules(spark, tables):
    d = tables("sf0.1")
    pairs = jobs.scene_tile_join(spark, d).collect()
    status = {r.scene_id: r.status for r in jobs.refinement_status(spark, d).collect()}
    groups = {}
    for p in pairs:
        groups.setdefault((p.tile_id, p.year_month), []).append(p)
    expected = set()
    for (t, m), ps in groups.items():
        refined = [p for p in ps if status.get(p.scene_id) == "REFINED"]
        kept = refined or ps
        flag = "REFINED" if refined else "NOTREFINED"
        for sq in {p.mgrs_tile for p in kept}:
            ranked = sorted((p for p in kept if p.mgrs_tile == sq),
                            key=lambda p: (p.cloud_cover, -p.acquired_at.timestamp(), p.scene_id))
            for i, p in enumerate(ranked[:10], start=1):
                expected.add((t, m, sq, p.scene_id, i, flag))
    got = {(r.tile_id, r.year_month, r.mgrs_tile, r.scene_id, r.rank, r.refinement)
           for r in jobs.cleanest_scenes(spark, d).collect()}
    assert got == expected


def test_late_scene_detection_brute_force(spark, tables):
    d = tables("sf0.1")
    got = {(r.tile_id, r.year_month): (r.dataset_id, r.n_late, list(r.late_scenes))
           for r in jobs.late_scene_detection(spark, d).collect()}
    pairs = jobs.scene_tile_join(spark, d).collect()
    published = {r.scene_id: r.published_at for r in spark.read.parquet(d + "/scene_items.parquet").collect()}
    current = {}
    for r in spark.read.parquet(d + "/dataset_index.parquet").collect():
        if r.product != "s2_l2a_median_composite" or r.archived_at is not None or r.uri is None:
            continue
        key = (r.tile_id, r.year_month)
        if key not in current or (r.indexed_at, r.dataset_id) > (current[key].indexed_at, current[key].dataset_id):
            current[key] = r
    expected = {}
    for p in pairs:
        reg = current.get((p.tile_id, p.year_month))
        if reg is None or p.scene_id in reg.input_scenes or not published[p.scene_id] > reg.indexed_at:
            continue
        expected.setdefault((p.tile_id, p.year_month), (reg.dataset_id, []))[1].append(p.scene_id)
    expected = {k: (v[0], len(v[1]), sorted(v[1])) for k, v in expected.items()}
    assert got == expected


def test_lineage_and_time_range_brute_force(spark, tables):
    d = tables("sf0.1")
    pairs = jobs.scene_tile_join(spark, d).collect()
    chosen = jobs.cleanest_scenes(spark, d).collect()
    status = {r.scene_id: r.status for r in jobs.refinement_status(spark, d).collect()}
    meta = {p.scene_id: p for p in pairs}
    expected, ranges = {}, {}
    for p in pairs:
        e = expected.setdefault((p.tile_id, p.year_month), {"found": 0, "refined": 0, "kept": []})
        e["found"] += 1
        e["refined"] += status.get(p.scene_id) == "REFINED"
    for c in chosen:
        m = meta[c.scene_id]
        expected[(c.tile_id, c.year_month)]["kept"].append(m)
        lo, hi = ranges.get((c.tile_id, c.year_month), (m.acquired_at, m.acquired_at))
        ranges[(c.tile_id, c.year_month)] = (min(lo, m.acquired_at), max(hi, m.acquired_at))
    got = {(r.tile_id, r.year_month): r for r in jobs.scene_lineage(spark, d).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        kept = sorted(e["kept"], key=lambda m: (m.mgrs_tile, m.cloud_cover, -m.acquired_at.timestamp(), m.scene_id))
        r = got[k]
        assert list(r.input_scenes) == [m.scene_id for m in kept]
        assert list(r.mgrs_tiles) == sorted({m.mgrs_tile for m in kept})
        assert list(r.epsgs) == sorted({m.epsg for m in kept})
        assert (r.n_found, r.n_refined, r.n_kept) == (e["found"], e["refined"], len(kept))
    for r in jobs.composite_time_range(spark, d).collect():
        lo, hi = ranges[(r.tile_id, r.year_month)]
        assert (r.start_date, r.end_date) == (lo.date(), hi.date())
        assert r.nominal_date.isoformat() == r.year_month + "-01"


def test_footprint_summary_brute_force(spark, tables):
    d = tables("sf0.1")
    chosen = jobs.cleanest_scenes(spark, d).collect()
    items = {r.scene_id: r for r in spark.read.parquet(d + "/scene_items.parquet").collect()}
    tiles = {r.tile_id: r for r in spark.read.parquet(d + "/grid_tiles.parquet").collect()}
    expected = {}
    for c in chosen:
        pts = [p for ring in items[c.scene_id].footprint for p in ring]
        e = expected.setdefault((c.tile_id, c.year_month, c.mgrs_tile), [0, [], []])
        e[0] += 1
        e[1] += [p.lon for p in pts]
        e[2] += [p.lat for p in pts]
    got = {(r.tile_id, r.year_month, r.mgrs_tile): r for r in jobs.footprint_summary(spark, d).collect()}
    assert set(got) == set(expected)
    for k, (n, lons, lats) in expected.items():
        r = got[k]
        tp = [p for ring in tiles[k[0]].geometry for p in ring]
        assert (r.n_scenes, r.lon_min, r.lat_min, r.lon_max, r.lat_max) == (n, min(lons), min(lats), max(lons), max(lats))
        assert abs(r.search_lon_min - (min(p.lon for p in tp) - 0.025)) < 1e-12
        assert abs(r.search_lat_max - (max(p.lat for p in tp) + 0.025)) < 1e-12
