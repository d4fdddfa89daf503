"""Ledger parsing, pending tasks and reconciliation on hand-made lines."""

from verdant.operators import ledger


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")


def test_parse_paths_reasons_and_quarantine(spark):
    # Made-up ledger lines covering both separators, a reason, blanks and junk.
    lines = ["/mnt/eo/tasks\\compgen_202001_x10_y11.geojson", "D:\\eo\\compgen_202202_x09_y18.geojson\tnot_indexed  ",
             "compgen_202003_x100_y07.geojson   ", "", "# comment", "compgen_20201_x10_y11.geojson",
             "/a/compgen_202001_x10_y11.geojson\t \t", "/a/compgen_202001_x10_y11.geojson"]
    parsed, quarantine = ledger.ledger_parse(_lines(spark, lines))
    got = sorted((r.line_no, r.tile_id, r.year_month, r.reason) for r in parsed.collect())
    assert got == [(0, "x10_y11", "2020-01", None), (1, "x09_y18", "2022-02", "not_indexed"),
                   (2, "x100_y07", "2020-03", None), (6, "x10_y11", "2020-01", None), (7, "x10_y11", "2020-01", None)]
    assert sorted(r.line_no for r in quarantine.collect()) == [3, 4, 5]


def test_pending_positions_and_reconcile(spark):
    tasks = spark.createDataFrame([(t, m) for m in ("2020-01", "2020-02") for t in ("x01_y01", "x02_y01", "x03_y01")],
                                  "tile_id string, year_month string")
    registered = spark.createDataFrame([("x02_y01", "2020-01")], "tile_id string, year_month string")
    parsed, _ = ledger.ledger_parse(_lines(spark, ["compgen_202002_x01_y01.geojson",
                                                   "compgen_202001_x03_y01.geojson\tnot_indexed",
                                                   "compgen_202002_x09_y09.geojson"]))
    got = [(r.tile_id, r.year_month, r.position) for r in
           ledger.pending_tasks(tasks, registered, parsed).orderBy("position").collect()]
    assert got == [("x01_y01", "2020-01", 1), ("x03_y01", "2020-01", 2), ("x02_y01", "2020-02", 3),
                   ("x03_y01", "2020-02", 4)]
    rec = {(r.tile_id, r.year_month, r.first_line_no) for r in ledger.ledger_reconcile(parsed, registered).collect()}
    assert rec == {("x01_y01", "2020-02", 0), ("x09_y09", "2020-02", 2)}


def test_tasks_and_pending_from_stored_tables(spark, tables):
    from verdant import jobs
    d = tables("sf0.01")
    cover = [r.tile_id for r in jobs.aoi_tile_cover(spark, d).collect()]
    months = [f"{y}-{m:02d}" for y in range(2020, 2026) for m in range(1, 13) if (y, m) <= (2025, 9)]
    tasks = {(t, m) for t in cover for m in months}
    assert {(r.tile_id, r.year_month) for r in jobs.tile_month_tasks(spark, d).collect()} == tasks
    registered = {(r.tile_id, r.year_month) for r in spark.read.parquet(d + "/dataset_index.parquet").collect()
                  if r.product == "s2_l2a_median_composite" and r.archived_at is None and r.uri is not None}
    done = {(r.tile_id, r.year_month) for r in jobs.ledger_parse(spark, d).collect() if r.reason is None}
    todo = sorted(tasks - registered - done, key=lambda k: (k[1], k[0]))
    got = sorted((r.position, r.tile_id, r.year_month) for r in jobs.pending_tasks(spark, d).collect())
    assert got == [(i, t, m) for i, (t, m) in enumerate(todo, start=1)]
