"""The completed-task ledger: parsing, pending tasks and reconciliation with the index.

Each ledger line names a finished task file ``compgen_yyyyMM_xNN_yNN.geojson``; an audit
may append a tab and a reason (``not_indexed``). Separators may be '/' or '\\'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TASK_FILE = r"^compgen_(\d{4})(\d{2})_(x\d{2,})_(y\d{2,})\.geojson$"


def ledger_parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger lines as tasks (line_no, tile_id, year_month, reason) and a quarantine.

    Trailing white space is removed, the line is split at its first tab into path and
    reason (trimmed; empty means none), and the file name after the last separator must
    be a task file name. Empty lines, comments and anything else go to the quarantine.
    """
    text = F.regexp_replace("line", r"\s+$", "")
    df = lines.select("line_no", "line", text.alias("_t"))
    has_tab = F.instr("_t", "\t") > 0
    path = F.when(has_tab, F.substring_index("_t", "\t", 1)).otherwise(F.col("_t"))
    reason = F.when(has_tab, F.nullif(F.regexp_replace(F.expr("substr(_t, instr(_t, '\t') + 1)"),
                                                      r"^\s+|\s+$", ""), F.lit("")))
    fname = F.regexp_extract(path, r"([^/\\]*)$", 1)
    df = df.select("line_no", "line", fname.alias("_f"), reason.alias("reason"))
    ok = F.regexp_like(F.col("_f"), F.lit(TASK_FILE))
    parsed = df.where(ok).select(
        "line_no",
        F.concat(F.regexp_extract("_f", TASK_FILE, 3), F.lit("_"), F.regexp_extract("_f", TASK_FILE, 4)).alias("tile_id"),
        F.concat(F.regexp_extract("_f", TASK_FILE, 1), F.lit("-"), F.regexp_extract("_f", TASK_FILE, 2)).alias("year_month"),
        "reason")
    why = (F.when(F.length(F.trim("line")) == 0, F.lit("empty"))
           .when(F.ltrim("line").startswith("#"), F.lit("comment"))
           .otherwise(F.lit("not_a_task_path")))
    quarantine = df.where(~ok).select("line_no", "line", why.alias("reason"))
    return parsed, quarantine


def done_tasks(parsed: DataFrame) -> DataFrame:
    """Tasks the ledger marks done (no reason), with their first line number."""
    return (parsed.where(F.col("reason").isNull()).groupBy("tile_id", "year_month")
            .agg(F.min("line_no").alias("first_line_no")))


def positions(tasks: DataFrame) -> DataFrame:
    """1-based position of each task ordered by year_month, then tile_id.

    Computed without a global sort into one partition: tasks are ranked within their
    month (a window partitioned by month), and each month is offset by the number of
    tasks in earlier months, taken from a table with one row per month.
    """
    per_month = tasks.groupBy("year_month").agg(F.count("*").alias("_n"))
    offsets = per_month.select(
        "year_month", (F.sum("_n").over(Window.orderBy("year_month")) - F.col("_n")).alias("_before"))
    ranked = tasks.withColumn("_r", F.row_number().over(Window.partitionBy("year_month").orderBy("tile_id")))
    return (ranked.join(F.broadcast(offsets), "year_month")
            .withColumn("position", (F.col("_before") + F.col("_r")).cast("long"))
            .drop("_before", "_r"))


def pending_tasks(tasks: DataFrame, registered: DataFrame, parsed: DataFrame) -> DataFrame:
    """Tasks neither registered nor done in the ledger, with their position."""
    keys = ["tile_id", "year_month"]
    todo = (tasks.select(*keys).join(registered.select(*keys), keys, "left_anti")
            .join(done_tasks(parsed).select(*keys), keys, "left_anti"))
    return positions(todo).select("tile_id", "year_month", "position")


def ledger_reconcile(parsed: DataFrame, registered: DataFrame) -> DataFrame:
    """Done tasks with no live registration: to be removed from the ledger and redone."""
    keys = ["tile_id", "year_month"]
    return (done_tasks(parsed).join(registered.select(*keys), keys, "left_anti")
            .withColumn("reason", F.lit("not_indexed")))


def cleaned_ledger(lines: DataFrame, parsed: DataFrame, removed: DataFrame) -> DataFrame:
    """Ledger lines without the done-lines of removed tasks, in line order."""
    keys = ["tile_id", "year_month"]
    drop = (parsed.where(F.col("reason").isNull()).join(removed.select(*keys), keys, "left_semi")
            .select("line_no"))
    return lines.join(drop, "line_no", "left_anti").select("line_no", "line")
