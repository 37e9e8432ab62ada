"""Watermarks, allowed lateness, late-data side output and marker-triggered firings.

Arrival order is ``record_id``. ``M`` is the largest event time among earlier
arrivals of any guid; with no delay the watermark a row sees is ``M - 1 ms``.
Each window's firings are then derived per window from the per-row lateness
classes, in bounded per-window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.time import ms_ts
from eventide.operators.lateness import classify_lateness, with_arrival_max
from eventide.operators.windows import tumble
from eventide.session import work_dir
from eventide.sinks.files import split_outputs

SECOND = 1000


def _arrivals(spark, data_dir, columns) -> DataFrame:
    acts = tables.app_events(spark, data_dir, ["ts_ms", *columns])
    raw = tables.read(spark, data_dir, "app_events", ["record_id"])
    return with_arrival_max(acts, "ts_ms", "record_id", out="m", bounds_from=raw)


def row_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark each action sees on arrival (bounded delay zero)."""
    rows = _arrivals(spark, data_dir, [])
    wm = F.col("m") - 1
    return rows.select("record_id", "ts_ms", wm.alias("watermark"),
                       F.coalesce(F.col("ts_ms") <= wm, F.lit(False)).alias("is_late"))


def _classified(spark, data_dir, columns, lateness_ms, size_ms=10 * SECOND):
    rows = tumble(_arrivals(spark, data_dir, columns), "ts_ms", size_ms, "ws", "we")
    return classify_lateness(rows, "we", "m", lateness_ms=lateness_ms)


def late_rows_side_output(spark: SparkSession, data_dir: str, lateness_ms: int = 2 * SECOND,
                          target: str | None = None) -> DataFrame:
    """Actions that miss their 10 s window's grace period, written as a side output.

    One pass writes accepted and late rows to folders of ``<target>/rows``; the counts of accepted rows per guid and window go to
    ``<target>/windows``. The late rows are returned as written.
    """
    target = target or work_dir(spark, "late_rows_side_output")
    rows = _classified(spark, data_dir, ["guid", "event_id"], lateness_ms).withColumn("late", F.col("lateness") == "too_late")
    rows = split_outputs(rows.drop("lateness"), f"{target}/rows", "late")
    window = [ms_ts(F.col("ws")).alias("window_start"), ms_ts(F.col("we")).alias("window_end")]
    rows.where("not late").groupBy("guid", "ws", "we").agg(F.count(F.lit(1)).alias("cnt")).select("guid", *window, "cnt").write.parquet(f"{target}/windows")
    return rows.where("late").select("record_id", "guid", "event_id", "ts_ms", window[0], (F.col("m") - F.col("ts_ms")).alias("lag_ms"))


def allowed_lateness_refires(spark: SparkSession, data_dir: str, lateness_ms: int = 2 * SECOND) -> DataFrame:
    """Per guid, 10 s window counts: one firing for the on-time rows, one more per late-accepted row.

    A window whose first accepted row is already late is created by that row and
    fires immediately, so it has no firing with count 0.
    """
    rows = _classified(spark, data_dir, ["guid"], lateness_ms).where(F.col("lateness") != "too_late")
    per_window = Window.partitionBy("guid", "ws")
    rows = rows.withColumn("_on", F.count(F.when(F.col("lateness") == "on_time", 1)).over(per_window))
    first = (rows.where(F.col("lateness") == "on_time")
                 .groupBy("guid", "ws", "we").agg(F.count(F.lit(1)).alias("cnt"))
                 .select("guid", "ws", "we", F.lit(0).alias("fire_no"), "cnt"))
    late_order = Window.partitionBy("guid", "ws").orderBy("record_id")
    refires = (rows.where(F.col("lateness") == "late")
                   .withColumn("_j", F.row_number().over(late_order))
                   .select("guid", "ws", "we",
                           (F.col("_j") - F.when(F.col("_on") == 0, 1).otherwise(0)).alias("fire_no"),
                           (F.col("_on") + F.col("_j")).alias("cnt")))
    return (first.unionByName(refires)
                 .select("guid", ms_ts(F.col("ws")).alias("window_start"), ms_ts(F.col("we")).alias("window_end"),
                         F.col("fire_no").cast("int"), F.col("cnt").cast("long")))


def marker_trigger_counts(spark: SparkSession, data_dir: str, marker: str = "e0x",
                          keep_ms: int = 10 * SECOND, size_ms: int = 10 * SECOND) -> DataFrame:
    """Per guid, window counts fired early at every marker and finally at window end.

    Before each count, markers are evicted, and so are rows at least ``keep_ms`` older than the newest row of the window so far. Rows
    arriving after the watermark passed their window are dropped (no lateness).
    """
    rows = _classified(spark, data_dir, ["guid", "event_id"], 0, size_ms).where(F.col("lateness") == "on_time")
    is_marker = F.col("event_id") == marker
    # a row goes once a row at least keep_ms newer has arrived: its own arrival or that one's, whichever is later
    newer = Window.partitionBy("guid", "ws").orderBy("ts_ms").rangeBetween(keep_ms, Window.unboundedFollowing)
    leaves = F.greatest("record_id", F.min(F.when(~is_marker, F.col("record_id"))).over(newer))
    steps = rows.withColumn("leaves", F.when(~is_marker & F.min(F.when(~is_marker, F.col("record_id"))).over(newer).isNotNull(), leaves)).select(
        "guid", "ws", "we", is_marker.alias("fires"), F.inline(F.array(
            F.struct(F.col("record_id").alias("at"), F.when(is_marker, 0).otherwise(1).alias("step")),
            F.struct(F.col("leaves").alias("at"), F.lit(-1).alias("step"))))).where("at is not null")
    so_far = Window.partitionBy("guid", "ws").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    fire_no = F.row_number().over(Window.partitionBy("guid", "ws").orderBy("at")) - 1
    early = steps.withColumn("cnt", F.sum("step").over(so_far)).where("fires").select(
        "guid", "ws", "we", fire_no.alias("fire_no"), F.lit(False).alias("is_final"), "cnt")
    final = steps.groupBy("guid", "ws", "we").agg(F.count_if("fires").alias("fire_no"), F.sum("step").alias("cnt")).select(
        "guid", "ws", "we", "fire_no", F.lit(True).alias("is_final"), "cnt")
    return early.unionByName(final).select("guid", ms_ts(F.col("ws")).alias("window_start"), ms_ts(F.col("we")).alias("window_end"),
                                           F.col("fire_no").cast("int"), "is_final", F.col("cnt").cast("long"))


_ARRIVALS_SQL = """
SELECT *, max(ts_ms) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
       floor(ts_ms / 10000)::BIGINT * 10000 AS ws
FROM (SELECT DISTINCT ON (record_id) * FROM app_events)
"""

ROW_WATERMARKS_SQL = f"""
SELECT record_id, ts_ms, m - 1 AS watermark, coalesce(ts_ms <= m - 1, false) AS is_late FROM ({_ARRIVALS_SQL})
"""

LATE_ROWS_SIDE_OUTPUT_SQL = f"""
SELECT record_id, guid, event_id, ts_ms, make_timestamp(ws * 1000) AS window_start, m - ts_ms AS lag_ms
FROM ({_ARRIVALS_SQL}) WHERE m >= ws + 10000 + 2000
"""

ALLOWED_LATENESS_REFIRES_SQL = f"""
WITH a AS (SELECT *, CASE WHEN m IS NULL OR m < ws + 10000 THEN 'on' WHEN m < ws + 12000 THEN 'late' END AS cls
           FROM ({_ARRIVALS_SQL})),
o AS (SELECT guid, ws, count(*) FILTER (WHERE cls = 'on') AS on_cnt FROM a WHERE cls IS NOT NULL GROUP BY 1, 2),
l AS (SELECT a.guid, a.ws, row_number() OVER (PARTITION BY a.guid, a.ws ORDER BY record_id) AS j FROM a WHERE cls = 'late')
SELECT guid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       0 AS fire_no, on_cnt AS cnt FROM o WHERE on_cnt > 0
UNION ALL
SELECT l.guid, make_timestamp(l.ws * 1000), make_timestamp((l.ws + 10000) * 1000),
       (l.j - CASE WHEN o.on_cnt = 0 THEN 1 ELSE 0 END)::INTEGER, o.on_cnt + l.j
FROM l JOIN o USING (guid, ws)
"""

MARKER_TRIGGER_COUNTS_SQL = f"""
WITH a AS (SELECT *, count(*) FILTER (WHERE event_id <> 'e0x')
                      OVER (PARTITION BY guid, ws ORDER BY record_id) AS n
           FROM ({_ARRIVALS_SQL}) WHERE m IS NULL OR m < ws + 10000)
SELECT guid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       (row_number() OVER (PARTITION BY guid, ws ORDER BY record_id) - 1)::INTEGER AS fire_no,
       false AS is_final, n AS cnt
FROM a WHERE event_id = 'e0x'
UNION ALL
SELECT guid, make_timestamp(ws * 1000), make_timestamp((ws + 10000) * 1000),
       count(*) FILTER (WHERE event_id = 'e0x')::INTEGER, true, count(*) FILTER (WHERE event_id <> 'e0x')
FROM a GROUP BY guid, ws
"""
