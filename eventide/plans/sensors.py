"""Jobs over sensor CSV lines ``sensor_lines`` (``deviceId,temperature,timestamps``).

Arrival order is ``(file_name, line_no)``.  A reading is a line with at least
three comma-separated fields, trimmed of white space, a non-empty device and
integer temperature and epoch-ms time (:func:`eventide.functions.parsing.sensor_fields`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.parsing import field, rows_where, sensor_readings, to_int, trim_ws, with_sensor_fields
from eventide.operators.ordering import arrival_watermark, file_blocks, running_aggregate
from eventide.operators.windows import (
    accepted_by_watermark,
    event_time,
    with_sliding_windows,
    with_tumbling_window,
)
from eventide.sources.tables import read_table

ARRIVAL = ["file_name", "line_no"]

# Reading parse in DuckDB, shared by the SQL below.
READINGS_SQL = r"""
parts AS (SELECT file_name, line_no, line, string_split(line, ',') AS p FROM sensor_lines),
fields AS (SELECT file_name, line_no, line, len(p) AS n,
           trim(p[1], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS d,
           trim(p[2], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t,
           trim(p[3], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS s
           FROM parts),
typed AS (SELECT file_name, line_no, line, n, d,
          CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS temperature,
          CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS ts
          FROM fields),
readings AS (SELECT file_name, line_no, line, d AS device_id, temperature, ts FROM typed
             WHERE n >= 3 AND d <> '' AND temperature IS NOT NULL AND ts IS NOT NULL)
"""


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_readings(read_table(spark, data_dir, "sensor_lines"))


# ------------------------------------------------------------ parse and route

def ingest_sensor_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor lines loaded by position into typed readings."""
    return readings(spark, data_dir).select(*ARRIVAL, "device_id", "temperature", "ts")


INGEST_SENSOR_DELIMITED_SQL = "WITH " + READINGS_SQL + """
SELECT file_name, line_no, device_id, temperature, ts FROM readings
"""


def clean_temperature(line="line") -> "F.Column":
    """Second CSV field as an integer; missing or blank becomes 1, non-integers null."""
    parts = F.split(F.col(line), ",", -1)
    text = trim_ws(field(parts, 2))
    return F.when(text.isNull() | (text == ""), F.lit(1)).otherwise(to_int(text, 32))


def default_blank_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature text of every sensor line cleaned: blank or missing becomes 1."""
    lines = read_table(spark, data_dir, "sensor_lines")
    return lines.select(*ARRIVAL, clean_temperature().alias("temperature"))


DEFAULT_BLANK_VALUES_SQL = r"""
WITH f AS (SELECT file_name, line_no,
           trim(string_split(line, ',')[2], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t
           FROM sensor_lines)
SELECT file_name, line_no,
       CASE WHEN t IS NULL OR t = '' THEN 1
            WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS temperature
FROM f
"""


def route_column() -> "F.Column":
    return (
        F.when(~F.col("is_reading"), F.lit("reject"))
        .when(F.col("temperature") > 40, F.lit("hot"))
        .otherwise(F.lit("normal"))
    )


def route_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor line routed to ``reject``, ``hot`` or ``normal`` in one pass."""
    lines = with_sensor_fields(read_table(spark, data_dir, "sensor_lines"))
    return lines.select(*ARRIVAL, route_column().alias("route"))


ROUTE_OUTPUTS_SQL = "WITH " + READINGS_SQL + """
SELECT l.file_name, l.line_no,
       CASE WHEN r.file_name IS NULL THEN 'reject' WHEN r.temperature > 40 THEN 'hot' ELSE 'normal' END AS route
FROM sensor_lines l LEFT JOIN readings r USING (file_name, line_no)
"""


# ------------------------------------------------------------------ filters

def sensor_filter_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of devices whose id contains 1435, temperature renamed tp."""
    r = readings(spark, data_dir)
    return r.where(F.col("device_id").contains("1435")).select("device_id", F.col("temperature").alias("tp"), "ts")


SENSOR_FILTER_LIKE_SQL = "WITH " + READINGS_SQL + """
SELECT device_id, temperature AS tp, ts FROM readings WHERE contains(device_id, '1435')
"""


def sensor_filter_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of devices whose id contains 143 with a temperature above 40."""
    r = readings(spark, data_dir)
    kept = r.where(F.col("device_id").contains("143") & (F.col("temperature") > 40))
    return kept.select("device_id", F.col("temperature").alias("tp"), "ts")


SENSOR_FILTER_COMPOUND_SQL = "WITH " + READINGS_SQL + """
SELECT device_id, temperature AS tp, ts FROM readings WHERE contains(device_id, '143') AND temperature > 40
"""


# --------------------------------------------------------- tumbling windows

def _windowed(spark, data_dir, size_ms=5_000):
    return with_tumbling_window(readings(spark, data_dir), "ts", size_ms)


def window_reduction(kind: str) -> Column:
    """The reading a per-device window keeps, as a ``(temperature, ts)`` struct.

    ``first`` and ``last`` are by arrival; ``max_by`` is the hottest, the
    later arrival winning ties.  The same aggregate serves the batch jobs
    and the streaming form in :mod:`eventide.streaming.windows`.
    """
    reading = F.struct("temperature", "ts")
    if kind == "first":
        return F.min_by(reading, F.struct(*ARRIVAL))
    if kind == "last":
        return F.max_by(reading, F.struct(*ARRIVAL))
    if kind == "max_by":
        return F.max_by(reading, F.struct("temperature", *ARRIVAL))
    raise ValueError(f"unknown reduction {kind!r}")


def tumbling_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-arriving reading per device and five-second window."""
    w = _windowed(spark, data_dir)
    out = w.groupBy("device_id", "window_start_ms").agg(window_reduction("first").alias("r"))
    return out.select("device_id", event_time("window_start_ms").alias("window_start"), "r.temperature", "r.ts")


TUMBLING_FIRST_SQL = "WITH " + READINGS_SQL + """,
k AS (SELECT *, ts - (ts % 5000 + 5000) % 5000 AS ws,
      row_number() OVER (PARTITION BY device_id, ts - (ts % 5000 + 5000) % 5000 ORDER BY file_name, line_no) AS rn
      FROM readings)
SELECT device_id, epoch_ms(ws) AS window_start, temperature, ts FROM k WHERE rn = 1
"""


def tumbling_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature of the last-arriving reading per device and five-second window."""
    w = _windowed(spark, data_dir)
    out = w.groupBy("device_id", "window_start_ms").agg(window_reduction("last").alias("r"))
    out = out.withColumn("temperature", F.col("r.temperature"))
    return out.select("device_id", event_time("window_start_ms").alias("window_start"), "temperature")


TUMBLING_LAST_SQL = "WITH " + READINGS_SQL + """,
k AS (SELECT *, ts - (ts % 5000 + 5000) % 5000 AS ws,
      row_number() OVER (PARTITION BY device_id, ts - (ts % 5000 + 5000) % 5000 ORDER BY file_name DESC, line_no DESC) AS rn
      FROM readings)
SELECT device_id, epoch_ms(ws) AS window_start, temperature FROM k WHERE rn = 1
"""


def tumbling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hottest reading per device and five-second window; the later arrival wins ties."""
    w = _windowed(spark, data_dir)
    out = w.groupBy("device_id", "window_start_ms").agg(window_reduction("max_by").alias("r"))
    return out.select("device_id", event_time("window_start_ms").alias("window_start"), "r.temperature", "r.ts")


TUMBLING_MAX_BY_SQL = "WITH " + READINGS_SQL + """,
k AS (SELECT *, ts - (ts % 5000 + 5000) % 5000 AS ws,
      row_number() OVER (PARTITION BY device_id, ts - (ts % 5000 + 5000) % 5000
                         ORDER BY temperature DESC, file_name DESC, line_no DESC) AS rn
      FROM readings)
SELECT device_id, epoch_ms(ws) AS window_start, temperature, ts FROM k WHERE rn = 1
"""


def tumbling_global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all temperatures per five-second window, with the first-arriving device."""
    w = _windowed(spark, data_dir)
    out = w.groupBy("window_start_ms").agg(
        F.sum("temperature").alias("total"),
        F.min_by("device_id", F.struct(*ARRIVAL)).alias("first_device"),
    )
    return out.select(event_time("window_start_ms").alias("window_start"), "first_device", "total")


TUMBLING_GLOBAL_SUM_SQL = "WITH " + READINGS_SQL + """,
k AS (SELECT *, ts - (ts % 5000 + 5000) % 5000 AS ws FROM readings),
f AS (SELECT ws, device_id, row_number() OVER (PARTITION BY ws ORDER BY file_name, line_no) AS rn FROM k),
s AS (SELECT ws, sum(temperature)::BIGINT AS total FROM k GROUP BY ws)
SELECT epoch_ms(s.ws) AS window_start, f.device_id AS first_device, s.total FROM s JOIN f ON f.ws = s.ws AND f.rn = 1
"""


# ------------------------------------------------------------ early firings

def _next_tick(ts: str, interval_ms: int, end: str) -> "F.Column":
    """The first tick strictly after ``ts``: the next multiple of the interval, capped at the window end."""
    c = F.col(ts)
    nxt = c - F.pmod(c, F.lit(interval_ms)) + F.lit(interval_ms)
    return F.least(nxt, F.col(end))


def early_fire_sums(windowed: DataFrame, interval_ms: int, value: str = "temperature") -> DataFrame:
    """Cumulative sum of each window fired every ``interval_ms`` of event time and at its end.

    ``windowed`` has one row per (row, window) with ``window_start_ms``,
    ``window_end_ms`` and ``ts``.  Ticks are the epoch multiples of the
    interval strictly after the window's first row and before its end, plus
    the end; a firing sums the rows with ``ts < tick``.  Rows are summed per
    pane first, so each window is reduced to at most ``size / interval + 1``
    rows before the cumulative scan.
    """
    keys = ["window_start_ms", "window_end_ms"]
    panes = windowed.withColumn("tick_ms", _next_tick("ts", interval_ms, "window_end_ms"))
    pane_sums = panes.groupBy(*keys, "tick_ms").agg(F.sum(value).alias("pane_total"))
    firsts = windowed.groupBy(*keys).agg(F.min("ts").alias("first_ts"))
    first_tick = _next_tick("first_ts", interval_ms, "window_end_ms")
    ticks = firsts.withColumn(
        "tick_ms",
        F.explode(
            F.array_distinct(
                F.concat(
                    F.sequence(first_tick, F.greatest(first_tick, F.col("window_end_ms") - F.lit(1)), F.lit(interval_ms)),
                    F.array(F.col("window_end_ms")),
                )
            )
        ),
    ).where(F.col("tick_ms") <= F.col("window_end_ms"))
    joined = ticks.join(pane_sums, [*keys, "tick_ms"], "left")
    w = Window.partitionBy(*keys).orderBy("tick_ms").rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumn("total", F.sum(F.coalesce("pane_total", F.lit(0))).over(w).cast("bigint"))
    return out.select(
        event_time("window_start_ms").alias("window_start"), event_time("tick_ms").alias("tick"), "total"
    )


def purging_fire_sums(windowed: DataFrame, interval_ms: int, value: str = "temperature") -> DataFrame:
    """Per window, the sum added since the previous firing, for non-empty panes only.

    With a purging trigger each firing emits only its pane, so the result is
    a plain aggregate per (window, tick) and the panes add up to the window's
    total.
    """
    panes = windowed.withColumn("tick_ms", _next_tick("ts", interval_ms, "window_end_ms"))
    sums = panes.groupBy("window_start_ms", "tick_ms").agg(F.sum(value).cast("bigint").alias("total"))
    return sums.select(
        event_time("window_start_ms").alias("window_start"), event_time("tick_ms").alias("tick"), "total"
    )


def early_fire_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative temperature sum of each ten-second window, fired every three seconds."""
    return early_fire_sums(_windowed(spark, data_dir, 10_000), 3_000)


def early_fire_sliding_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative sums of 30-second windows sliding by 15 seconds, fired every five seconds."""
    windowed = with_sliding_windows(readings(spark, data_dir), "ts", 30_000, 15_000)
    return early_fire_sums(windowed, 5_000)


def early_fire_purging_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature added to each ten-second window per two-second firing; empty panes skipped."""
    return purging_fire_sums(_windowed(spark, data_dir, 10_000), 2_000)


def _early_fire_sql(size: int, slide: int, interval: int) -> str:
    per_row = size // slide
    return "WITH " + READINGS_SQL + f""",
w AS (SELECT r.ts, r.temperature, (r.ts - (r.ts % {slide} + {slide}) % {slide}) - k.i * {slide} AS ws
      FROM readings r, range(0, {per_row}) k(i)),
f AS (SELECT ws, ws + {size} AS we, min(ts) AS first_ts FROM w GROUP BY ws),
t AS (SELECT ws, we, unnest(list_distinct(list_concat(
        generate_series(least(first_ts - (first_ts % {interval} + {interval}) % {interval} + {interval}, we),
                        greatest(least(first_ts - (first_ts % {interval} + {interval}) % {interval} + {interval}, we), we - 1),
                        {interval}),
        [we]))) AS tick FROM f)
SELECT epoch_ms(t.ws) AS window_start, epoch_ms(t.tick) AS tick,
       (SELECT coalesce(sum(w.temperature), 0) FROM w WHERE w.ws = t.ws AND w.ts < t.tick)::BIGINT AS total
FROM t WHERE t.tick <= t.we
"""


EARLY_FIRE_WINDOW_SUMS_SQL = _early_fire_sql(10_000, 10_000, 3_000)
EARLY_FIRE_SLIDING_SUMS_SQL = _early_fire_sql(30_000, 15_000, 5_000)

EARLY_FIRE_PURGING_SUMS_SQL = "WITH " + READINGS_SQL + """,
w AS (SELECT ts, temperature, ts - (ts % 10000 + 10000) % 10000 AS ws FROM readings)
SELECT epoch_ms(ws) AS window_start,
       epoch_ms(least(ts - (ts % 2000 + 2000) % 2000 + 2000, ws + 10000)) AS tick,
       sum(temperature)::BIGINT AS total
FROM w GROUP BY 1, 2
"""


# -------------------------------------------------------------- hot runs

def hot_runs(kept: DataFrame, threshold: int = 40, run: int = 3) -> DataFrame:
    """Non-overlapping runs of ``run`` successive readings above ``threshold``.

    Per device and window, readings are ordered by ``(ts, file_name,
    line_no)`` and scanned greedily: a run starts wherever ``run``
    successive readings are hot, and the scan resumes after it.  Within an
    island of ``L`` successive hot readings this gives runs at offsets 0,
    ``run``, ``2*run``... as long as a full run fits, so the greedy scan is a
    gaps-and-islands computation.  Groups are one device's readings in one
    window, so they are bounded by time.
    """
    group = ["device_id", "window_start_ms"]
    order = ["ts", *ARRIVAL]
    w = Window.partitionBy(*group).orderBy(*order)
    hot = (F.col("temperature") > threshold).cast("int")
    x = kept.withColumn("idx", F.row_number().over(w) - 1).withColumn("is_hot", hot)
    x = x.withColumn("hot_before", F.sum("is_hot").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("is_hot"))
    x = x.where(F.col("is_hot") == 1).withColumn("island", F.col("idx") - F.col("hot_before"))
    iw = Window.partitionBy(*group, "island").orderBy(*order)
    x = x.withColumn("pos", F.row_number().over(iw) - 1)
    x = x.withColumn("island_len", F.count(F.lit(1)).over(Window.partitionBy(*group, "island")))
    x = x.withColumn("last_ts", F.lead("ts", run - 1).over(iw))
    runs = x.where((F.col("pos") % run == 0) & (F.col("pos") + run <= F.col("island_len")))
    return runs.select(
        "device_id",
        event_time("window_start_ms").alias("window_start"),
        F.col("idx").cast("int").alias("start_index"),
        F.col("ts").alias("first_ts"),
        "last_ts",
    )


def hot_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three successive readings above 40 degrees per device and five-second window.

    Readings arriving after their window closed (30 ms disorder) are dropped.
    """
    r = readings(spark, data_dir).select(*ARRIVAL, "device_id", "temperature", "ts")
    r = arrival_watermark(r, "ts", ARRIVAL, file_blocks("file_name", "line_no"), 30)
    r = with_tumbling_window(r, "ts", 5_000)
    kept = r.where(accepted_by_watermark("wm", "window_end_ms"))
    return hot_runs(kept)


HOT_SENSOR_RUNS_SQL = "WITH " + READINGS_SQL + """,
w AS (SELECT *, max(ts) OVER (ORDER BY file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30 AS wm,
      ts - (ts % 5000 + 5000) % 5000 AS ws FROM readings),
k AS (SELECT * FROM w WHERE wm IS NULL OR wm < ws + 5000 - 1),
i AS (SELECT *, row_number() OVER g - 1 AS idx,
      CASE WHEN temperature > 40 THEN 1 ELSE 0 END AS h
      FROM k WINDOW g AS (PARTITION BY device_id, ws ORDER BY ts, file_name, line_no)),
c AS (SELECT *, idx - (sum(h) OVER (PARTITION BY device_id, ws ORDER BY ts, file_name, line_no
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - h) AS island FROM i),
p AS (SELECT *, row_number() OVER (PARTITION BY device_id, ws, island ORDER BY ts, file_name, line_no) - 1 AS pos,
      count(*) OVER (PARTITION BY device_id, ws, island) AS len,
      lead(ts, 2) OVER (PARTITION BY device_id, ws, island ORDER BY ts, file_name, line_no) AS last_ts
      FROM c WHERE h = 1)
SELECT device_id, epoch_ms(ws) AS window_start, idx::INTEGER AS start_index, ts AS first_ts, last_ts
FROM p WHERE pos % 3 = 0 AND pos + 3 <= len
"""


# ------------------------------------------------------------- changelog

def count_changelog(df: DataFrame, key: str, order: list, bucket, name: str = "nums") -> DataFrame:
    """Running count per key as a retract changelog.

    For the k-th row of a key: when k > 1 first ``(false, key, k - 1)``
    withdraws the previous count, then ``(true, key, k)`` adds the new one.
    ``change_seq`` orders the changes of one key.  The running count is a
    bucketed scan, so a hot key does not land in one task.
    """
    counted = running_aggregate(df, [key], order, bucket, {"_k": ("count", F.lit(1))})
    k = F.col("_k").cast("bigint")
    changes = F.array(
        F.struct(F.lit(False).alias("is_add"), (k - 1).alias(name), (2 * k - 2).alias("change_seq")),
        F.struct(F.lit(True).alias("is_add"), k.alias(name), (2 * k - 1).alias("change_seq")),
    )
    exploded = counted.select(key, F.explode(changes).alias("c"))
    out = exploded.select("c.is_add", key, f"c.{name}", "c.change_seq")
    return out.where(F.col("is_add") | (F.col(name) > 0))


def device_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running reading count per device as a retract changelog."""
    r = readings(spark, data_dir).select(*ARRIVAL, "device_id")
    bucket = F.struct(*file_blocks("file_name", "line_no"))
    return count_changelog(r, "device_id", ARRIVAL, bucket).drop("change_seq")


DEVICE_COUNT_CHANGELOG_SQL = "WITH " + READINGS_SQL + """,
k AS (SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY file_name, line_no) AS k FROM readings)
SELECT true AS is_add, device_id, k::BIGINT AS nums FROM k
UNION ALL
SELECT false AS is_add, device_id, (k - 1)::BIGINT AS nums FROM k WHERE k > 1
"""


# ---------------------------------------------------------- keyed buffer

def keyed_event_buffer(spark: SparkSession, data_dir: str, delay_ms: int = 1_000) -> DataFrame:
    """Each device's readings, flushed by an event-time timer ``delay_ms`` after each reading.

    Every reading sets a timer at ``ts + delay``; a firing at ``T`` emits the
    readings of that device with ``ts <= T`` not emitted by an earlier
    firing.  A reading is therefore emitted by the first timer at or after
    its own time, which is ``delay`` after the earliest reading of the device
    within ``delay`` before it.  One row per (device, firing) with the
    buffered readings in time order; a buffer holds at most ``delay`` of one
    device's readings.

    The scan is split by time buckets per device; each bucket also sees the
    last ``delay`` of the bucket before it, so hot devices spread over tasks.
    """
    bucket_ms = 60_000
    r = readings(spark, data_dir).select(*ARRIVAL, "device_id", "temperature", "ts")
    r = r.withColumn("bucket", F.floor(F.col("ts") / bucket_ms))
    halo = (
        r.where(F.col("ts") - F.col("bucket") * bucket_ms >= bucket_ms - delay_ms)
        .withColumn("bucket", F.col("bucket") + 1)
        .withColumn("is_halo", F.lit(True))
    )
    both = r.withColumn("is_halo", F.lit(False)).unionByName(halo)
    w = Window.partitionBy("device_id", "bucket").orderBy("ts").rangeBetween(-delay_ms, 0)
    fired = both.withColumn("fire_ms", F.min("ts").over(w) + F.lit(delay_ms)).where(~F.col("is_halo"))
    out = fired.groupBy("device_id", "fire_ms").agg(
        F.sort_array(F.collect_list(F.struct("ts", "temperature", *ARRIVAL))).alias("readings")
    )
    return out.select("device_id", event_time("fire_ms").alias("fire_time"), "readings")
