"""Streaming forms agree with the batch forms; restarts neither lose nor repeat input."""

import os

from pyspark.sql import functions as F

from eventide.plans import actions, orders, payments
from eventide.sources.files import read_text_lines
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming.hot_items import start_hot_items
from eventide.streaming.order_timeout import order_status_stream
from eventide.streaming.reconcile import reconcile_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hot_items_stream_matches_batch_on_ordered_input(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    ordered = (
        read_table(spark, data_dir, "user_actions")
        .where(F.col("ts").isNotNull())
        .withColumn("seq", F.row_number().over(__import__("pyspark.sql").sql.Window.orderBy("ts", "seq")))
    )
    far = spark.createDataFrame([(10**9, 0, 0, 0, "pv", 4_102_444_800_000)], ordered.schema)
    ordered = ordered.unionByName(far)
    src = str(tmp_path / "actions")
    ordered.withColumn("part", F.ntile(4).over(__import__("pyspark.sql").sql.Window.orderBy("ts"))).write.partitionBy(
        "part").parquet(src)
    stream = spark.readStream.schema(SCHEMAS["user_actions"]).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    sink = str(tmp_path / "ranked")
    q = start_hot_items(stream, sink, str(tmp_path / "ckpt"), available_now=True)
    q.awaitTermination()
    got = spark.read.parquet(sink).drop("batch_id")
    want = actions.hot_items(ordered)
    assert _rows(got) == _rows(want)
    assert got.count() > 0


def _order_stream(spark, tmp_path, batches):
    src = tmp_path / "orders"
    schema = SCHEMAS["order_events"]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(src / f"b{i:02d}"))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(str(src))


def test_order_timeout_stream_emits_timeout_then_correction(spark, tmp_path):
    batches = [
        [(1, "create", None, 1000), (2, "create", None, 1000), (3, "pay", "t3", 1005)],
        [(1, "pay", "t1", 1030), (4, "create", None, 1010)],
        [(9, "modify", None, 1200)],
        [(9, "create", None, 1300)],
        # the watermark reaches 1290 here, so order 2's deadline passes before its payment
        [(10, "create", None, 1301)],
        [(2, "pay", "t2", 1300)],
        [(9, "create", None, 5000)],
    ]
    stream = _order_stream(spark, tmp_path, batches)
    out = order_status_stream(stream, retention_sec=3600)
    q = (out.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True)
         .start(str(tmp_path / "status")))
    q.awaitTermination()
    emitted = spark.read.parquet(str(tmp_path / "status")).collect()
    by_order = {}
    for r in emitted:
        by_order.setdefault(r.order_id, []).append(r.status)
    assert by_order[1] == ["paid"]
    assert by_order[3] == ["pay_without_create"]
    assert sorted(by_order[2]) == ["paid_late", "timeout"]
    assert by_order[4] == ["timeout"]
    flat = [r for b in batches for r in b]
    batch = {r.order_id: r.status for r in orders.order_status(
        spark.createDataFrame(flat, SCHEMAS["order_events"])).collect()}
    assert batch[2] == "paid_late" and batch[4] == "timeout"


def test_reconcile_stream_matches_batch(spark, tmp_path):
    pays = [(1, "pay", "a", 100), (2, "pay", "b", 110), (3, "pay", "c", 120), (3, "pay", "c", 120)]
    receipts = [("a", "x", 102), ("c", "x", 200), ("z", "x", 130), ("far", "x", 100000)]
    far_pay = [(9, "pay", "far-pay", 100000)]
    pdir, rdir = tmp_path / "pays", tmp_path / "receipts"
    spark.createDataFrame(pays + far_pay, SCHEMAS["order_events"]).coalesce(1).write.parquet(str(pdir))
    spark.createDataFrame(receipts, SCHEMAS["receipts"]).coalesce(1).write.parquet(str(rdir))
    ps = spark.readStream.schema(SCHEMAS["order_events"]).parquet(str(pdir))
    rs = spark.readStream.schema(SCHEMAS["receipts"]).parquet(str(rdir))
    q = (reconcile_stream(ps, rs).writeStream.outputMode("append").format("memory").queryName("recon")
         .option("checkpointLocation", str(tmp_path / "ckpt")).start())
    q.processAllAvailable()
    # a second, empty trigger lets the watermark release the leftovers
    q.processAllAvailable()
    q.stop()
    got = {(r.tx_id, r.status) for r in spark.table("recon").collect()}
    assert ("a", "matched") in got and ("b", "pay_only") in got
    assert ("c", "pay_only") in got and ("z", "receipt_only") in got


def test_text_stream_reads_new_files(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "one.txt").write_text("first line\n\nsecond  line\n", encoding="utf-8")
    stream = read_text_lines(spark, str(folder), streaming=True)
    q = stream.writeStream.format("memory").queryName("lines_seen").start()
    q.processAllAvailable()
    (folder / "two.txt").write_text("later line\r inside\n", encoding="utf-8")
    q.processAllAvailable()
    q.stop()
    lines = sorted(r.line for r in spark.table("lines_seen").collect())
    assert lines == sorted(["first line", "", "second  line", "later line\r inside"])


def _replay(spark, df, folder, parts=3):
    """Write ``df`` as ``parts`` folders of files, to be read one folder per trigger."""
    ranked = df.withColumn("_part", F.pmod(F.hash(*df.columns), F.lit(parts)))
    for i in range(parts):
        ranked.where(F.col("_part") == i).drop("_part").write.parquet(os.path.join(folder, f"p{i}"))


def _memory(stream, name, checkpoint, mode):
    q = (stream.writeStream.outputMode(mode).format("memory").queryName(name)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def test_distinct_users_and_word_counts_streams_match_batch(spark, data_root, tmp_path):
    from eventide.plans import logs, text
    from eventide.streaming.windows import distinct_users_stream, word_counts_stream

    data_dir = os.path.join(data_root, "sf0.001")
    logs_df = read_table(spark, data_dir, "log_lines")
    _replay(spark, logs_df, str(tmp_path / "logs"))
    stream = spark.readStream.schema(SCHEMAS["log_lines"]).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(str(tmp_path / "logs"))
    _memory(distinct_users_stream(stream), "distinct_seen", str(tmp_path / "ck1"), "complete")
    got = spark.table("distinct_seen").collect()[0].distinct_uids
    assert got == logs.distinct_uids(logs_df).collect()[0].distinct_uids

    lines = read_table(spark, data_dir, "text_lines")
    _replay(spark, lines, str(tmp_path / "lines"))
    stream = spark.readStream.schema(SCHEMAS["text_lines"]).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(str(tmp_path / "lines"))
    _memory(word_counts_stream(stream), "words_seen", str(tmp_path / "ck2"), "complete")
    assert _rows(spark.table("words_seen")) == _rows(text.count_words(lines))


def test_tumbling_device_stream_matches_batch_on_ordered_input(spark, data_root, tmp_path):
    from eventide.plans import sensors
    from eventide.streaming.windows import tumbling_device_stream

    data_dir = os.path.join(data_root, "sf0.001")
    readings = sensors.readings(spark, data_dir).select("device_id", "temperature", "ts", "file_name", "line_no")
    # a far-future reading closes every real window
    far = spark.createDataFrame([("zz-closer", 0, 4_102_444_800_000, "~", 0)], readings.schema)
    src = str(tmp_path / "readings")
    readings.unionByName(far).write.parquet(src)
    for kind, batch in [("first", sensors.tumbling_first), ("max_by", sensors.tumbling_max_by)]:
        stream = spark.readStream.schema(readings.schema).parquet(src)
        _memory(tumbling_device_stream(stream, kind, delay="0 seconds"), f"tumble_{kind}",
                str(tmp_path / f"ck_{kind}"), "append")
        got = spark.table(f"tumble_{kind}").where(F.col("device_id") != "zz-closer")
        want = batch(spark, data_dir).select("device_id", "window_start", "temperature", "ts")
        assert got.count() > 0
        assert _rows(got) == _rows(want)


def test_late_routing_stream_matches_batch_and_replays_the_same(spark, data_root, tmp_path):
    from eventide.streaming.late_routing import route_late_batch, start_late_routing

    data_dir = os.path.join(data_root, "sf0.001")
    acts = read_table(spark, data_dir, "user_actions")
    src = str(tmp_path / "actions")
    # three arrival ranges of seq, read one per trigger, in arrival order
    ranged = acts.withColumn("_part", F.ntile(3).over(__import__("pyspark.sql").sql.Window.orderBy("seq")))
    for i in (1, 2, 3):
        ranged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{src}/p{i}")
    stream = spark.readStream.schema(SCHEMAS["user_actions"]).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    out, marks = str(tmp_path / "routed"), str(tmp_path / "marks")
    q = start_late_routing(stream, out, marks, str(tmp_path / "ckpt"))
    q.awaitTermination()
    got = spark.read.parquet(out).select("seq", "window_end", "status")
    want = actions.late_action_routing(spark, data_dir)
    assert _rows(got) == _rows(want)
    assert {r.status for r in got.select("status").distinct().collect()} >= {"on_time"}

    # replaying the last batch rewrites the same rows
    last = int(max(r.batch_id for r in spark.read.parquet(out).select("batch_id").distinct().collect()))
    before = _rows(spark.read.parquet(f"{out}/batch_id={last}"))
    batch = ranged.where(F.col("_part") == 3).drop("_part")
    route_late_batch(batch, last, out, marks)
    assert _rows(spark.read.parquet(f"{out}/batch_id={last}")) == before


def test_running_totals_stream_matches_batch_on_ordered_input(spark, data_root, tmp_path):
    from pyspark.sql import Window

    from eventide.streaming.running_totals import running_totals_stream

    data_dir = os.path.join(data_root, "sf0.001")
    messages = read_table(spark, data_dir, "payment_messages")
    typed = payments.payments(messages)
    # three ranges of event time, read one per trigger, so event time never goes back across batches
    ranked = typed.withColumn("_part", F.ntile(3).over(Window.orderBy("event_ms", "offset")))
    src = str(tmp_path / "pays")
    for i in (1, 2, 3):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{src}/p{i}")
    schema = typed.schema
    for name, ttl, want in [
        ("ttl", 5_000, payments.expiring_totals(typed)),
        ("plain", None, typed.select(
            "offset", F.col("from_uid").alias("payer"), "event_time",
            F.sum(F.col("amount").cast("bigint")).over(
                Window.partitionBy("from_uid").orderBy("event_ms", "offset")
                .rowsBetween(Window.unboundedPreceding, 0)).alias("total"))),
    ]:
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", "true").parquet(src)
        _memory(running_totals_stream(stream, ttl_ms=ttl, delay="1 hour"), f"totals_{name}",
                str(tmp_path / f"ck_{name}"), "append")
        got = spark.table(f"totals_{name}")
        assert got.count() == typed.count()
        assert _rows(got) == _rows(want.select("offset", "payer", "event_time", "total"))


def test_count_changelog_stream_matches_batch(spark, data_root, tmp_path):
    from eventide.plans import sensors
    from eventide.streaming.changelog import count_changelog_stream

    data_dir = os.path.join(data_root, "sf0.001")
    readings = sensors.readings(spark, data_dir).select("file_name", "line_no", "device_id")
    _replay(spark, readings, str(tmp_path / "readings"))
    stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(str(tmp_path / "readings"))
    _memory(count_changelog_stream(stream, "device_id"), "changes_seen", str(tmp_path / "ck"), "append")
    got = spark.table("changes_seen").select("is_add", "device_id", "nums")
    want = sensors.device_count_changelog(spark, data_dir).select("is_add", "device_id", "nums")
    assert got.count() > 0
    assert _rows(got) == _rows(want)


def test_delayed_totals_stream_matches_batch(spark, data_root, tmp_path):
    from pyspark.sql import Window

    from eventide.streaming.delayed_totals import delayed_totals_stream

    data_dir = os.path.join(data_root, "sf0.001")
    typed = payments.payments(read_table(spark, data_dir, "payment_messages"))
    # a far-future payment of a made-up payer moves the watermark past every real report
    far = spark.createDataFrame([(10**12, "zz-closer", "zz", 1, 1, 4_102_444_800_000, None)], typed.schema)
    ranked = typed.unionByName(far).withColumn("_part", F.ntile(3).over(Window.orderBy("event_ms", "offset")))
    src = str(tmp_path / "pays")
    for i in (1, 2, 3):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{src}/p{i}")
    stream = spark.readStream.schema(typed.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    _memory(delayed_totals_stream(stream, delay="1 second"), "delayed_seen", str(tmp_path / "ck"), "append")
    got = spark.table("delayed_seen").where(F.col("payer") != "zz-closer")
    want = payments.delayed_totals(typed)
    assert got.count() == typed.count()
    assert _rows(got) == _rows(want.select("offset", "payer", "report_time", "total"))


def test_word_totals_stream_matches_batch(spark, data_root, tmp_path):
    from pyspark.sql import Window

    from eventide.plans import text
    from eventide.streaming.word_totals import word_totals_stream

    data_dir = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, data_dir, "text_lines")
    ranked = lines.withColumn("_part", F.ntile(3).over(Window.orderBy("file_name", "line_no")))
    src = str(tmp_path / "lines")
    for i in (1, 2, 3):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{src}/p{i}")
    stream = spark.readStream.schema(SCHEMAS["text_lines"]).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    _memory(word_totals_stream(stream), "word_totals_seen", str(tmp_path / "ck"), "append")
    got = spark.table("word_totals_seen")
    assert got.count() > 0
    assert _rows(got) == _rows(text.running_word_counts(lines))


def test_event_buffer_stream_matches_batch(spark, data_root, tmp_path):
    from pyspark.sql import Window

    from eventide.plans import sensors
    from eventide.streaming.event_buffer import event_buffer_stream

    data_dir = os.path.join(data_root, "sf0.001")
    readings = sensors.readings(spark, data_dir).select("device_id", "ts", "temperature", "file_name", "line_no")
    # a far-future reading of a made-up device moves the watermark past every real timer
    far = spark.createDataFrame([("zz-closer", 4_102_444_800_000, 0, "~", 0)], readings.schema)
    ranked = readings.unionByName(far).withColumn("_part", F.ntile(3).over(Window.orderBy("ts", "file_name", "line_no")))
    src = str(tmp_path / "readings")
    for i in (1, 2, 3):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{src}/p{i}")
    stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    _memory(event_buffer_stream(stream, delay="0 seconds"), "buffers_seen", str(tmp_path / "ck"), "append")
    got = spark.table("buffers_seen").where(F.col("device_id") != "zz-closer")
    want = sensors.keyed_event_buffer(spark, data_dir)
    assert got.count() > 0
    assert _rows(got) == _rows(want)


def test_risk_alerts_follow_rules_written_while_the_stream_runs(spark, tmp_path):
    from eventide.streaming.risk_alerts import alert_batch, start_risk_alerts

    t0 = 1_700_000_000_000
    control, src, out, work = (str(tmp_path / name) for name in ("control", "pays", "alerts", "work"))

    def publish(seq, second, body):
        row = spark.createDataFrame([(seq, second, "risk_rules", body)], "seq long, s long, topic string, body string")
        row.select("seq", F.timestamp_seconds("s").alias("received_at"), "topic", "body").write.mode("append").parquet(control)

    # Made-up payments of one payer, three to a batch.
    batches = [[(3 * b + i, 50, t0 + 1000 * (3 * b + i)) for i in range(3)] for b in range(3)]
    typed = [payments.payments(spark.createDataFrame(
        [(o, f'{{"amount":{a},"eventTime":{t},"fromUid":"u","ruleId":1,"toUid":"m"}}') for o, a, t in rows], "offset long, value string"))
        for rows in batches]
    rules = ["1 fromUid 120 10 sum", "1 fromUid 10000 10 sum", "1 fromUid 400 10 sum"]
    for b, rows in enumerate(typed):
        publish(b, t0 // 1000 + 3 * b, rules[b])
        rows.write.parquet(f"{src}/p{b}")
        stream = spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").parquet(src)
        start_risk_alerts(stream, lambda: spark.read.parquet(control), out, work).awaitTermination()  # stops and restarts
    got = _rows(spark.read.parquet(out).drop("batch_id"))
    everything = typed[0].union(typed[1]).union(typed[2])
    assert got == _rows(payments.risk_alerts(everything, payments.rule_table(spark.read.parquet(control))))
    assert [r.offset for r in spark.read.parquet(out).orderBy("offset").collect()] == [2, 8]
    # A replayed batch sees the rules and totals of its first try, also when newer rules have come since.
    publish(9, t0 // 1000 + 6, "1 fromUid 1 10 sum")
    alert_batch(typed[2], 2, spark.read.parquet(control), out, work)
    assert _rows(spark.read.parquet(out).drop("batch_id")) == got


def test_open_sessions_stream_equals_batch_after_restarts_and_replays(spark, tmp_path):
    import random

    from eventide.plans.sessions import open_sessions
    from eventide.streaming.open_sessions import gauge_batch, start_open_sessions

    rnd = random.Random(2)
    # Made-up signals: mostly in order, some a few seconds late, some without a time or key.
    rows = [(i, rnd.choice([1, 2, 3, None]), rnd.choice([None] + [300 * i - rnd.choice([0, 5, 400, 6000])] * 15),
             rnd.choice(["open", "open", "close", None])) for i in range(400)]
    schema = "seq long, session_key long, ts long, type string"
    src, out, work = (str(tmp_path / name) for name in ("signals", "gauge", "work"))
    parts = [spark.createDataFrame(rows[i : i + 100], schema) for i in range(0, 400, 100)]
    for i, part in enumerate(parts):
        part.write.parquet(f"{src}/p{i}")
        stream = spark.readStream.schema(part.schema).option("recursiveFileLookup", "true").parquet(src)
        start_open_sessions(stream, out, work).awaitTermination()  # stops and restarts
    gauge_batch(parts[3], 3, out, work)  # a replay
    gauge_batch(parts[0].limit(0), 4, out, work, last=True)
    want = open_sessions(spark.createDataFrame(rows, schema))
    assert want.count() > 50
    assert _rows(spark.read.parquet(out).drop("batch_id")) == _rows(want)


def test_outputs_of_a_stream_are_written_once_each(spark, tmp_path):
    from eventide.plans.routed import reading_routes
    from eventide.sinks.outputs import read_outputs, start_outputs, write_outputs

    src, out, checkpoint = (str(tmp_path / name) for name in ("lines", "out", "checkpoint"))
    # Made-up sensor lines; the second and fourth are no readings.
    rows = [("f", 1, "a,41,1000"), ("f", 2, "a,x,1000"), ("f", 3, "b, 5 ,2000"), ("f", 4, "")]
    parts = [spark.createDataFrame(rows[i : i + 2], "file_name string, line_no int, line string") for i in (0, 2)]
    for i, part in enumerate(parts):
        part.write.parquet(f"{src}/p{i}")
        stream = spark.readStream.schema(part.schema).option("recursiveFileLookup", "true").parquet(src)
        start_outputs(stream, reading_routes, out, checkpoint).awaitTermination()
    write_outputs(reading_routes(parts[1]), out, 1)  # a replay
    schema = reading_routes(parts[0]).schema
    assert sorted(tuple(r) for r in read_outputs(spark, out, schema, "main").collect()) == [
        ("f", 1, "a", 41, 1000, None), ("f", 3, "b", 5, 2000, None)]
    assert sorted(r.line for r in read_outputs(spark, out, schema, "rejects").collect()) == ["", "a,x,1000"]
    assert read_outputs(spark, out, schema).count() == 4


def test_login_warnings_stream_equals_batch_on_disordered_input(spark, tmp_path):
    import random

    from eventide.plans.logins import failure_pairs, warnings_of
    from eventide.streaming.login_warnings import start_login_warnings, warn_batch

    rnd = random.Random(6)
    # Made-up attempts, up to five seconds late, some without a user or time.
    rows = [(i, rnd.choice(["a", "b", None]), None, rnd.choice(["fail", "fail", "success", None]),
             rnd.choice([None] + [300 * i - rnd.randrange(5000)] * 15)) for i in range(300)]
    schema = "seq long, user_id string, ip string, type string, ts long"
    parts = [spark.createDataFrame(rows[i : i + 100], schema) for i in range(0, 300, 100)]
    src, out, work = (str(tmp_path / name) for name in ("logins", "warnings", "work"))
    for i, part in enumerate(parts):
        part.write.parquet(f"{src}/p{i}")
        stream = spark.readStream.schema(part.schema).option("recursiveFileLookup", "true").parquet(src)
        start_login_warnings(stream, out, work).awaitTermination()  # stops and restarts
    warn_batch(parts[2], 2, out, work)  # a replay
    warn_batch(parts[0].limit(0), 3, out, work, last=True)
    want = warnings_of(failure_pairs(spark.createDataFrame(rows, schema)))
    assert want.count() > 20
    assert _rows(spark.read.parquet(out).drop("batch_id")) == _rows(want)
