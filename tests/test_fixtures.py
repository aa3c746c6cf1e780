"""Small hand-built cases with known answers, including boundaries and dirty values."""

from pyspark.sql import functions as F

from eventide.functions.hashing import abs_java_string_hash, java_string_hash
from eventide.functions import parsing
from eventide.functions.parsing import with_log_payload
from eventide.operators.joins import as_of_join
from eventide.operators.windows import with_tumbling_window
from eventide.plans import actions, orders, payments, sensors, sessions, text
from eventide.plans.logins import date_configs, format_times
from eventide.sources.files import read_csv_table, read_directory_lines


def test_order_timeout_cases(spark):
    rows = [
        (71, "create", None, 500), (71, "pay", "p71", 530),
        (72, "create", None, 500), (72, "modify", None, 510),
        (73, "create", None, 500), (73, "pay", "p73", 559),
        (74, "create", None, 500), (74, "pay", "p74", 560),
        (75, "create", None, 500), (75, "pay", "p75", 9000),
        (76, "pay", "p76", 500),
        (77, "create", None, 500), (77, "pay", "p77", 450),
        (78, "PAY", "p78", 500), (78, "create", None, None),
        (79, "create", None, 500), (79, "create", None, 500), (79, "pay", "", 520),
    ]
    df = spark.createDataFrame(rows, "order_id bigint, event_type string, tx_id string, ts_sec bigint")
    got = {r.order_id: r.status for r in orders.order_status(df).collect()}
    assert got == {71: "paid", 72: "timeout", 73: "paid", 74: "paid_late", 75: "paid_late",
                   76: "pay_without_create", 77: "pay_without_create", 79: "paid"}


def test_reconciliation_cases(spark):
    pays = [("m1", 1000), ("m2", 1000), ("late", 1000), ("alone", 1000), ("m1", 1000)]
    receipts = [("m1", "alipay", 1002), ("m2", None, 998), ("late", "wechat", 2000), ("other", "unionpay", 1000), ("none", None, None)]
    p = spark.createDataFrame(pays, "tx_id string, ts_sec bigint")
    r = spark.createDataFrame(receipts, "tx_id string, pay_channel string, ts_sec bigint")
    out = orders.reconcile(p, r).groupBy("status").count().collect()
    assert {x["status"]: x["count"] for x in out} == {"matched": 2, "pay_only": 2, "receipt_only": 2}


def test_reconciliation_window_edges(spark):
    p = spark.createDataFrame([("a", 100), ("b", 100), ("c", 100), ("d", 100)], "tx_id string, ts_sec bigint")
    r = spark.createDataFrame([("a", None, 97), ("b", None, 105), ("c", None, 96), ("d", None, 106)],
                              "tx_id string, pay_channel string, ts_sec bigint")
    got = {(x.tx_id, x.status) for x in orders.reconcile(p, r).collect()}
    assert got == {("a", "matched"), ("b", "matched"), ("c", "pay_only"), ("c", "receipt_only"),
                   ("d", "pay_only"), ("d", "receipt_only")}


def _readings(spark, temps, device="d1", start=1000, step=100):
    rows = [(device, t, start + i * step, "f", i + 1) for i, t in enumerate(temps)]
    df = spark.createDataFrame(rows, "device_id string, temperature int, ts bigint, file_name string, line_no int")
    return with_tumbling_window(df, "ts", 5_000)


def test_hot_runs(spark):
    def runs(temps):
        return sorted(r.start_index for r in sensors.hot_runs(_readings(spark, temps)).collect())

    assert runs([41, 42, 43]) == [0]
    assert runs([41, 42, 10, 50]) == []
    assert runs([40] + [41] * 7) == [1, 4]


def test_open_sessions_floor_and_carry(spark):
    # windows [close, open], [open, open], [close]
    rows = [(1, 7, 1000, "close"), (2, 7, 2000, "open"), (3, 7, 6000, "open"), (4, 7, 7000, "open"),
            (5, 7, 11000, "close")]
    df = spark.createDataFrame(rows, "seq bigint, session_key bigint, ts bigint, type string")
    got = [r.open_count for r in sessions.open_sessions(df).orderBy("window_end").collect()]
    assert got == [1, 3, 2]


def test_inverted_index_case_and_hash(spark):
    lines = spark.createDataFrame([("f1", 1, "Spark, spark (Spark) data.")], "file_name string, line_no int, line string")
    got = {(r.word, r.cnt) for r in text.index_words(lines).collect()}
    assert got == {("Spark", 2), ("spark", 1)}
    one = spark.createDataFrame([("stream", "a.txt")], "w string, f string")
    assert one.select(abs_java_string_hash(F.concat("w", "f"))).first()[0] == 1627255779


def test_java_hash_matches_jvm(spark):
    # non-ASCII, a supplementary character and a string whose hash is the minimum integer
    words = ["", "a", "hello world", "中文字符", "emoji \U0001F600", "polygenelubricants"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(java_string_hash(F.col("w"))).collect()]
    expected = []
    for w in words:
        h = 0
        units = w.encode("utf-16-be")
        for i in range(0, len(units), 2):
            h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
        expected.append(h - 2**32 if h >= 2**31 else h)
    assert got == expected
    assert expected[-1] == -(2**31)
    assert df.where(F.col("w") == "polygenelubricants").select(abs_java_string_hash(F.col("w"))).first()[0] == 2**31


def _pay_messages(spark, pays):
    rows = [(i, f'{{"amount":{a},"eventTime":{t},"fromUid":"{f}","ruleId":{r},"toUid":"{to}"}}')
            for i, (a, t, f, r, to) in enumerate(pays)]
    return payments.payments(spark.createDataFrame(rows, "offset bigint, value string"))


def _rules(spark, bodies):
    rows = [(i, "2000-01-01 00:00:00", "risk_rules", b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "seq bigint, received_at string, topic string, body string")
    return payments.rule_table(df.withColumn("received_at", F.to_timestamp("received_at")))


def test_risk_alert_sum_and_trailing(spark):
    t0 = 1_000_000_000_000
    pays = _pay_messages(spark, [(60, t0, "123", 1, "m"), (40, t0 + 5000, "123", 1, "m"),
                                 (1, t0 + 10000, "123", 1, "m"), (5, t0 + 11000, "123", 1, "m")])
    rules = _rules(spark, ["1 fromUid 100 10 sum"])
    alerts = payments.risk_alerts(pays, rules).orderBy("offset").collect()
    assert [(a.value, a.group_key) for a in alerts] == [(101, "1##123"), (106, "1##123")]
    trailing = payments.trailing_risk_alerts(pays, rules).collect()
    assert [a.value for a in trailing] == [101]


def test_risk_alert_average_truncates(spark):
    t0 = 1_000_000_000_000
    pays = _pay_messages(spark, [(50, t0, "u", 2, "m"), (51, t0 + 1, "u", 2, "m"), (60, t0 + 2, "u", 2, "m"),
                                 (90, t0 + 3, "v", 2, "m")])
    rules = _rules(spark, ["2 fromUid_toUid 50 10 avg", "junk", "", "3 toUid 1 1 max"])
    alerts = payments.risk_alerts(pays, rules).collect()
    assert sorted((a.group_key, a.value) for a in alerts) == [("2##u_m", 53), ("2##v_m", 90)]


def test_payment_schema_checks(spark):
    # made-up payment messages with dirty fields
    values = [
        '{"amount":5,"eventTime":1,"fromUid":"u","ruleId":1,"toUid":"m"}',
        '{"amount":"5","eventTime":1,"fromUid":"u","ruleId":1,"toUid":"m"}',
        '{"amount":5.0,"eventTime":1,"fromUid":"u","ruleId":1,"toUid":"m"}',
        '{"amount":5,"eventTime":1,"fromUid":7,"ruleId":1,"toUid":"m"}',
        '{"amount":99999999999,"eventTime":1,"fromUid":"u","ruleId":1,"toUid":"m"}',
        '{"amount":null,"eventTime":1,"fromUid":"u","ruleId":1,"toUid":"m"}',
        '{"amount":1,"fromUid":"u","ruleId":1,"toUid":"m"}',
        '{"amount":-3,"eventTime":2,"fromUid":" U1 ","ruleId":1,"toUid":"m","memo":"备注 ✓"}',
        '{"amount":1,"eventTime":1,"fromUid":"u","rul',
        "ping",
        "[1]",
        None,
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset bigint, value string")
    got = [(r.offset, r.amount, r.from_uid) for r in payments.payments(df).orderBy("offset").collect()]
    assert got == [(0, 5, "u"), (7, -3, " U1 ")]


def test_late_labels(spark):
    rows = [(i, s * 1000) for i, s in enumerate([1, 6, 2, 11, 3, 4])]
    df = spark.createDataFrame(rows, "seq bigint, ts bigint")
    got = [r.status for r in actions.label_lateness(df).orderBy("seq").collect()]
    assert got == ["on_time", "on_time", "late_accepted", "on_time", "too_late", "too_late"]


def _temps(spark, values_at):
    rows = [("d", v, t * 1000, "f", i) for i, (v, t) in enumerate(values_at)]
    df = spark.createDataFrame(rows, "device_id string, temperature int, ts bigint, file_name string, line_no int")
    return with_tumbling_window(df, "ts", 10_000)


def test_early_and_purging_firings(spark):
    w = _temps(spark, [(1, 1), (2, 4), (4, 9)])
    early = [(r.tick.second, r.total) for r in sensors.early_fire_sums(w, 3_000).orderBy("tick").collect()]
    assert early == [(3, 1), (6, 3), (9, 3), (10, 7)]
    purged = [(r.tick.second, r.total) for r in sensors.purging_fire_sums(w, 2_000).orderBy("tick").collect()]
    assert purged == [(2, 1), (6, 2), (10, 4)]


def test_top_n_ties_by_item(spark):
    rows = [(i, 1, item, 1, "buy", 1000 + i) for i, item in enumerate([7, 3, 7, 3])]
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts bigint")
    ranked = actions.hot_items(df).where(F.col("window_end") == F.timestamp_millis(F.lit(300_000))).orderBy("rank")
    assert [(r.item_id, r.buy_count) for r in ranked.collect()] == [(3, 2), (7, 2)]


def test_log_payload_markers(spark):
    # made-up log lines
    lines = [
        '{"content":"GET requestParam :{\\"uid\\":\\"u1\\"}, response :ok"}',
        '{"content":"GET requestParam :{\\"uid\\":\\"u2\\"}"}',
        '{"content":"no markers here"}',
        '{"content":"GET requestParam :{\\"uid\\":\\"u3\\", response :ok"}',
        "not json",
        '{"content":5}',
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "n int, line string")
    strict = with_log_payload(df, "line", require_end=True).where("payload_ok").select("n", "uid", "app_id")
    assert [tuple(r) for r in strict.orderBy("n").collect()] == [(0, "u1", None)]
    loose = with_log_payload(df, "line", require_end=False).where("payload_ok").select("n", "uid")
    assert [tuple(r) for r in loose.orderBy("n").collect()] == [(0, "u1"), (1, "u2")]


def test_default_blank_values(spark):
    lines = ["d,,1", "d, ,1", "d,7,1", "d", "d,41.5,1", "d,NaN,1"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [r[0] for r in df.select(sensors.clean_temperature()).collect()]
    assert got == [1, 1, 7, 1, None, None]


def test_count_changelog(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, o int")
    out = sensors.count_changelog(df, "k", ["o"], F.lit(0)).orderBy("k", "change_seq").collect()
    assert [(r.is_add, r.k, r.nums) for r in out] == [(True, "a", 1), (False, "a", 1), (True, "a", 2), (True, "b", 1)]


def test_only_whole_json_objects_are_payments(spark):
    good = '{"amount":5,"eventTime":1000,"fromUid":"a","ruleId":1,"toUid":"b"}'
    bad = [good + " junk", good + good, good + "," + good, good.replace('"', "'"), good.replace("5", "NaN"), good[:-1] + ",}", "ping",
           "[" + good + "]", good[:-1], "", None]
    rows = [(i, v) for i, v in enumerate([good, "\n\t " + good + " ", *bad])]
    got = parsing.with_payment_fields(spark.createDataFrame(rows, "id int, value string")).where("is_payment").collect()
    assert sorted(r["id"] for r in got) == [0, 1]


def test_as_of_plans_agree_within_a_millisecond(spark):
    events = spark.sql("SELECT 1 AS k, timestamp'2025-03-03 00:00:00.000100' AS t")
    table = spark.sql("""SELECT 1 AS k, timestamp'2025-03-01' AS since, timestamp'2025-03-03 00:00:00.000500' AS valid_to, 'old' AS v
                         UNION ALL SELECT 1, timestamp'2025-03-03 00:00:00.000500', null, 'new'""")
    got = [as_of_join(events, table, "k", events["t"], "since", method=m).first()["v"] for m in ("broadcast", "scan")]
    assert got == ["old", "old"]


def test_files_keep_names_and_fields_as_written(spark, tmp_path):
    folder = tmp_path / "with space"
    folder.mkdir()
    (folder / "a b+c.txt").write_bytes(b",5,6\r\nd, 7 ,x\n\n")
    got = read_directory_lines(spark, str(folder)).collect()
    assert [tuple(r) for r in got] == [("a b+c.txt", ",5,6\r"), ("a b+c.txt", "d, 7 ,x"), ("a b+c.txt", "")]
    assert {tuple(r) for r in read_csv_table(spark, str(folder)).collect()} == {("", 5, 6), ("d", 7, None)}


def test_only_letters_and_quotes_mean_something_in_date_patterns(spark):
    logins = spark.createDataFrame([(1, 1741000000000)], "seq long, ts long")
    configs = spark.sql("""SELECT 1L AS cfg_key, timestamp'2020-01-01' AS received_at, cast(null AS timestamp) AS valid_to,
                           "[yyyy] #{MM} 'T'[" AS pattern""")
    assert format_times(logins, configs).first()["formatted"] == "[2025] #{03} T["


def test_json_text_must_be_one_object(spark):
    one = '{"amount":1,"eventTime":1700000000000,"fromUid":"a","ruleId":1,"toUid":"b"}'
    # Made-up messages: only the first two are one object and nothing else.
    texts = [one, f" {one}\n", f"{one},{one}", f"{one}],[{one}", f"{one} junk", f"{one}{one}", f"[{one}]", "", None,
             f'{one},{{"#":0}}],[', "{", "1"]
    rows = spark.createDataFrame(list(enumerate(texts)), "offset long, value string")
    assert sorted(r.offset for r in payments.payments(rows).collect()) == [0, 1]


def test_date_configs_must_be_one_object(spark):
    good = '{"key":1,"pattern":"yyyy"}'
    texts = [good, good + " junk", good + good, '{"key":"1","pattern":"yyyy"}', '{"key":1}']
    rows = spark.createDataFrame([(i, "date_format", t) for i, t in enumerate(texts)], "seq long, topic string, body string")
    assert [r.seq for r in date_configs(rows.withColumn("received_at", F.current_timestamp())).collect()] == [0]


def test_times_and_windows_out_of_range_stop_no_job(spark):
    t0, far = 1_700_000_000_000, 2**63 - 1
    pays = _pay_messages(spark, [(60, t0, "u", 1, "m"), (60, far, "u", 1, "m"), (60, -far, "u", 1, "m"), (60, t0 + 1, "u", 1, "m")])
    assert [r.event_time is None for r in pays.orderBy("offset").collect()] == [False, True, True, False]
    rules = _rules(spark, [f"1 fromUid 100 {far} sum", f"2 fromUid 100 -{far} sum"])
    for alerts in (payments.risk_alerts, payments.trailing_risk_alerts):
        assert [(r.offset, r.value) for r in alerts(pays, rules).collect()] == [(3, 120)]
    for job in (payments.delayed_totals, payments.expiring_totals):
        assert sorted(r.offset for r in job(pays).collect()) == [0, 3]
    assert payments.event_rate(pays).count() == 1
    lines = spark.createDataFrame([("d", 1, far), ("d", 1, t0)], "device_id string, temperature int, ts long")
    assert with_tumbling_window(lines, "ts", 5_000).count() == 1
