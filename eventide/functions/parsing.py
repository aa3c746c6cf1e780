"""Column expressions that turn raw messages and lines into typed fields.

All of them are built from Spark SQL built-ins, so they run inside
whole-stage code generation and never leave the JVM.  Malformed input gives
nulls (``try_`` functions), never a failed task, because ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space removed by "trimmed of white space".
WHITESPACE = " \t\n\r\f\u000b"

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rows_where(df: DataFrame, condition, columns: list | None = None) -> DataFrame:
    """The rows of ``df`` where ``condition`` is true, with ``columns`` (default: all).

    Used instead of ``where`` when the condition is a flag computed by a
    parse.  Catalyst pushes a filter below the projection that computes its
    column and substitutes the flag's whole expression into it, once per
    reference and again for every level of nested parsing, so a filter on a
    parsed flag would parse each row many times.  Here the kept rows are the
    output of a generator (``inline`` of a one-row array, or of nothing),
    whose columns are never substituted, so each row is parsed once.
    """
    cols = [col_of(c) for c in (columns if columns is not None else df.columns)]
    return df.select(F.inline(F.when(col_of(condition), F.array(F.struct(*cols)))))


def trim_ws(c) -> Column:
    """Remove leading and trailing ASCII white space, including ``\\r``."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def to_int(text, bits: int = 32) -> Column:
    """A plain decimal integer in range, else null."""
    text = col_of(text)
    target = "int" if bits == 32 else "bigint"
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(target))


def field(parts: Column, index: int) -> Column:
    """1-based element of an array, null when missing."""
    return F.try_element_at(parts, F.lit(index))


# ---------------------------------------------------------------- sensor lines

def sensor_fields(line="line") -> dict[str, Column]:
    """Split ``deviceId,temperature,timestamps`` into typed, trimmed fields.

    Returns the columns ``device_id``, ``temperature``, ``ts`` and
    ``is_reading``.  A line is a reading when it has at least three
    comma-separated fields, a non-empty device and integer temperature and
    time; fields after the third are ignored.
    """
    parts = F.split(col_of(line), ",", -1)
    device = trim_ws(field(parts, 1))
    temperature = to_int(trim_ws(field(parts, 2)), 32)
    ts = to_int(trim_ws(field(parts, 3)), 64)
    is_reading = (
        (F.size(parts) >= 3)
        & (device != "")
        & temperature.isNotNull()
        & ts.isNotNull()
    )
    return {
        "device_id": device,
        "temperature": temperature,
        "ts": ts,
        "is_reading": F.coalesce(is_reading, F.lit(False)),
    }


def with_sensor_fields(df, line="line"):
    """Add ``device_id``, ``temperature``, ``ts`` and ``is_reading`` to ``df``."""
    return df.withColumns(sensor_fields(line))


def sensor_readings(df, line="line"):
    """Only the lines that are readings, with typed fields."""
    parsed = with_sensor_fields(df, line)
    return rows_where(parsed, "is_reading", [c for c in parsed.columns if c != "is_reading"])


def csv_record(text, names: list[str], types: list[str]) -> dict[str, Column]:
    """Read a comma-separated message by position.

    The first field is kept as written; later fields are trimmed and typed,
    null when they are not plain integers in range.  Missing fields are null
    and extra fields are ignored.
    """
    parts = F.split(col_of(text), ",", -1)
    out = {}
    for i, (name, typ) in enumerate(zip(names, types), start=1):
        raw = field(parts, i)
        if typ == "string":
            out[name] = raw
        else:
            out[name] = to_int(trim_ws(raw), 32 if typ == "int" else 64)
    return out


# ------------------------------------------------------------- payment JSON

# JSON payment fields with the JSON type each must have and the Spark type it becomes.
PAYMENT_JSON_FIELDS = [
    ("amount", "amount", "BIGINT", "int"),
    ("ruleId", "rule_id", "BIGINT", "int"),
    ("eventTime", "event_ms", "BIGINT", "bigint"),
    ("fromUid", "from_uid", "STRING", "string"),
    ("toUid", "to_uid", "STRING", "string"),
]


def typed_variant(v: Column, json_kind: str, spark_type: str) -> Column:
    """The value of variant ``v`` as ``spark_type`` when its JSON type is ``json_kind``, else null.

    Integers within 64 bits have the kind ``BIGINT``; a value out of range
    for ``spark_type`` gives null.
    """
    return F.when(F.schema_of_variant(v) == json_kind, F.try_variant_get(v, "$", spark_type))


def with_json_fields(df, text, fields: list[tuple[str, str, str, str]], prefix: str = "_j"):
    """Parse ``text`` once and add one typed column per ``(json_name, name, json_kind, spark_type)``.

    ``from_json`` with variant-typed fields reads the text in one streaming
    pass and keeps each field's own JSON value, whose type is then checked;
    a field of another type or an absent field gives null.  Adds
    ``<prefix>_object``: true when the text is one JSON object and nothing else.
    """
    # The parser stops behind the first value and ignores what follows.  So the text is read as the first of
    # two list elements; the second holds the text's hash, which no text can close the list and supply itself.
    names = [j for j, _, _, _ in fields]
    schema = "array<struct<" + ", ".join(f"`{j}`: VARIANT" for j in [*names, "#"]) + ">>"
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    body = col_of(text)
    mark = F.xxhash64(body)
    listed = F.concat(F.lit("["), body, F.lit(',{"#":'), mark.cast("string"), F.lit("}]"))
    df = df.withColumn(prefix, F.from_json(listed, schema, strict))
    parsed = F.col(prefix)
    first = F.when(F.size(parsed) == 2, F.get(parsed, F.lit(0)))
    sealed = F.try_variant_get(F.get(parsed, F.lit(1))["#"], "$", "bigint") == mark
    is_object = (F.size(parsed) == 2) & sealed & trim_ws(body).startswith("{")
    cols = {name: typed_variant(first[j], kind, typ) for j, name, kind, typ in fields}
    cols[f"{prefix}_object"] = F.coalesce(is_object, F.lit(False))
    return df.withColumns(cols).drop(prefix)


def with_payment_fields(df, value="value"):
    """Add the typed payment columns and ``is_payment``.

    A payment is a JSON object with integer ``amount``, ``ruleId`` (both
    within 32 bits) and ``eventTime`` and string ``fromUid`` and ``toUid``,
    none null.  Every field is checked against its JSON type, so
    ``"amount":"9"`` or ``5.0`` do not pass as integers and a number does not
    pass as a user id.
    """
    out = with_json_fields(df, value, PAYMENT_JSON_FIELDS, "_pay")
    ok = F.col("_pay_object")
    for _, name, _, _ in PAYMENT_JSON_FIELDS:
        ok = ok & F.col(name).isNotNull()
    return out.withColumn("is_payment", F.coalesce(ok, F.lit(False))).drop("_pay_object")


# --------------------------------------------------------------- rule lines

def rule_fields(body="body") -> dict[str, Column]:
    """Parse ``ruleId fields limit window function`` split on runs of white space.

    Valid when tokens 1, 3 and 4 are integers and a fifth token exists;
    extra tokens are ignored.
    """
    tokens = F.split(trim_ws(col_of(body)), r"\s+", -1)
    rule_id = to_int(field(tokens, 1), 32)
    limit = to_int(field(tokens, 3), 32)
    window = to_int(field(tokens, 4), 64)
    function = field(tokens, 5)
    valid = rule_id.isNotNull() & limit.isNotNull() & window.isNotNull() & function.isNotNull()
    return {
        "rule_id": rule_id,
        "key_fields": field(tokens, 2),
        "limit": limit,
        "window_sec": window,
        "function": function,
        "is_rule": F.coalesce(valid, F.lit(False)),
    }


def group_key(rule_id, key_fields, values: dict[str, Column]) -> Column:
    """``ruleId##v1_v2``: the values of the named fields joined by ``_``.

    ``values`` maps a field name (as it appears in a rule) to the payment
    column it names; any other name contributes an empty string.
    """
    def pick(name):
        expr = F.lit("")
        for field_name, column in values.items():
            expr = F.when(name == field_name, column).otherwise(expr)
        return expr

    names = F.split(col_of(key_fields), "_", -1)
    joined = F.array_join(F.transform(names, pick), "_")
    return F.concat(col_of(rule_id).cast("string"), F.lit("##"), joined)


# --------------------------------------------------------------- log lines

REQUEST_MARKER = "requestParam :"
RESPONSE_MARKER = ", response :"

# Fields of the request payload, as named in the log, with output names.
LOG_FIELDS = [
    ("appId", "app_id"),
    ("appVersion", "app_version"),
    ("channelId", "channel_id"),
    ("uid", "uid"),
    ("deviceId", "device_id"),
    ("deviceInfo", "device_info"),
    ("clientIp", "client_ip"),
    ("rnState", "rn_state"),
    ("skinId", "skin_id"),
]


def with_log_payload(df, line="line", require_end: bool = True):
    """Add the request payload of each JSON log line as typed string columns.

    The line must be a JSON object with a string ``content`` field holding
    the request marker.  The payload runs from the first request marker to
    the next response marker; when that marker is missing the payload runs
    to the end of the content, or the line is not used if ``require_end``.
    Adds ``payload_ok`` (the payload is a JSON object) and one column per
    payload field, each the field's JSON string value or null.
    """
    df = with_json_fields(df, line, [("content", "_log_content", "STRING", "string")], "_line")
    c = F.col("_log_content")
    start = F.instr(c, REQUEST_MARKER)
    tail = F.when(start > 0, F.expr(f"substr(_log_content, instr(_log_content, '{REQUEST_MARKER}') + {len(REQUEST_MARKER)})"))
    df = df.withColumn("_log_tail", F.when(F.col("_line_object"), tail))
    end = F.instr(F.col("_log_tail"), RESPONSE_MARKER)
    cut = F.expr("substr(_log_tail, 1, instr(_log_tail, '%s') - 1)" % RESPONSE_MARKER)
    payload = F.when(end > 0, cut)
    if not require_end:
        payload = payload.otherwise(F.col("_log_tail"))
    df = df.withColumn("_log_payload", payload)
    fields = [(j, o, "STRING", "string") for j, o in LOG_FIELDS]
    df = with_json_fields(df, "_log_payload", fields, "_payload")
    df = df.withColumn("payload_ok", F.col("_payload_object") & F.col("_log_payload").isNotNull())
    return df.drop("_log_content", "_log_tail", "_log_payload", "_payload_object", "_line_object")
