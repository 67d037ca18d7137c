"""Saved broker chart responses: validation, flattening and bar extraction.

A saved response is one row of ``chart_responses``: the request (symbol, chart
type, bar size) and the JSON body the broker returned.  Minute charts hold
an array ``stk_min_pole_chart_qry`` whose records carry ``cntr_tm``
(``yyyyMMddHHmmss``, the bar start); daily charts hold
``stk_dt_pole_chart_qry`` with ``dt`` (``yyyyMMdd``).  Prices carry a ``+``
or ``-`` for the direction against the previous close.

Design notes for large tables:

* Bodies are parsed once with ``from_json``; records are exploded and typed
  with plain column expressions (generated code).  The bodies themselves
  are never shuffled.
* Saved responses may be stored twice.  Copies share ``response_id`` and are
  identical, so they collapse where rows are keyed anyway: in the per-bar
  "latest fetch wins" aggregation, in the per-response reject report and in
  the per-record flattening.
* Acceptance is decided inside each response row.  "Latest fetch wins" is
  aggregated partially per task and shuffled by bar, so a series fetched
  many times never lands in one task; only deduplicated bars are then
  clustered by series for the rolling indicators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.prices import (
    compact_date,
    compact_timestamp,
    minutes,
    session_close,
    signed_number,
    unsigned_price,
)

MINUTE_API = "ka10080"
DAILY_API = "ka10081"
MINUTE_ARRAY = "stk_min_pole_chart_qry"
DAILY_ARRAY = "stk_dt_pole_chart_qry"

# Record fields the jobs read, as the broker names them, and our names.
PRICE_FIELDS = {"open_pric": "open", "high_pric": "high", "low_pric": "low", "cur_prc": "close"}
VOLUME_FIELD = "trde_qty"

# Reasons a response is rejected, in the order they are tested.
REJECT_REASONS = ("http_status", "no_body", "bad_json", "return_code",
                  "no_records", "bad_time", "bad_number")

BAR_COLUMNS = ("symbol", "timeframe", "ts", "bar_end", "open", "high", "low", "close", "volume")

BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("bar_end", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])


# Both chart types parse into one record type; a record fills only its own
# time field (cntr_tm for minute charts, dt for daily charts).
RECORD_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in
                            ("cntr_tm", "dt", *PRICE_FIELDS, VOLUME_FIELD)])

BODY_SCHEMA = T.StructType([
    T.StructField("return_code", T.StringType()),
    T.StructField(MINUTE_ARRAY, T.ArrayType(RECORD_TYPE)),
    T.StructField(DAILY_ARRAY, T.ArrayType(RECORD_TYPE)),
])

RESPONSE_COLUMNS = ("response_id", "api_id", "symbol", "timeframe", "bar_minutes", "fetched_at",
                    "http_status")


def _staged(responses: DataFrame) -> DataFrame:
    """Request fields, the parsed body and the response-level verdict."""
    is_minute = F.col("api_id") == MINUTE_API
    is_daily = F.col("api_id") == DAILY_API
    # As the one element of an array, a body with anything after its end doesn't parse.
    wrapped = F.concat(F.lit("["), F.col("body"), F.lit("]"))
    docs = F.from_json(wrapped, T.ArrayType(BODY_SCHEMA), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    staged = responses.select(
        "response_id", "api_id", "fetched_at", "http_status",
        F.trim("symbol").alias("symbol"),
        F.when(is_minute, F.concat(F.col("tic_scope"), F.lit("m")))
         .when(is_daily, F.lit("1d")).alias("timeframe"),
        F.col("tic_scope").try_cast("int").alias("bar_minutes"),
        F.col("body").isNull().alias("_no_body"),
        F.when(F.col("body").isNotNull(), wrapped).alias("_wrapped"), docs.alias("_docs"))
    read = F.size("_docs") == 1
    # A body that isn't an object, or whose fields have other types, is valid JSON all the same.
    other = F.try_variant_get(F.try_parse_json("_wrapped"), "$[0].return_code", "string")
    valid = F.try_parse_json("_wrapped").isNotNull() & (F.get_json_object("_wrapped", "$[1]").isNull())
    staged = staged.select(
        "*", F.when(read, F.get("_docs", F.lit(0))).alias("_doc"),
        (read | (F.col("_docs").isNull() & valid)).alias("_json_ok"),
        F.when(F.col("_docs").isNull(), other).alias("_code"))
    json_ok = F.coalesce("_json_ok", F.lit(False))
    records = (F.when(json_ok & is_minute, F.col(f"_doc.{MINUTE_ARRAY}"))
                .when(json_ok & is_daily, F.col(f"_doc.{DAILY_ARRAY}")))
    rc_ok = F.coalesce(F.coalesce("_doc.return_code", "_code").try_cast("double") == 0, F.lit(False))
    reason = (F.when(F.col("http_status") != 200, "http_status")
               .when(F.col("_no_body"), "no_body")
               .when(~json_ok, "bad_json")
               .when(~rc_ok, "return_code")
               .when(records.isNull(), "no_records"))
    return staged.select(*RESPONSE_COLUMNS, reason.alias("response_reason"),
                         records.alias("_records"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per record of every response with a record array, typed and
    checked, plus the response's request fields and response-level verdict.

    Columns: response_id, api_id, symbol (trimmed), timeframe, bar_minutes,
    fetched_at, http_status, response_reason (NULL when the response
    itself is usable), position, raw_time, raw prices, ts, open, high, low,
    close, volume, time_ok, numbers_ok.  Responses without a record array
    keep one row with a NULL position, so their verdict is not lost.

    Records are exploded once and parsed with plain column expressions, so
    the parse runs in generated code.
    """
    staged = _staged(responses)
    rows = staged.select(*RESPONSE_COLUMNS, "response_reason",
                         F.posexplode_outer("_records").alias("position", "r"))
    is_minute = F.col("api_id") == MINUTE_API
    r = F.col("r")
    raw_time, ts, numbers_ok = _record_checks(r, is_minute)
    return rows.select(
        *RESPONSE_COLUMNS, "response_reason", F.col("position").cast("int").alias("position"),
        raw_time.alias("raw_time"),
        *[r[raw].alias(f"raw_{name}") for raw, name in PRICE_FIELDS.items()],
        ts.alias("ts"),
        *[unsigned_price(r[raw]).alias(name) for raw, name in PRICE_FIELDS.items()],
        signed_number(r[VOLUME_FIELD]).alias("volume"),
        ts.isNotNull().alias("time_ok"), numbers_ok.alias("numbers_ok"))


def _record_checks(r: Column, is_minute: Column):
    """(raw time, parsed time, all numbers parse) of one record."""
    raw_time = F.when(is_minute, r["cntr_tm"]).otherwise(r["dt"])
    ts = F.when(is_minute, compact_timestamp(raw_time)).otherwise(compact_date(raw_time))
    numbers_ok = unsigned_price(r[VOLUME_FIELD]).isNotNull()
    for raw in PRICE_FIELDS:
        numbers_ok = numbers_ok & unsigned_price(r[raw]).isNotNull()
    return raw_time, ts, numbers_ok


def staged_responses(responses: DataFrame) -> DataFrame:
    """One row per response: request fields, the verdict (``reason``, NULL
    when accepted; ``bad_records``) and the parsed record array.

    Decided inside each response row, so it works on batch and streaming
    frames alike.  Jobs that need both the rejects and the bars write this
    once, so the JSON is parsed a single time.
    """
    staged = _staged(responses)
    is_minute = F.col("api_id") == MINUTE_API

    def time_bad(r):
        return _record_checks(r, is_minute)[1].isNull()

    def any_bad(r):
        _, ts, numbers_ok = _record_checks(r, is_minute)
        return ts.isNull() | ~numbers_ok

    bad_time = F.size(F.filter("_records", time_bad))
    bad_any = F.size(F.filter("_records", any_bad))
    reason = F.coalesce(F.col("response_reason"), _record_reason(bad_time, bad_any))
    return staged.select(
        *RESPONSE_COLUMNS, reason.alias("reason"),
        F.when(F.col("response_reason").isNull(), bad_any).otherwise(F.lit(0))
         .cast("bigint").alias("bad_records"),
        "_records")


def records_from_staged(staged: DataFrame) -> DataFrame:
    """Records of the accepted responses of ``staged_responses``.

    Columns: response_id, fetched_at, symbol, timeframe, ts, bar_end, open,
    high, low, close, volume.
    """
    # Rejected responses explode a NULL array and so give no rows.  A filter
    # here would be pushed below the parse and repeat it for every reference.
    accepted = F.when(F.col("reason").isNull(), F.col("_records"))
    rows = staged.select(*RESPONSE_COLUMNS, F.explode(accepted).alias("r"))
    r = F.col("r")
    _, ts, _ = _record_checks(r, F.col("api_id") == MINUTE_API)
    return rows.select(
        "response_id", "fetched_at", "symbol", "timeframe", ts.alias("ts"),
        _bar_end(ts, F.col("timeframe"), F.col("bar_minutes")).alias("bar_end"),
        *[unsigned_price(r[raw]).alias(name) for raw, name in PRICE_FIELDS.items()],
        signed_number(r[VOLUME_FIELD]).alias("volume"))


def rejects_from_staged(staged: DataFrame) -> DataFrame:
    """Rejected responses of ``staged_responses``: response_id, symbol,
    timeframe, fetched_at, reason, bad_records (copies not yet collapsed)."""
    row = F.struct("response_id", "symbol", "timeframe", "fetched_at", "reason", "bad_records")
    # Accepted responses inline a NULL array and so give no rows (see above).
    return staged.select(F.inline(F.when(F.col("reason").isNotNull(), F.array(row))))


def accepted_records_per_response(responses: DataFrame) -> DataFrame:
    """Records of accepted responses, decided inside each response row."""
    return records_from_staged(staged_responses(responses))


def rejected_per_response(responses: DataFrame) -> DataFrame:
    """Rejected responses, decided inside each response row."""
    return rejects_from_staged(staged_responses(responses))


def _record_reason(bad_time: Column, bad_any: Column) -> Column:
    return F.when(bad_time > 0, "bad_time").when(bad_any > 0, "bad_number")


def response_verdicts(parsed: DataFrame) -> DataFrame:
    """One row per response: the first failing reason (NULL when accepted)
    and the count of records failing to parse.

    A partial aggregation by response id: each task sends one row per
    response it saw, never the records.
    """
    is_record = F.col("position").isNotNull()
    bad_time = F.count_if(is_record & ~F.col("time_ok"))
    bad_any = F.count_if(is_record & ~(F.col("time_ok") & F.col("numbers_ok")))
    agg = parsed.groupBy(*RESPONSE_COLUMNS, "response_reason").agg(
        bad_time.alias("_bad_time"), bad_any.alias("_bad_any"))
    reason = F.coalesce(F.col("response_reason"), _record_reason(F.col("_bad_time"), F.col("_bad_any")))
    return agg.select(
        *RESPONSE_COLUMNS, reason.alias("reason"),
        F.when(F.col("response_reason").isNull(), F.col("_bad_any")).otherwise(F.lit(0))
         .cast("bigint").alias("bad_records"))


def rejected_responses(parsed: DataFrame) -> DataFrame:
    """Responses that cannot be used, with the first reason that applies.

    Columns: response_id, symbol, timeframe, fetched_at, reason, bad_records.
    Copies of a saved response collapse to one row.
    """
    return (response_verdicts(parsed).where(F.col("reason").isNotNull())
            .select("response_id", "symbol", "timeframe", "fetched_at", "reason", "bad_records")
            .dropDuplicates(["response_id"]))


def chart_records(parsed: DataFrame) -> DataFrame:
    """Every record of every response with a valid JSON body, typed.

    Columns: response_id, position (0-based index in the array), raw_time, ts,
    open, high, low, close, volume, ok, plus the raw price strings and the
    response's request fields.
    """
    ok = F.col("time_ok") & F.col("volume").isNotNull()
    for name in PRICE_FIELDS.values():
        ok = ok & F.col(name).isNotNull()
    return (parsed.where(F.col("position").isNotNull())
            .withColumn("ok", ok)
            .dropDuplicates(["response_id", "position"]))


def _bar_end(ts: Column, timeframe: Column, bar_minutes: Column) -> Column:
    """End of the bar that starts at ``ts``; intraday bars end by 15:30."""
    intraday = F.when(bar_minutes.isNotNull(), F.least(ts + minutes(bar_minutes), session_close(ts)))
    return F.when(timeframe == "1d", ts + F.expr("INTERVAL 1 DAY")).otherwise(intraday)


def accepted_records(responses: DataFrame, api_id: str | None = None) -> DataFrame:
    """All records of accepted responses, bars still forming included.

    Takes the raw responses.  All records of a response sit in one row, so
    acceptance (the response is usable and none of its records fails to
    parse) is decided inside that row, before the records are exploded:
    no shuffle, and a response is never split across tasks.

    Columns: response_id, fetched_at, symbol, timeframe, ts, bar_end, open,
    high, low, close, volume.
    """
    if api_id is not None:
        responses = responses.where(F.col("api_id") == api_id)
    return accepted_records_per_response(responses)


def closed_bars(records: DataFrame) -> DataFrame:
    """One bar per (symbol, timeframe, ts) from accepted records.

    Records of bars still forming at fetch time (``bar_end > fetched_at``) are
    ignored; among the rest the latest fetch wins, then the larger
    response id.  The choice is aggregated partially in each task before
    the shuffle, and the shuffle is keyed by bar, so a series fetched
    thousands of times is spread over all tasks; only the deduplicated bars
    are then clustered by series for the indicators.
    """
    fetch_order = F.struct("fetched_at", "response_id")
    values = F.struct("bar_end", "open", "high", "low", "close", "volume")
    return (records.where(F.col("bar_end") <= F.col("fetched_at"))
            .groupBy("symbol", "timeframe", "ts")
            .agg(F.max_by(values, fetch_order).alias("v"))
            .select("symbol", "timeframe", "ts", "v.*"))


def chart_bars(responses: DataFrame, api_id: str | None = None) -> DataFrame:
    """Clean bars from raw chart responses of one chart type (or both)."""
    return closed_bars(accepted_records(responses, api_id))
