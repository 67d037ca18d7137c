"""Structured Streaming versions of the live jobs.

Every job reads its table as a file stream, keeps its state in the query's
checkpoint folder, and maintains a keyed table (see ``keyed.KeyedTable``).
``start_*`` functions start the query and return it; the ``*_table``
functions run one query to the end of the available input
(``availableNow``) and return the resulting table, which is what a scheduled
run does.  Restarting from the same checkpoint continues where the last run
stopped.

Lateness.  Prints can arrive days late or twice.  The jobs on the trade feed keep the
first delivery of each print in a store by trade date (see ``prints``) and look up
only the dates that a micro-batch touches, so no watermark drops any of them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.functions.prices import minutes
from candela.operators.bars import window_end, window_start
from candela.session import new_output_path
from candela.sources import charts
from candela.sources.ticks import dedupe_ticks, in_session, print_order, valid_print
from candela.streaming.alerts import ALERT_COLUMNS, exit_alerts, position_watches
from candela.streaming.keyed import KeyedTable, source_path
from candela.streaming.prints import DeliveryStore, PrintStore
from candela.streaming.resumable import STATE_FIELDS, resume_points, resume_replay
from candela.streaming.silence import daily_arrivals, silences, stretches


@dataclass
class StreamRun:
    """Where one streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, base: str) -> "StreamRun":
        return cls(os.path.join(base, "table"), os.path.join(base, "checkpoint"))

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamRun":
        return cls.under(new_output_path(spark, name))

    def side(self, name: str) -> "StreamRun":
        """A second output of the same job, beside the first."""
        return StreamRun.under(os.path.join(os.path.dirname(self.output), name))


def _read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_path(path))


def _start(df: DataFrame, table: KeyedTable, run: StreamRun, mode: str = "update",
           available_now: bool = True, name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(table.append)
              .option("checkpointLocation", run.checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="15 minutes")
    return writer.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- ticks

TICK_FEED = ("symbol", "seq", "ts", "price", "size", "side", "received_at")


def _start_batches(stream: DataFrame, each, run: StreamRun, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", run.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 minutes")
    return writer.start()


def start_tick_dedupe(spark, ticks_path: str, run: StreamRun, lateness_minutes: int = 10,
                      max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Pass each trade print on once, from its earliest delivery within
    ``lateness_minutes`` of its trade time; later deliveries are dropped."""
    late = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lateness_minutes))
    store = PrintStore(run.output)

    def add(batch: DataFrame, batch_id: int) -> None:
        store.add(batch.where(F.col("received_at") <= F.col("ts") + late), batch_id)

    return _start_batches(_read_stream(spark, ticks_path, max_files), add, run, available_now)


def _on_time_bars(prints: DataFrame, delay: F.Column) -> DataFrame:
    """15- and 60-minute bars of first deliveries.  Each print is judged for
    each bar size: it counts if it arrived by the bar's end plus ``delay``."""
    size, quarter = F.col("_size"), F.col("_quarter")
    hour = window_start(quarter, 60)
    prompt = F.col("received_at") <= quarter + minutes(15) + delay
    # Prints are added up once, by quarter of an hour and whether they count there; a few rows then make both bars.
    parts = (prints.where(valid_print() & in_session("ts"))
             .withColumn("_quarter", F.window("ts", "15 minutes")["start"])
             .where(prompt | (F.col("received_at") <= window_end(hour, 60) + delay))
             .select("symbol", "_quarter", prompt.alias("_prompt"), print_order().alias("_order"), "price", "size")
             .groupBy("symbol", "_quarter", "_prompt")
             .agg(F.min("_order").alias("_first"), F.max("_order").alias("_last"),
                  F.min_by("price", "_order").alias("open"), F.max("price").alias("high"),
                  F.min("price").alias("low"), F.max_by("price", "_order").alias("close"),
                  F.sum("size").alias("volume")))
    start = F.when(size == 15, quarter).otherwise(hour)
    end = F.when(size == 15, window_end(quarter, 15)).otherwise(window_end(hour, 60))
    return (parts.select("*", F.explode(F.when(F.col("_prompt"), F.array(F.lit(15), F.lit(60)))
                                        .otherwise(F.array(F.lit(60)))).alias("_size"))
            .groupBy("symbol", F.concat(size.cast("string"), F.lit("m")).alias("timeframe"),
                     start.alias("ts"), end.alias("bar_end"))
            .agg(F.min_by("open", "_first").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "_last").alias("close"), F.sum("volume").alias("volume")))


BAR_KEYS = ["symbol", "timeframe", "ts"]


def _time(t) -> F.Column:
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def _closing(spark, run: StreamRun, delay_seconds: int, since, until) -> DataFrame:
    """Bars that became final from ``since`` up to ``until`` (both times of arrival; None: no limit)."""
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    store, final, closed = PrintStore(run.side("prints").output), F.col("bar_end") + delay, F.lit(True)
    dates = store.dates(spark)
    if since is not None:
        first = (since - timedelta(seconds=delay_seconds)).date()
        dates, closed = [d for d in dates if d >= first], closed & (final >= _time(since))
    if until is not None:
        dates, closed = [d for d in dates if d <= until.date()], closed & (final < _time(until))
    return _on_time_bars(store.read(spark, dates), delay).where(closed)


def _clocks(run: StreamRun) -> KeyedTable:
    """The latest arrival so far, written with every micro-batch."""
    return KeyedTable(run.side("clock").output, ["feed"])


def _clock(spark, run: StreamRun, before: int | None = None):
    """The latest arrival in all micro-batches, or in those before one."""
    clocks = _clocks(run)
    newest = clocks.current(spark, before=before).first() if clocks.exists(spark) else None
    return newest and newest["clock"]


def start_bars_from_ticks(spark, ticks_path: str, run: StreamRun, delay_seconds: int = 60,
                          max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Write 15- and 60-minute bars of the trade feed as they close.

    The first delivery of a print counts, even if a later copy has a price that
    the first one lacks.  A bar is final, and written once, when a print has
    arrived after its end plus ``delay_seconds``; ``publish_open_bars`` writes those
    still open when the input ends.
    """
    prints = PrintStore(run.side("prints").output)
    bars = KeyedTable(run.output, BAR_KEYS)

    def close(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        prints.add(batch, batch_id)
        since, latest = _clock(session, run, batch_id), batch.agg(F.max("received_at")).first()[0]
        until = max((t for t in (since, latest) if t is not None), default=None)
        if until is None:
            return
        bars.append(_closing(session, run, delay_seconds, since, until), batch_id)
        _clocks(run).append(session.range(1).select(F.lit("ticks").alias("feed"), _time(until).alias("clock")), batch_id)

    return _start_batches(_read_stream(spark, ticks_path, max_files), close, run, available_now)


def publish_open_bars(spark, run: StreamRun, delay_seconds: int = 60) -> None:
    """Write the bars that were still open when the feed ended.  If it goes
    on after all, their final values replace them."""
    table, since = KeyedTable(run.output, BAR_KEYS), _clock(spark, run)
    if since is not None:
        table.append(_closing(spark, run, delay_seconds, since, None), _clocks(run).last_batch(spark))


def _day_quotes(prints: DataFrame) -> DataFrame:
    """Last print by (ts, seq), volume and print count of each symbol and trade date."""
    last = F.max_by(F.struct("ts", "seq", "price"), F.struct("ts", "seq"))
    return (prints.groupBy("symbol", "trade_date")
            .agg(last.alias("l"), F.sum("size").alias("day_volume"), F.count(F.lit(1)).alias("day_prints"))
            .select("symbol", "trade_date", F.col("l.ts").alias("last_ts"), F.col("l.seq").alias("last_seq"),
                    F.col("l.price").alias("last_price"), "day_volume", "day_prints"))


def _sum_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes of different prints of the same days as one."""
    last = F.max_by(F.struct("last_ts", "last_seq", "last_price"), F.struct("last_ts", "last_seq"))
    return (quotes.groupBy("symbol", "trade_date")
            .agg(last.alias("l"), F.sum("day_volume").alias("day_volume"), F.sum("day_prints").alias("day_prints"))
            .select("symbol", "trade_date", "l.*", "day_volume", "day_prints"))


def start_latest_quote(spark, ticks_path: str, run: StreamRun, max_files: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Per symbol and trade date: last valid print by (ts, seq) and the day's
    running volume and print count.

    Prints count on their trade date however late they arrive.  A micro-batch
    adds its new prints to the stored quotes of their days; older prints are not read again.
    """
    store = PrintStore(run.side("prints").output)
    table = KeyedTable(run.output, ["symbol", "trade_date"])

    def update(batch: DataFrame, batch_id: int) -> None:
        quotes = _day_quotes(store.add(batch.where(valid_print()), batch_id)).persist()
        if table.exists(batch.sparkSession):
            # Without this batch's own quotes, so that a repeated attempt adds nothing twice.
            stored = table.current(batch.sparkSession, only=quotes.select(*table.keys), before=batch_id)
            table.append(_sum_quotes(quotes.unionByName(stored)), batch_id)
        else:
            table.append(quotes, batch_id)
        quotes.unpersist()

    return _start_batches(_read_stream(spark, ticks_path, max_files), update, run, available_now)


def quote_table(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Each symbol's quote: the row of its newest trade date."""
    days = table.current(spark).where(F.col("last_ts").isNotNull())
    w = Window.partitionBy("symbol").orderBy(F.col("last_ts").desc(), F.col("last_seq").desc())
    return (days.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("symbol", "last_ts", "last_seq", "last_price", "day_volume", "day_prints"))


def start_quote_late_prints(spark, feeds, run: StreamRun, late_hours: int = 24, max_files: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Bring late prints into the quotes and keep a table of them.

    ``feeds`` are the folders of the live feed and of the recovery channel, read as
    one stream.  A print is late if its first delivery came over ``late_hours``
    after the trade; an earlier delivery that is read later withdraws it.  Every
    delivery carries the trade time, so a micro-batch looks up only its own dates.
    """
    store = DeliveryStore(run.side("deliveries").output)
    quotes = KeyedTable(run.side("quotes").output, ["symbol", "trade_date"])
    table = KeyedTable(run.output, ["symbol", "seq"])
    late = F.col("received_at") > F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(late_hours))

    def update(batch: DataFrame, batch_id: int) -> None:
        new = store.add(batch, batch_id)
        days = new.select("symbol", "trade_date").distinct()
        dates = [r[0] for r in days.select("trade_date").distinct().collect()]  # one for each trading date
        known = store.read(batch.sparkSession, dates).join(days, ["symbol", "trade_date"], "left_semi")
        prints = dedupe_ticks(known).withColumn("trade_date", F.to_date("ts")).persist()
        # A day left without valid prints gets an empty quote.
        quotes.append(days.join(_day_quotes(prints.where(valid_print())), ["symbol", "trade_date"], "left"), batch_id)
        delivered_late = known.where(late).select("symbol", "seq").distinct()
        rows = (prints.join(new.select("symbol", "seq").distinct(), ["symbol", "seq"], "left_semi")
                .join(delivered_late, ["symbol", "seq"], "left_semi"))
        table.append(rows.select("symbol", "seq", "ts", "received_at", "price", "size",
                                 F.coalesce(late & valid_print(), F.lit(False)).alias("counts")), batch_id)
        prints.unpersist()

    live, recovered = (_read_stream(spark, path, max_files) for path in feeds)
    return _start_batches(live.unionByName(recovered), update, run, available_now)


def late_quote_changes(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Each late print, whether it is its symbol's quote (``is_last``) and
    whether it counts in the volume of the quote's day (``in_day``)."""
    quotes = quote_table(spark, KeyedTable(run.side("quotes").output, ["symbol", "trade_date"]))
    late = KeyedTable(run.output, ["symbol", "seq"]).current(spark).where("counts")
    return late.join(quotes.select("symbol", "last_ts", "last_seq"), "symbol").select(
        "symbol", "seq", "ts", "received_at", "price", "size",
        ((F.col("ts") == F.col("last_ts")) & (F.col("seq") == F.col("last_seq"))).alias("is_last"),
        (F.to_date("ts") == F.to_date("last_ts")).alias("in_day"))


def start_silent_feed(spark, ticks_path: str, run: StreamRun, minutes: int = 15, max_files: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Warn when the feed has delivered nothing for a symbol for ``minutes`` of a session.

    Any arrival is a sign of life of its symbol and moves the session's clock on, so other
    symbols' prints raise the alarm while a symbol is still silent.  A micro-batch looks again at all
    symbols in the sessions that it touches, and at every session of a symbol that turns out to be
    watched from an earlier date.  Arrivals may be read in any order.
    """
    day = ["symbol", "trade_date"]
    heard, table = KeyedTable(run.side("heard").output, day), KeyedTable(run.output, day)
    clocks, watched = KeyedTable(run.side("sessions").output, ["trade_date"]), KeyedTable(run.side("watched").output, ["symbol"])

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = daily_arrivals(batch.where(in_session("received_at")), minutes).persist()
        dates = {r[0] for r in new.select("trade_date").distinct().collect()}  # one for each trading date
        if dates:
            since, times = new.groupBy("symbol").agg(F.min("trade_date").alias("watched_since")), new
            clock = new.groupBy("trade_date").agg(F.max("last").alias("clock"))
            moved = since
            if heard.exists(session):
                times = new.unionByName(heard.current(session, only=new.select(*day).distinct()).select(*day, F.inline("heard")))
                clock = clock.unionByName(clocks.current(session)).groupBy("trade_date").agg(F.max("clock").alias("clock"))
                known = watched.current(session, only=since.select("symbol")).withColumnRenamed("watched_since", "known")
                moved = since.join(known, "symbol", "left").where("known IS NULL OR watched_since < known").drop("known")
            heard.append(stretches(times, minutes).groupBy(*day).agg(
                F.array_sort(F.collect_list(F.struct("first", "last"))).alias("heard")), batch_id)
            moved = moved.persist()
            earliest = moved.agg(F.min("watched_since")).first()[0]
            watched.append(moved, batch_id)
            sessions = [r for r in clock.collect() if r.trade_date in dates or (earliest and r.trade_date >= earliest)]
            clocks.append(session.createDataFrame(sessions, "trade_date date, clock timestamp_ntz"), batch_id)
            open_days = F.filter(F.array(*[F.struct(F.lit(r.trade_date).alias("trade_date"), _time(r.clock).alias("clock"))
                                           for r in sessions]), lambda s: s["trade_date"] >= F.col("watched_since"))
            days = watched.current(session).select("symbol", "watched_since", F.inline(open_days))
            known = heard.current(session, only=clocks.current(session).where(F.col("trade_date").isin(
                [r.trade_date for r in sessions])).select("trade_date"))
            table.append(silences(days.join(known, day, "left"), minutes), batch_id)
            moved.unpersist()
        new.unpersist()

    return _start_batches(_read_stream(spark, ticks_path, max_files), update, run, available_now)


# ---------------------------------------------------------------- positions

def start_position_state(spark, updates_path: str, run: StreamRun, max_files: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep current positions from the update stream: per (account, trimmed
    symbol) the update with the greatest (updated_at, update_id)."""
    upd = _read_stream(spark, updates_path, max_files)
    latest = F.max_by(F.struct(F.coalesce(F.col("in_position"), F.col("qty") > 0).alias("in_position"),
                               "qty", "avg_price", "updated_at", "update_id"),
                      F.struct("updated_at", "update_id"))
    out = (upd.withColumn("symbol", F.trim("symbol")).groupBy("account_id", "symbol")
           .agg(latest.alias("v")).select("account_id", "symbol", "v.*"))
    return _start(out, KeyedTable(run.output, ["account_id", "symbol"]), run,
                  available_now=available_now)


def start_exit_alerts(spark, updates_path: str, bar_log_path: str, run: StreamRun, max_files: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Alert an account when a position it holds reaches its ATR stop or target.

    Updates and 15-minute bars are read as one stream and may come in any order.
    A micro-batch looks again at the positions that its earliest change of a
    symbol can affect: those held then or later and not alerted before.  An
    alert that no longer holds is withdrawn.  The bars of those symbols are reread.
    """
    log = KeyedTable(run.side("updates").output, ["update_id"])
    bar_table, alerts = KeyedTable(bar_log_path, BAR_KEYS), KeyedTable(run.output, ["update_id"])
    fields = ("update_id", "account_id", "in_position", "avg_price", "updated_at")

    def check(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        log.append(batch.where(F.col("update_id").isNotNull()).select("symbol", *fields).distinct(), batch_id)
        changed = batch.groupBy("symbol").agg(F.min("time").alias("since")).persist()
        symbols = changed.select("symbol")
        watches = position_watches(log.current(session, only=symbols)).join(changed, "symbol").where(
            F.col("until").isNull() | (F.col("until") >= F.col("since")))
        if alerts.exists(session):
            before = alerts.current(session, ["update_id", "symbol", "bar_end"], only=symbols).where("bar_end IS NOT NULL")
            settled = before.join(changed, "symbol").where(F.col("bar_end") < F.col("since"))
            watches = watches.join(settled, "update_id", "left_anti")
            known = before.select("update_id", F.lit(True).alias("known"))
        else:
            known = session.createDataFrame([], "update_id long, known boolean")
        watches = watches.drop("since").persist()
        # Several steps need the bars, and finding the newest version of each is most of the work.
        bars = bar_table.current(session, only=symbols).where("timeframe = '15m'").persist()
        found = exit_alerts(watches, bars).drop("account_id", "symbol")
        rows = (watches.select("update_id", "account_id", "symbol").join(found, "update_id", "left")
                .join(known, "update_id", "left").where("ts IS NOT NULL OR known").drop("known"))
        alerts.append(rows, batch_id)
        bars.unpersist()
        watches.unpersist()
        changed.unpersist()

    updates = _read_stream(spark, updates_path, max_files).select(
        F.trim("symbol").alias("symbol"), F.col("updated_at").alias("time"), "update_id", "account_id",
        F.coalesce(F.col("in_position"), F.col("qty") > 0).alias("in_position"), "avg_price", "updated_at")
    bars = _read_stream(spark, bar_log_path, max_files).where("timeframe = '15m'").select(
        "symbol", F.col("bar_end").alias("time"))
    return _start_batches(updates.unionByName(bars, allowMissingColumns=True), check, run, available_now)


# ---------------------------------------------------------------- charts

def start_bars_from_chart_files(spark, responses_path: str, run: StreamRun,
                                max_files: int | None = None, available_now: bool = True):
    """Keep the bar table current from saved chart responses.

    Two queries over the same stream: one appends rejected responses to the
    quarantine, one keeps per bar the closed record of the latest fetch
    (then larger response id), whatever order responses arrive in.  The fetch is
    stored with its bar, so no streaming state grows with the history: a
    micro-batch is compared with the stored bars of its own series, from its
    earliest bar on.
    """
    stream = _read_stream(spark, responses_path, max_files)
    rejects = charts.rejected_per_response(stream)
    q_run = run.side("quarantine")
    q1 = _start(rejects, KeyedTable(q_run.output, ["response_id"]), q_run, mode="append",
                available_now=available_now)
    table = KeyedTable(run.output, BAR_KEYS)
    fetch = F.struct("fetched_at", "response_id")
    values = F.struct("bar_end", "open", "high", "low", "close", "volume", "fetched_at", "response_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        bars = batch.groupBy(*BAR_KEYS).agg(F.max_by(values, fetch).alias("v")).select(*BAR_KEYS, "v.*").persist()
        newer, since = bars, bars.agg(F.min("ts")).first()[0]
        if since is not None and table.exists(session):
            stored = table.current(session, only=bars.select("symbol", "timeframe").distinct()).where(
                F.col("ts") >= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")).select(*BAR_KEYS, fetch.alias("stored"))
            newer = bars.join(stored, BAR_KEYS, "left").where(F.col("stored").isNull() | (fetch > F.col("stored"))).drop("stored")
        table.append(newer, batch_id)
        bars.unpersist()

    records = charts.accepted_records_per_response(stream).where(F.col("bar_end") <= F.col("fetched_at"))
    return q1, _start_batches(records, merge, run, available_now)


def _decide(changed: DataFrame, bar_table: KeyedTable, run: StreamRun, ema_col: str | None, batch_id: int,
            wait: bool = True) -> None:
    """Decide again from each symbol's earliest bar in ``changed`` (symbol, bar_end) on."""
    spark = changed.sparkSession
    signals_table = KeyedTable(run.output, ["symbol", "ts"])
    state_table = KeyedTable(run.side("state").output, ["symbol", "trade_date"])
    touched = changed.select("symbol").distinct()
    states = state_table.current(spark, only=touched) if state_table.exists(spark) else None
    points = resume_points(changed, states).persist()
    oldest, first, last = points.agg(F.min("resume_on"), *[
        f(F.when(F.col("resume_on").isNull(), F.col("symbol"))) for f in (F.min, F.max)]).first()
    parts = []
    if oldest is not None:
        # An intraday bar starts at most a day before its end, so older files are skipped.
        resumed = bar_table.current(spark, only=points.where("resume_on IS NOT NULL").select("symbol"))
        parts.append(resumed.where(F.col("ts") >= _time(oldest - timedelta(days=1))))
    if first is not None:
        # Only symbols without a state need their whole history; snapshots are sorted by symbol.
        anew = bar_table.current(spark, only=points.where("resume_on IS NULL").select("symbol"))
        parts.append(anew.where(F.col("symbol").between(first, last)))
    if not parts:
        points.unpersist()
        return
    bars = reduce(DataFrame.unionByName, parts).where(INTRADAY).join(points.select("symbol", "resume_on"), "symbol").where(
        F.col("resume_on").isNull() | (F.col("bar_end") > F.col("resume_on")))
    out = resume_replay(bars, points, ema_col, wait).persist()
    signals_table.append(out.select("symbol", "ts", "close", "status_before", "signal"), batch_id)
    state_table.append(out.where("last_of_day").select(
        "symbol", F.to_date("bar_end").alias("trade_date"), "bar_end", *STATE_FIELDS), batch_id)
    out.unpersist()
    points.unpersist()


INTRADAY = "timeframe IN ('15m', '60m')"


def start_live_signals(spark, bar_log_path: str, run: StreamRun, ema_col: str | None = None,
                       max_files: int | None = None, available_now: bool = True):
    """Decide BUY/SELL/HOLD for every 15-minute bar once it and its hourly bar have closed.

    The recursive state is stored with the decisions (see ``resumable``).  A
    micro-batch finds, per symbol it touches, the earliest changed bar,
    resumes from the newest stored state before it and replays only from
    there; a revised or late bar rewrites its decision and every later one.
    Decisions and states are upserted by key, so a replayed micro-batch
    changes nothing.

    A decision waits as long as its hourly bar may still come.  If the input
    ends without it, ``publish_waiting_signals`` decides.
    """
    bar_table = KeyedTable(bar_log_path, BAR_KEYS)

    def decide(batch: DataFrame, batch_id: int) -> None:
        _decide(batch.where(INTRADAY).select("symbol", "bar_end"), bar_table, run, ema_col, batch_id)

    return _start_batches(_read_stream(spark, bar_log_path, max_files), decide, run, available_now)


def publish_waiting_signals(spark, bar_log_path: str, run: StreamRun, ema_col: str | None = None) -> None:
    """Decide on the bars that still wait for an hourly bar when the input has
    ended.  If that bar comes after all, new decisions replace these."""
    bar_table = KeyedTable(bar_log_path, BAR_KEYS)
    state_table = KeyedTable(run.side("state").output, ["symbol", "trade_date"])
    waiting = bar_table.current(spark, ["symbol", "timeframe", "bar_end"]).where("timeframe = '15m'")
    if state_table.exists(spark):
        decided = state_table.current(spark).groupBy("symbol").agg(F.max("bar_end").alias("decided_on"))
        waiting = waiting.join(decided, "symbol", "left").where("decided_on IS NULL OR bar_end > decided_on")
    _decide(waiting.select("symbol", "bar_end"), bar_table, run, ema_col, state_table.last_batch(spark), wait=False)


# ---------------------------------------------------------------- run to completion

def tick_dedupe_table(spark: SparkSession, root: str) -> DataFrame:
    run = StreamRun.fresh(spark, "stream_tick_dedupe")
    _finish(start_tick_dedupe(spark, os.path.join(root, "ticks.parquet"), run))
    return PrintStore(run.output).read(spark).select(*TICK_FEED)


def tick_bars_table(spark: SparkSession, root: str) -> DataFrame:
    run = StreamRun.fresh(spark, "stream_bars_from_ticks")
    _finish(start_bars_from_ticks(spark, os.path.join(root, "ticks.parquet"), run))
    publish_open_bars(spark, run)
    return KeyedTable(run.output, ["symbol", "timeframe", "ts"]).current(spark, list(charts.BAR_COLUMNS))


def latest_quote_table(spark: SparkSession, root: str) -> DataFrame:
    run = StreamRun.fresh(spark, "stream_latest_quote")
    _finish(start_latest_quote(spark, os.path.join(root, "ticks.parquet"), run))
    return quote_table(spark, KeyedTable(run.output, ["symbol", "trade_date"]))


def quote_late_prints_table(spark: SparkSession, root: str) -> DataFrame:
    run = StreamRun.fresh(spark, "stream_quote_late_prints")
    _finish(start_quote_late_prints(spark, [os.path.join(root, f"{t}.parquet") for t in ("ticks", "late_ticks")], run))
    return late_quote_changes(spark, run)


def exit_alerts_table(spark: SparkSession, root: str) -> DataFrame:
    bars = StreamRun.fresh(spark, "stream_bars_from_ticks")
    _finish(start_bars_from_ticks(spark, os.path.join(root, "ticks.parquet"), bars))
    publish_open_bars(spark, bars)
    run = StreamRun.fresh(spark, "stream_exit_alerts")
    _finish(start_exit_alerts(spark, os.path.join(root, "position_updates.parquet"), bars.output, run))
    return KeyedTable(run.output, ["update_id"]).current(spark, list(ALERT_COLUMNS)).where(F.col("ts").isNotNull())


def silent_feed_table(spark: SparkSession, root: str) -> DataFrame:
    run = StreamRun.fresh(spark, "stream_silent_feed")
    _finish(start_silent_feed(spark, os.path.join(root, "ticks.parquet"), run))
    return KeyedTable(run.output, ["symbol", "trade_date"]).current(spark).select("symbol", F.inline("silences"))


def position_state_table(spark: SparkSession, root: str) -> DataFrame:
    run = StreamRun.fresh(spark, "stream_position_state")
    _finish(start_position_state(spark, os.path.join(root, "position_updates.parquet"), run))
    cols = ["account_id", "symbol", "in_position", "qty", "avg_price", "updated_at", "update_id"]
    return KeyedTable(run.output, ["account_id", "symbol"]).current(spark, cols)


def chart_bars_table(spark: SparkSession, root: str) -> DataFrame:
    run = StreamRun.fresh(spark, "stream_bars_from_chart_files")
    for q in start_bars_from_chart_files(spark, os.path.join(root, "chart_responses.parquet"), run):
        _finish(q)
    bars = KeyedTable(run.output, ["symbol", "timeframe", "ts"]).current(spark, list(charts.BAR_COLUMNS))
    return bars.where(F.col("timeframe") != "1d")


def live_signals_table(spark: SparkSession, root: str, ema_col: str | None = None) -> DataFrame:
    bars_run = StreamRun.fresh(spark, "stream_bars_from_chart_files")
    for q in start_bars_from_chart_files(spark, os.path.join(root, "chart_responses.parquet"),
                                         bars_run):
        _finish(q)
    run = StreamRun.fresh(spark, "stream_live_signals")
    _finish(start_live_signals(spark, bars_run.output, run, ema_col))
    publish_waiting_signals(spark, bars_run.output, run, ema_col)
    return KeyedTable(run.output, ["symbol", "ts"]).current(
        spark, ["symbol", "ts", "close", "status_before", "signal"])
