"""Streams whose input files may come in any order: a restart and any order give one result."""

import os

from candela.streaming import jobs as S
from compare import diff
from test_streaming import split_by_arrival, stage


def test_late_prints_before_the_live_feed(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    feeds = []
    for name, parts in (("ticks", 3), ("late_ticks", 2)):
        files = split_by_arrival(spark, os.path.join(root, f"{name}.parquet"), os.path.join(scratch, name), "received_at", parts)
        feeds.append((files[::-1], os.path.join(scratch, f"{name}_feed")))
    run = S.StreamRun.under(os.path.join(scratch, "quotes"))
    for i in (1, 3):  # the newest deliveries first
        for files, watched in feeds:
            stage(files, i, watched)
        S._finish(S.start_quote_late_prints(spark, [w for _, w in feeds], run))
    split = S.late_quote_changes(spark, run).toPandas()
    whole = S.quote_late_prints_table(spark, root).toPandas()
    problems = diff(split[whole.columns], whole, ["symbol", "seq"])
    assert not problems, "\n".join(problems)


def test_exit_alerts_find_the_newest_bars_once(spark, data_root, monkeypatch):
    kept, plain = [], S.exit_alerts
    monkeypatch.setattr(S, "exit_alerts", lambda watches, bars: kept.append(bars.storageLevel.useMemory) or plain(watches, bars))
    S.exit_alerts_table(spark, os.path.join(data_root, "sf0.001"))
    assert kept and all(kept)
