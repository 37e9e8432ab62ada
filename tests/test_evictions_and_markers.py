"""Age eviction in windows longer than the keep interval, and markers that wait for late messages. Rows are made up."""

import json
import os
import random

from eventide.plans.messages import partitioned_event_files
from eventide.plans.watermarks import marker_trigger_counts


def test_old_rows_go_before_every_count(spark, scratch):
    rng = random.Random(8)
    rows = [(i, rng.randrange(3), rng.choice(["a", "b", "c", "e0x"]), max(0, i * 300 - rng.randrange(40_000) * (rng.random() < 0.2))) for i in range(900)]
    spark.createDataFrame(rows, "record_id long, guid long, event_id string, ts_ms long").write.parquet(f"{scratch}/app_events.parquet")
    got = marker_trigger_counts(spark, scratch, keep_ms=10_000, size_ms=60_000).collect()
    windows, want, newest = {}, [], None
    for _, guid, event, ts in rows:
        start = ts // 60_000 * 60_000
        if newest is None or newest < start + 60_000:
            kept, fired = windows.setdefault((guid, start), ([], []))
            if event == "e0x":
                fired.append(sum(t > max(kept) - 10_000 for t in kept) if kept else 0)
            else:
                kept.append(ts)
        newest = ts if newest is None else max(newest, ts)
    for (guid, start), (kept, fired) in windows.items():
        want += [(guid, start, i, False, n) for i, n in enumerate(fired)]
        want.append((guid, start, len(fired), True, sum(t > max(kept) - 10_000 for t in kept) if kept else 0))
    assert sorted((r.guid, int(r.window_start.timestamp() * 1000), r.fire_no, r.is_final, r.cnt) for r in got) == sorted(want)
    assert any(r.cnt < 20 and r.is_final for r in got)


def test_an_hour_is_marked_only_after_its_delay(spark, scratch):
    hour = 3_600_000

    def load(name, events, delay_ms):
        folder = f"{scratch}/{name}"
        rows = [(json.dumps({"guid": 1, "eventTs": int(t * hour)}).encode(), "app-log", p, i) for i, (p, t) in enumerate(events)]
        spark.createDataFrame(rows, "value binary, topic string, partition int, offset long").write.parquet(f"{folder}/broker_records.parquet")
        table = partitioned_event_files(spark, folder, target=f"{scratch}/table", delay_ms=delay_ms)
        hours = [f"{scratch}/table/dt=1970-01-01/hour={h:02d}" for h in range(24)]
        return table.count(), [h for h, path in enumerate(hours) if os.path.exists(f"{path}/_SUCCESS")]

    assert load("first", [(0, 1.2), (1, 1.5), (0, 2.5), (1, 2.1)], hour // 2) == (4, [])  # hour 1 may get late rows until 2.5
    assert load("second", [(0, 9.0), (1, 1.9), (1, 3.4)], hour // 2) == (7, [1])
    assert load("last", [(0, 2.9)], None) == (8, [1, 2, 3, 9])
