"""Attack episodes: alerts while flows stream in, late flows, and restarts."""

from __future__ import annotations

from flowsmith.streaming.episodes import episode_stream

SCHEMA = "capture_day string, flow_ts string, label string, dst_port long"


def _land(spark, folder, name, *flows):
    # Flows made up for the test, as (time, label, port).
    rows = [("d", f"01/01/2025 {at}" if at[0] in "012" else at, label, port) for at, label, port in flows]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _brief(rows):
    return sorted(
        (r["dst_port"] or -1, f"{r['started_at']:%H:%M:%S}", f"{r['ended_at']:%H:%M:%S}", r["flows"], tuple(r["labels"])) for r in rows
    )


def test_episodes_open_close_and_take_late_flows(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def go_on():
        found, alerts = episode_stream(spark, f"{landing}/*", out, f"{out}/checkpoint")
        told = {}
        for r in alerts.collect():
            told.setdefault(r["batch"], []).append((r["event"], r["dst_port"], f"{r['started_at']:%H:%M:%S}", r["flows"]))
        return _brief(found.collect()), {batch: sorted(events, key=repr) for batch, events in told.items()}

    _land(
        spark, landing, "a",
        ("10:00:00", "DoS", 80), ("10:05:00", None, 80), ("10:05:00", "Benign", 80), ("10:03:00", "Scan", None),
        ("Timestamp", "Label", None), ("no time", "DoS", 80),
    )
    found, told = go_on()
    assert found == [(-1, "10:03:00", "10:03:00", 1, ("Scan",)), (80, "10:00:00", "10:05:00", 2, ("DoS",))]
    assert told == {0: [("opened", 80, "10:00:00", 2), ("opened", None, "10:03:00", 1)]}

    # A benign flow shows that both ports have been quiet; 10:10:01 is a second too late to belong to the first episode.
    _land(spark, landing, "b", ("10:30:00", "Benign", 443), ("10:10:01", "DoS", 80))
    found, told = go_on()
    assert found[1:] == [(80, "10:00:00", "10:05:00", 2, ("DoS",)), (80, "10:10:01", "10:10:01", 1, ("DoS",))]
    assert told[1] == [("closed", 80, "10:00:00", 2), ("closed", 80, "10:10:01", 1), ("closed", None, "10:03:00", 1), ("opened", 80, "10:10:01", 1)]

    # A late flow between two closed episodes joins them.
    _land(spark, landing, "c", ("10:07:00", "Burst", 80))
    found, told = go_on()
    assert found[1:] == [(80, "10:00:00", "10:10:01", 4, ("Burst", "DoS"))]
    assert told[2] == [("corrected", 80, "10:00:00", 4), ("withdrawn", 80, "10:10:01", 1)]

    # Nothing new: nothing is told again.
    assert go_on() == (found, told)


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    import os

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, landing, "a", ("10:00:00", "DoS", 80), ("10:01:00", "DoS", 80))
    episode_stream(spark, f"{landing}/*", out, f"{out}/checkpoint")
    _land(spark, landing, "b", ("10:02:00", "DoS", 80), ("11:00:00", "DoS", 22))
    first = [sorted(f.collect(), key=repr) for f in episode_stream(spark, f"{landing}/*", out, f"{out}/checkpoint")]
    # As if the job had stopped before the last batch was noted as done.
    for name in ("1", ".1.crc"):
        os.remove(f"{out}/checkpoint/commits/{name}")
    again = [sorted(f.collect(), key=repr) for f in episode_stream(spark, f"{landing}/*", out, f"{out}/checkpoint")]
    assert again == first and _brief(again[0])[1][3] == 3
