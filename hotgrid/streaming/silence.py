"""An alarm for vessels that stop reporting, kept right while reports stream in.

Each vessel's state is the list of spans in which it was heard without a long
gap, and a timer that runs out once it has been silent for too long. The timer
follows the latest report of any vessel, so an alarm needs no further word
from the vessel itself. A late report may split, shorten or cancel a silence;
each change is written as an update of that silence.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.streaming.batches import read_batches
from hotgrid.streaming.reports import latest_updates, start_updates

PATIENCE_S = 21_600
# The stream's clock column runs this far ahead of the reports, and its watermark as far behind the
# clock. So the watermark is the time of the latest report, and no report is ever too late.
_AHEAD_S = 100 * 366 * 86_400

# Spans that a task holds while it shortens reports.
_ROWS_HELD = 1_000_000

STATE = "firsts array<long>, lasts array<long>, alarmed boolean"
CHANGES = "object_id long, last_seen long, alarm_s long, back_s long, silent boolean"
SILENCES_SCHEMA = CHANGES + ", batch_id long"


def merged_spans(spans: list[tuple[int, int]], patience: int = PATIENCE_S) -> list[tuple[int, int]]:
    """The spans in order of time, those at most ``patience`` seconds apart joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first - out[-1][1] <= patience:
            out[-1] = out[-1][0], max(out[-1][1], last)
        else:
            out.append((first, last))
    return out


def silences(spans: list[tuple[int, int]], now: float, patience: int = PATIENCE_S) -> dict[int, int | None]:
    """Last report before each silence, with the first one after it (None while it lasts)."""
    found: dict[int, int | None] = {a[1]: b[0] for a, b in zip(spans, spans[1:])}
    if spans and now - spans[-1][1] > patience:
        found[spans[-1][1]] = None
    return found


def _spans_heard(frames):
    """Shortens reports to spans before they are shuffled, so a vessel sends few rows however often it reports."""
    waiting, n = [], 0
    for frame in frames:
        waiting.append(frame.assign(first_s=frame["epoch_s"], last_s=frame["epoch_s"]).drop(columns="epoch_s"))
        n += len(frame)
        if n >= _ROWS_HELD:
            waiting = [_joined(waiting)]
            n = len(waiting[0])
            if n > _ROWS_HELD // 2:
                yield waiting.pop()
                n = 0
    if waiting:
        yield _joined(waiting)


def _joined(frames):
    """The spans of all ``frames``, those of one vessel at most the patience apart joined."""
    import pandas as pd

    spans = pd.concat(frames).sort_values(["object_id", "first_s"], ignore_index=True)
    vessel = spans["object_id"]
    reached = spans.groupby("object_id")["last_s"].cummax().shift()
    new = (vessel != vessel.shift()) | (spans["first_s"] - reached > PATIENCE_S)
    return spans.groupby(new.cumsum()).agg({"object_id": "first", "first_s": "min", "last_s": "max"})


def _follow(key, frames, state):
    """Updates one vessel's spans and timer, and yields the silences that this changes."""
    import pandas as pd

    firsts, lasts, alarmed = state.get if state.exists else ([], [], False)
    known = list(zip(firsts, lasts))
    published = silences(known, now=float("inf") if alarmed else float("-inf"))
    heard = [] if state.hasTimedOut else [
        span for frame in frames for span in zip(frame["first_s"].tolist(), frame["last_s"].tolist())]
    spans = merged_spans(known + heard)
    now = state.getCurrentWatermarkMs() // 1000
    current = silences(spans, now)
    alarmed = now - spans[-1][1] > PATIENCE_S
    state.update(([a for a, _ in spans], [b for _, b in spans], alarmed))
    if not alarmed:
        # Runs out with the first report of any vessel that is later by more than the patience.
        state.setTimeoutTimestamp((spans[-1][1] + PATIENCE_S) * 1000 + 1)
    rows = [(key[0], t, t + PATIENCE_S, current.get(t), t in current)
            for t in sorted(published.keys() | current.keys())
            if (t in published, published.get(t)) != (t in current, current.get(t))]
    if rows:
        changes = pd.DataFrame(rows, columns=["object_id", "last_seen", "alarm_s", "back_s", "silent"])
        yield changes.astype({"back_s": "Int64"})


def silence_changes(reports: DataFrame) -> DataFrame:
    """The stream of changes to the table of silences; every report is a sign of life."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spans = reports.select("object_id", "epoch_s").mapInPandas(_spans_heard, "object_id long, first_s long, last_s long")
    clocked = spans.withColumn("clock", F.timestamp_seconds(F.col("last_s") + _AHEAD_S)).withWatermark(
        "clock", f"{_AHEAD_S} seconds")
    return clocked.groupBy("object_id").applyInPandasWithState(
        _follow, CHANGES, STATE, "update", "EventTimeTimeout")


def start_silence_watch(reports: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Writes changed silences to ``out`` batch by batch; ``silent_vessels`` reads the table."""
    return start_updates(silence_changes(reports), out, checkpoint, available_now)


def silent_vessels(spark: SparkSession, out: str) -> DataFrame:
    """``object_id, last_seen, alarm_s, back_s``: one row per silence, ``back_s`` null while it lasts."""
    latest = latest_updates(read_batches(spark, out, SILENCES_SCHEMA), ["object_id", "last_seen"])
    return latest.where("silent").select("object_id", "last_seen", "alarm_s", "back_s")
