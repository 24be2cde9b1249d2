"""Reports are shortened to few spans before they are shuffled."""

import pandas as pd

from hotgrid.streaming import silence


def reports(*rows):
    return pd.DataFrame(rows, columns=["object_id", "epoch_s"])


def spans(frames):
    return sorted(tuple(map(int, row)) for out in silence._spans_heard(frames) for row in out.to_numpy())


def test_a_vessel_heard_in_many_batches_of_rows_sends_one_span():
    # Made-up reports: two vessels, one report each per frame, an hour apart and out of order.
    frames = [reports((7, hour * 3600), (8, hour * 3600 + 5)) for hour in (3, 0, 2, 1, 4)]
    assert spans(frames) == [(7, 0, 14400), (8, 5, 14405)]


def test_long_gaps_stay_between_spans():
    late = silence.PATIENCE_S + 1
    frames = [reports((7, 0), (7, 0)), reports((7, late), (8, silence.PATIENCE_S)), reports((8, 0))]
    assert spans(frames) == [(7, 0, 0), (7, late, late), (8, 0, silence.PATIENCE_S)]


def test_spans_are_passed_on_when_a_task_holds_too_many(monkeypatch):
    monkeypatch.setattr(silence, "_ROWS_HELD", 4)
    frames = [reports((v, 0), (v + 1, 0)) for v in (1, 3, 5)]
    assert spans(frames) == [(v, 0, 0) for v in range(1, 7)]
