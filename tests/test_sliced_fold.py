"""The time-sliced fold of the stateful streams against a plain pass over all rows in order."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pandas as pd
import pytest

from leadframe.streaming.stateful import HOUR, SlicedFold

SECOND = 1_000_000


class MapInMemory(dict):
    """Map state kept in this process, which counts the values read."""

    reads = 0

    def getValue(self, key):
        self.reads += 1
        return self.get(key)

    updateValue = dict.__setitem__
    removeKey = dict.pop


class Handle:
    def __init__(self):
        self.timers = set()

    def getMapState(self, *_):
        return MapInMemory()

    def registerTimer(self, at):
        self.timers.add(at)


def at(watermark):
    return SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark // 1000)


def plain(rows, window, strict):
    out, last = {}, {}
    for k, t, i, eligible, blocked in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        gap = t - last[k] if k in last else None
        if blocked or (gap is not None and (gap < window or (not strict and gap == window))):
            out[i] = "blocked"
        elif eligible:
            out[i], last[k] = "accepted", t
        else:
            out[i] = "ineligible"
    return out


def feed(fold, rows, watermark, decisions):
    frame = pd.DataFrame(rows, columns=["key", "t", "id", "eligible", "blocked"])
    emitted = 0
    for part in fold.handleInputRows((0,), iter([frame]), at(watermark)):
        decisions.update(zip(part.id, part.decision))
        emitted += len(part)
    return emitted


@pytest.mark.parametrize("window, strict, length", [(60 * SECOND, True, HOUR), (5 * HOUR, False, HOUR), (3 * HOUR, True, 2 * HOUR)])
@pytest.mark.parametrize("seed", range(4))
def test_late_rows_in_any_order_end_as_one_ordered_pass(window, strict, length, seed):
    draw = random.Random(seed)
    lateness = 10 * HOUR
    times = [draw.randrange(60 * HOUR // (30 * SECOND)) * 30 * SECOND for _ in range(3000)]
    rows = [(draw.choice("aaaab"), t, i, draw.random() < 0.8, draw.random() < 0.1) for i, t in enumerate(times)]
    arrivals = sorted(rows, key=lambda r: r[1] + draw.randrange(lateness))
    fold, decisions, watermark = SlicedFold(window, strict, lateness, length), {}, 0
    fold.init(Handle())
    for begin in range(0, len(arrivals), 200):
        batch = arrivals[begin:begin + 200]
        feed(fold, batch, watermark, decisions)
        watermark = max(watermark, max(r[1] for r in batch) - lateness)
        list(fold.handleExpiredTimer((0,), at(watermark), None))
    assert decisions == plain(rows, window, strict)
    assert min(fold.rows)[0] >= watermark // length - 1  # slices out of reach are gone
    list(fold.handleExpiredTimer((0,), at(1000 * HOUR), None))
    assert not fold.rows and not fold.last


def test_a_late_row_of_a_busy_key_reads_its_own_slices_only():
    step = 20 * SECOND
    rows = [("busy", i * step, i, True, False) for i in range(48 * HOUR // step)]
    fold, decisions = SlicedFold(60 * SECOND, True, 72 * HOUR, HOUR), {}
    fold.init(Handle())
    feed(fold, rows, 0, decisions)
    assert max(len(value[0]) for value in fold.rows.values()) == HOUR // step
    late = ("busy", 5 * HOUR + step + 1, len(rows), True, False)
    fold.rows.reads = 0
    emitted = feed(fold, [late], 0, decisions)
    assert fold.rows.reads <= 2 and emitted == 1
    assert decisions == plain([*rows, late], 60 * SECOND, True)
