"""Slot alerts from a stream: each closed 15-minute slot judged once, against the slots before it.

The stream reads the slots that ``feedpulse.streaming.slots`` appends and keeps the last
few values of each metric as state, so a run costs as much as its new slots, however long
the stream has been running. Verdicts are those of the batch operator ``judged_series``:
the band of a slot is the mean of the raw bands of that slot and the two before it, each
drawn from the ``n`` slots before. They survive restarts and are appended exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from feedpulse.operators import anomaly

VERDICTS = "metric string, ts timestamp, value double, top double, bottom double, is_alert boolean"

#: Raw bands that are averaged to the band of a slot: its own and the two before it.
SMOOTHED = 3


def raw_band(before: np.ndarray, a: float, n: int) -> tuple[float, float]:
    """Top and bottom from the quartiles of the ``n`` values before a slot; NaN unless all exist."""
    if len(before) < n or np.isnan(before[-n:]).any():
        return np.nan, np.nan
    low, high = np.percentile(before[-n:], [25, 75])
    return high + a * (high - low), low - a * (high - low)


class SlotJudge(StatefulProcessor):
    """Judges the new slots of one metric in order; its state is the metric's last values."""

    def __init__(self, a: float, n: int):
        self._a, self._n = a, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._recent = handle.getListState("recent", "value double")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows).sort_values("ts")
        kept = [np.nan if row[0] is None else row[0] for row in self._recent.get()] if self._recent.exists() else []
        values = np.array([*kept, *new["value"]], dtype=float)
        first = len(values) - len(new)
        bands = pd.DataFrame([raw_band(values[:k], self._a, self._n) for k in range(max(0, first - SMOOTHED + 1), len(values))],
                             columns=["top", "bottom"])
        smooth = bands.rolling(SMOOTHED, min_periods=1).mean().tail(len(new)).reset_index(drop=True)
        self._recent.put([(None if np.isnan(v) else float(v),) for v in values[-(self._n + SMOOTHED - 1):]])
        out = new[["metric", "ts", "value"]].reset_index(drop=True).join(smooth)
        yield out.assign(is_alert=(out["value"] > out["top"]) | (out["value"] < out["bottom"]))

    def close(self) -> None:
        pass


def judged_slots(feed_slots: DataFrame, messenger_slots: DataFrame, a: float = 4.0, n: int = 5) -> DataFrame:
    """A verdict for every slot of the two slot streams and each of its metrics."""
    series = anomaly.metric_long(feed_slots, messenger_slots)
    return series.groupBy("metric").transformWithStateInPandas(
        SlotJudge(a, n), outputStructType=VERDICTS, outputMode="Append", timeMode="None")
