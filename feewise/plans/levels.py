"""Days on which a class's attendance rate changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PERIODS = "classno int, academic_year_id int, period_start date, period_end date, days bigint, level double"


def best_cutting(weight: np.ndarray, rate: np.ndarray, penalty: float) -> list[int]:
    """Where the periods of the cheapest cutting begin.

    The cheapest cutting up to each row is found from those up to earlier
    rows.  An earlier row is passed over for good once it is dearer as a
    last cut than the best one even without a further penalty.
    """
    n, s, q = (np.concatenate(([0.0], np.cumsum(x))) for x in (weight, weight * rate, weight * rate * rate))
    least, cut = np.zeros(len(n)), np.zeros(len(n), int)
    open_ = np.zeros(1, int)
    for end in range(1, len(n)):
        held = n[end] - n[open_]
        spread = q[end] - q[open_] - (s[end] - s[open_]) ** 2 / held
        total = least[open_] + np.maximum(spread, 0)
        best = total.argmin()
        least[end], cut[end] = total[best] + penalty, open_[best]
        open_ = np.append(open_[total <= least[end] + 1e-9], end)
    starts, end = [], len(n) - 1
    while end:
        end = int(cut[end])
        starts.append(end)
    return starts[::-1]


def attendance_level_shifts(by_day: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Periods of a steady rate for each class and year, from the rows of ``class_attendance_by_day``.

    ``penalty`` is what a further period costs; the rest of the cost is the
    squared distance of each day's rate from its period's, times the students
    counted.  A year has a few hundred days, so each class and year is one group.
    """

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        present, counted = days["present"].to_numpy(float), (days["present"] + days["absent"]).to_numpy(float)
        starts = best_cutting(counted, present / counted, penalty)
        rows = [
            (days["classno"].iloc[0], days["academic_year_id"].iloc[0], days["date"].iloc[a], days["date"].iloc[b - 1], b - a, present[a:b].sum() / counted[a:b].sum())
            for a, b in zip(starts, [*starts[1:], len(days)], strict=True)
        ]
        return pd.DataFrame(rows, columns=["classno", "academic_year_id", "period_start", "period_end", "days", "level"])

    return by_day.groupBy("classno", "academic_year_id").applyInPandas(cut, PERIODS)
