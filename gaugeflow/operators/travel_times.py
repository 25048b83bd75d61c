"""Estimate the lag in hours between gauges on the same river using cross-correlation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
)

from gaugeflow.functions.times import HOUR, period_index
from gaugeflow.operators.joins import lookup_join
from gaugeflow.session import register_pickle_by_value
from gaugeflow.sources.scratch import materialize

register_pickle_by_value(__name__)

# A river's gauges are hashed into groups of about this size. Each pair of groups is processed
# separately, which spreads a long river across tasks and limits the gauge pairs held in memory.
GAUGES_PER_GROUP = 128

# Number of hourly levels matched against the other gauges' levels in each batch.
LEVELS_PER_BATCH = 256

BEST_LAGS_DDL = """
    station_a string, station_b string, river_name string,
    lag_hours int, correlation double, matched_hours bigint"""


class _HourlyLevels(NamedTuple):
    """Hourly levels as arrays, where `place` is each row's index into `stations`."""

    stations: np.ndarray
    place: np.ndarray
    hour: np.ndarray
    level: np.ndarray


def travel_times(
    readings: DataFrame,
    stations: DataFrame,
    max_lag_hours: int = 12,
    min_hours: int = 24,
) -> DataFrame:
    """Return the lag with the highest hourly level correlation for each gauge pair on a river.

    Each hour uses its latest reading. A positive `lag_hours` means `station_b` lags `station_a`.
    A lag qualifies if it has at least `min_hours` matched hours and neither series is constant
    over them. Ties at nine decimal places go to the shorter lag, then to the positive one.

    Each pair is processed in a single task, so only levels are shuffled, never pairs or lags.
    """
    rivers = materialize(
        stations.filter("river_name != ''").select("station_id", "river_name")
    )
    gauge_counts = rivers.groupBy("river_name").count().filter("count > 1")
    num_groups = ceil(col("count") / GAUGES_PER_GROUP).cast("int").alias("groups")
    gauges = materialize(
        rivers.join(gauge_counts, "river_name").select(*rivers.columns, num_groups)
    )
    hourly = (
        readings.groupBy(
            "station_id", period_index("reading_datetime", HOUR).alias("hour")
        )
        .agg(max_by("water_level", "reading_datetime").alias("level"))
        .filter("hour IS NOT NULL AND level IS NOT NULL")
        .transform(lookup_join, gauges, ["station_id"], ["hour"], "inner")
    )
    station_group = pmod(F.hash("station_id"), "groups")
    other_group = col("other")
    replicated = hourly.withColumn(
        "other", explode(sequence(lit(0), col("groups") - 1))
    )
    return (
        replicated.select(
            "river_name",
            least(station_group, other_group).alias("low_group"),
            greatest(station_group, other_group).alias("high_group"),
            (station_group <= other_group).alias("is_low"),
            "station_id",
            "hour",
            col("level").cast("double"),
        )
        .groupBy("river_name", "low_group", "high_group")
        .applyInArrow(
            lambda table: _find_best_lags(table, max_lag_hours, min_hours),
            BEST_LAGS_DDL,
        )
    )


def _find_best_lags(table: pa.Table, max_lag: int, min_hours: int) -> pa.Table:
    """Return the best lag for each gauge pair across two groups, or within a single group."""
    station_ids = pc.unique(table["station_id"]).sort()
    station_idx = pc.index_in(table["station_id"], station_ids).to_numpy()
    hour, level, is_low = (
        table[name].to_numpy() for name in ("hour", "level", "is_low")
    )
    is_same_group = table["low_group"][0] == table["high_group"][0]

    def select_levels(mask: np.ndarray, sort_key: np.ndarray) -> _HourlyLevels:
        idx = np.lexsort((station_idx, hour, sort_key))
        idx = idx[mask[idx]]
        return _HourlyLevels(
            *np.unique(station_idx[idx], return_inverse=True), hour[idx], level[idx]
        )

    left = select_levels(is_low, station_idx)
    right = select_levels(is_low == is_same_group, hour)
    matched_hours, correlation = _compute_lagged_correlations(
        left, right, max_lag, is_same_group
    )
    lags = np.arange(-max_lag, max_lag + 1)
    lags = np.where((left.stations[:, None] < right.stations)[..., None], lags, -lags)
    is_valid = (matched_hours >= min_hours) & ~np.isnan(correlation)
    a, b = np.nonzero(is_valid.any(axis=2))
    scores = np.where(is_valid[a, b], correlation[a, b].round(9), -np.inf)
    tiebreaker = 2 * np.abs(lags[a, b]) - (lags[a, b] > 0)
    best = np.where(
        scores == scores.max(axis=1, keepdims=True), tiebreaker, np.inf
    ).argmin(axis=1)
    return pa.table(
        {
            "station_a": station_ids.take(
                np.minimum(left.stations[a], right.stations[b])
            ),
            "station_b": station_ids.take(
                np.maximum(left.stations[a], right.stations[b])
            ),
            "river_name": pa.repeat(table["river_name"][0], len(a)),
            "lag_hours": lags[a, b, best].astype(np.int32),
            "correlation": correlation[a, b, best],
            "matched_hours": matched_hours[a, b, best].astype(np.int64),
        }
    )


def _compute_lagged_correlations(
    left: _HourlyLevels, right: _HourlyLevels, max_lag: int, upper_triangle_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return match counts and correlations by station pair and lag (NaN for a constant series).

    `left` must be sorted by station and `right` by hour. Levels are shifted by a reference match
    for each pair and lag, which keeps the sums small, and exactly 0 for a constant series.
    """
    n_lags = 2 * max_lag + 1
    shape = (len(left.stations), len(right.stations), n_lags)
    stride = len(right.stations) * n_lags
    totals = np.zeros((6, shape[0] * stride))
    baselines = np.zeros((2, shape[0] * stride))
    starts = np.searchsorted(right.hour, left.hour - max_lag)
    counts = np.searchsorted(right.hour, left.hour + max_lag, "right") - starts
    for batch_start in range(0, len(starts), LEVELS_PER_BATCH):
        batch = np.arange(batch_start, min(batch_start + LEVELS_PER_BATCH, len(starts)))
        count = counts[batch]
        i = np.repeat(batch, count)
        j = np.arange(len(i)) + np.repeat(starts[batch] + count - count.cumsum(), count)
        if upper_triangle_only:
            in_upper_triangle = left.place[i] < right.place[j]
            i, j = i[in_upper_triangle], j[in_upper_triangle]
        bins = slice(
            left.place[batch[0]] * stride, (left.place[batch[-1]] + 1) * stride
        )
        lag = right.hour[j] - left.hour[i]
        bin_idx = (
            left.place[i] * stride
            + right.place[j] * n_lags
            + lag
            + (max_lag - bins.start)
        )
        sums = totals[:, bins]
        baseline = baselines[:, bins]
        x = left.level[i]
        y = right.level[j]

        match_idx = np.full(sums.shape[1], -1)
        match_idx[bin_idx] = np.arange(len(bin_idx))
        is_new = (match_idx >= 0) & (sums[0] == 0)
        baseline[:, is_new] = x[match_idx[is_new]], y[match_idx[is_new]]
        x = x - baseline[0][bin_idx]
        y = y - baseline[1][bin_idx]
        for total, weights in zip(sums, (None, x, y, x * x, y * y, x * y)):
            total += np.bincount(bin_idx, weights, len(total))

    n, x, y, xx, yy, xy = totals.reshape(6, *shape)
    with np.errstate(divide="ignore", invalid="ignore"):
        return n, np.clip(
            (n * xy - x * y) / np.sqrt((n * xx - x * x) * (n * yy - y * y)), -1, 1
        )
