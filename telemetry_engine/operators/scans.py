"""Sequential per-athlete recurrences computed as a parallel scan.

Some series metrics carry state from reading to reading (an exponentially
smoothed value, a clamped running speed). They cannot be written as window
aggregates, and running each athlete's whole history in one task would not
scale for a busy athlete. Each recurrence step is a function of the carried
state from a family closed under composition, so:

1. every (athlete, bucket) group folds its steps into one summary function;
2. per athlete, the small table of bucket summaries is folded in bucket order
   to find the state entering each bucket;
3. every (athlete, bucket) group replays its rows from that entering state.

Rows are hash-partitioned by bucket and sorted once; steps 1 and 3 stream
through those partitions in Arrow batches (``mapInPandas``), holding at most
one bucket's values at a time, and step 2 runs over one row per bucket.
Results equal a sequential pass over the series.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_engine.operators.series import BUCKET_KEYS, BUCKET_ORDER, SERIES_KEYS

# The pandas functions below run on executors; shipping this module's code with
# them means executors need only pandas and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each recurrence describes a run of steps by a few numbers, its summary, and
# says how one step looks, how two runs that follow each other make one, and
# what a run does to the carried state. All three work on whole numpy arrays.


class ExponentialSmoothing:
    """s <- s + alpha * (x - s), starting at the first value; a missing x leaves s. NaN stands for no state.

    Summary of a run: (m, a, b, first): m values were seen; from a known state s
    the run ends at a * s + b; from no state it ends at ``first``.
    """

    summary_schema = "m double, a double, b double, first double"

    def __init__(self, alpha: float, initial: float | None = None):
        self.alpha, self.initial = alpha, math.nan if initial is None else initial

    def steps(self, x: np.ndarray) -> list[np.ndarray]:
        seen = ~np.isnan(x)
        return [seen.astype(float), np.where(seen, 1 - self.alpha, 1.0), np.where(seen, self.alpha * x, 0.0), x]

    def join(self, one, two) -> list[np.ndarray]:
        (m, a, b, first), (n, c, d, second) = one, two
        return [m + n, a * c, b * c + d, np.where(m > 0, np.where(n > 0, first * c + d, first), second)]

    def apply(self, run, state: np.ndarray) -> np.ndarray:
        m, a, b, first = run
        return np.where(m > 0, np.where(np.isnan(state), first, a * state + b), state)


class ClampedSum:
    """v <- min(high, max(low, v + d)) from ``initial``; a missing d leaves v.

    Summary of a run of steps: v_out = min(hi, max(lo, v_in + c)).
    """

    summary_schema = "c double, lo double, hi double"

    def __init__(self, low: float, high: float, initial: float):
        self.low, self.high, self.initial = low, high, initial

    def steps(self, d: np.ndarray) -> list[np.ndarray]:
        seen = ~np.isnan(d)
        return [np.where(seen, d, 0.0), np.where(seen, self.low, -np.inf), np.where(seen, self.high, np.inf)]

    def join(self, one, two) -> list[np.ndarray]:
        (c, lo, hi), (d, low, high) = one, two
        return [c + d, np.minimum(high, np.maximum(low, lo + d)), np.minimum(high, np.maximum(low, hi + d))]

    def apply(self, run, state: np.ndarray) -> np.ndarray:
        c, lo, hi = run
        return np.minimum(hi, np.maximum(lo, state + c))


def _group_starts(pdf: pd.DataFrame, keys: list[str], before: tuple | None) -> tuple[np.ndarray, bool, tuple]:
    """For each row, where its group of equal keys starts; whether the first group goes on from ``before``; the last key."""
    new = np.zeros(len(pdf), dtype=bool)
    for key in keys:
        values = pdf[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    first, last = (tuple(pdf[key].iloc[i] for key in keys) for i in (0, -1))
    return np.maximum.accumulate(np.where(new, np.arange(len(pdf)), 0)), first == before, last


def _runs_so_far(rec, runs: list[np.ndarray], starts: np.ndarray) -> list[np.ndarray]:
    """For each row, the summary of its group up to it: runs are joined over distances that double each time."""
    at, distance = np.arange(len(starts)), 1
    while True:
        later = np.flatnonzero(at - distance >= starts)
        if not len(later):
            return runs
        joined = rec.join([r[later - distance] for r in runs], [r[later] for r in runs])
        runs = [r.copy() for r in runs]
        for run, values in zip(runs, joined, strict=True):
            run[later] = values
        distance *= 2


def _scan(df: DataFrame, order_cols: list[str], value: str, out: str, rec) -> DataFrame:
    """Run a composable recurrence over each series, bucket by bucket.

    Rows are hash-partitioned by bucket and sorted once; both passes stream
    through those partitions in Arrow batches (a bucket may span batches), and
    read the same shuffle output.
    """
    part = list(BUCKET_KEYS)
    ordered = df.repartition(*part).sortWithinPartitions(*part, *order_cols)
    key_fields = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in part)
    summary_cols = [x.split()[0] for x in rec.summary_schema.split(",")]

    def numbers(column: pd.Series) -> np.ndarray:
        return column.astype("float64").to_numpy(na_value=np.nan)

    def summarize_partition(batches):
        last, open_run = None, None
        for pdf in batches:
            if not len(pdf):
                continue
            before = last
            starts, goes_on, last = _group_starts(pdf, part, before)
            runs = _runs_so_far(rec, rec.steps(numbers(pdf[value])), starts)
            if goes_on:
                first = np.flatnonzero(starts == 0)
                joined = rec.join([np.full(len(first), x) for x in open_run], [r[first] for r in runs])
                runs = [np.concatenate((j, r[len(first):])) for j, r in zip(joined, runs, strict=True)]
            elif before is not None:
                yield pd.DataFrame([(*before, *open_run)], columns=part + summary_cols)
            ends = np.flatnonzero(np.diff(starts))
            done = pdf[part].iloc[ends].reset_index(drop=True)
            yield done.assign(**{c: r[ends] for c, r in zip(summary_cols, runs, strict=True)})
            open_run = [r[-1] for r in runs]
        if last is not None:
            yield pd.DataFrame([(*last, *open_run)], columns=part + summary_cols)

    summaries = ordered.mapInPandas(summarize_partition, f"{key_fields}, {rec.summary_schema}")

    def fold_partition(batches):
        # Bucket summaries arrive sorted by series, then bucket; the state
        # starts anew at every series.
        last, state = None, rec.initial
        for pdf in batches:
            if not len(pdf):
                continue
            starts, goes_on, last = _group_starts(pdf, SERIES_KEYS, last)
            initial = np.full(len(pdf), float(rec.initial))
            if goes_on:
                initial[starts == 0] = state
            after = rec.apply(_runs_so_far(rec, [numbers(pdf[c]) for c in summary_cols], starts), initial)
            entering = np.where(starts == np.arange(len(pdf)), initial, np.concatenate(([np.nan], after[:-1])))
            state = after[-1]
            yield pdf[part].assign(_entering=entering)

    entering = (
        summaries.repartition(*SERIES_KEYS)
        .sortWithinPartitions(*SERIES_KEYS, *BUCKET_ORDER)
        .mapInPandas(fold_partition, f"{key_fields}, _entering double")
    )
    # Re-assert the order after the join; it costs nothing when the join kept it.
    joined = ordered.join(entering, part, "left").sortWithinPartitions(*part, *order_cols)
    out_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in joined.schema.fields)

    def replay_partition(batches):
        last, state = None, math.nan
        for pdf in batches:
            if not len(pdf):
                continue
            starts, goes_on, last = _group_starts(pdf, part, last)
            initial = numbers(pdf["_entering"]).copy()
            if goes_on:
                initial[starts == 0] = state
            result = rec.apply(_runs_so_far(rec, rec.steps(numbers(pdf[value])), starts), initial)
            state = result[-1]
            yield pdf.assign(**{out: result})

    return joined.mapInPandas(replay_partition, f"{out_fields}, {out} double").drop("_entering")


def exponential_smoothing(df: DataFrame, order_cols: list[str], value: str, out: str, alpha: float = 0.1,
                          initial: float | None = None) -> DataFrame:
    """Add ``out``: per series, s = s + alpha * (x - s) in order, from ``initial`` or else the first value.

    A null value leaves s unchanged; rows before any value get null. ``df``
    must carry bucket keys (see ``series.add_buckets``) consistent with the
    order, and ``order_cols`` must be a total order within a bucket.
    """
    result = _scan(df, order_cols, value, out, ExponentialSmoothing(alpha, initial))
    return result.withColumn(out, F.when(~F.isnan(out), F.col(out)))


def clamped_running_sum(df: DataFrame, order_cols: list[str], delta: str, out: str,
                        low: float = 0.0, high: float = 15.0, initial: float = 0.0) -> DataFrame:
    """Add ``out``: per series, v = max(low, min(high, v + delta)) in order, from ``initial``.

    Clamped at every step, so not a clamped prefix sum; a null delta leaves v.
    """
    return _scan(df, order_cols, delta, out, ClampedSum(low, high, initial))


def running_sums(df: DataFrame, order: list, sums: dict[str, str]) -> DataFrame:
    """Add for each ``out: value`` of ``sums``, per series, the sum of ``value`` (null as 0) up to and including each row.

    Bucket totals are summed over earlier buckets with a window over the
    bucket table, then added to a running sum inside each bucket.
    """
    from pyspark.sql.window import Window

    part = list(BUCKET_KEYS)
    values = {out: F.coalesce(F.col(value), F.lit(0.0)) for out, value in sums.items()}
    totals = df.groupBy(*part).agg(*[F.sum(v).alias(f"_total_{out}") for out, v in values.items()])
    earlier = Window.partitionBy(*SERIES_KEYS).orderBy(*BUCKET_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*part, *[F.coalesce(F.sum(f"_total_{out}").over(earlier), F.lit(0.0)).alias(f"_before_{out}") for out in sums])
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = df.withColumns({out: F.sum(v).over(w) for out, v in values.items()}).join(before, part, "left")
    return joined.withColumns({out: F.col(out) + F.col(f"_before_{out}") for out in sums}).drop(*[f"_before_{out}" for out in sums])


def running_sum(df: DataFrame, order: list, value: str, out: str) -> DataFrame:
    """Add ``out``: per series, the sum of ``value`` (null as 0) up to and including each row."""
    return running_sums(df, order, {out: value})
