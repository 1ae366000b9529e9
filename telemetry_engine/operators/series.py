"""Ordered per-entity series without one task per entity.

A series is the rows sharing a key (an athlete; a null key is one series), in
a total order. Windows partitioned by the key alone would send a busy
athlete's whole history to one task. Here each series is cut into *buckets*
that follow the order (an hour of event time by default; rows without a time
are split by a prefix of their event id, which is the next sort column), so
every window partition is one (key, bucket) pair and ordinary window functions
run inside it.

Look-back across a bucket boundary comes from a small side table built in a
separate pass over only the columns it needs: the last ``n`` rows of every
bucket, gathered per key over the preceding buckets by a window on the
bucket-level table (one row per key and bucket). The main pass joins it on the
bucket keys; both sides are hash-partitioned on those keys, so the big side is
not shuffled again. Results equal a window over the whole series.

Bucket keys are never null (nulls are encoded next to a flag), so the joins
are plain equi-joins that keep the window's partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

SERIES_KEYS = ["_k", "_kn"]
# Buckets of a series sort by these columns in series order.
BUCKET_ORDER = ["_bt", "_bs", "_bi"]
BUCKET_KEYS = SERIES_KEYS + BUCKET_ORDER
# Bucket start (microseconds since the epoch) of rows without a time: before
# every real time.
_NO_TIME = -(2**63)

# A time bucket holding more rows than this is split further (see add_buckets).
MAX_BUCKET_ROWS = 1_000_000
# Time quantiles computed per oversized bucket to place its split points.
SPLIT_QUANTILES = 64
# Event-id prefix length used to split rows that share one instant (or have no
# time): 4 characters of a random id give up to 65,536 ordered parts.
_ID_SPLIT = 4


def add_buckets(df: DataFrame, key: str, time_col: str, id_col: str, unit: str = "hour", id_prefix: int = 2,
                max_bucket_rows: int | None = MAX_BUCKET_ROWS) -> DataFrame:
    """Add non-null series and bucket keys for a series ordered by (time nulls first, id, ...).

    Buckets are ``unit``-long time ranges; rows without a time are split by an
    ``id_prefix``-character prefix of their id (the next sort column). With
    ``max_bucket_rows``, a time bucket holding more rows is cut at approximate
    time quantiles, and an instant (or the no-time group) holding more rows is
    cut by a longer id prefix, so no bucket grows with one hot series. Every
    split follows the series order, so windows over the buckets stay exact.
    The extra work is one narrow count per bucket, run eagerly so that the
    common case (no oversized bucket) keeps the plain plan; split points are
    computed only over oversized buckets, whose number is at most
    rows / max_bucket_rows, which bounds the broadcast split table. Pass a
    stored (or cheap) input: the count reads it once more.
    """
    t = F.col(time_col)
    base = (
        df.withColumn("_k", F.coalesce(F.col(key).cast("string"), F.lit("")))
        .withColumn("_kn", F.col(key).isNull())
        .withColumn("_bt", F.coalesce(F.unix_micros(F.date_trunc(unit, t)), F.lit(_NO_TIME).cast("long")))
    )
    plain_id = F.coalesce(F.when(t.isNull(), F.substring(F.col(id_col), 1, id_prefix)), F.lit(""))
    if max_bucket_rows is None:
        return base.withColumn("_bs", F.col("_bt")).withColumn("_bi", plain_id)

    coarse = SERIES_KEYS + ["_bt"]
    micros = F.unix_micros(t)
    plain = base.withColumn("_bs", F.col("_bt")).withColumn("_bi", plain_id)
    if base.isStreaming or base.limit(max_bucket_rows + 1).count() <= max_bucket_rows:
        return plain  # no bucket can be oversized
    counts = base.groupBy(*coarse).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.filter(F.col("_n") > max_bucket_rows).select(*coarse)
    if hot.isEmpty():
        return plain
    hot_rows = base.join(F.broadcast(hot), coarse, "left_semi").filter(t.isNotNull()).select(*coarse, micros.alias("_t"))
    grid = [i / SPLIT_QUANTILES for i in range(1, SPLIT_QUANTILES)]
    cuts = hot_rows.groupBy(*coarse).agg(F.percentile_approx("_t", grid, 10_000).alias("_q"))
    crowded = (
        hot_rows.groupBy(*coarse, "_t").agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > max_bucket_rows)
        .groupBy(*coarse).agg(F.collect_list("_t").alias("_hot"))
    )
    splits = hot.join(cuts, coarse, "left").join(crowded, coarse, "left").select(
        *coarse,
        F.array_sort(F.array_distinct(F.concat(
            F.coalesce("_q", F.array().cast("array<bigint>")),
            F.coalesce("_hot", F.array().cast("array<bigint>")),
            F.transform(F.coalesce("_hot", F.array().cast("array<bigint>")), lambda x: x + F.lit(1)),
        ))).alias("_cuts"),
        F.coalesce("_hot", F.array().cast("array<bigint>")).alias("_hot"),
    )
    # At most rows / max_bucket_rows oversized buckets exist, so this table is small.
    marked = base.join(F.broadcast(splits), coarse, "left")
    start = F.array_max(F.filter(F.col("_cuts"), lambda c: c <= micros))
    no_time_hot = t.isNull() & F.col("_cuts").isNotNull()
    crowded_instant = F.coalesce(F.array_contains(F.col("_hot"), micros), F.lit(False))
    return (
        marked.withColumn("_bs", F.coalesce(F.when(t.isNotNull(), start), F.col("_bt")))
        .withColumn(
            "_bi",
            F.when(no_time_hot | crowded_instant, F.coalesce(F.substring(F.col(id_col), 1, _ID_SPLIT), F.lit("")))
            .otherwise(plain_id),
        )
        .drop("_cuts", "_hot")
    )


def last_n(arr: Column | str, n: int | Column) -> Column:
    """The last ``n`` elements of an array (all of it when shorter, empty for n <= 0)."""
    a = F.col(arr) if isinstance(arr, str) else arr
    k = F.lit(n) if isinstance(n, int) else n
    return F.when(k <= 0, F.slice(a, 1, 0)).otherwise(
        F.slice(a, F.greatest(F.size(a) - k + F.lit(1), F.lit(1)), F.greatest(k, F.lit(1)))
    )


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Equi-join where null keys match each other; the right side's keys are dropped."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns]
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def bucket_window(order: list[Column]) -> WindowSpec:
    """Window over one (key, bucket) partition in series order."""
    return Window.partitionBy(*BUCKET_KEYS).orderBy(*order)


def lookback(df: DataFrame, order_desc: list[Column], values: list[str], n: int) -> DataFrame:
    """Per bucket: ``_before``, structs of ``values`` of the last ``n`` rows of earlier buckets.

    ``df`` carries the bucket keys; only the keys, order columns and values
    are read, so column pruning keeps this pass narrow. Oldest first.
    """
    val = F.struct(*[F.col(v) for v in values])
    ranked = df.withColumn("_rn_desc", F.row_number().over(bucket_window(order_desc)))
    tails = (
        ranked.filter(F.col("_rn_desc") <= n)
        .groupBy(*BUCKET_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct(F.col("_rn_desc"), val.alias("v"))), asc=False).alias("_tail"))
        .select(*BUCKET_KEYS, F.transform("_tail", lambda x: x["v"]).alias("_tail"))
    )
    # Every non-empty bucket holds at least one row, so n earlier buckets suffice.
    wb = Window.partitionBy(*SERIES_KEYS).orderBy(*BUCKET_ORDER).rowsBetween(-n, -1)
    before = tails.select(*BUCKET_KEYS, F.flatten(F.collect_list("_tail").over(wb)).alias("_before"))
    return before.select(*BUCKET_KEYS, last_n("_before", n).alias("_before"))


def join_lookback(ranked: DataFrame, before: DataFrame) -> DataFrame:
    """Attach ``_before`` (empty when the bucket is a series' first) to every row."""
    array_type = before.schema["_before"].dataType
    joined = ranked.join(before, BUCKET_KEYS, "left")
    return joined.withColumn("_before", F.coalesce(F.col("_before"), F.array().cast(array_type)))


def previous_row(df: DataFrame, order: list[Column], order_desc: list[Column], values: list[str]) -> DataFrame:
    """Add ``_prev_<v>`` per value (its value in the previous row of the whole series) and
    ``_has_prev`` (whether there is a previous row). ``df`` carries the bucket keys."""
    before = lookback(df, order_desc, values, 1)
    w = bucket_window(order)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    for v in values:
        ranked = ranked.withColumn(f"_lag_{v}", F.lag(v).over(w))
    joined = join_lookback(ranked, before)
    first = F.col("_rn") == 1
    prev = F.element_at(F.col("_before"), -1)
    out = joined.withColumn("_has_prev", ~first | (F.size("_before") > 0))
    for v in values:
        out = out.withColumn(f"_prev_{v}", F.when(first, F.when(F.size("_before") > 0, prev[v])).otherwise(F.col(f"_lag_{v}")))
    return out.drop("_before", "_rn", *[f"_lag_{v}" for v in values])


def moving_average(df: DataFrame, value: str, rows: int, order: list[Column], order_desc: list[Column],
                   out: str) -> DataFrame:
    """Add ``out``: mean of ``value`` over each row and up to ``rows - 1`` rows before it in its series.

    Null values are skipped, as a SQL window average does. ``df`` carries the
    bucket keys from :func:`add_buckets`.
    """
    n = rows - 1
    before = lookback(df, order_desc, [value], n)
    w = bucket_window(order)
    frame = w.rowsBetween(-n, 0)
    ranked = (
        df.withColumn("_rn", F.row_number().over(w))
        .withColumn("_ma_sum", F.sum(value).over(frame))
        .withColumn("_ma_cnt", F.count(value).over(frame))
    )
    joined = join_lookback(ranked, before)
    extra = last_n(F.transform("_before", lambda x: x[value]), F.lit(rows) - F.col("_rn"))
    total = F.coalesce(F.col("_ma_sum"), F.lit(0.0)) + F.aggregate(extra, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    count = F.col("_ma_cnt") + F.size(F.filter(extra, lambda x: x.isNotNull()))
    return joined.withColumn(out, F.when(count > 0, total / count)).drop("_before", "_rn", "_ma_sum", "_ma_cnt")


def nearest_known(df: DataFrame, order_cols: list[str], known: Column, values: list[str]) -> DataFrame:
    """Add ``_earlier`` and ``_later``: structs of ``values`` from the nearest rows before and after, in the whole
    series, for which ``known`` holds (null if there is none).

    ``df`` carries the bucket keys, and ``order_cols``, none of them null, are a
    total order within a series. Inside a bucket a window finds the rows; what
    lies in other buckets comes from a table of each bucket's first and last one.
    """
    forward, backward = [F.col(c).asc() for c in order_cols], [F.col(c).desc() for c in order_cols]
    point = F.when(known, F.struct(*order_cols, *[F.col(v).alias(f"_{v}") for v in values]))
    before = (Window.unboundedPreceding, -1)
    rows = (
        df.withColumn("_point", point)
        .withColumn("_near_before", F.last("_point", ignorenulls=True).over(bucket_window(forward).rowsBetween(*before)))
        .withColumn("_near_after", F.last("_point", ignorenulls=True).over(bucket_window(backward).rowsBetween(*before)))
    )
    edges = df.groupBy(*BUCKET_KEYS).agg(F.min(point).alias("_first"), F.max(point).alias("_last"))
    series = Window.partitionBy(*SERIES_KEYS)
    edges = edges.select(
        *BUCKET_KEYS,
        F.last("_last", ignorenulls=True).over(series.orderBy(*BUCKET_ORDER).rowsBetween(*before)).alias("_far_before"),
        F.last("_first", ignorenulls=True).over(series.orderBy(*[F.desc(c) for c in BUCKET_ORDER]).rowsBetween(*before)).alias("_far_after"),
    )
    joined = rows.join(edges, BUCKET_KEYS, "left")

    def picked(near: str, far: str) -> Column:
        found = F.coalesce(near, far)
        return F.when(found.isNotNull(), F.struct(*[found[f"_{v}"].alias(v) for v in values]))

    joined = joined.withColumn("_earlier", picked("_near_before", "_far_before")).withColumn("_later", picked("_near_after", "_far_after"))
    return joined.drop("_point", "_near_before", "_near_after", "_far_before", "_far_after")
