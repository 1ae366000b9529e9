"""Split a corpus into shards of nearly equal bytes by sampled splitters, with DataFrame operations only.

Documents are ordered by a hash of their text, so equal texts are neighbours.
A size-weighted sample of that order gives splitters for many small ranges. A
text that several splitters hit has ranges of its own, so that no task takes
all its copies. The exact bytes of the ranges then tell where such a large
group of copies finds room in one shard. All other documents fill the room
that is left, in order; where a shard is full, a range is divided.
"""

from __future__ import annotations

from itertools import accumulate, pairwise
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_engine.llm.storage import stored

RANGES_PER_SHARD = 16
# Large corpora get more ranges, as each is sorted by one task.
ROWS_PER_RANGE = 4_000_000
SAMPLES_PER_RANGE = 24


def shard_by_size(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text", overhead: int = 8) -> DataFrame:
    """One row per input row: ``key``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (its place there, from 0).

    A document's size is its UTF-8 bytes plus ``overhead``; a null text has no
    bytes. Equal texts share a shard, unless none has room for all of them.
    Repeated rows take slots of their own, other columns are ignored, and an
    empty table gives no rows.
    """
    content = F.coalesce(text, F.lit(""))
    sized = documents.select(
        F.col(key).alias("id"),
        (F.octet_length(content) + overhead).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("place"),
    )
    rows = stored(sized, "shards-sizes")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(1)), F.count("*")).first()

    bounds = _splitters(rows, total, max(shards * RANGES_PER_SHARD, count // ROWS_PER_RANGE))
    large = {a for (a, _), (b, _) in pairwise(bounds) if a == b}
    # Only a large group is divided by key; all other ranges begin with the first copy of a text.
    starts = {place for place, _ in bounds} | {place + 1 for place in large if place + 1 < 1 << 63}
    marks = [(place, None) for place in starts] + [bound for bound in bounds if bound[0] in large]
    marks.sort(key=lambda mark: mark[0])  # stable: a group's first copy comes before its other bounds
    ranged = stored(rows.withColumn("range", _range_of(marks, rows.schema["id"].dataType.simpleString())), "shards-ranges")

    found = {r.range: r for r in ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    sizes, counts = ([found[k][name] if k in found else 0 for k in range(len(marks) + 1)] for name in ("size", "n"))
    groups = {place: [k for k, mark in enumerate(marks, 1) if mark[0] == place] for place in large}
    homes, room = _homes({place: sum(sizes[k] for k in own) for place, own in groups.items()}, [total / shards] * shards)
    home = [None] * len(sizes)
    for place, shard in homes.items():
        for k in groups[place]:
            home[k] = shard

    # Groups with a home are numbered shard by shard, all other rows in one line.
    bytes_before, rows_before, ended = [], [], {}
    for own, size, n in zip(home, sizes, counts, strict=True):
        before = ended.get(own, (0, 0))
        bytes_before.append(before[0]), rows_before.append(before[1])
        ended[own] = before[0] + size, before[1] + n
    of_range = lambda values, kind="long": F.element_at(_array(values, kind), F.col("range") + 1)

    inside = Window.partitionBy("range").orderBy("place", "id")
    alike = Window.partitionBy("range", "place")
    divided = F.col("place").isin(*(large - homes.keys()))
    middle = F.when(divided, F.col("end") - F.col("size") / 2).otherwise(
        F.min(F.col("end") - F.col("size")).over(alike) + F.sum("size").over(alike) / 2
    )
    full = _array(list(accumulate(room))[:-1], "double")
    placed = (
        ranged.withColumn("row", F.row_number().over(inside) - 1 + of_range(rows_before))
        .withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("middle", middle + of_range(bytes_before))
        .withColumn("home", of_range(home, "int"))
        .withColumn("shard", F.coalesce("home", F.size(F.filter(full, lambda end: end <= F.col("middle")))))
    )
    placed = stored(placed.select("id", "size", "text_crc32", "shard", "row", F.col("home").isNotNull().alias("at_home")), "shards-placed")
    lines = placed.where("not at_home").groupBy("shard").agg(F.min("row").alias("first"), F.count("*").alias("n")).collect()
    # In each shard, groups with a home come behind the rows from the line.
    lines = {r.shard: r for r in lines}
    shift = [_array([lines[k][name] if k in lines else 0 for k in range(shards)], "long") for name in ("n", "first")]
    behind, first = (F.element_at(values, F.col("shard") + 1) for values in shift)
    slot = F.when(F.col("at_home"), F.col("row") + behind).otherwise(F.col("row") - first)
    return placed.select(F.col("id").alias(key), "size", "text_crc32", "shard", slot.alias("slot"))


def _array(values: list, kind: str) -> Column:
    return F.array(*map(F.lit, values)).cast(f"array<{kind}>")


def _homes(sizes: dict[int, int], room: list[float]) -> tuple[dict[int, int], list[float]]:
    """A shard for each group that fits into one, large groups first, and the room then left in each shard."""
    homes, room = {}, list(room)
    for place in sorted(sizes, key=lambda place: (-sizes[place], place)):
        shard = max(range(len(room)), key=room.__getitem__)
        if sizes[place] <= room[shard]:
            homes[place] = shard
            room[shard] -= sizes[place]
    return homes, room


def _range_of(marks: list[tuple], key_type: str) -> Column:
    """How many marks a row has reached; a coarse look at every few marks comes first."""
    if not marks:
        return F.lit(0)
    at, step = F.struct("place", "id"), ceil(sqrt(len(marks)))
    kind = f"struct<place:bigint,id:{key_type}>"
    made = [F.struct(F.lit(place).alias("place"), F.lit(key).alias("id")).cast(kind) for place, key in marks]
    reached = lambda some: F.size(F.filter(some, lambda mark: mark <= at))
    parts = F.array(*(F.array(*made[i : i + step]) for i in range(0, len(made), step)))
    part = reached(F.array(*made[::step]))
    return F.when(part == 0, 0).otherwise((part - 1) * step + reached(F.element_at(parts, F.greatest(part, F.lit(1)))))


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[tuple]:
    """Quantiles of the order, weighted by size, from a sample whose expected size is fixed."""
    wanted = ranges * SAMPLES_PER_RANGE
    chance = F.col("size") * wanted / total
    draw = F.pmod(F.xxhash64("id", "place", F.lit("splitters")), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(draw < chance).select("place", "id", F.greatest(chance, F.lit(1.0)).alias("weight"))
    everything = Window.orderBy("place", "id")
    cumulated = sample.withColumn("sum", F.sum("weight").over(everything)).withColumn("all", F.sum("weight").over(Window.partitionBy()))
    quantile = F.floor((F.col("sum") - F.col("weight") / 2) * ranges / F.col("all"))
    found = cumulated.groupBy(quantile.alias("quantile")).agg(F.min(F.struct("place", "id")).alias("first")).orderBy("quantile").collect()
    return [(row.first.place, row.first.id) for row in found[1:]]
