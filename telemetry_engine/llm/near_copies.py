"""Exact Jaccard join of documents as sets of five-word shingles, in the metric space of the Jaccard distance.

Pivots cut the space into Voronoi regions. The first pivots are single
shingles: a document is nearer to those it holds than to all others, and the
first of them in a fixed order, rare ones before common ones, is its region.
A document within distance 0.2 lacks at most a fifth of its shingles, so its
region is among those of the document's first fifth: the document is
replicated into that window of regions, and every close pair meets in one.

Small regions compare all their documents. In a large one, a document becomes
the pivot and all others are compared with it; many fall into its component.
While a region has many pairs between different components, more of its
documents become pivots, until these hardly find links any more. At last the
region is joined between the components that are left, for pairs that the
triangle inequality allows: their distances to the first pivot may differ by
0.2 at most. No link between components is lost.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.components import connected_components
from telemetry_engine.llm.key_filter import BUCKET_BITS, BUCKETS, bit_is_set, key_bitmap, with_keys, without_keys
from telemetry_engine.llm.storage import stored
from telemetry_engine.llm.words import mix, shingle_sets, text_blocks

# Two documents are linked if 100 * shared >= PERCENT * united shingles.
PERCENT = 80
# A shingle is common if this many documents share it within a stretch of so many shingles.
COMMON_DOCUMENTS = 3
STRETCH_SHINGLES = 2_000_000
# They are counted in so many slices by value, so that only one slice at a time is copied and sorted.
SLICES = 16
SMALL_REGION = 6
# Large regions get so many new pivots at a time, while they have more open pairs than this for each member.
NEW_PIVOTS = 8
OPEN_PAIRS = 8
# Once fewer of the pairs with new pivots are linked, the regions are joined.
LEAST_LINKED = 0.01
# By so many of its regions a document tells in which one it first meets another.
FIRST_REGIONS = 16
# The largest groups of equal sets, of which only one document takes part.
LISTED_GROUPS = 100_000
PARITY_BITS = 2048
# Sets larger than PARITY_BITS also have a wide sketch of a bit or two for each shingle, up to this size.
MOST_WIDE_BITS = 1 << 22
# So many documents are sketched at a time: a sketch is wide, however short its text.
BLOCK_ROWS = 1024
# Sketches fold to fewer bits where many pairs are looked at.
FOLDED_WORDS = 8


def window_size(n: int, percent: int = PERCENT) -> int:
    """How many of its n shingles a document must show so that every linked one shares one of them."""
    return n - -(-percent * n // 100) + 1 if n else 0


def _parity_bits(own: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` parts of a set, a power of two, whether its number of shingles is odd."""
    return (np.bincount((own >> np.uint64(42)).view(np.int64) % bits, minlength=bits) & 1).astype(np.uint8)


def _described(rows: DataFrame) -> DataFrame:
    """For each document its number of shingles, a fingerprint and parity sketches of its set; and, in rows of their own, common shingles."""
    names = ["id", "n", "fingerprint", "parity", "wide", "common"]
    bounds = np.arange(SLICES, dtype=np.uint64) * np.uint64(2**64 // SLICES)

    def common(sets: list[np.ndarray]) -> pa.RecordBatch:
        cuts = [np.append(np.searchsorted(own, bounds), len(own)) for own in sets]
        found = []
        for i in range(SLICES):
            values, counts = np.unique(np.concatenate([own[cut[i] : cut[i + 1]] for own, cut in zip(sets, cuts, strict=True)]), return_counts=True)
            found.append(values[counts >= COMMON_DOCUMENTS])
        values = pa.array(np.concatenate(found).view(np.int64))
        empty = [pa.nulls(len(values), kind) for kind in (*[pa.int64()] * 3, *[pa.list_(pa.int64())] * 2)]
        return pa.RecordBatch.from_arrays([*empty, values], names)

    def describe(batches):
        # A worker that ran other tasks before may still hold their memory.
        pa.default_memory_pool().release_unused()
        kept, size = [], 0
        for block in text_blocks(batches, rows=BLOCK_ROWS):
            counts, prints, wide, parities = [], [], [], np.zeros((block.num_rows, PARITY_BITS), dtype=np.uint8)
            for i, own in enumerate(shingle_sets(block.column("text"))):
                counts.append(len(own))
                prints.append(mix(own ^ np.uint64(len(own))).sum(dtype=np.uint64))
                parities[i] = _parity_bits(own, PARITY_BITS)
                bits = min(1 << (len(own) - 1).bit_length(), MOST_WIDE_BITS) if len(own) > PARITY_BITS else 0
                wide.append(np.packbits(_parity_bits(own, bits)).view(np.int64) if bits else None)
                kept.append(own)
                size += len(own)
            words = np.packbits(parities, axis=1).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(block.num_rows + 1) * words.shape[1], pa.int32()), pa.array(words.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(counts, pa.int64()), pa.array(np.array(prints, np.uint64).view(np.int64)), lists]
                + [pa.array(wide, pa.list_(pa.int64())), pa.nulls(block.num_rows, pa.int64())],
                names,
            )
            if size >= STRETCH_SHINGLES:
                yield common(kept)
                kept, size = [], 0
        if kept:
            yield common(kept)

    return rows.mapInArrow(describe, "id long, n long, fingerprint long, parity array<long>, wide array<long>, common long")


def _windows(rows: DataFrame, described: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The regions, each named by its shingle, that every document is replicated into."""
    spark, bits = rows.sparkSession, BUCKETS * BUCKET_BITS
    common = key_bitmap(described.where("common is not null").select((F.pmod("common", F.lit(bits)) + 1).alias("bit")))
    listed = groups.orderBy(F.desc("copies"), "fingerprint").limit(LISTED_GROUPS).select("fingerprint", "kept").toArrow()
    prints = listed["fingerprint"].to_numpy().view(np.uint64)
    order = np.argsort(prints)
    shared = spark.sparkContext.broadcast((common, prints[order], listed["kept"].to_numpy()[order]))

    def show(batches):
        common, prints, kept = shared.value
        for block in text_blocks(batches):
            shown, owners, sizes = [np.zeros(0, np.uint64)], [], []
            for key, own in zip(block.column("id").to_pylist(), shingle_sets(block.column("text")), strict=True):
                if not len(own) or key is None:
                    continue
                value = mix(own ^ np.uint64(len(own))).sum(dtype=np.uint64)
                at = np.searchsorted(prints, value)
                if at < len(prints) and prints[at] == value and kept[at] != key:
                    continue
                often = bit_is_set(common, own.view(np.int64) % bits)
                window = np.concatenate((own[~often], own[often]))[: window_size(len(own), percent)]
                shown.append(window), owners.append(key), sizes.append((len(window), len(own)))
            lengths, n = np.array(sizes, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(shown).view(np.int64)), pa.array(np.repeat(np.array(owners, np.int64), lengths)), pa.array(np.repeat(n, lengths).astype(np.int32))],
                ["region", "id", "n"],
            )

    return rows.mapInArrow(show, "region long, id long, n int")


def _candidates(windows: DataFrame, percent: int) -> DataFrame:
    """Pairs that meet in a region; pairs with the pivot of a large region name the region."""

    def small(region, ids, n):
        found = [], []
        for step in range(1, SMALL_REGION):
            first = np.flatnonzero(region[step:] == region[:-step])
            if not len(first):
                break
            first = first[100 * n[first] >= percent * n[first + step]]
            found[0].append(ids[first]), found[1].append(ids[first + step])
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in found)
        a, b = np.minimum(a, b), np.maximum(a, b)
        _, once = np.unique(mix(a.astype(np.uint64)) + b.astype(np.uint64), return_index=True)
        return a[once], b[once], None

    def meet(batches):
        waiting, pivot = [np.zeros(0, np.int64)] * 3, None
        for batch in (*batches, None):
            if batch is not None:
                new = [batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)]
                waiting = [np.concatenate(pair) for pair in zip(waiting, new, strict=True)]
            region, ids, n = waiting
            if not len(region):
                continue
            starts = np.flatnonzero(np.concatenate(([True], region[1:] != region[:-1])))
            sizes = np.diff(np.append(starts, len(region)))
            large = sizes > SMALL_REGION
            if pivot is not None and region[0] == pivot[0]:
                large[0] = True
            # The last region may go on in the next batch; a large one need not wait.
            cut = len(region) if batch is None or large[-1] else starts[-1]
            done = starts < cut
            pivots = ids[starts]
            if pivot is not None and region[0] == pivot[0]:
                pivots[0] = pivot[1]
            if large[-1]:
                pivot = region[-1], pivots[-1]
            wide = np.repeat(done & large, sizes)
            yield np.repeat(pivots, sizes)[wide], ids[wide], region[wide]
            rest = np.repeat(done & ~large, sizes)
            yield small(region[rest], ids[rest], n[rest])
            waiting = [x[cut:] for x in waiting]

    def pairs(batches):
        for a, b, region in meet(batches):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64()) if region is None else pa.array(region)], ["a", "b", "region"])

    sorted_windows = windows.repartition("region").sortWithinPartitions("region", "n", "id")
    return sorted_windows.mapInArrow(pairs, "a long, b long, region long")


def _near_enough(a: str, b: str, percent: int, differ: Column) -> Column:
    """False only for pairs that can't be linked if their sets differ in so many shingles at least."""
    sum_n = F.col(f"n_{a}") + F.col(f"n_{b}")
    return (100 + percent) * (sum_n - differ) >= 2 * percent * sum_n


def _may_link(a: str, b: str, percent: int, words: int) -> Column:
    """False only for pairs that are too far apart: two sets differ at least where their parity sketches do."""
    differ = sum(F.bit_count(F.col(f"parity_{a}")[i].bitwiseXOR(F.col(f"parity_{b}")[i])) for i in range(words))
    return _near_enough(a, b, percent, differ)


def _long_may_link(a: str, b: str, percent: int) -> Column:
    """The same by wide sketches, as those of fixed size tell nothing about large sets.

    The wider of two sketches folds to the width of the other. True where one
    has none, or where one is over twice as wide as the other.
    """
    left, right = F.col(f"wide_{a}"), F.col(f"wide_{b}")
    width, most = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))

    def word(sketch: Column, i: Column) -> Column:
        return F.get(sketch, i).bitwiseXOR(F.coalesce(F.get(sketch, i + width), F.lit(0).cast("long")))

    def add(total: Column, i: Column) -> Column:
        return total + F.bit_count(word(left, i).bitwiseXOR(word(right, i)))

    differ = F.aggregate(F.sequence(F.lit(0), width - 1), F.lit(0), add)
    comparable = left.isNotNull() & right.isNotNull() & (most <= 2 * width)
    return F.when(comparable, _near_enough(a, b, percent, differ)).otherwise(True)


def _folded(parity: str) -> Column:
    """A parity sketch of ``FOLDED_WORDS`` words from a longer one."""
    words = []
    for i in range(FOLDED_WORDS):
        word = F.col(parity)[i]
        for k in range(i + FOLDED_WORDS, PARITY_BITS // 64, FOLDED_WORDS):
            word = word.bitwiseXOR(F.col(parity)[k])
        words.append(word)
    return F.array(*words)


def _ids_of(pairs: DataFrame) -> DataFrame:
    return stored(pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct(), "near-ids")


def _compared(pairs: DataFrame, rows: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be linked, with their exact distances."""
    own = documents.select("id", "n", "folded")
    both = pairs.join(own.toDF("a", "n_a", "parity_a"), "a").join(own.toDF("b", "n_b", "parity_b"), "b")
    pairs = stored(both.where(_may_link("a", "b", percent, FOLDED_WORDS)).select("a", "b"), "near-pairs")
    # Only the documents of pairs that are left show their whole sketches.
    own = with_keys(documents.select("id", "n", "parity", "wide"), _ids_of(pairs), "id")
    both = pairs.join(own.toDF("a", "n_a", "parity_a", "wide_a"), "a").join(own.toDF("b", "n_b", "parity_b", "wide_b"), "b")
    both = both.where(_may_link("a", "b", percent, PARITY_BITS // 64)).where(_long_may_link("a", "b", percent))
    pairs = stored(both.select("a", "b"), "near-pairs")

    def sets(batches):
        for block in text_blocks(batches):
            found = list(shingle_sets(block.column("text")))
            cuts = np.cumsum([0, *map(len, found)])
            values = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values))], ["id", "shingles"])

    shingles = with_keys(rows, _ids_of(pairs), "id").select("id", "text").mapInArrow(sets, "id long, shingles array<long>")
    shingles = stored(shingles, "near-shingles")

    joined = pairs.join(shingles.toDF("a", "left"), "a").join(shingles.toDF("b", "right"), "b")
    shared = joined.select("a", "b", F.size(F.array_intersect("left", "right")).alias("shared"), (F.size("left") + F.size("right")).alias("both"))
    united = F.col("both") - F.col("shared")
    measured = shared.select("a", "b", (1 - F.col("shared") / united).alias("distance"), (100 * F.col("shared") >= percent * united).alias("linked"))
    return stored(measured, "near-distances")


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _labelled(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members of regions with their present components."""
    found = members.select("region", "id").join(components, "id", "left")
    return stored(found.withColumn("component", F.coalesce("component", "id")), "near-members")


def _open_pairs(members: DataFrame) -> DataFrame:
    """For each region with several components, its members and its pairs between components."""
    sizes = members.groupBy("region", "component").agg(F.count("*").cast("double").alias("size"))
    sums = sizes.groupBy("region").agg(F.sum("size").alias("members"), F.sum(F.col("size") * F.col("size")).alias("squares"))
    return sums.select("region", "members", ((F.col("members") * F.col("members") - F.col("squares")) / 2).alias("pairs")).where("pairs > 0")


def _pivot_pairs(members: DataFrame, step: int) -> DataFrame:
    """Pairs of new pivots with members of other components, in regions with many open pairs.

    A document takes part in the largest of its regions only, as close ones
    mostly share it; the join of the regions finds what this leaves out.
    """
    crowded = _open_pairs(members).where(F.col("pairs") > OPEN_PAIRS * F.col("members")).select("region", "members")
    members = members.join(crowded, "region").groupBy("id", "component").agg(F.max(F.struct("members", "region")).alias("most"))
    members = members.select("id", "component", F.col("most.region").alias("region"))
    own = F.xxhash64("id", F.lit(step))
    pivots = members.groupBy("region", F.pmod(own, F.lit(NEW_PIVOTS)).alias("slot"))
    pivots = pivots.agg(F.min(F.struct(own.alias("order"), "id", "component")).alias("pivot")).select("region", "pivot")
    met = members.join(pivots, "region").where(F.col("component") != F.col("pivot.component"))
    return met.select(*_ordered(F.col("id"), F.col("pivot.id"))).distinct()


def _joined_regions(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of a region that may link two components.

    Close documents share many regions, and a pair is given in the first of
    them. Each document carries its first few regions for that: if two
    documents have any of these in common, the first such is the first of all.
    Otherwise, the pair may be given more than once.
    """
    lowest = members.groupBy("id").agg(F.slice(F.sort_array(F.collect_list("region")), 1, FIRST_REGIONS).alias("lowest"))
    members = members.join(lowest, "id")
    left, right = (members.toDF(*(name if name == "region" else f"{name}_{side}" for name in members.columns)) for side in "xy")
    apart = F.abs(F.col("distance_x") - F.col("distance_y")) <= 1 - percent / 100 + 1e-9
    met = left.join(right, "region").where(F.col("component_x") < F.col("component_y"))
    met = met.where(100 * F.least("n_x", "n_y") >= percent * F.greatest("n_x", "n_y")).where(F.coalesce(apart, F.lit(True)))
    met = met.where(_may_link("x", "y", percent, FOLDED_WORDS))
    met = met.where(F.coalesce(F.array_min(F.array_intersect("lowest_x", "lowest_y")), "region") == F.col("region"))
    return met.select(*_ordered(F.col("id_x"), F.col("id_y")))


def near_copies(documents: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links.

    Two documents are linked if their shared shingles are at least ``percent``
    of their united ones. A document with fewer than five words has its whole
    word sequence as its one shingle; one without words, as a null text, has
    none and is linked with nothing. ``key`` is an integer column; rows without
    one keep a null component. Rows that repeat a key count as copies of it.
    Other columns are ignored, and an empty table gives no rows.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = stored(_described(rows), "near-described")
    whole = described.where("common is null").drop("common")
    same = ["fingerprint", "n"]
    groups = whole.where("n > 0").groupBy(*same).agg(F.min("id").alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    groups = stored(groups, "near-groups")
    whole = whole.join(groups.drop("copies"), same, "left").withColumn("kept", F.coalesce("kept", "id"))
    chosen = whole.where("id = kept").dropDuplicates(["id"]).select("id", "n", "parity", "wide", _folded("parity").alias("folded"))
    chosen = stored(chosen, "near-chosen")

    met = stored(_candidates(_windows(rows, described, groups, percent), percent), "near-met")
    pairs = stored(met.where("a != b").select(*_ordered(F.col("a"), F.col("b"))).distinct(), "near-candidates")
    compared = _compared(pairs, rows, chosen, percent)
    links = compared.where("linked").select("a", "b")
    components = stored(connected_components(links), "near-components")

    regions = met.where("region is not null")
    if not regions.isEmpty():
        members = _labelled(regions.select("region", F.col("b").alias("id")), components)
        for step in count():
            new = stored(_pivot_pairs(members, step).join(pairs, ["a", "b"], "left_anti"), "near-pivots")
            pairs = pairs.unionByName(new)
            linked = _compared(new, rows, chosen, percent).where("linked").select("a", "b")
            links = links.unionByName(linked)
            if linked.count() <= LEAST_LINKED * new.count():
                break
            components = stored(connected_components(links), "near-components")
            members = _labelled(members, components)

        first = regions.select("region", F.col("b").alias("id"), *_ordered(F.col("a"), F.col("b")))
        first = first.join(compared.select("a", "b", "distance"), ["a", "b"], "left").select("region", "id", "distance")
        still = members.join(_open_pairs(members), "region", "left_semi").join(first, ["region", "id"])
        still = stored(still.join(chosen.select("id", "n", F.col("folded").alias("parity")), "id"), "near-regions")
        again = stored(_joined_regions(still, percent).distinct().join(pairs, ["a", "b"], "left_anti"), "near-again")
        links = links.unionByName(_compared(again, rows, chosen, percent).where("linked").select("a", "b"))
        components = stored(connected_components(links), "near-components")

    found = whole.select("id", "n", "kept").join(components.toDF("kept", "component"), "kept", "left")
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "kept").alias("component_id"))


def drop_near_copies(documents: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one of each group of near copies: the smallest key stays."""
    found = near_copies(documents, percent, key, text)
    dropped = stored(found.where(f"component_id != `{key}`").select(key).distinct(), "near-dropped")
    return without_keys(documents, dropped, key)
