"""Jaccard similarity join on word n-grams, reported as groups of linked texts.

Texts with equal n-gram sets are one class from the start. Minimum hashes bring
classes that may be similar into one family. The global order of n-grams is that
of their hashes. It is cut into fragments, and each class's set with it: one task
counts the overlaps of a family's pairs within one fragment, another sums the
counts of a pair over all fragments and decides exactly whether it links. Tasks
receive hashes, never texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctscope.llm.batches import in_pieces, texts_of
from acctscope.llm.shingles import mix, set_digest, shingle_sets
from acctscope.operators.common import materialize
from acctscope.operators.components import connected_components

HASHES = 500
MISSED = 1e-7
BLOCK = 1000
STRIPE = 128
COLUMNS = 4096
FRAGMENTS = 4
FRAGMENT_GRAMS = 2_000_000
TASK_BYTES = 32_000_000
STRETCH = 100_000


def bands(threshold: float) -> tuple[int, int]:
    """Bands and hashes per band: the most selective ones within HASHES hashes.

    A pair right at the threshold shares no band with a probability below
    MISSED; more similar pairs are missed more rarely still.
    """
    best = (1, 1)
    for rows in range(1, HASHES):
        count = max(1, math.ceil(math.log(MISSED) / math.log1p(-(threshold**rows)))) if threshold < 1 else 1
        if rows * count > HASHES:
            break
        best = (count, rows)
    return best


def minimum_hashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` minimum hashes of each set, none of them empty; a row per set."""
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 2**31, count, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 2**32, count, np.uint32)
    out = np.empty((len(sets), count), np.uint32)
    first = 0
    while first < len(sets):
        # stretches that stay in the processor's cache
        last, held = first + 1, len(sets[first])
        while last < len(sets) and held + len(sets[last]) <= STRETCH:
            held += len(sets[last])
            last += 1
        values = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[first : last - 1])])
        for n in range(count):
            out[first:last, n] = np.minimum.reduceat(values * factors[n] + shifts[n], starts)
        first = last
    return out


def _describe(docs: DataFrame, words: int, threshold: float, key: str, text: str) -> DataFrame:
    """Per text: its set's size and digest, and a hash per band."""
    count, rows = bands(threshold)

    def run(batches):
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = shingle_sets(texts_of(batch.column(1)), words)
            full = [n for n, own in enumerate(sets) if len(own)]
            keys: list = [None] * len(sets)
            if full:
                lows = minimum_hashes([sets[n] for n in full], count * rows)
                joined = np.zeros((len(full), count), np.uint64)
                for n in range(rows):
                    joined = mix(joined + lows[:, n::rows])
                joined = mix(joined + np.arange(count, dtype=np.uint64)).astype(np.int64)
                for n, band in zip(full, joined, strict=True):
                    keys[n] = band
            return pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(own) for own in sets], pa.int64()),
                    pa.array([set_digest(own) if len(own) else None for own in sets], pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "digest", "bands"],
            )

        return in_pieces(batches, text, work)

    return docs.select(F.col(key).cast("bigint").alias("id"), text).mapInArrow(
        run, "id bigint, n_shingles bigint, digest binary, bands array<bigint>"
    )


def _families(classes: DataFrame) -> DataFrame:
    """Classes that share a band, directly or through others: ``node``, ``component``."""
    held = classes.select(F.explode("bands").alias("band"), "id")
    first = F.first("id").over(Window.partitionBy("band").orderBy("id"))
    pairs = held.withColumn("low", first).where(F.col("low") != F.col("id")).select("low", "id").distinct()
    return connected_components(pairs, "low", "id")


def _members(families: DataFrame, classes: DataFrame) -> DataFrame:
    """Each family member with its block, and how finely the family's n-grams are cut.

    Families of up to BLOCK members are one block. The longer the sets of two
    blocks are together, the more fragments they are counted in.
    """
    lengths = classes.groupBy("id").agg(F.sum("n_shingles").alias("grams"))
    held = families.withColumnRenamed("node", "id").join(lengths, "id")
    sizes = held.groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.sum("grams").alias("all_grams"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    met = 2 * F.col("all_grams") / F.col("blocks")
    sizes = sizes.withColumn("fragments", (FRAGMENTS + F.floor(met / FRAGMENT_GRAMS)).cast("int")).drop("all_grams")
    return held.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks").cast("bigint")).cast("int"))


def _parts(members: DataFrame) -> DataFrame:
    """Pairs of a family's blocks, so that every two of its members meet: ``id``, ``part``."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    # a family of several blocks needs no part for one block alone: its pairs with others hold all members
    met = members.select("id", "component", "block", "blocks", other).where((F.col("blocks") == 1) | (F.col("other") != F.col("block")))
    return met.select("id", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("part"))


def _segments(texts: DataFrame, words: int) -> DataFrame:
    """Each text's set cut at the borders of the fragments, a row per fragment, empty ones too.

    ``mark`` tells different sets of one id apart.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for id_, count, own in zip(batch["id"].to_pylist(), batch["fragments"].to_pylist(), shingle_sets(texts_of(batch["text"]), words), strict=True):
            borders = np.array([n * 2**64 // count for n in range(1, count)], np.uint64)
            mark = int.from_bytes(set_digest(own)[:8], "little", signed=True)
            rows += [(id_, mark, len(own), n, piece.tobytes()) for n, piece in enumerate(np.split(own, np.searchsorted(own, borders)))]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        columns = [pa.array([row[n] for row in rows], kind) for n, kind in enumerate(types)]
        return pa.RecordBatch.from_arrays(columns, names=["id", "mark", "size", "fragment", "grams"])

    return texts.mapInArrow(lambda batches: in_pieces(batches, "text", work), "id bigint, mark bigint, size bigint, fragment int, grams binary")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The intersection size of every two sets, from matrix products over COLUMNS n-grams each."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    shared = np.bincount(column, minlength=len(values)) > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    total = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        total += (held @ held.T).astype(np.int32)
    return total


def _runs(table: pa.Table, *keys: str) -> list[pa.Table]:
    """The table's rows in stretches of equal keys; it is sorted by them."""
    change = np.zeros(max(len(table) - 1, 0), bool)
    for key in keys:
        change |= np.diff(table[key].to_numpy()) != 0
    limits = [0, *(np.flatnonzero(change) + 1).tolist(), len(table)]
    return [table.slice(start, stop - start) for start, stop in zip(limits, limits[1:], strict=False)]


def _partial_overlaps(percent: int):
    """Count the pairs of a part within one fragment, in stripes of STRIPE members against all.

    A pair that differs more within the fragment than similar sets may differ in
    all counts as 0: its sum cannot reach the threshold either way.
    """

    def count(table: pa.Table) -> pa.Table:
        out = []
        for own in _runs(table.sort_by([(key, "ascending") for key in ("part", "fragment", "id", "mark")]), "part", "fragment"):
            sets = [np.frombuffer(grams, np.uint64) for grams in own["grams"].to_pylist()]
            ids, sizes, lengths = own["id"].to_numpy(), own["size"].to_numpy(), np.array([len(grams) for grams in sets])
            common = np.triu(overlaps(sets), 1)
            for start in range(0, len(sets), STRIPE):
                rows = slice(start, start + STRIPE)
                differ = lengths[rows, None] + lengths - 2 * common[rows]
                found = np.where((100 + percent) * differ <= (100 - percent) * (sizes[rows, None] + sizes), common[rows], 0)
                if found.any():
                    out.append((own["part"][0].as_py(), start, ids.tobytes(), sizes.tobytes(), found.astype(np.int32).tobytes()))
        types = {"part": pa.int64(), "stripe": pa.int32(), "ids": pa.binary(), "sizes": pa.binary(), "common": pa.binary()}
        return pa.table({name: pa.array([row[n] for row in out], kind) for n, (name, kind) in enumerate(types.items())})

    return count


def _summed_links(percent: int):
    """Sum each pair's counts over the fragments; link members with the smallest of their group."""

    def link(table: pa.Table) -> pa.Table:
        members, lowest = [], []
        for own in _runs(table.sort_by([("part", "ascending"), ("stripe", "ascending")]), "part", "stripe"):
            start = own["stripe"][0].as_py()
            ids, sizes = (np.frombuffer(own[name][0].as_py(), np.int64) for name in ("ids", "sizes"))
            common = sum(np.frombuffer(counts.as_py(), np.int32).astype(np.int64) for counts in own["common"]).reshape(-1, len(ids))
            linked = (common > 0) & (100 * common >= percent * (sizes[start : start + STRIPE, None] + sizes - common))
            # ids ascend, so the smallest place of a group is its smallest id
            group = np.arange(len(ids))
            for place in np.flatnonzero(linked.any(1)):
                met = np.unique(group[np.append(np.flatnonzero(linked[place]), start + place)])
                if len(met) > 1:
                    group[np.isin(group, met)] = met[0]
            moved = np.flatnonzero(group != np.arange(len(ids)))
            members.append(ids[moved])
            lowest.append(ids[group[moved]])
        return pa.table({"id": np.concatenate(members), "low": np.concatenate(lowest)})

    return link


def _links(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between similar members of each family: ``id``, ``low``."""
    copies = F.greatest(F.col("blocks") - 1, F.lit(1))
    pairs = F.least("size", F.lit(2 * BLOCK)) * copies * F.col("fragments")
    grams, counts = members.agg(F.coalesce(F.sum(F.col("grams") * copies), F.lit(0)), F.coalesce(F.sum(pairs), F.lit(0))).first()

    def task(total_bytes: int, *keys: str):
        return F.pmod(F.xxhash64(*keys), F.lit(1 + total_bytes // TASK_BYTES)).alias("task")

    texts = docs.join(members.select("id", "fragments"), "id").select("id", "fragments", "text")
    dealt = _segments(texts, words).join(_parts(members), "id")
    partial = dealt.select("*", task(8 * grams, "part", "fragment")).groupBy("task").applyInArrow(
        _partial_overlaps(percent), "part bigint, stripe int, ids binary, sizes binary, common binary"
    )
    return partial.select("*", task(4 * counts, "part", "stripe")).groupBy("task").applyInArrow(_summed_links(percent), "id bigint, low bigint")


def ngram_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose sets of ``words``-word runs are similar, directly or through others.

    Two texts link when 100 * intersection >= ``percent`` * union. Returns per row
    ``key`` (bigint), ``n_shingles`` (its set's size) and ``component_id``, the smallest
    key reachable by links, its own included. A null text or one without words
    has an empty set and links with nothing. Rows that share a key are one node.
    Every pair of a family is compared, in tasks of bounded size, however large the
    family or long its texts; similar pairs leave them as few links per member.
    """
    described = materialize(_describe(docs, words, percent / 100, key, text))
    full = described.where("n_shingles > 0")
    digests = full.groupBy("digest").agg(F.min("id").alias("id"))
    classes = materialize(full.join(digests, ["digest", "id"], "left_semi").select("id", "n_shingles", "bands"))
    members = materialize(_members(_families(classes), classes))
    whole = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    links = _links(whole, members, words, percent)
    groups = connected_components(links, "id", "low")
    # one row per class of equal sets: where its smallest key belongs
    placed = digests.join(groups, digests["id"] == groups["node"], "left").select("digest", F.coalesce("component", "id").alias("found"))
    return described.join(placed, "digest", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("found", "id").alias("component_id")
    )
