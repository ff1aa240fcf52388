"""Jaccard similarity join of texts as a metric-space join.

A text is the set of its five-word shingles; 1 - Jaccard is a metric, and texts
link at a distance of at most 0.2. The join works on distinct sets in regions:

1. First regions. In text almost every pair is at distance 1, where document
   pivots tell nothing apart. So single shingles are the first pivots: each set
   goes to the nearest under a random order, which is its min-hash, and sets
   that meet under six orders at once, in any of 100 draws, share a region.
   Sets at distance 0.2 fail to meet with a chance below 1e-13, about that of
   a collision of the shingle hashes.
2. Large regions are split by document pivots into Voronoi cells. A set also
   enters every cell whose pivot is at most two link distances further than its
   nearest one: by the triangle inequality each linked pair then meets in a
   cell. Cells split again until they are small; one that does not shrink is
   joined as pairs of blocks.
3. A small region is joined exactly in one task. Sets are sorted by distance
   from the region's pivot, and each is compared only within a window of the
   link distance, and only with sets not yet known to be connected to it.

Only a spanning forest of the links leaves a task, so a group of copies never
turns into all its pairs.

Defined cases: words are split at ASCII white space and lower-cased in A-Z; a
text of one to four words is one shingle; a null or blank text has none and is
linked with nothing; rows that share an id are one document; a row without an
id has no component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.components import components, star_links
from roadpulse.llm.texts import WordHashes, map_texts, mixed, window_hashes, written

SHINGLE_WORDS = 5
PERCENT = 80
DRAWS, ORDERS = 100, 6
REGION_SETS = 3_000
# A region's size counts long sets as several, so that its bytes are bounded too.
SET_BYTES = 32_000
PIVOTS = 16
_ORDERS = np.random.default_rng(5).integers(0, 2**31, DRAWS * ORDERS, np.uint32) * 2 + 1


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles."""
    words = hashes.of(text.lower().split())
    return np.unique(window_hashes(words, min(len(words), SHINGLE_WORDS)) if len(words) else words)


def first_regions(own: np.ndarray) -> np.ndarray:
    """The first regions of a set: one for each draw of random orders."""
    least = np.full(DRAWS * ORDERS, 2**32 - 1, np.uint32)
    places = (own >> np.uint64(32)).astype(np.uint32) ^ own.astype(np.uint32)
    for start in range(0, len(places), 256):
        some = places[start:start + 256, None] * _ORDERS
        np.minimum(least, (some ^ (some >> np.uint32(15))).min(0), out=least)
    region = np.arange(DRAWS, dtype=np.uint64)
    for column in least.reshape(DRAWS, ORDERS).T:
        region = mixed(region) + column
    return mixed(region).view(np.int64)


def linked(common: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    return 100 * common >= PERCENT * (size + sizes - common)


class Sets:
    """Sets laid end to end, for counting what they share with one of them."""

    def __init__(self, packed: list[bytes]):
        self.sizes = np.array([len(p) // 8 for p in packed])
        values, self.codes = np.unique(np.frombuffer(b"".join(packed), np.int64), return_inverse=True)
        self.starts = np.concatenate([[0], self.sizes.cumsum()])
        self.mark = np.zeros(len(values), bool)

    def common(self, codes: np.ndarray, others: np.ndarray, starts: np.ndarray) -> np.ndarray:
        self.mark[codes] = True
        shared = np.add.reduceat(self.mark[others], starts, dtype=np.int64)
        self.mark[codes] = False
        return shared

    def of(self, place: int) -> np.ndarray:
        return self.codes[self.starts[place]:self.starts[place + 1]]

    def distances(self, place: int) -> np.ndarray:
        """The Jaccard distance of every set to one of them."""
        common = self.common(self.of(place), self.codes, self.starts[:-1])
        return 1 - common / (self.sizes + self.sizes[place] - common)


def forest(packed: list[bytes]) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets, found exactly."""
    sets, links = Sets(packed), []
    away = sets.distances(0)
    left = np.argsort(away, kind="stable")
    codes = np.concatenate([sets.of(place) for place in left])
    reach = 1 - PERCENT / 100 + 1e-9
    while len(left):
        reached = deque([left[0]])
        codes, left = codes[sets.sizes[left[0]]:], left[1:]
        while reached and len(left):
            own = reached.popleft()
            low, high = np.searchsorted(away[left], [away[own] - reach, away[own] + reach])
            if low == high:
                continue
            starts = np.concatenate([[0], sets.sizes[left].cumsum()])
            window = left[low:high]
            common = sets.common(sets.of(own), codes[starts[low]:starts[high]], starts[low:high] - starts[low])
            met = linked(common, sets.sizes[own], sets.sizes[window])
            if met.any():
                links += [(int(other), int(own)) for other in window[met]]
                reached.extend(window[met])
                keep = np.ones(len(left), bool)
                keep[low:high] = ~met
                codes, left = codes[np.repeat(keep, sets.sizes[left])], left[keep]
    return links


def _join_regions(rows: DataFrame) -> DataFrame:
    """The links (a, b) found inside each region of (region, id, shingles)."""
    kind = rows.schema["id"].dataType.simpleString()

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id")
        ids = group["id"].to_numpy()
        links = np.array(forest(group["shingles"].tolist()), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return rows.groupBy("region").applyInPandas(join, f"a {kind}, b {kind}")


def _voronoi_cells(rows: DataFrame, level: int, region_sets: int) -> DataFrame:
    """Splits regions, given as (region, id, shingles, n), around pivots drawn
    from each. The sets of a region meet the pivots in chunks of bounded size."""
    chunks = F.ceil(F.col("n") / region_sets).cast("int")
    members = rows.withColumn("chunk", F.pmod(F.xxhash64("id"), chunks).cast("int"))
    drawn = (rows.groupBy("region", F.pmod(F.xxhash64("id", F.lit(level)), F.lit(PIVOTS)).alias("cell"))
             .agg(F.min("id").alias("id")))
    pivots = (rows.join(drawn, ["region", "id"])
              .select(*[F.col(c).alias(c) for c in ("region", "cell", "shingles")],
                      F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk")))

    def assign(own: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        sets = Sets([*around["shingles"], *own["shingles"]])
        away = np.stack([sets.distances(place)[len(around):] for place in range(len(around))])
        cell, row = np.nonzero(away <= away.min(0) + 2 * (1 - PERCENT / 100) + 1e-9)
        out = own.iloc[row][["region", "id", "shingles", "n"]]
        names = mixed(mixed(out["region"].to_numpy().view(np.uint64)) + around["cell"].to_numpy()[cell].astype(np.uint64))
        return out.assign(region=names.view(np.int64)).rename(columns={"n": "parent"})

    kind = rows.schema["id"].dataType.simpleString()
    return (members.groupBy("region", "chunk").cogroup(pivots.groupBy("region", "chunk"))
            .applyInPandas(assign, f"region long, id {kind}, shingles binary, parent long"))


def _blocks(rows: DataFrame, region_sets: int) -> DataFrame:
    """Every pair of blocks of a region as a region of its own."""
    count = F.ceil(2 * F.col("n") / region_sets).cast("int")
    placed = rows.withColumn("own", F.pmod(F.xxhash64("id"), count).cast("int"))
    other = F.explode(F.sequence(F.lit(0), count - 1)).alias("other")
    return (placed.select("region", "id", "shingles", "own", other)
            .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "id", "shingles"))


def region_links(rows: DataFrame, region_sets: int = REGION_SETS) -> DataFrame:
    """Links (a, b) that connect all sets which share a region of
    (region, id, shingles) and are connected by links there."""
    rows, links, level = rows.withColumn("parent", F.lit(None).cast("long")), [], 0
    while True:
        held = F.ceil(F.sum(F.length("shingles")) / SET_BYTES)
        sizes = rows.groupBy("region").agg(F.greatest(F.count("*"), held).alias("n")).filter(F.col("n") > region_sets)
        large = written(sizes, "large-regions")
        if large.isEmpty():
            links.append(_join_regions(rows.select("region", "id", "shingles")))
            break
        links.append(_join_regions(rows.join(large, "region", "left_anti").select("region", "id", "shingles")))
        split = rows.join(large, "region")
        stuck = F.coalesce(F.col("n") > 0.7 * F.col("parent"), F.lit(False))
        links.append(_join_regions(_blocks(split.filter(stuck), region_sets)))
        rows = written(_voronoi_cells(split.filter(~stuck).select("region", "id", "shingles", "n"), level, region_sets), "cells")
        level += 1
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   region_sets: int = REGION_SETS) -> DataFrame:
    """Per row: id, n_shingles and component_id, the smallest id that links reach."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    hashes = WordHashes()

    def describe(texts: list[bytes]) -> list:
        sets = [shingles(t, hashes) for t in texts]
        regions = [first_regions(s) if len(s) else np.empty(0, np.int64) for s in sets]
        ends = np.cumsum([0, *map(len, regions)])
        return [pa.array(map(len, sets), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([*regions, np.empty(0, np.int64)]))]

    rows = written(map_texts(docs, ["id"], "text", "n_shingles long, content binary, regions array<bigint>", describe), "shingled")
    classes = written(rows.filter("content is not null and id is not null").groupBy("content")
                      .agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-sets")
    distinct = rows.join(classes, (rows["content"] == classes["content"]) & (rows["id"] == classes["first"]), "left_semi")
    members = distinct.select("id", F.explode("regions").alias("region"))
    shared = members.groupBy("region").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).filter("pivot < last")
    near = (members.join(shared.select("region", "pivot"), "region").filter("id != pivot")
            .select(F.col("id").alias("a"), F.col("pivot").alias("b")))
    # The members of a large group meet at many pivots; one link each keeps them together.
    regions = written(components(written(star_links(near), "near-pivots")), "first-regions")

    def pack(texts: list[bytes]) -> list:
        return [pa.array((shingles(t, hashes).tobytes() for t in texts), pa.binary())]

    sets = map_texts(docs.join(regions, "id"), ["id", "component"], "text", "shingles binary", pack)
    sets = written(sets.select(F.xxhash64("component").alias("region"), "id", "shingles"), "shingle-sets")
    reached = components(written(region_links(sets, region_sets), "links")).withColumnRenamed("id", "first")
    found = written(classes.join(reached, "first", "left").filter("copies > 1 or component is not null")
                    .select("content", F.coalesce("component", "first").alias("component")), "components")
    return (rows.join(found, "content", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def keep_one_of_similar(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows without those that links connect to a row of smaller id."""
    groups = similar_groups(docs, id_column, text_column)
    dropped = written(groups.filter(F.col(id_column) != F.col("component_id")).select(id_column).distinct(), "similar")
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)
