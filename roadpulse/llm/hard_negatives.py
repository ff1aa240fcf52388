"""Hard negatives for contrastive training: rows of another label that score
close below a row of the anchor's own label.

The search is exact and follows shared lists. Anchors are clustered by angle. In
every part of the table the rows are sorted once for each cluster by an upper
bound of their inner product with any of its anchors: the row's length times the
cosine of the angle that remains between row and cluster centre when the
cluster's widest angle is taken off. Each anchor walks that list from the top
and stops as soon as the bound shows that no later row can enter its result.

A first walk finds each anchor's best rows of its own label, its positives. With
their scores known, a second one finds for each positive the best rows of other
labels within a band of scores. Both leave a few rows for each anchor and part of
the table, from which a ranking window picks.

Anchors are taken in blocks of `block_anchors`, the only data that is broadcast:
about 10 MB for 64 components. Each block reads the whole table once.

Components are multiplied by `scale` and rounded down, so scores are whole
numbers and ties are exact; they go to the smaller id.

Defined cases: rows without id or label, and vectors that are null, empty or hold
a null, NaN or infinite component, take no part; nor do rows of another number of
components than the anchor, or longer than 2**26 once scaled, beyond which products
would not be exact; a repeated row is a candidate each time, but of anchors that
share an id the least row counts; an anchor with too few candidates has a shorter
list; an empty table gives an empty result; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.texts import written

LONGEST = 2.0**26
PART_ROWS = 50_000
STEP = 512


class Cluster:
    """Anchors that share lists: their places, common centre and widest angle."""

    def __init__(self, places: np.ndarray, vectors: np.ndarray):
        own = vectors[places]
        self.places = places
        self.centre = directions(own).mean(0)
        self.widest = angles(own, self.centre).max()

    def bounds(self, rows: np.ndarray) -> np.ndarray:
        """What no anchor of length 1 in this cluster can score above; a little is
        added for rounding."""
        nearest = np.maximum(angles(rows, self.centre) - self.widest, 0)
        return np.linalg.norm(rows, axis=1) * (np.cos(nearest) + 1e-7)


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def angles(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """The angle of each vector to the centre; one without direction is at 0,
    where its bound is its length, 0."""
    length = np.linalg.norm(centre)
    if length == 0:
        return np.zeros(len(vectors))
    cosine = np.clip(directions(vectors) @ (centre / length), -1, 1)
    return np.where(vectors.any(1), np.arccos(cosine), 0)


def clusters(vectors: np.ndarray, rounds: int = 3) -> list[Cluster]:
    """About the square root of the anchors as clusters, by angle."""
    unit = directions(vectors)
    centres = unit[np.linspace(0, len(unit) - 1, int(np.ceil(np.sqrt(len(unit))))).astype(int)]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(1)
        used = np.unique(nearest)
        centres = directions(np.stack([unit[nearest == c].sum(0) for c in used]))
    nearest = (unit @ centres.T).argmax(1)
    return [Cluster(np.flatnonzero(nearest == c), vectors) for c in np.unique(nearest)]


class Best:
    """The best (score, id) of a walk so far, ties to the smaller id."""

    def __init__(self, count: int):
        self.count = count
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(self.scores) == self.count:
            good = scores >= self.scores[-1]
            scores, ids = scores[good], ids[good]
        if len(scores):
            scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
            first = np.lexsort([ids, -scores])[:self.count]
            self.scores, self.ids = scores[first], ids[first]

    def needed(self) -> float:
        """The score below which nothing enters any more."""
        return self.scores[-1] if len(self.scores) == self.count else -np.inf


# A member's wish: which rows count for it, from (scores, labels, ids), and the lowest score it takes.
Wish = tuple[Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], float, Best]


def walk(group: Cluster, anchors: np.ndarray, wishes: list[list[Wish]], rows: np.ndarray, ids: np.ndarray,
         labels: np.ndarray) -> None:
    """Lets every anchor of a cluster walk the cluster's list of `rows`."""
    bounds = group.bounds(rows)
    order = np.argsort(-bounds, kind="stable")
    own_lengths = np.linalg.norm(anchors[group.places], axis=1)
    active = np.arange(len(group.places))
    for start in range(0, len(order), STEP):
        needed = np.array([min((max(low, best.needed()) for _, low, best in wishes[group.places[m]]), default=np.inf)
                           for m in active])
        active = active[bounds[order[start]] * own_lengths[active] >= needed]
        if not len(active):
            return
        part = order[start:start + STEP]
        scores = anchors[group.places[active]] @ rows[part].T
        for member, own in zip(active, scores):
            for counts, _, best in wishes[group.places[member]]:
                good = counts(own, labels[part], ids[part])
                best.add(own[good], ids[part][good])


def _vectors(rows: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int) -> DataFrame:
    """(id, label, vector) of the rows that take part, scaled to whole numbers."""
    scaled = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(F.lit(float(scale)) * x).cast("double"))
    fits = F.forall(F.col(vector_column).cast("array<double>"), lambda x: F.coalesce(F.abs(x) < LONGEST, F.lit(False)))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return (rows.filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & fits & (F.size(vector_column) > 0))
            .select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
                    scaled.alias("vector"))
            .filter(length < LONGEST**2))


def _searched(rows: DataFrame, anchors: np.ndarray, found: list[Cluster], wishes: Callable[[], list[list[Wish]]]) -> DataFrame:
    """(anchor, wish, score, id): what each part of the table offers for the
    wishes of each anchor, both named by place."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, found))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= PART_ROWS:
                yield pa.Table.from_batches(held)
                held, count = [], 0
        if count:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, groups = shared.value
        wanted = wishes()
        for part in parts(batches):
            vectors = part["vector"].combine_chunks()
            same = np.diff(vectors.offsets.to_numpy()) == own.shape[1]
            part = part.filter(pa.array(same))
            if not part.num_rows:
                continue
            table = part["vector"].combine_chunks().flatten().to_numpy().reshape(-1, own.shape[1])
            ids, labels = part["id"].to_numpy(), np.array(part["label"].to_pylist(), object)
            for group in groups:
                walk(group, own, wanted, table, ids, labels)
        rows_out = [(a, w, int(s), int(i)) for a, list_of in enumerate(wanted) for w, (_, _, best) in enumerate(list_of)
                    for s, i in zip(best.scores, best.ids)]
        columns = list(zip(*rows_out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.int64()))],
                                         names=["anchor", "wish", "score", "id"])

    return rows.mapInArrow(search, "anchor int, wish int, score long, id long")


def _ranked(offers: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return offers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label", positives: int = 5, negatives: int = 5, band: tuple[int, int] = (80, 100),
                        scale: int = 256, block_anchors: int = 20_000) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    The anchors are the rows for which `is_anchor` holds. Their `positives` are the
    best rows of their label; for each, the `negatives` are the best rows of other
    labels that score between band[0] and band[1] per cent of it."""
    table = _vectors(rows, id_column, vector_column, label_column, scale)
    chosen = _vectors(rows.filter(is_anchor), id_column, vector_column, label_column, scale)
    chosen = chosen.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    blocks = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-chosen.count() * 5 // (4 * block_anchors)))))
    chosen = written(chosen.select("id", "label", "vector", F.size("vector").alias("width"), blocks.alias("block")), "anchors")
    mined = []
    for block in chosen.select("block", "width").distinct().sort("block", "width").collect():
        own = chosen.filter((F.col("block") == block["block"]) & (F.col("width") == block["width"])).toArrow()
        mined.append(written(_mine_block(table, own, positives, negatives, band), "hard-negatives"))
    if not mined:
        return table.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                      "positive_score long, negative_score long")
    result = mined[0]
    for more in mined[1:]:
        result = result.unionByName(more)
    return result


def _mine_block(table: DataFrame, own: pa.Table, positives: int, negatives: int, band: tuple[int, int]) -> DataFrame:
    """The hard negatives of one block of anchors."""
    spark = table.sparkSession
    ids, labels = own["id"].to_numpy(), own["label"].to_pylist()
    anchors = own["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    groups = clusters(anchors)

    def own_label(place: int) -> Callable:
        return lambda scores, others, found: (others == labels[place]) & (found != ids[place])

    def other_label(place: int, score: int) -> Callable:
        return lambda scores, others, found: ((others != labels[place]) & (100 * scores >= band[0] * score)
                                              & (100 * scores <= band[1] * score))

    first = _searched(table, anchors, groups, lambda: [[(own_label(a), -np.inf, Best(positives))] for a in range(len(ids))])
    best = _ranked(first, ["anchor"], positives).select("anchor", "rank", "score", "id").toArrow().to_pylist()
    pairs: list[list[tuple[int, int]]] = [[] for _ in ids]
    for row in sorted(best, key=lambda r: (r["anchor"], r["rank"])):
        pairs[row["anchor"]].append((row["id"], row["score"]))

    second = _searched(table, anchors, groups, lambda: [
        [(other_label(a, score), band[0] * score / 100 if score >= 0 else np.inf, Best(negatives)) for _, score in pairs[a]]
        for a in range(len(ids))])
    named = spark.createDataFrame(
        [(a, w, int(ids[a]), positive, score) for a in range(len(ids)) for w, (positive, score) in enumerate(pairs[a])],
        "anchor int, wish int, anchor_id long, positive_id long, positive_score long")
    return (_ranked(second, ["anchor", "wish"], negatives).join(named, ["anchor", "wish"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
