"""Hard negatives for contrastive training: rows that an anchor is nearly as close to as to a positive.

Every row has an id, a label and a vector.  An anchor's positives are the rows of its own
label with the greatest inner product.  The hard negatives of a positive are the closest rows
of other labels that score no higher than it does, and at least ``lowest_percent`` of that.
Scores are exact: components become whole numbers ``floor(scale * x)`` first.

All rows are compared with the anchors in blocks, once to find the positives and once, when
their scores are known, to find the negatives.  A block of anchors is turned into tables: for
every group of eight dimensions the sums of all 256 subsets of its components.  The rows'
components are stored as bit planes, eight dimensions to a byte, so each byte looks up what its
bits add to the scores of all anchors; the planes are added up by shifts.  Each block returns its
best few rows for an anchor, so what is ranked at the end stays small.

Odd rows: those with a null id or label, with a null vector, or with a component that is null,
not finite or ``2**20`` and more after scaling take no part.  A shorter vector counts as ending in
zeros.  Rows of the same id never rank for one another, and each id ranks once, with its best
score.  Ties go to the smaller id.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.llm.stages import written

SCALE = 256
LARGEST = 1 << 20
# Rows of one block of each side.
ANCHOR_BLOCK = 2_048
ROW_BLOCK = 16_384
# Scores computed at a time: this many rows by this many anchors.
TILE_ROWS, TILE_ANCHORS = 1_024, 256


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Planes of ``bits``-bit two's complements, lowest first: ``[plane, row, byte of eight dimensions]``."""
    return np.stack([np.packbits((values >> bit) & 1, axis=1, bitorder="little") for bit in range(bits)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group of eight dimensions, subset, anchor]``: sums of the components in each subset."""
    n, dimensions = anchors.shape
    groups = np.zeros((-(-dimensions // 8), 8, n), np.int64)
    groups.reshape(-1, n)[:dimensions] = anchors.T
    sums = np.zeros((len(groups), 256, n), np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products ``[row, anchor]``; the highest plane holds the signs."""
    total = np.zeros((planes.shape[1], sums.shape[2]), sums.dtype)
    for place in range(len(planes) - 1, -1, -1):
        total <<= 1
        for group in range(len(sums)):
            added = sums[group].take(planes[place, :, group], axis=0)
            if place == len(planes) - 1:
                total -= added
            else:
                total += added
    return total


def _vectors(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    packed = [np.frombuffer(v, ">i4") for v in column.to_pylist()]
    values = np.zeros((len(packed), dimensions), np.int64)
    for row, vector in zip(values, packed):
        row[:len(vector)] = vector
    return values


def _tiles(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, pa.Table, np.ndarray]]:
    """Scores of all anchors and rows: rows by id, a slice of anchors at a time."""
    rows = rows.sort_by("id")
    dimensions = max(max(map(len, table["vector"].to_pylist())) for table in (anchors, rows)) // 4
    if not dimensions:
        yield slice(0, len(anchors)), rows, np.zeros((len(anchors), len(rows)), np.int64)
        return
    left, right = _vectors(anchors["vector"], dimensions), _vectors(rows["vector"], dimensions)
    largest = max(int(np.abs(right).max()), 1)
    planes = bit_planes(right, largest.bit_length() + 1)
    # Sums on the way to a score stay below this bound.
    bound = 4 * dimensions * largest * max(int(np.abs(left).max()), 1)
    for begin in range(0, len(left), TILE_ANCHORS):
        chosen = slice(begin, min(begin + TILE_ANCHORS, len(left)))
        sums = subset_sums(left[chosen]).astype(np.int32 if bound < 1 << 31 else np.int64)
        yield chosen, rows, np.concatenate([scores(planes[:, at:at + TILE_ROWS], sums)
                                            for at in range(0, len(right), TILE_ROWS)]).T


def _best(score: np.ndarray, allowed: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` allowed places by score, then id, each id once; ``ids`` ascend."""
    places = np.flatnonzero(allowed)
    if len(places) > most:
        # Nothing below the score that ranks last can be among the best, repeated ids aside.
        repeated = len(places) - 1 - np.count_nonzero(np.diff(ids[places]))
        cut = min(most + repeated, len(places))
        places = places[score[places] >= np.partition(score[places], len(places) - cut)[len(places) - cut]]
    places = places[np.argsort(-score[places], kind="stable")]
    _, first = np.unique(ids[places], return_index=True)
    return places[np.sort(first)[:most]]


_POSITIVES = "anchor_id bigint, positive_id bigint, positive_score bigint"
_NEGATIVES = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"


def _table(schema: str, found: list[tuple]) -> pa.Table:
    names = [column.split()[0] for column in schema.split(", ")]
    return pa.table({name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(names)})


def _positives(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            for chosen, ordered, score in _tiles(anchors, rows):
                ids, labels = ordered["id"].to_numpy(), ordered["label"].to_numpy()
                for anchor, label, own in zip(anchor_ids[chosen].tolist(), anchor_labels[chosen], score):
                    best = _best(own, (labels == label) & (ids != anchor), ids, most)
                    found += zip([anchor] * len(best), ids[best].tolist(), own[best].tolist())
        return _table(_POSITIVES, found)
    return search


def _negatives(most: int, lowest_percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            anchor_ids, anchor_labels = anchors["id"].to_pylist(), anchors["label"].to_numpy()
            positives = anchors["positives"].to_pylist()
            for chosen, ordered, score in _tiles(anchors, rows):
                ids, labels = ordered["id"].to_numpy(), ordered["label"].to_numpy()
                for anchor, label, own_positives, own in zip(anchor_ids[chosen], anchor_labels[chosen], positives[chosen], score):
                    lowest = min(p["positive_score"] for p in own_positives)
                    near = np.flatnonzero((labels != label) & (100 * own.astype(np.int64) >= lowest_percent * lowest))
                    near_score, near_ids = own[near].astype(np.int64), ids[near]
                    for positive in own_positives:
                        limit = positive["positive_score"]
                        allowed = (near_score <= limit) & (100 * near_score >= lowest_percent * limit)
                        best = _best(near_score, allowed, near_ids, most)
                        found += zip([anchor] * len(best), [positive["positive_id"]] * len(best), [limit] * len(best),
                                     near_ids[best].tolist(), near_score[best].tolist())
        return _table(_NEGATIVES, found)
    return search


def _in_blocks(anchors: DataFrame, rows: DataFrame, search, schema: str) -> DataFrame:
    """``search`` applied to every block of anchors with every block of rows."""
    n_anchors, n_rows = anchors.count(), rows.count()
    anchor_blocks, row_blocks = -(-n_anchors // ANCHOR_BLOCK) or 1, -(-n_rows // ROW_BLOCK) or 1
    # Small tables are still searched by several tasks.
    row_blocks = max(row_blocks, min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // 1024) or 1))

    def block(number: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    left = anchors.withColumn("a", block(anchor_blocks)).withColumn("r", every(row_blocks))
    right = rows.withColumn("r", block(row_blocks)).withColumn("a", every(anchor_blocks))
    return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(search, schema)


def _ranked(found: DataFrame, keys: list[str], name: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    place = Window.partitionBy(*keys, f"{name}_id").orderBy(F.desc(f"{name}_score"))
    once = found.withColumn("again", F.row_number().over(place)).where("again = 1").drop("again")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                   lowest_percent: int = 80, scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``, ranks from 1.

    ``is_anchor`` chooses the anchors by the columns of ``vectors``.
    """
    whole = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")))
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(scale * x.cast("double")) < LARGEST, F.lit(False)))
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    # Four bytes a component, highest first.
                    F.unhex(F.array_join(F.transform(whole, lambda x: F.substring(F.hex(x + (1 << 32)), -8, 8)), "")).alias("vector"),
                    F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    rows = written(rows, "vectors")
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows = rows.drop("is_anchor")

    positives = _ranked(_in_blocks(anchors, rows, _positives(n_positives), _POSITIVES), ["anchor_id"], "positive", n_positives)
    listed = positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = written(anchors.join(listed, "id"), "anchors")
    negatives = _in_blocks(with_positives, rows, _negatives(n_negatives, lowest_percent), _NEGATIVES)
    return (_ranked(negatives, ["anchor_id", "positive_id", "positive_score"], "negative", n_negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
