"""Exact Jaccard similarity join of documents on word shingles.

A document's set holds its distinct five-word shingles, A-Z as lower case; a shorter
text is one shingle.  Documents whose sets share at least 80 % of their union are
linked, and ``similar_documents`` names for each document the group it is linked
to, directly or through others.

1. Equal sets become one node, so exact copies cost nothing further.
2. Every node sends the signatures of ``partition_signatures``, as packed arrays per
   range of signatures.  Linked nodes share at least one, so nodes joined by shared
   signatures form candidate groups that no link leaves.
3. The sets of each candidate group are gathered and compared exactly.  A group too
   large for one task is cut into blocks, and every pair of blocks is compared.

Nodes and shingles are 64-bit hashes.  Odd rows: a null text, and one without words,
has an empty set and is linked with nothing; repeated rows are equal sets; an empty
table gives an empty result; input columns other than the id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.links import linked_components
from grantloom.llm.partition_signatures import signatures
from grantloom.llm.stages import broadcast_if_small, written
from grantloom.llm.words import mix, split_words, text_shingles, text_slices

SHINGLE_WORDS = 5
# Shingles about which one range of signatures, and one block of a group's sets, is built.
RANGE_SHINGLES = 2_000_000
BLOCK_SHINGLES = 300_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All distinct shingles text by text, the texts' offsets, and a hash of each set (as int64)."""
    shingles, first = text_shingles(split_words(texts, lower=True), SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    return shingles, first, mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        _, first, node = shingle_sets(batch.column("text"))
        size = np.diff(first)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(size.astype(np.int64)),
                                          pa.array(node, mask=size == 0)], ["id", "n_shingles", "node"])


def _signature_rows(ranges: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in text_slices(batches, max_bytes=4 << 20):
            shingles, first, node = shingle_sets(batch.column("text"))
            # Copies within a task are sent once.
            new = np.zeros(len(node), dtype=bool)
            new[np.unique(node, return_index=True)[1]] = True
            new &= ~np.isin(node, np.fromiter(sent, np.int64, len(sent)))
            sent.update(node[new].tolist())
            sizes = np.diff(first)
            owner, value = signatures(shingles[np.repeat(new, sizes)],
                                      np.concatenate(([0], np.cumsum(sizes[new]))))
            part = (value >> np.uint64(40)) % np.uint64(ranges)
            order = np.argsort(part, kind="stable")
            owner, value, part = node[new][owner[order]], value[order], part[order]
            numbers, begin = np.unique(part, return_index=True)
            cuts = zip(begin, [*begin[1:], len(part)])
            packed = [(value[a:b].tobytes(), *_short(owner[a:b])) for a, b in cuts]
            yield pa.RecordBatch.from_arrays([
                pa.array(numbers.astype(np.int32)), *(pa.array([row[i] for row in packed], pa.binary()) for i in range(3)),
            ], ["part", "signatures", "nodes", "owners"])
    return send


def _short(owner: np.ndarray) -> tuple[bytes, bytes]:
    """The distinct nodes, and for every entry its place among them in four bytes."""
    nodes, place = np.unique(owner, return_inverse=True)
    return nodes.tobytes(), place.astype(np.uint32).tobytes()


def _shared(table: pa.Table) -> pa.Table:
    """Links from the first node with a signature to all others with it."""
    value = np.concatenate([np.frombuffer(v, np.uint64) for v in table["signatures"].to_pylist()])
    node = np.concatenate([np.frombuffer(n, np.int64)[np.frombuffer(o, np.uint32)]
                           for n, o in zip(table["nodes"].to_pylist(), table["owners"].to_pylist())])
    order = np.argsort(value, kind="stable")
    value, node = value[order], node[order]
    begins = np.ones(len(value), dtype=bool)
    begins[1:] = value[1:] != value[:-1]
    head = node[np.flatnonzero(begins)[np.cumsum(begins) - 1]]
    pairs = np.unique(np.stack([head, node], 1)[head != node], axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set it is linked to, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    elements, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    begin = np.cumsum(count) - count
    holders = owner[np.argsort(place, kind="stable")]
    first = np.cumsum(sizes) - sizes
    label = np.arange(len(sets))
    for i in range(len(sets)):
        mine = place[first[i]:first[i] + sizes[i]]
        mine = mine[count[mine] > 1]
        if 100 * len(mine) < percent * sizes[i]:
            continue  # too few elements that any other set has
        repeats = count[mine]
        at = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats - begin[mine], repeats)
        common = np.bincount(holders[at], minlength=len(sets))
        linked = 100 * common >= percent * (sizes + sizes[i] - common)
        linked[i] = True
        joined = np.unique(label[linked])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    return label


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        label = node[similar_sets(sets, percent)]
        return pa.table({"a": label[label != node], "b": node[label != node]})
    return compare


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        shingles, first, _ = shingle_sets(batch.column("text"))
        packed = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("root"), batch.column("node"), batch.column("blocks"),
                                          pa.array(packed, pa.binary())], ["root", "node", "blocks", "shingles"])


def similar_documents(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)``: each document's set size and the smallest id in its group.

    ``percent`` may be 80 or more; the signatures find all links from there on.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    nodes = written(texts.mapInArrow(_nodes, f"id {id_type}, n_shingles bigint, node bigint"), "similar-nodes")

    total = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // RANGE_SHINGLES)
    shared = (texts.mapInArrow(_signature_rows(ranges), "part int, signatures binary, nodes binary, owners binary")
              .groupBy("part").applyInArrow(_shared, "a bigint, b bigint"))
    groups = linked_components(shared)

    # One document stands for each node of a candidate group.
    chosen = nodes.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"))
    members = groups.unionAll(groups.select(F.col("root").alias("node"), "root").distinct()).distinct().join(chosen, "node")
    weight = members.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = written(members.join(weight, "root").select("id", "root", "node", "blocks"), "similar-members")
    sets = texts.join(broadcast_if_small(members, F.lit(32)), "id").select("root", "node", "blocks", "text").mapInArrow(
        _set_rows, "root bigint, node bigint, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    links = (sets.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .applyInArrow(_compare(percent), "a bigint, b bigint"))
    linked = linked_components(links)

    labelled = nodes.select("node", "id").where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    labelled = labelled.join(linked, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("id").alias("component"))
    component = labelled.join(smallest, "root").select("node", "component")
    return (nodes.join(component, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))
