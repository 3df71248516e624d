"""Near-duplicate removal by MinHash samples folded into odd sketches.

A document's set holds its distinct two-word shingles, A-Z as lower case; a shorter text is
one shingle.  Documents whose sets share at least 80 % of their union are linked, and of all
documents linked with each other, directly or through others, the smallest id is kept.

1. Equal sets become one node.  Every set gives ``SAMPLES`` MinHash values.  Bands of four of
   them name the buckets where similar sets meet; a pair at 80 % meets in at least one of 24
   bands but for about three cases in a million.
2. All samples are folded into an odd sketch: each flips one bit of a bitmap.  The bits in
   which two bitmaps differ tell how many samples differ, most precisely where few do.
   Within a bucket, sets with close sketches become candidates.  Links that only join what is
   joined already are left out.  Very large buckets are candidates as a whole.
3. The full sets of each candidate group are compared exactly.  A group too large for one
   task is cut into blocks, and each block is compared with a few sets drawn from the whole
   group.  That joins near copies of one text; only sets still apart from the largest part
   are then compared with every block.

Odd rows: a null text, and one without words, has an empty set and is linked with nothing;
repeated rows are equal sets; an empty table gives an empty result; columns other than the id
and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.links import linked_components
from grantloom.llm.similarity_join import similar_sets
from grantloom.llm.stages import broadcast_if_small, written
from grantloom.llm.words import mix, random_words, split_words, text_shingles, text_slices

SHINGLE_WORDS = 2
SAMPLES = 192
BANDS, BAND_SAMPLES = 24, 4
SKETCH_BITS = 512
# Estimates below the wanted similarity by up to this much still count as close: five to six
# standard deviations at 80 %.
SLACK = 0.18
# Sets of one bucket that are compared by their sketches.
BUCKET_SETS = 2_000
# Rows of buckets compared in one task, and shingles of one block of a group's sets.
TASK_ROWS = 200_000
BLOCK_SHINGLES = 300_000
# Sets of a group that all of its blocks are compared with.
SHARED_SETS = 8

_MASKS, _FACTORS = mix(random_words(SAMPLES, seed=3)), random_words(SAMPLES, seed=4)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All distinct shingles text by text, the texts' offsets, and a hash of each set."""
    shingles, first = text_shingles(split_words(texts, lower=True), SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, first = shingles[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)))
    return shingles, first, mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def sketch_sets(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket names ``[set, band]`` and odd sketches ``[set, word of 64 bits]`` of sets that are not empty."""
    n = len(first) - 1
    buckets, sketches, rows = np.zeros((n, BANDS), np.uint64), np.zeros((n, SKETCH_BITS // 64), np.uint64), np.arange(n)
    if not n:
        return buckets, sketches
    for sample in range(SAMPLES):
        value = mix(np.minimum.reduceat((shingles ^ _MASKS[sample]) * _FACTORS[sample], first[:-1]) + np.uint64(sample))
        if sample < BANDS * BAND_SAMPLES:
            band = buckets[:, sample // BAND_SAMPLES]
            band[:] = mix(band + value)
        bit = value % np.uint64(SKETCH_BITS)
        sketches[rows, (bit >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (bit & np.uint64(63))
    return buckets, sketches


def most_differing_bits(similarity: float) -> int:
    """Bits in which two sketches differ on average at this similarity.

    Each of the ``2 * SAMPLES * (1 - similarity)`` samples that only one side has flips a random bit.
    """
    return int(SKETCH_BITS / 2 * (1 - exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=1 << 20):
        shingles, first, node = shingle_sets(batch.column("text"))
        size = np.diff(first)
        # Copies within a slice are sketched once.
        chosen = np.zeros(len(node), dtype=bool)
        chosen[np.unique(node, return_index=True)[1]] = True
        chosen &= size > 0
        buckets, sketches = sketch_sets(shingles[np.repeat(chosen, size)], np.concatenate(([0], np.cumsum(size[chosen]))))
        offsets = pa.array(np.concatenate(([0], np.cumsum(chosen) * BANDS)).astype(np.int32))
        packed = np.full(len(node), None, object)
        packed[chosen] = [row.tobytes() for row in sketches]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(size.astype(np.int64)), pa.array(node, mask=size == 0),
             pa.ListArray.from_arrays(offsets, pa.array(buckets.reshape(-1).view(np.int64))), pa.array(packed, pa.binary())],
            ["id", "n_shingles", "node", "buckets", "sketch"])


def _close(limit: int):
    def links(table: pa.Table) -> pa.Table:
        """Enough links to join all sets of each bucket whose sketches are close, directly or through others."""
        table = table.sort_by("bucket")
        bucket, node = table["bucket"].to_numpy(), table["node"].to_numpy()
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(node), -1)
        begins = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        ends = np.append(begins[1:], len(bucket))
        head = np.repeat(begins, ends - begins)
        near = np.bitwise_count(sketch ^ sketch[head]).sum(axis=1) <= limit
        left, right = [node[head[near]]], [node[near]]
        apart = np.flatnonzero(~near)
        for begin, end in zip(begins, ends):
            own = apart[np.searchsorted(apart, begin):np.searchsorted(apart, end)]
            if end - begin == 2 or not len(own):
                continue
            label = np.where(near[begin:end], 0, np.arange(end - begin))
            for row in own:
                close = np.bitwise_count(sketch[begin:end] ^ sketch[row]).sum(axis=1) <= limit
                joined, place = np.unique(label[close], return_index=True)
                if len(joined) > 1:
                    left.append(np.full(len(joined), node[row]))
                    right.append(node[begin:end][close][place])
                    label[np.isin(label, joined)] = joined[0]
        left, right = np.concatenate(left), np.concatenate(right)
        pairs = np.unique(np.stack([left, right], 1)[left != right], axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return links


def _candidate_links(nodes: DataFrame, percent: int) -> DataFrame:
    spark = nodes.sparkSession
    met = nodes.where("sketch is not null").select("node", F.explode("buckets").alias("bucket"))
    shared = written(met.groupBy("bucket").agg(F.min("node").alias("head"), F.max("node").alias("last"))
                     .where("head <> last").select("bucket", "head"), "buckets")
    members = written(met.join(broadcast_if_small(shared, F.lit(16)), "bucket").distinct(), "bucket-members")
    large = members.groupBy("bucket").count().where(F.col("count") > BUCKET_SETS).select("bucket")
    large = written(large, "large-buckets")
    whole = members.join(large, "bucket").select(F.col("head").alias("a"), F.col("node").alias("b"))

    sketches = nodes.where("sketch is not null").select("node", "sketch").dropDuplicates(["node"])
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), members.count() // TASK_ROWS)
    close = (members.join(large, "bucket", "left_anti").join(sketches, "node")
             .select(F.pmod("bucket", F.lit(parts)).alias("part"), "bucket", "node", "sketch")
             .groupBy("part").applyInArrow(_close(most_differing_bits(percent / 100 - SLACK)), "a bigint, b bigint"))
    return close.unionAll(whole)


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=1 << 20):
        shingles, first, node = shingle_sets(batch.column("text"))
        packed = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        batch = pa.RecordBatch.from_arrays([batch.column("node"), pa.array(packed, pa.binary())], ["node", "shingles"])
        # Another text may have the same id.
        yield batch.filter(pa.array(node == batch.column("node").to_numpy()))


def _exact_links(percent: int):
    def links(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        label = node[similar_sets([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)]
        return pa.table({"a": label[label != node], "b": node[label != node]})
    return links


def _verified_links(groups: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links that join exactly the sets of each group that are similar, directly or through others."""
    chosen = nodes.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"))
    members = groups.unionAll(groups.select(F.col("root").alias("node"), "root").distinct()).distinct().join(chosen, "node")
    weight = members.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"),
                                         F.count("*").alias("n_sets"))
    members = written(members.join(weight, "root"), "group-members")
    sets = texts.join(broadcast_if_small(members.select("id", "node"), F.lit(24)), "id").select("node", "text")
    sets = written(sets.mapInArrow(_packed_sets, "node bigint, shingles binary").dropDuplicates(["node"]), "group-sets")

    def compared(keys: DataFrame) -> DataFrame:
        by = [column for column in keys.columns if column != "node"]
        return keys.join(sets, "node").groupBy(*by).applyInArrow(_exact_links(percent), "a bigint, b bigint")

    def every(number: str):
        return F.sequence(F.lit(0), F.col(number) - 1)

    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    drawn = F.pmod(F.xxhash64("node", F.lit("shared")), F.ceil(F.col("n_sets") / SHARED_SETS)) == 0
    in_blocks = members.select("node", "root", F.explode(
        F.when((F.col("blocks") > 1) & drawn, every("blocks")).otherwise(F.array(own))).alias("block"))
    links = written(compared(in_blocks), "group-links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links

    joined = large.join(linked_components(links).withColumnRenamed("root", "joined"), "node", "left")
    joined = written(joined.withColumn("joined", F.coalesce("joined", "node")), "group-parts")
    largest = (joined.groupBy("root", "joined").count().groupBy("root")
               .agg(F.max_by("joined", F.struct("count", "joined")).alias("largest")))
    joined = joined.join(largest, "root").withColumn("apart", F.col("joined") != F.col("largest"))
    rounds = (joined.where("apart").groupBy("root")
              .agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("rounds")))
    joined = joined.join(rounds, "root").withColumn("own", own).withColumn(
        "turn", F.pmod(F.xxhash64("node", F.lit("turn")), F.col("rounds")).cast("int"))
    rest = joined.select("node", "root", F.col("own").alias("block"), F.explode(every("rounds")).alias("turn")).unionAll(
        joined.where("apart").select("node", "root", F.explode(every("blocks")).alias("block"), "turn")).distinct()
    return links.unionAll(compared(rest))


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)``: set size, smallest id linked with, and whether that is the own one.

    ``percent`` may be 80 or more; bands and sketches are chosen for that.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    nodes = written(texts.mapInArrow(
        _sketched, f"id {id_type}, n_shingles bigint, node bigint, buckets array<bigint>, sketch binary"), "sketches")
    groups = linked_components(_candidate_links(nodes, percent))
    linked = linked_components(_verified_links(groups, nodes, texts, percent))

    smallest = nodes.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    smallest = smallest.join(linked, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    component = smallest.groupBy("root").agg(F.min("id").alias("component"))
    component = smallest.join(component, "root").select("node", "component")
    found = nodes.select("id", "n_shingles", "node").join(component, "node", "left")
    component_id = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"),
                        (F.col("id") == component_id).alias("kept"))
