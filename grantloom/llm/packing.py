"""Packing documents into training sequences of a fixed length.

Every document is encoded, ended with one end id and cut into whole sequences
and a rest.  The rests are packed by cutting stock: their lengths make a
histogram, ``cutting_stock`` plans how many sequences of which mix of lengths
to fill, and each rest finds its place from its rank among the rests of its
length.  Only the histogram reaches the driver.  Ranks are counted per input
task and then offset, so a very common length is never sorted in one place.

Odd rows: a null or empty text is one end id; repeated rows are packed once
each; input columns other than the id and the text are not read; an empty table
gives no pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantloom.llm.cutting_stock import plan_patterns
from grantloom.llm.stages import written
from grantloom.llm.tokens import encoder
from grantloom.llm.words import text_slices

# Rests are counted in lengths rounded up to this many tokens.
UNIT = 8


def cut_documents(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """One row per piece: its ids, width in units, and rank within its task and width."""
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        task, ranks = TaskContext.get().partitionId(), Counter()
        for batch in text_slices(batches):
            source, starts, totals, widths, places, pieces = [], [], [], [], [], []
            for row, ids in enumerate(encode(batch.column("text").to_pylist())):
                ids += end
                for start in range(0, len(ids), 4 * length):
                    piece = ids[start:start + 4 * length]
                    width = -(-len(piece) // (4 * UNIT))
                    source.append(row)
                    starts.append(start // 4)
                    totals.append(len(ids) // 4)
                    widths.append(width)
                    places.append(ranks[width])
                    pieces.append(piece)
                    ranks[width] += 1
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(source, pa.int64())), pa.array(starts, pa.int64()),
                pa.array([len(piece) // 4 for piece in pieces], pa.int64()), pa.array(totals, pa.int64()),
                pa.array([task] * len(source), pa.int32()), pa.array(widths, pa.int32()),
                pa.array(places, pa.int64()), pa.array(pieces, pa.binary()),
            ], ["id", "start", "length", "doc_tokens", "task", "width", "rank", "ids"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {id_type}, start bigint, length bigint, doc_tokens bigint, "
                                "task int, width int, rank bigint, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, start, length, doc_tokens, ids, sequence_id, offset)`` per piece.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers;
    ``start`` is its place in the document and ``offset`` its place in the
    sequence.  The pieces of a sequence fill it from 0 without gaps.
    """
    spark = docs.sparkSession
    pieces = written(cut_documents(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                   tokenizer, length, end_id), "packing-pieces")
    per_task = pieces.groupBy("width", "task").agg(F.count(F.lit(1)).alias("n"))
    # Written first, so that the planner sees how small it is and leaves the pieces in place.
    before = written(per_task.select("width", "task", (F.sum("n").over(
        Window.partitionBy("width").orderBy("task")) - F.col("n")).alias("before")), "packing-ranks")
    demand = {row.width: row.n for row in per_task.groupBy("width").agg(F.sum("n").alias("n")).collect()}

    slots, sequences, taken = [], 0, Counter()
    for pattern, rolls in plan_patterns(demand, -(-length // UNIT)):
        slot = 0
        for width, items in pattern.items():
            slots.append((width, taken[width], taken[width] + items * rolls, items, slot, sequences))
            taken[width] += items * rolls
            slot += items
        sequences += rolls
    # At most one row per width of each planned pattern, whatever the number of documents.
    plan = spark.createDataFrame(slots, "width int, from_rank bigint, to_rank bigint, items int, slot int, "
                                        "first_sequence bigint")
    rank = F.col("rank") + F.col("before")
    in_run = rank - F.col("from_rank")
    placed = (pieces.join(before, ["width", "task"]).join(F.broadcast(plan), "width")
              .where((rank >= F.col("from_rank")) & (rank < F.col("to_rank")))
              .withColumn("sequence_id", F.col("first_sequence") + F.floor(in_run / F.col("items")))
              .withColumn("slot", F.col("slot") + in_run % F.col("items")))
    columns = [F.col("id").alias(id_col), "start", "length", "doc_tokens", "ids", "sequence_id"]
    whole = placed.where(F.col("length") == length).select(*columns, F.lit(0).cast("long").alias("offset"))
    in_order = Window.partitionBy("sequence_id").orderBy("slot")
    shared = placed.where(F.col("length") < length).select(
        *columns, (F.sum("length").over(in_order) - F.col("length")).alias("offset"))
    return whole.unionAll(shared)
