"""Token ids of a corpus in compressed files, and back.

``write_token_ids`` encodes every text, adds one end id, and writes the ids in
ascending document order as blocks of ``id_codec``.  ``read_token_ids`` decodes
them to one row per document.  A block holds whole documents, so blocks can be
read on their own and a damaged one fails alone, by its checksum.

Odd rows: a null or empty text is one end id; documents with equal ids lie side
by side in no fixed order; an empty table gives files without blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.llm.id_codec import decode_block, encode_block
from grantloom.llm.tokens import encoder
from grantloom.llm.words import text_slices

# A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 20
SCHEMA = ("file_no int, start bigint, n_ids bigint, vocabulary int, doc_ids array<bigint>, "
          "lengths array<bigint>, ids binary")


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                    id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the corpus to the new folder ``path``.

    ``start`` counts the ids before a block within its file; files are numbered
    in document order.
    """
    end = np.uint32(end_id).astype("<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, file_no, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        docs_in: list[int] = []

        def block() -> pa.RecordBatch:
            lengths = [len(part) // 4 for part in ids]
            packed = encode_block(np.frombuffer(b"".join(ids), "<u4"), texts.vocabulary)
            values = (file_no, start, sum(lengths), texts.vocabulary, docs_in, lengths, packed)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.binary())
            names = [column.split()[0] for column in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        held = 0
        for batch in text_slices(batches):
            for doc_id, packed in zip(batch.column("id").to_pylist(), texts.encode(batch.column("text").to_pylist())):
                ids.append(packed + end)
                docs_in.append(doc_id)
                held += len(packed) // 4 + 1
                if held >= BLOCK_IDS:
                    yield block()
                    start, held, ids, docs_in = start + held, 0, [], []
        if ids:
            yield block()

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(encode, SCHEMA).write.option("compression", "none").parquet(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the folder.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    blocks = spark.read.schema(SCHEMA).parquet(path)
    # One row per file.
    before, offsets = 0, []
    for row in blocks.groupBy("file_no").agg(F.sum("n_ids").alias("n")).orderBy("file_no").collect():
        offsets.append((row.file_no, before))
        before += row.n
    files = spark.createDataFrame(offsets, "file_no int, before bigint")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_block(row["ids"], row["vocabulary"]).astype("<u4")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - lengths), pa.array(lengths),
                    pa.array([part.tobytes() for part in np.split(ids, ends[:-1])], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(files), "file_no")
            .select((F.col("before") + F.col("start")).alias("first"), "vocabulary", "doc_ids", "lengths", "ids")
            .mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
