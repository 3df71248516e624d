"""Scores of texts under a context-tree model learned from the corpus itself.

``score_texts`` gives the log10 probability of every text: its words, A-Z as lower
case, each followed by one space, and its end.  Beside it stands a word-count model
with add-one smoothing, to compare with.

The model grows with the corpus and is never in one place.  Texts are dealt into
blocks.  Each block sends its distinct grams and words with their counts to ranges of
keys; a range adds up the counts of all blocks, computes its part of the model and
sends each block only the numbers for what that block asked.  The block then sums
them over its texts.

Odd rows: a null or empty text is only its end; a text is learned from if ``learns``
is true for it, and scored in any case; without any training text every bit has
probability 1/2; repeated rows count each time; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.llm.context_tree import DEPTH, SPLIT, Branches, crown_table, text_grams
from grantloom.llm.stages import written
from grantloom.llm.words import distinct, mix, split_words, text_slices

BLOCK_BYTES = 8 << 20
# Stands for the end of a text among the words.
END_WORD = np.uint64(0x5BD1E9955BD1E995)
_ASKED = "kind int, part int, block int, keys binary, counts binary"


def _split(keys: np.ndarray, part: np.ndarray, parts: int) -> list[np.ndarray]:
    """Places of the keys of each part, in ascending order."""
    order = np.argsort(part, kind="stable")
    return np.split(order, np.searchsorted(part[order], np.arange(1, parts, dtype=np.uint64)))


def _gram_parts(grams: np.ndarray, parts: int) -> np.ndarray:
    return mix(grams >> np.uint64(8 * (DEPTH + 1 - SPLIT))) % np.uint64(parts)


def _word_parts(words: np.ndarray, parts: int) -> np.ndarray:
    return (words >> np.uint64(32)) % np.uint64(parts)


def _steps(keys: np.ndarray) -> bytes:
    """Ascending keys as differences, byte plane by byte plane, which compresses well."""
    return np.diff(keys, prepend=np.zeros(1, np.uint64)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _keys(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).reshape(-1), dtype=np.uint64)


def _block_keys(table: pa.Table) -> tuple[list, list, list, list]:
    """Per slice of a block: grams, their texts' offsets, words and their texts' offsets."""
    grams, sizes, words, counts = [], [], [], []
    for batch in text_slices(table.to_batches()):
        found = split_words(batch.column("text"), lower=True)
        gram, first = text_grams(found)
        grams.append(gram)
        sizes.append(np.diff(first))
        words.append(np.insert(found.hashes, found.first[1:], END_WORD))
        counts.append(found.counts + 1)
    return grams, sizes, words, counts


def _ask(parts: int):
    def ask(table: pa.Table) -> pa.Table:
        table = table.select(["block", "learns", "text"]).combine_chunks()
        learns = table["learns"].to_numpy()
        grams, sizes, words, counts = _block_keys(table)
        columns = {name: [] for name in ("kind", "part", "keys", "counts")}
        for kind, keys, lengths, part_of in ((0, grams, sizes, _gram_parts), (1, words, counts, _word_parts)):
            known = distinct(np.concatenate([distinct(k) for k in keys]))
            seen, row = np.zeros(len(known), np.int64), 0
            for some, length in zip(keys, lengths):
                learned, times = np.unique(some[np.repeat(learns[row:row + len(length)], length)], return_counts=True)
                seen[np.searchsorted(known, learned)] += times
                row += len(length)
            for part, at in enumerate(_split(known, part_of(known, parts), parts)):
                columns["kind"].append(kind)
                columns["part"].append(part)
                columns["keys"].append(_steps(known[at]))
                columns["counts"].append(seen[at].astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes())
        n = len(columns["kind"])
        return pa.table({"kind": pa.array(columns["kind"], pa.int32()), "part": pa.array(columns["part"], pa.int32()),
                         "block": pa.array([table["block"][0].as_py()] * n, pa.int32()),
                         "keys": pa.array(columns["keys"], pa.binary()), "counts": pa.array(columns["counts"], pa.binary())})
    return ask


def _totals(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys of a range, their counts over all blocks, and the keys of each block."""
    asked = [_keys(packed) for packed in table["keys"].to_pylist()]
    counts = [np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).reshape(-1)
              for packed in table["counts"].to_pylist()]
    known, place = np.unique(np.concatenate(asked), return_inverse=True)
    return known, np.bincount(place, np.concatenate(counts), len(known)), asked


def _crown_rows(table: pa.Table) -> pa.Table:
    known, counts, _ = _totals(table)
    names = ("key", "log_weighted", "zeros", "ones")
    if not len(known):
        return pa.table({name: pa.array([], pa.int64() if name == "key" else pa.float64()) for name in names})
    return pa.table(dict(zip(names, Branches(known, counts).crown_rows())))


def _answer(crown: np.ndarray):
    def answer(table: pa.Table) -> pa.Table:
        known, counts, asked = _totals(table)
        words = table["kind"][0].as_py() == 1
        if words or not len(known):
            values = counts.astype(np.float64)
        else:
            values = Branches(known, counts).log10_probabilities(crown)
        n = len(asked)
        kind = np.float64 if words else np.float32
        return pa.table({
            "block": table["block"], "kind": table["kind"], "part": table["part"],
            "values": pa.array([values[np.searchsorted(known, keys)].astype(kind).view(np.uint8)
                                .reshape(-1, kind().itemsize).T.tobytes() for keys in asked], pa.binary()),
            # Counted once per range: what all training texts hold.
            "tokens": pa.array([int(counts.sum()) if words and i == 0 else 0 for i in range(n)], pa.int64()),
            "distinct": pa.array([int((counts > 0).sum()) if words and i == 0 else 0 for i in range(n)], pa.int64())})
    return answer


def _score(parts: int, train_tokens: int, train_distinct: int):
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        names = ("id", "n_tokens", "n_known", "base_score", "score")
        texts = texts.select(["id", "text"]).combine_chunks()
        grams, sizes, words, counts = _block_keys(texts)
        answers = answers.sort_by([("kind", "ascending"), ("part", "ascending")])
        looked_up = []
        for kind, keys, part_of, form in ((0, grams, _gram_parts, np.float32), (1, words, _word_parts, np.float64)):
            known = distinct(np.concatenate([distinct(k) for k in keys]))
            values = np.empty(len(known))
            packed = answers.filter(pa.compute.equal(answers["kind"], kind))["values"].to_pylist()
            for at, sent in zip(_split(known, part_of(known, parts), parts), packed):
                planes = np.frombuffer(sent, np.uint8).reshape(form().itemsize, -1)
                values[at] = np.ascontiguousarray(planes.T).view(form).reshape(-1)
            looked_up.append((pd.Index(known), values))
        sums = {name: [] for name in names[1:]}
        for gram, size, word, count in zip(grams, sizes, words, counts):
            (known_grams, chance), (known_words, times) = looked_up
            seen = times[known_words.get_indexer(word)]
            start = np.cumsum(count) - count
            sums["n_tokens"].append(count)
            sums["n_known"].append(np.add.reduceat((seen > 0).astype(np.int64), start))
            sums["base_score"].append(np.add.reduceat(
                np.log10((seen + 1) / (train_tokens + train_distinct + 1)), start))
            sums["score"].append(np.add.reduceat(chance[known_grams.get_indexer(gram)], np.cumsum(size) - size))
        return pa.table({"id": texts["id"], **{name: np.concatenate(parts_) for name, parts_ in sums.items()}})
    return score


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` of every text.

    ``n_known`` counts the tokens that the training texts have; ``base_score`` is the
    word-count model's log10 probability, ``score`` the context-tree model's.
    """
    spark = docs.sparkSession
    n_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = n_bytes // BLOCK_BYTES + 1
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks // 4)
    texts = docs.select(F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).cast("int").alias("block"),
                        F.coalesce(learns, F.lit(False)).alias("learns"), F.col(id_col).alias("id"),
                        F.col(text_col).alias("text"))
    asked = written(texts.select("block", "learns", "text").groupBy("block").applyInArrow(_ask(parts), _ASKED),
                    "code-length-asked")

    rows = (asked.where("kind = 0").groupBy("part")
            .applyInArrow(_crown_rows, "key bigint, log_weighted double, zeros double, ones double")
            .groupBy("key").agg(*(F.sum(name).alias(name) for name in ("log_weighted", "zeros", "ones"))))
    # At most one row per byte and bit place: 65,280.
    crown = rows.toPandas()
    crown = crown_table(*(crown[name].to_numpy() for name in ("key", "log_weighted", "zeros", "ones")))

    answers = written(asked.groupBy("kind", "part").applyInArrow(
        _answer(crown), "block int, kind int, part int, values binary, tokens bigint, distinct bigint"), "code-length-answers")
    totals = answers.agg(F.sum("tokens"), F.sum("distinct")).first()
    train_tokens, train_distinct = totals[0] or 0, totals[1] or 0
    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.select("block", "id", "text").groupBy("block")
            .cogroup(answers.select("block", "kind", "part", "values").groupBy("block"))
            .applyInArrow(_score(parts, train_tokens, train_distinct),
                          f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double")
            .withColumn("train_tokens", F.lit(train_tokens).cast("long")).withColumnRenamed("id", id_col))
