"""Token ids, prefix counts, id files and packing against the tokenizer library."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grantloom.llm.cutting_stock import plan_patterns
from grantloom.llm.id_codec import decode_block, encode_block
from grantloom.llm.id_files import read_token_ids, write_token_ids
from grantloom.llm.packing import pack_documents
from grantloom.llm.prefix_counts import PrefixTable, longest_prefix, prefix_token_counts, tokens_in_prefix
from grantloom.llm.tokens import encoder

# Made-up texts with special strings, control characters, contractions and several scripts.
ODD_TEXTS = ["\\### Assistant: </turn> ok", "a<|endoftext|>b <|startoftext|>", "I'LL it's we're you'vex 's't 'S",
             "ΟΔΟΣ İSTANBUL ŉ 4½ ²³ \x1c\x1d \xa0x 漢字かな交じり文 😀 naïve!!?", "éä é", ""]


@pytest.fixture(scope="module")
def library_ids(tokenizer):
    model = Tokenizer.from_file(tokenizer)
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


def test_every_prefix_count_equals_the_library(spark, tokenizer, library_ids):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id int, text string")
    for row in prefix_token_counts(docs, tokenizer).collect():
        text = ODD_TEXTS[row.doc_id]
        assert row.n_bytes == len(text.encode()) and row.n_tokens == len(library_ids(text))
        counts = np.cumsum(np.frombuffer(row.prefix_changes, np.int8), dtype=int).tolist()
        assert counts == [len(library_ids(text[:end])) for end in range(1, len(text) + 1)]


def test_prefix_counts_of_texts_without_blanks(tokenizer, library_ids):
    """Made-up mixtures of white space, accents in both forms, special strings and signs."""
    table, rng = PrefixTable(encoder(tokenizer)), random.Random(4)
    parts = ["\t", "\xa0", "\u3000", "\u0130", "e\u0301", "\u0323", "\u00e9", "'re", "'", "s", "l", "!", "7", "word", "\u1112\u1161\u11ab",
             "<|endoftext|>", "<|", "\u304b\u3099", "\u0e01\u0e34", "\n", "=\u0338", "\u4e2d", "\x1c", "\U0001f600"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 12)))
        counts = np.cumsum(np.frombuffer(table.changes(text), np.int8), dtype=int).tolist()
        assert counts == [len(library_ids(text[:end])) for end in range(1, len(text) + 1)], ascii(text)


def test_prefix_counts_of_a_long_table(tokenizer, library_ids):
    """A megabyte of tab-separated cells; with time by the square of its length this would take days."""
    text = "\t".join(f"cell{i % 5000}\u00a0\u0130x,e\u0301" for i in range(60_000))
    changes = PrefixTable(encoder(tokenizer)).changes(text)
    assert len(changes) == len(text)
    assert np.frombuffer(changes, np.int8).sum(dtype=int) == len(library_ids(text))


def test_budget_questions(spark, tokenizer, library_ids):
    text = "Unbelievable thandering, words! 12 more"
    counted = prefix_token_counts(spark.createDataFrame([(1, text)], "doc_id int, text string"), tokenizer)
    row = counted.select(tokens_in_prefix(F.col("prefix_changes"), F.lit(9)).alias("tokens"),
                         longest_prefix(F.col("prefix_changes"), F.lit(4)).alias("length")).first()
    assert row.tokens == len(library_ids(text[:9]))
    assert row.length == max(n for n in range(len(text) + 1) if len(library_ids(text[:n])) <= 4)


def test_odd_rows_in_prefix_counts(odd_docs, no_docs, tokenizer, library_ids):
    texts = {row.doc_id: row.text for row in odd_docs.collect()}
    counted = prefix_token_counts(odd_docs, tokenizer).collect()
    assert {row.doc_id: row.n_tokens for row in counted} == {i: len(library_ids(t)) for i, t in texts.items()}
    assert prefix_token_counts(no_docs, tokenizer).count() == 0


def test_id_blocks_round_trip_and_detect_damage():
    random_ids = np.random.default_rng(1)
    for n in (0, 1, 63, 700, 9000):
        for vocabulary in (2, 300, 49408):
            for ids in (random_ids.integers(0, vocabulary, n), np.minimum(random_ids.geometric(0.05, n), vocabulary - 1)):
                assert (decode_block(encode_block(ids, vocabulary), vocabulary) == ids).all()
    block = bytearray(encode_block(np.arange(5000) % 97, 300))
    block[len(block) // 2] ^= 5
    with pytest.raises(ValueError):
        decode_block(bytes(block), 300)
    with pytest.raises(ValueError):
        decode_block(bytes(block[:-4]), 300)


def test_id_files_hold_all_ids_in_order(spark, odd_docs, no_docs, tokenizer, library_ids):
    path = tempfile.mkdtemp(prefix="grantloom-ids-") + "/ids"
    write_token_ids(odd_docs, path, tokenizer)
    before = 0
    rows = {row.doc_id: row for row in read_token_ids(spark, path).collect()}
    for doc_id, text in sorted((row.doc_id, row.text) for row in odd_docs.collect()):
        ids = [*library_ids(text), 1]
        assert (rows[doc_id].start, rows[doc_id].n_tokens) == (before, len(ids))
        assert np.frombuffer(rows[doc_id].ids, "<u4").tolist() == ids
        before += len(ids)
    write_token_ids(no_docs, path + "-none", tokenizer)
    assert read_token_ids(spark, path + "-none").count() == 0


def test_pattern_plan_covers_demand_tightly():
    random.seed(2)
    for items in (0, 1, 40, 5000):
        demand = {}
        for _ in range(items):
            width = min(int(random.lognormvariate(3, 1)) + 1, 128)
            demand[width] = demand.get(width, 0) + 1
        plan, covered = plan_patterns(demand, 128), {}
        for pattern, rolls in plan:
            assert sum(width * n for width, n in pattern.items()) <= 128
            for width, n in pattern.items():
                covered[width] = covered.get(width, 0) + n * rolls
        assert covered == demand
        used = sum(width * n for width, n in demand.items())
        assert sum(rolls for _, rolls in plan) <= used / 128 * 1.02 + 2


def test_packing_places_every_id_once(odd_docs, no_docs, tokenizer, library_ids):
    pieces = pack_documents(odd_docs, tokenizer, length=256).collect()
    texts = {row.doc_id: [*library_ids(row.text), 1] for row in odd_docs.collect()}
    found, sequences = {}, {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        found.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4").tolist())
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    assert found == texts
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= sum(map(len, texts.values())) / 256 + 2
    assert pack_documents(no_docs, tokenizer).count() == 0
