"""Token ids of texts by a public tokenizer file.

``TextEncoder`` gives exactly the ids the ``tokenizers`` library gives for a
``.json`` file (``sentencepiece`` for a ``.model`` file), without added special
tokens.  Many tokenizers drop white space and treat each blank-separated chunk
on its own; for those every distinct chunk is encoded once per Python worker
and remembered.  Of these, word-level byte BPE files (``WordPieces``) also have
their Latin chunks cut into the file's own word pieces first, which are fewer
than the chunks.  Together this is many times faster than encoding running text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex

# Chunks remembered per Python worker before the memory starts afresh.
MEMORY_ENTRIES = 800_000
# A tokenizer is used chunk by chunk only if it gives the same ids for these
# texts whole and in chunks.
_PROBES = ("a b", " a", "a ", "a  b", "a\nb", "a\n\n b", "A. b's 12 c", "é ü\nß", "x' s", "\n", " ", "! !")

# Visible Latin characters: already in composed form, with stable categories.
_LATIN = re.compile("[!-~\xa1-\u02ff]+")


def byte_symbols() -> dict[int, str]:
    """The visible character by which byte-level vocabularies write each byte:
    printable Latin-1 bytes stand for themselves, the rest follow from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class WordPieces:
    """The word pieces of a word-level byte BPE file, and their ids.

    Such a file composes and lower-cases text, cuts it by one pattern and
    applies BPE to the bytes of each piece.
    """

    def __init__(self, model, spec: dict):
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self._find = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self._symbols = byte_symbols()
        self._model = model
        self.tokenize = model.model.tokenize
        self._special = [token["content"] for token in spec["added_tokens"]]
        self._find_special = regex.compile("|".join(map(regex.escape, self._special)) or r"(?!)").finditer
        self._known: dict[str, bytes] = {}

    @staticmethod
    def describes(spec: dict) -> bool:
        normalizers = (spec["normalizer"] or {}).get("normalizers", [])
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        return (spec["model"]["type"] == "BPE" and spec["post_processor"] is None
                and [n["type"] for n in normalizers] == ["NFC", "Replace", "Lowercase"]
                and normalizers[1]["pattern"] == {"Regex": "\\s+"} and normalizers[1]["content"] == " "
                and [s["type"] for s in steps] == ["Split", "ByteLevel"]
                and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
                and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"])

    def cut(self, chunk: str) -> list[str] | None:
        """The pieces of a plain chunk; None for one that needs the library."""
        if not _LATIN.fullmatch(chunk) or any(text in chunk for text in self._special):
            return None
        return self._find(chunk.lower())

    def cut_any(self, chunk: str) -> list[str] | None:
        """The pieces of a composed chunk in any script; None if it holds a special string."""
        if any(text in chunk for text in self._special):
            return None
        text = self._model.normalizer.normalize_str(chunk)
        return [text[begin:end] for _, (begin, end) in self._model.pre_tokenizer.pre_tokenize_str(text)]

    def split_special(self, chunk: str) -> Iterator[tuple[str, str]]:
        """The special strings of a chunk, each after the text before it; the last may be empty."""
        begin = 0
        for found in self._find_special(chunk):
            yield chunk[begin:found.start()], found.group()
            begin = found.end()
        yield chunk[begin:], ""

    def symbols(self, piece: str) -> str:
        return piece if piece.isascii() and piece.isprintable() else "".join([self._symbols[b] for b in piece.encode()])

    def ids(self, piece: str) -> bytes:
        packed = self._known.get(piece)
        if packed is None:
            if len(self._known) > MEMORY_ENTRIES:
                self._known.clear()
            packed = np.array([t.id for t in self.tokenize(self.symbols(piece))], dtype="<u4").tobytes()
            self._known[piece] = packed
        return packed


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self._known: dict[str, bytes] = {"": b""}
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor
            model = SentencePieceProcessor(model_file=path)
            self._library = lambda texts: model.encode(texts, num_threads=1)
            self.by_chunk, self.pieces, self.vocabulary = False, None, model.vocab_size()
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        model = Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        self._library = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        self.by_chunk = self._chunks_are_independent(model)
        self.vocabulary = model.get_vocab_size()
        self.spec = json.loads(model.to_str())
        self.pieces = WordPieces(model, self.spec) if self.by_chunk and WordPieces.describes(self.spec) else None

    def _chunks_are_independent(self, model) -> bool:
        special = [token.content for token in model.get_added_tokens_decoder().values()]
        if any(" " in text or "\n" in text for text in special):
            return False
        return all(sum(self._library(chunks(text)), []) == self._library([text])[0] for text in _PROBES)

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text, straight from the library."""
        return [np.asarray(ids, dtype="<u4").tobytes() for ids in self._library(texts)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text; a null text has none."""
        if not self.by_chunk:
            return self.encode_whole([text or "" for text in texts])
        known = self._known
        if len(known) > MEMORY_ENTRIES:
            known.clear()
            known[""] = b""
        parts = [chunks(text or "") for text in texts]
        others = []
        for chunk in set().union(*parts).difference(known):
            pieces = self.pieces.cut(chunk) if self.pieces else None
            if pieces is None:
                others.append(chunk)
            else:
                known[chunk] = b"".join(map(self.pieces.ids, pieces))
        for begin in range(0, len(others), 20_000):
            some = others[begin:begin + 20_000]
            known.update(zip(some, self.encode_whole(some)))
        return [b"".join(map(known.__getitem__, part)) for part in parts]


def chunks(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The encoder of a file, shared by all tasks of one Python worker."""
    return TextEncoder(path)
