"""Byte-level BPE encoding and decoding of whole texts with the ``tokenizers`` library.

Token ids travel as BINARY: little-endian unsigned 32-bit numbers, which keeps
long texts compact and lets Spark hash, count and cut them without Python.

Text between single spaces is tokenized on its own: the split pattern never
joins letters across a space, so the ids are the same, and each worker encodes
a repeated word once.

Defined results: a null text is encoded like an empty one, to no ids. Strings
that name special tokens are ordinary text. An unknown id can't be decoded and is an error.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm.batches import in_parts

ID_BYTES = 4
# The split pattern of byte-level BPE: contractions, letters, numbers, other signs, white space.
# It splits like the usual spelling of that pattern, but never goes back over what it has matched, which is faster.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
CACHED_PIECES = 200_000
LONG_PIECE = 100
JOINED_PIECES = 500
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
BESIDE_BLANK = re.compile(r" (?:(?=\s|\Z)|(?<!\S ))")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


def _parts(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that a token is merged from: what lower ranks make of its bytes."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:], strict=False)]
        at = pairs.index(min(pairs))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def _lines(spark: SparkSession, path: str) -> str:
    """A small file, from any store that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def tokenizer_from_ranks(spark: SparkSession, path: str) -> str:
    """The ``tokenizers`` definition (JSON) of a vocabulary given as base64 tokens and their ranks."""
    ranks = {base64.b64decode(t): int(r) for t, r in (x.split() for x in _lines(spark, path).splitlines() if x)}
    char = byte_characters()
    spell = lambda token: "".join(char[b] for b in token)
    merges = [[spell(part) for part in _parts(t, ranks)] for t in sorted(ranks, key=ranks.get) if len(t) > 1]
    level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": level, "post_processor": None, "decoder": level,
        "model": {"type": "BPE", "vocab": {spell(t): r for t, r in ranks.items()}, "merges": merges},
    })


def tokenizer_from_file(spark: SparkSession, path: str) -> str:
    """A ``tokenizers`` JSON definition."""
    return _lines(spark, path)


class Codec:
    """Encodes and decodes texts; remembers the ids of short pieces."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        byte = {c: b for b, c in enumerate(byte_characters())}
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        spelled = self.tokenizer.get_vocab()
        self.tokens = {i: t.encode() if t in special else bytes(byte[c] for c in t) for t, i in spelled.items()}
        self.lengths = np.zeros(max(self.tokens) + 1, np.int64)
        self.lengths[list(self.tokens)] = [len(t) for t in self.tokens.values()]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text."""
        split = [self._split(t or "") for t in texts]
        found = [list(map(self.pieces.get, pieces)) for pieces in split]
        new: dict[str, bytes] = {}
        for pieces, ids in zip(split, found, strict=True):
            if None in ids:
                new.update((p, b"") for p, i in zip(pieces, ids, strict=True) if i is None)
        for piece in new.keys() & self.older.keys():
            new[piece] = self.older[piece]
        self._encode_new(new)
        for pieces, ids in zip(split, found, strict=True):
            if None in ids:
                ids[:] = [new[p] if i is None else i for p, i in zip(pieces, ids, strict=True)]
        self.pieces.update((p, i) for p, i in new.items() if len(p) <= LONG_PIECE)
        if len(self.pieces) > CACHED_PIECES:  # pieces in use move on to the next generation
            self.pieces, self.older = {}, self.pieces
        return [b"".join(ids) for ids in found]

    def _encode_new(self, new: dict[str, bytes]) -> None:
        """Fill in the ids of pieces without any: many pieces are encoded as one text and taken apart by length."""
        pieces = [p for p, ids in new.items() if not ids]
        texts = [p[1:] if p[:1] == " " else " " + p for p in pieces]
        alone = [i for i, t in enumerate(texts) if t[:1] != " " or t[-1:].isspace() or t[1:2].isspace()]
        for i, e in zip(alone, self.tokenizer.encode_batch_fast([texts[i] for i in alone], add_special_tokens=False), strict=True):
            new[pieces[i]] = np.array(e.ids, "<u4").tobytes()
        rest = sorted(set(range(len(texts))).difference(alone))
        for begin in range(0, len(rest), JOINED_PIECES):
            some = rest[begin : begin + JOINED_PIECES]
            ids = np.array(self.tokenizer.encode("".join(texts[i] for i in some), add_special_tokens=False).ids, "<u4")
            ends = np.cumsum([len(texts[i].encode()) for i in some])
            cuts = np.searchsorted(np.cumsum(self.lengths[ids]), ends, "left") + 1
            data, at = ids.tobytes(), 0
            for i, cut in zip(some, (cuts * ID_BYTES).tolist(), strict=True):
                new[pieces[i]], at = data[at:cut], cut

    @staticmethod
    def _split(text: str) -> list[str]:
        """Pieces that tokenize alike on their own. The first is marked by a space; the others follow one."""
        pieces = text.split(" ") if BESIDE_BLANK.search(text) is None else BETWEEN_WORDS.split(text)
        pieces[0] = " " + pieces[0]
        return pieces

    def decode(self, ids: bytes) -> bytes:
        """The bytes of a text; tokens that hold part of a character are put together again."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, text: str, ids: bytes) -> list[tuple[int, int]]:
        """First and last character (exclusive) of each token; tokens that share a character overlap."""
        ends = [0, *accumulate(len(self.tokens[i]) for i in np.frombuffer(ids, "<u4").tolist())]
        starts = np.cumsum([(b & 0xC0) != 0x80 for b in text.encode()])  # characters begun up to each byte
        return [(int(starts[a]) - 1, int(starts[b - 1])) for a, b in zip(ends, ends[1:], strict=False)]


class RankedEncoder:
    """The same ids, faster, by ``tiktoken``.

    For vocabularies whose ids are also their merge order and that split texts by :data:`SPLIT`.
    """

    def __init__(self, definition: str) -> None:
        made = json.loads(definition)
        byte = {c: b for b, c in enumerate(byte_characters())}
        special = {t["content"]: t["id"] for t in made["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in made["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text."""
        ids = (self.encoding.encode_to_numpy(t or "", allowed_special=set(), disallowed_special=()) for t in texts)
        return [i.astype("<u4", copy=False).tobytes() for i in ids]


@lru_cache(maxsize=1)
def codec(definition: str) -> Codec:
    """One codec per worker process, for the vocabulary in use."""
    return Codec(definition)


@lru_cache(maxsize=1)
def ranked_encoder(definition: str) -> RankedEncoder:
    """One ranked encoder per worker process."""
    return RankedEncoder(definition)


def encoded(text: Column, definition: str, ranked: bool = False) -> Column:
    """Token ids of each text as BINARY; ``ranked`` vocabularies are encoded by :class:`RankedEncoder`."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = ranked_encoder(definition) if ranked else codec(definition)
        for texts in batches:
            yield pa.array([ids for some in in_parts(texts) for ids in encoder.encode(some)], pa.binary())

    return encode(text)


def decoded(ids: Column, definition: str) -> Column:
    """The UTF-8 bytes that token ids stand for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([codec(definition).decode(x.as_py() or b"") for x in batch], pa.binary())

    return decode(ids)


def token_offsets(text: Column, ids: Column, definition: str) -> Column:
    """First and last character (exclusive) of each token in the text."""

    @F.arrow_udf("array<struct<start:int,stop:int>>")
    def offsets(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        for texts, tokens in batches:
            spans = [codec(definition).offsets(t.as_py() or "", x.as_py() or b"") for t, x in zip(texts, tokens, strict=True)]
            yield pa.array([[{"start": a, "stop": b} for a, b in s] for s in spans], kind)

    return offsets(text, ids)
