"""Byte-level BPE through a SentencePiece model built from a rank file.

Each byte is written as one letter, and each vocabulary entry becomes a piece
whose score is its negative rank, so the best-scored merge is the one of
lowest rank. The model normalises nothing. Every match of the split pattern is
encoded alone. A match that is itself a vocabulary entry has that entry's id;
the few entries that merges don't reach are listed beside the model.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from edustar.llm.pretokens import PieceCache
from edustar.llm.workers import returns_memory

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIRST_LETTER = 0x4E00  # byte b is written as the character with this code plus b: letters that no rule rewrites
CODED = "n_tokens long, ids_sha256 string, decoded_sha256 string, decoded binary, ids array<int>"
CACHE_ENTRIES = 100_000  # pieces that a task keeps, about 30 MB


def read_ranks(path: str) -> list[bytes]:
    """The entries of a rank file (base64 entry and rank in each line) by rank."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    entries = {int(rank): base64.b64decode(entry) for entry, rank in pairs}
    if sorted(entries) != list(range(len(entries))):
        raise ValueError("ranks must run from 0 without gaps")
    return [entries[n] for n in range(len(entries))]


def _field(number: int, payload: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(payload)) + payload


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _number(number: int, value: int) -> bytes:
    return _varint(number << 3) + _varint(value)


def build_model(entries: list[bytes]) -> bytes:
    """Serialise a SentencePiece BPE model whose piece ids are the ranks of the entries."""
    letters = [chr(FIRST_LETTER + b) for b in range(256)]
    unknown, bpe, unknown_type = "<unk>", 2, 2
    pieces = [("".join(letters[b] for b in entry), -rank, 1) for rank, entry in enumerate(entries)]
    pieces.append((unknown, 0, unknown_type))
    out = b"".join(
        _field(1, _field(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind)) for text, score, kind in pieces
    )
    trainer = _number(3, bpe) + _number(4, len(pieces)) + _number(40, len(entries)) + b"".join(_varint(n << 3) + _varint((1 << 64) - 1) for n in (41, 42, 43))
    normalizer = _field(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return out + _field(2, trainer) + _field(3, normalizer)


class ByteBPE:
    """Encodes text to ranks and back."""

    def __init__(self, entries: list[bytes], model: bytes, pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece

        self.entries = entries
        self.split = regex.compile(pattern).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.letters = {b: FIRST_LETTER + b for b in range(256)}
        merged = self._merge(entries)
        self.unreached = {entry: [rank] for rank, entry in enumerate(entries) if merged[rank] != [rank]}

    def _merge(self, parts: list[bytes]) -> list[list[int]]:
        return self.model.encode([p.decode("latin-1").translate(self.letters) for p in parts], num_threads=1)

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece of text; matches of the split pattern are encoded separately."""
        matches = [[m.encode() for m in self.split(piece)] for piece in pieces]
        merged = iter(self._merge([m for ms in matches for m in ms]))
        return [[n for m, ids in zip(ms, merged) for n in self.unreached.get(m, ids)] for ms in matches]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.entries[n] for n in ids])


def coded(text: Column | str, rank_file: str, pattern: str = SPLIT_PATTERN, keep_decoded: bool = False, keep_ids: bool = False) -> Column:
    """Encode and decode a text column.

    Returns a struct: ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas), ``decoded_sha256`` and, if asked for, the ``decoded`` bytes and
    the ``ids``. A null text counts as empty and has no tokens. Repeated rows
    are coded alike, and an empty table stays empty.
    """
    entries = read_ranks(rank_file)
    model = build_model(entries)

    @returns_memory
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBPE(entries, model, pattern)

        def describe(pieces: list[str]) -> list[tuple[int, bytes, bytes]]:
            ids = bpe.encode_pieces(pieces)
            return [(len(i), ("%d," * len(i) % tuple(i)).encode(), bpe.decode(i)) for i in ids]

        cache = PieceCache(describe, CACHE_ENTRIES)
        for texts in batches:
            counts, ids, decoded, kept, numbers = [], [], [], [], []
            for text in texts:
                parts = cache(text.as_py() or "")
                lengths, names, data = zip(*parts) if parts else ((), (), ())
                counts.append(sum(lengths))
                names = b"".join(names)[:-1]
                ids.append(hashlib.sha256(names).hexdigest())
                numbers.append(np.fromstring(names, np.int32, sep=",") if keep_ids and names else np.zeros(0, np.int32) if keep_ids else None)
                data = b"".join(data)
                decoded.append(hashlib.sha256(data).hexdigest())
                kept.append(data if keep_decoded else None)
            columns = [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string()), pa.array(kept, pa.binary()), pa.array(numbers, pa.list_(pa.int32()))]
            yield pa.StructArray.from_arrays(columns, names=["n_tokens", "ids_sha256", "decoded_sha256", "decoded", "ids"])

    return arrow_udf(run, CODED)(F.col(text) if isinstance(text, str) else text)
