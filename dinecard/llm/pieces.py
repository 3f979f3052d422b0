"""Texts cut into pieces that a tokenizer encodes on their own, each distinct piece only once.

Many tokenizers never join what stands before a single space with what follows it.
Their ids of a text are then the ids of its pieces, one after the other, and a
piece that occurs often is encoded once by a worker process.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dinecard.llm.hashing import text_chunks

# Distinct pieces that a worker remembers.
PIECES = 1_000_000

# Bytes that may follow or precede the space before which a text is cut: printable
# ASCII, and letters whose UTF-8 form no white-space character shares.
_AFTER = np.zeros(256, bool)
_AFTER[0x21:] = True
_AFTER[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
_BEFORE = np.zeros(256, bool)
_BEFORE[0x21:0x7F] = True
_LEADS = np.zeros(256, bool)
_LEADS[0xC3:0xE0] = True


def _ends_cleanly(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether the characters that end at ``last`` are known to be no white space."""
    return _BEFORE[data[last]] | (_LEADS[data[last - 1]] & (data[last] >= 0x80))


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in order, and the offsets of the texts in them.

    Only for encoders with ``cuts``.  A piece starts at a single space between two characters that are no white space,
    and at the start of a text.  An empty text has no piece.
    """
    ((_, data, rows),) = text_chunks(texts, 1 << 62)
    spaces = np.flatnonzero(data[2:-1] == 0x20) + 2
    spaces = spaces[_AFTER[data[spaces + 1]] & _ends_cleanly(data, spaces - 1)]
    starts = np.sort(np.concatenate([spaces, rows]), kind="stable")
    starts = starts[np.diff(starts, prepend=-1) > 0]
    pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data))
    return pieces, np.searchsorted(starts, rows)


def _joinable(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pieces that stay pieces when they are written one after the other."""
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    first, last = offsets[:-1], np.maximum(offsets[1:] - 1, 1)
    return (np.diff(offsets) > 1) & (padded[first] == 0x20) & _AFTER[padded[first + 1]] & _ends_cleanly(padded, last)


class PieceEncoder:
    """Ids of pieces, from ``encode`` (text to ids) and the bytes that each id stands for.

    New pieces are joined to longer texts, encoded in few calls and told apart by the
    lengths of their tokens.  ``exact`` tells of each piece whether its tokens spell it.
    About ``call`` bytes are encoded at a time.  Without ``cuts``, the tokenizer may join
    pieces, so whole texts are encoded one by one.
    """

    def __init__(self, encode: Callable[[str], list[int]], token_bytes: list[bytes], call: int, cuts: bool):
        self.encode, self.call, self.cuts = encode, call, cuts
        self.token_bytes = pa.array(token_bytes, pa.large_binary())
        self.widths = np.array([len(b) for b in token_bytes], np.int64)
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.starts, self.exact = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, bool)

    def spelled(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens, joined."""
        return self.token_bytes.take(pa.array(ids)).buffers()[2].to_pybytes() if len(ids) else b""

    def _encode_run(self, data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, number of ids per piece and exactness of the joined pieces that end at ``ends``."""
        ids = np.array(self.encode(data.decode()), np.int32)
        exact = self.spelled(ids) == data
        if len(ends) == 1:
            return ids, np.array([len(ids)]), np.array([exact])
        if exact:
            stops = np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1
            return ids, np.diff(stops, prepend=0), np.ones(len(ends), bool)
        starts = [0, *ends[:-1].tolist()]
        return self._joined([self._encode_run(data[a:b], np.array([b - a])) for a, b in zip(starts, ends.tolist(), strict=True)])

    @staticmethod
    def _joined(runs: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, counts, exact = (np.concatenate(part) for part in zip(*runs, strict=True))
        return ids, counts, exact

    def _learn(self, pieces: pa.Array) -> None:
        ((_, data, offsets),) = text_chunks(pieces, 1 << 62)
        follows = _joinable(data, offsets) & self.cuts
        follows &= np.concatenate([[False], follows[:-1]])
        # A run ends before a piece that can't be joined, or when it is long enough.
        full = np.diff(offsets[:-1] // self.call, prepend=-1) > 0
        cuts = [*np.flatnonzero(~follows | full).tolist(), len(pieces)]
        runs = [self._encode_run(data[offsets[a] : offsets[b]].tobytes(), offsets[a + 1 : b + 1] - offsets[a]) for a, b in pairwise(cuts)]
        ids, counts, exact = self._joined(runs)
        self.known = pa.concat_arrays([self.known, pieces])
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts, dtype=np.int64)])
        self.exact = np.concatenate([self.exact, exact])

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces, the offsets of the pieces in them, and which pieces are spelled exactly."""
        if len(self.known) > PIECES:
            self.forget()
        coded = pieces.cast(pa.large_string()).dictionary_encode()
        places = pc.index_in(coded.dictionary, self.known)
        new = np.flatnonzero(places.is_null())
        places = places.fill_null(0).to_numpy().copy()
        if new.size:
            ((_, data, offsets),) = text_chunks(coded.dictionary.take(pa.array(new)), 1 << 62)
            new = new[np.argsort(_joinable(data, offsets), kind="stable")]
            places[new] = len(self.known) + np.arange(len(new))
            self._learn(coded.dictionary.take(pa.array(new)))
        codes = places[coded.indices.to_numpy()]
        lengths = (self.starts[1:] - self.starts[:-1])[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(self.starts[codes] - ends[:-1], lengths)
        return self.ids[at], ends, self.exact[codes]


def _byte_characters() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_level_encoder(tokenizer_file: str, plain_text: bool = False) -> PieceEncoder:
    """The encoder of a byte-level tokenizer file, kept by the worker process.

    With ``plain_text``, special tokens written in a text are encoded as ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = plain_text
    settings = json.loads(tokenizer.to_str())
    before, special = settings["pre_tokenizer"] or {}, {t["id"]: t["content"].encode() for t in settings["added_tokens"]}
    byte = _byte_characters()
    token_bytes = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        token_bytes[i] = special.get(i) or bytes(byte[c] for c in token if c in byte)
    cuts = settings["normalizer"] is None and before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
    return PieceEncoder(lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, token_bytes, 100_000, cuts)


@lru_cache(maxsize=2)
def sentence_piece_encoder(model_file: str) -> PieceEncoder:
    """The encoder of a SentencePiece model that puts a space before each text.

    It takes pieces with their space in front and leaves it to the model.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    token_bytes = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    cuts = not any("▁" in n.lstrip("▁") for n in names)
    return PieceEncoder(lambda text: model.encode(text[1:], num_threads=1), token_bytes, 2_000, cuts)
