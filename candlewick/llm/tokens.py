"""Byte-pair token ids of whole text columns.

The tokenizer splits a text into pieces and encodes each piece alone. No piece reaches past a point
where white space follows something else, so a text can be cut there into chunks (white space and
the word after it) whose ids don't depend on their neighbours. Most chunks recur; each distinct one
is encoded once, and numpy puts the ids in place.
"""

from __future__ import annotations

import base64
import os
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from candlewick.llm.words import WHITE_SPACE, byte_hashes, text_buffers

RANKS = "byte_bpe_50k.tiktoken"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The marker between documents. Where a text holds it, it is one token and cuts the text in two.
MARKER, MARKER_ID = "<|endoftext|>", 50256
#: Chunks that a task remembers; beyond that it starts afresh.
REMEMBERED = 1_000_000


class Encoded(NamedTuple):
    """Ids of a run of texts; text i has the ids first[i] to first[i + 1], chunk j those from chunk[j]."""

    ids: np.ndarray
    first: np.ndarray
    chunk: np.ndarray


class Encoder:
    """Encodes text columns with the rank file in `folder`."""

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={MARKER: MARKER_ID})
        self.encode_text = partial(encoding.encode, allowed_special="all")
        self._bytes_of = np.zeros(max(*ranks.values(), MARKER_ID) + 1, np.int64)
        for token, rank in (ranks | {MARKER.encode(): MARKER_ID}).items():
            self._bytes_of[rank] = len(token)
        self._forget()

    def _forget(self) -> None:
        """Known chunks: sorted keys, and where the ids of each begin and end."""
        self._keys = np.empty(0, np.uint64)
        self._spans = np.empty((2, 0), np.int64)
        self._ids: list[np.ndarray] = []
        self._n_ids = 0

    def encode(self, text: pa.Array) -> Encoded:
        """Ids of every text; null and empty texts have none."""
        data, offsets = text_buffers(text)
        starts = chunk_starts(data, offsets)
        if not len(starts):
            return Encoded(np.empty(0, np.uint32), np.zeros(len(offsets), np.int64), starts)
        ends = np.append(starts[1:], len(data))
        keys, first, chunk = np.unique(byte_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._keys) + len(keys) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self._keys, keys)
        fresh = place == len(self._keys)
        fresh[~fresh] = self._keys[place[~fresh]] != keys[~fresh]
        if fresh.any():
            spans = self._learn(data, starts[first[fresh]], ends[first[fresh]])
            self._keys = np.insert(self._keys, place[fresh], keys[fresh])
            self._spans = np.insert(self._spans, place[fresh], spans, axis=1)
            self._ids = [np.concatenate(self._ids)]
            place = np.searchsorted(self._keys, keys)
        begin, end = self._spans[:, place[chunk]]
        lengths = end - begin
        until = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(begin - until[:-1], lengths) + np.arange(until[-1])
        return Encoded(self._ids[0][source], until[np.searchsorted(starts, offsets)], until[:-1])

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encode new chunks. Those of white space and a word are encoded as one text and told apart by their bytes.

        White space at a chunk's end would run into the next chunk's, so such chunks are encoded alone.
        """
        spans = np.empty((2, len(starts)), np.int64)
        together = _IS_SPACE[data[starts]] & ~_IS_SPACE[data[ends - 1]] & ~_maybe_wide_space(data, ends)
        for i in np.flatnonzero(~together).tolist():
            ids = self.encode_text(data[starts[i] : ends[i]].tobytes().decode())
            spans[:, i] = self._n_ids, self._n_ids + len(ids)
            self._keep(np.array(ids, np.uint32))
        lengths = (ends - starts)[together]
        until = np.concatenate([[0], np.cumsum(lengths)])
        joined = data[np.repeat(starts[together] - until[:-1], lengths) + np.arange(until[-1])]
        ids = np.array(self.encode_text(joined.tobytes().decode()), np.uint32)
        bounds = np.searchsorted(np.cumsum(self._bytes_of[ids]), until, side="right") + self._n_ids
        spans[:, together] = bounds[:-1], bounds[1:]
        self._keep(ids)
        return spans

    def _keep(self, ids: np.ndarray) -> None:
        self._ids.append(ids)
        self._n_ids += len(ids)


_encoders: dict[str, Encoder] = {}


def encoder(folder: str) -> Encoder:
    """One encoder for each worker process and folder."""
    if folder not in _encoders:
        _encoders[folder] = Encoder(folder)
    return _encoders[folder]


_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
#: Last bytes of white space beyond ASCII, and the bytes that such a character begins with.
_LATE = np.isin(np.arange(256), [*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F, 0xA0])


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where white space follows other characters, and where each text begins."""
    if not len(data):
        return np.empty(0, np.int64)
    space = _IS_SPACE[data]
    begins = np.zeros(len(data), bool)
    begins[1:] = space[1:] & ~space[:-1]
    at = np.flatnonzero(begins)
    begins[at[_maybe_wide_space(data, at)]] = False
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(begins)


def _maybe_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the character before may be white space beyond ASCII."""
    return _LATE[data[at - 1]] & ((data[np.maximum(at - 2, 0)] == 0xC2) | np.isin(data[np.maximum(at - 3, 0)], [0xE1, 0xE2, 0xE3]))
