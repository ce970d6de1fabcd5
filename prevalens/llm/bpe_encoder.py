"""Byte-level BPE using longest-match backtracking instead of iterative merging.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding
of its own bytes, so every prefix of a piece has at most one valid sequence. The encoder tries the
longest token first, then shorter ones, and backtracks when no compatible token follows. Dead-end
positions are never revisited, so the running time is linear in the length of the piece.
Many words share suffixes, so encodings of short suffixes are cached and most searches end in a cache hit.

Bytes are represented as Latin-1 strings, one character per byte, because the trie requires string keys.
"""

import string
import sys
from array import array
from collections.abc import Callable, Mapping
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Pre-tokenization pattern of the GPT-2 family of tokenizers. Tokens never cross a match boundary.
# The letter and number classes depend on the Unicode version of the installed ``regex`` package.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A match always starts at a space before a visible character, and at punctuation or whitespace after an ASCII letter.
# These lookup tables flag those bytes; in UTF-8, non-ASCII whitespace starts with one of four lead bytes.
_VISIBLE_MASK = bytes(
    byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)
_LETTER_MASK = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_PUNCTUATION_OR_SPACE_MASK = bytes(
    chr(byte) in string.punctuation + string.whitespace for byte in range(256)
)

_NO_RANK = sys.maxsize
_TAIL_BYTES = 11
# Per-task cache limits.
_MAX_CACHE_ENTRIES = 170_000
_MAX_CACHE_KEY_LENGTH = 64


class _BoundedCache(dict):
    """Memoizes a function for short keys. Evicts the newest entries when full, since frequent keys appear early."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            for _ in range(_MAX_CACHE_ENTRIES // 4):
                self.popitem()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class Encoder:
    """Byte-level BPE encoder. ``ranks`` must contain a token for every byte value."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self.trie.add_word(token)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._leading_tokens = _BoundedCache(self._find_leading_tokens)
        self._compatible = _BoundedCache(self._test_pair)
        self._tails = _BoundedCache(self._backtrack)
        self._packed = _BoundedCache(self._pack_segment)

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Return the token ids for one match of the split pattern, given as a Latin-1 string."""
        return (self.ranks[piece],) if piece in self.ranks else self._backtrack(piece)

    def encode_texts(self, texts: list[bytes]) -> pa.ListArray:
        """Return each text's token ids, splitting at word boundaries and encoding each distinct segment once."""
        data = b"".join(texts)
        raw = np.frombuffer(data, np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_visible, is_letter, is_delimiter = (
            np.frombuffer(data.translate(table), bool)
            for table in (_VISIBLE_MASK, _LETTER_MASK, _PUNCTUATION_OR_SPACE_MASK)
        )
        is_boundary[:-2] = (raw[:-1] == ord(" ")) & is_visible[1:]
        is_boundary[1:-1] |= is_letter[:-1] & is_delimiter[1:]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            list(map(self._packed.__getitem__, unique_segments)), pa.large_binary()
        ).take(segments.indices)
        _, offsets_buffer, ids_buffer = packed.buffers()
        offsets = (
            np.frombuffer(offsets_buffer, np.int64)[
                np.searchsorted(boundaries, text_offsets)
            ]
            // 4
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(ids_buffer, np.int32, offsets[-1])
        )

    def _backtrack(self, piece: str) -> tuple[int, ...]:
        compatible = self._compatible
        ids, dead_ends = [None], set()
        start, max_length = 0, self.longest
        while piece:
            lookahead = piece[start : start + max_length]
            for token_id, length in self._leading_tokens[
                lookahead[: self.trie.longest_prefix(lookahead)]
            ]:
                end = start + length
                if len(piece) - end <= _TAIL_BYTES:
                    suffix_ids = self._tails[piece[end:]]
                    if (
                        not suffix_ids or compatible[token_id, suffix_ids[0]]
                    ) and compatible[ids[-1], token_id]:
                        return *ids[1:], token_id, *suffix_ids
                elif end not in dead_ends and compatible[ids[-1], token_id]:
                    ids.append(token_id)
                    start, max_length = end, self.longest
                    break
            else:
                dead_ends.add(start)
                length = len(self.tokens[ids.pop()])
                start, max_length = start - length, length - 1
        return ()

    def _pack_segment(self, segment: bytes) -> bytes:
        if segment.removeprefix(b" ").isalpha():
            return array("i", self.encode_piece(segment.decode())).tobytes()
        ids = array("i")
        for piece in self._split(segment.decode("utf-8", "surrogateescape")):
            ids.extend(
                self.encode_piece(
                    piece.encode("utf-8", "surrogateescape").decode("latin-1")
                )
            )
        return ids.tobytes()

    def _find_leading_tokens(self, path: str) -> tuple[tuple[int, int], ...]:
        """Return the id and length of every token that is a prefix of the trie path, longest first."""
        return tuple(
            (self.ranks[path[:size]], size)
            for size in range(len(path), 0, -1)
            if path[:size] in self.ranks
        )

    def _test_pair(self, pair: tuple[int | None, int]) -> bool:
        """Check whether BPE-merging the bytes of two tokens reproduces the same pair. ``None`` means no token."""
        expected = [self.tokens[token_id] for token_id in pair if token_id is not None]
        parts = list("".join(expected))
        get_rank = self.ranks.get
        ranks = [get_rank(left + right, _NO_RANK) for left, right in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) != _NO_RANK:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_RANK)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_RANK)
        return parts == expected


class Decoder:
    """Decodes lists of token ids to bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    def decode_texts(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list to bytes, or to null if the list is null or contains an out-of-vocabulary id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        offsets = np.append(
            0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )
