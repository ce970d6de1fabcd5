"""Distributed prefix doubling to find suffixes that share their first ``threshold`` bytes with another suffix.

The text is split into numbered blocks, and a suffix is identified by its position in them. Its rank
at a given length is the position of a representative of all suffixes with the same prefix of that
length. The first sort ranks short prefixes by hash. Each subsequent sort pairs a position's rank with
the rank at an increasing offset and reranks the pairs, which doubles the length. A suffix with a unique
rank can never match again and is dropped; those remaining at the threshold are repeated.

Positions are shuffled as packed arrays. The representative is always the earliest suffix, so
consecutive positions in a repeat have consecutive ranks. After the first sort they are therefore
stored, paired and sorted in run-length encoded form: a position, its ranks, and a size over which all
of them increment by one. Each block deduplicates its keys before the shuffle (a map-side combine) and
the receiver streams its input, so a frequent string needs no more memory than a rare one.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.llm.bytewise import (
    GOLDEN_RATIO_64,
    LANE_BYTES,
    TextBatch,
    distinct,
    mix64,
    concat_ranges,
    run_starts,
)
from prevalens.llm.corpus import store

# A position stores the block number in its high bits and the offset in this many low bits.
OFFSET_BITS = 20
BLOCK_BYTES = 1 << OFFSET_BITS
_UNIQUE = -1
# A run of pairs is routed to the same sorter as long as its first rank changes only in this many low bits.
_RUN_BITS = 7
# Number of prefixes hashed per batch, chosen so that the working arrays fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 14
_MESSAGE_SCHEMA = "node long, local boolean, position long, payload binary"


class _Parcel(NamedTuple):
    """A shuffle message addressed to ``node``, holding compressed integer columns that start at ``position``.

    A ``local`` message is one that a block sends to itself.
    """

    node: int
    local: bool
    position: int
    payload: bytes

    @classmethod
    def of(cls, node: int, columns: np.ndarray, local: bool = False) -> "_Parcel":
        """Build a message by delta-encoding the columns, splitting them into byte planes and compressing them."""
        deltas = columns.copy()
        deltas[:, 1:] -= columns[:, :-1]
        byte_planes = np.ascontiguousarray(deltas.reshape(-1, 1).view(np.uint8).T)
        return cls(
            node,
            local,
            int(columns[0, 0]),
            bytes([len(columns)]) + zstandard.compress(byte_planes.ravel(), 1),
        )

    def columns(self) -> np.ndarray:
        byte_planes = np.frombuffer(
            zstandard.decompress(self.payload[1:]), np.uint8
        ).reshape(8, -1)
        return np.cumsum(
            np.stack(byte_planes, axis=1).view(np.int64).reshape(self.payload[0], -1),
            axis=1,
        )


_Handler = Callable[[int, Iterable[_Parcel]], Iterable[_Parcel]]
_Partitioner = Callable[[np.ndarray], np.ndarray]


def find_repeated_suffixes(
    blocks: DataFrame, threshold: int, seed_bytes: int, fan_out: int
) -> DataFrame:
    """Return the offset ranges, ``starts`` to ``ends`` (exclusive), where repeated strings begin in each ``block``.

    Each row of ``blocks`` has a ``block`` number, consecutive from 0, and a list of ``pieces`` using the
    :class:`TextBatch` layout. Matches never cross a piece boundary. The first sort ranks prefixes of
    length ``seed_bytes``. Ranks are stored after every sort, so losing an executor reruns at most one sort.
    """
    num_blocks = blocks.count()
    prefix_length = min(seed_bytes, threshold)
    hash_sort = _HashSort(num_blocks, fan_out)
    pair_sort = _PairSort(num_blocks, fan_out)
    seeds = blocks.select("block", "pieces").mapInArrow(
        partial(hash_sort.seed, prefix_length), _MESSAGE_SCHEMA
    )
    ranks = store(hash_sort.sort(seeds))
    while prefix_length < threshold:
        offset = min(prefix_length, threshold - prefix_length)
        ranks = store(
            pair_sort.sort(
                ranks.mapInArrow(partial(pair_sort.pair, offset), _MESSAGE_SCHEMA)
            )
        )
        prefix_length += offset
    return ranks.mapInArrow(
        _extract_ranked_runs, "block long, starts array<long>, ends array<long>"
    )


@dataclass(frozen=True)
class _SortingNetwork(ABC):
    """Base class for a distributed sort with one sorter node per block.

    A node sends to at most ``fan_out`` others. With more nodes than that, arrays are relayed over
    multiple shuffles so that they stay large enough to pack efficiently.
    """

    blocks: int
    fan_out: int

    @abstractmethod
    def _merge_equal(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate entries (a row of positions followed by key rows), ranking each key by its first entry.

        Returns those representative entries, and links that map every position with a duplicate key to its new rank.
        """

    @abstractmethod
    def _sorter_of(self, entries: np.ndarray) -> np.ndarray:
        """Return the sorter node for each entry's key."""

    @abstractmethod
    def _positions_in(self, columns: np.ndarray) -> int:
        """Count the positions represented by the given entries or links."""

    @abstractmethod
    def _by_position(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand links into individual positions and their ranks."""

    def _submit(self, block: int, entries: np.ndarray) -> Iterator[_Parcel]:
        """Send one representative per distinct key, and a local message linking the block's duplicates to them."""
        if entries.size:
            representatives, links = self._merge_equal(entries)
            if links.size:
                yield _Parcel.of(block, links, local=True)
            yield from self._send(block, representatives, self._sorter_of, self.fan_out)

    def sort(self, entries: DataFrame) -> DataFrame:
        """Shuffle entries to their sorters, rank them, and shuffle the new ranks back to their blocks."""
        ranked = self._shuffle(
            self._relayed(entries, self._sorter_of), self._rerank, skip_local=True
        )
        return self._shuffle(self._relayed(ranked, _get_block_ids), self._gather)

    def _rerank(self, node: int, messages: Iterable[_Parcel]) -> Iterator[_Parcel]:
        seen = []
        for entries in self._in_chunks(messages):
            representatives, links = self._merge_equal(np.hstack([*seen, entries]))
            seen = [representatives]
            yield from self._send(node, links, _get_block_ids, self.fan_out)

    def _gather(self, block: int, messages: Iterable[_Parcel]) -> Iterator[_Parcel]:
        """Emit a block's run-length encoded ranks if it has repeats. Sorter messages arrive before the local one."""
        ranks = np.full(BLOCK_BYTES, _UNIQUE)
        for local, group in groupby(messages, lambda m: m.local):
            for positions, new_ranks in map(self._by_position, self._in_chunks(group)):
                if local:
                    global_ranks = ranks[new_ranks & (BLOCK_BYTES - 1)]
                    new_ranks = np.where(
                        global_ranks == _UNIQUE, new_ranks, global_ranks
                    )
                ranks[positions & (BLOCK_BYTES - 1)] = new_ranks
        is_repeated = ranks != _UNIQUE
        continues_run = is_repeated[:-1] & (np.diff(ranks) == 1)
        starts = np.flatnonzero(is_repeated & ~np.append(False, continues_run))
        inclusive_ends = np.flatnonzero(is_repeated & ~np.append(continues_run, False))
        if len(starts):
            yield _Parcel.of(
                block,
                np.stack(
                    [
                        starts + (block << OFFSET_BITS),
                        ranks[starts],
                        inclusive_ends - starts + 1,
                    ]
                ),
            )

    def _in_chunks(self, messages: Iterable[_Parcel]) -> Iterator[np.ndarray]:
        """Decode messages and concatenate their columns into chunks of roughly ``BLOCK_BYTES`` positions."""
        buffer, num_positions = [], 0
        for message in messages:
            buffer.append(message.columns())
            num_positions += self._positions_in(buffer[-1])
            if num_positions >= BLOCK_BYTES:
                yield np.hstack(buffer)
                buffer, num_positions = [], 0
        if buffer:
            yield np.hstack(buffer)

    def _relayed(self, messages: DataFrame, partitioner: _Partitioner) -> DataFrame:
        """Relay messages until one shuffle remains. Each hop resolves one more digit of the destination node id."""
        span = self.fan_out
        while span < self.blocks:
            span *= self.fan_out
            messages = self._shuffle(
                messages, partial(self._relay, partitioner, span), skip_local=True
            )
        return messages

    def _shuffle(
        self, messages: DataFrame, handler: _Handler, skip_local: bool = False
    ) -> DataFrame:
        """Partition messages by node and apply ``handler``. With ``skip_local``, local messages pass through unchanged.

        Nodes are assigned to partitions round-robin, which causes less skew than hashing so few keys. A node
        receives its messages in position order, so a key's first entry is its earliest, even on task retry.
        """

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (node, skip), group in groupby(
                _to_messages(batches), lambda m: (m.node, skip_local and m.local)
            ):
                yield from _to_batches(group if skip else handler(node, group))

        num_partitions = min(
            self.blocks,
            int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        partitioned = messages.repartitionById(
            max(num_partitions, 1), F.col("node").cast("int")
        )
        return partitioned.sortWithinPartitions(*_Parcel._fields).mapInArrow(
            process_partition, _MESSAGE_SCHEMA
        )

    def _relay(
        self,
        partitioner: _Partitioner,
        span: int,
        node: int,
        messages: Iterable[_Parcel],
    ) -> Iterator[_Parcel]:
        for columns in self._in_chunks(messages):
            yield from self._send(node, columns, partitioner, span)

    def _send(
        self, node: int, columns: np.ndarray, partitioner: _Partitioner, span: int
    ) -> Iterator[_Parcel]:
        stride = span // self.fan_out
        digits = (partitioner(columns) // stride % self.fan_out).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        boundaries = run_starts(digits[order])
        for digit, part in zip(
            digits[order[boundaries]].tolist(),
            np.split(columns.take(order, axis=1), boundaries[1:], axis=1),
        ):
            yield _Parcel.of(node - node % span + digit * stride + node % stride, part)


class _HashSort(_SortingNetwork):
    """The initial sort by prefix hash. An entry is (position, hash); a link is (position, position - rank)."""

    def seed(
        self, prefix_length: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Key each suffix by a hash of its first ``prefix_length`` bytes."""
        for batch in batches:
            for block, pieces in zip(batch["block"].to_pylist(), batch["pieces"]):
                texts = TextBatch(pieces.as_py())
                offsets = concat_ranges(
                    texts.ends - texts.starts - prefix_length + 1, texts.starts
                )
                batch_starts = range(0, len(texts.lanes), _HASH_BATCH_SIZE)
                hashes = np.concatenate(
                    [
                        _hash_prefixes(texts, start, prefix_length)
                        for start in batch_starts
                    ]
                )[offsets]
                yield from _to_batches(
                    self._submit(
                        block, np.stack([offsets + (block << OFFSET_BITS), hashes])
                    )
                )

    def _merge_equal(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions, hashes = entries
        first_indices = _first_occurrence_indices(hashes)
        is_first, duplicate_indices = _find_firsts_and_duplicates(first_indices)
        duplicate_positions = positions[duplicate_indices]
        return entries.compress(is_first, axis=1), np.stack(
            [
                duplicate_positions,
                duplicate_positions - positions[first_indices[duplicate_indices]],
            ]
        )

    def _sorter_of(self, entries: np.ndarray) -> np.ndarray:
        return _hash_partition(entries[1].view(np.uint64), self.blocks)

    def _positions_in(self, columns: np.ndarray) -> int:
        return columns.shape[1]

    def _by_position(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions, distances = links
        return positions, positions - distances


class _PairSort(_SortingNetwork):
    """A prefix-doubling sort by rank pair. An entry is a run with two ranks; a link is a run with one rank."""

    def pair(
        self, offset: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pair each rank with the rank ``offset`` positions later, unless either is unique."""
        for message in _to_messages(batches):
            runs = message.columns()
            endpoints = np.append(runs[0], runs[0] + runs[-1])
            boundaries = distinct(np.append(endpoints, endpoints - offset))
            left = _lookup_ranks(runs, boundaries[:-1])
            right = _lookup_ranks(runs, boundaries[:-1] + offset)
            both_repeated = (left != _UNIQUE) & (right != _UNIQUE)
            pairs = np.stack(
                [boundaries[:-1], left, right, np.diff(boundaries)]
            ).compress(both_repeated, axis=1)
            yield from _to_batches(self._submit(message.node, pairs))

    def _merge_equal(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs, keys = _align_runs(entries)
        positions, sizes = runs[0], runs[-1]
        first_indices = _first_occurrence_indices(keys)
        is_first, duplicate_indices = _find_firsts_and_duplicates(first_indices)
        links = np.stack(
            [
                positions[duplicate_indices],
                positions[first_indices[duplicate_indices]],
                sizes[duplicate_indices],
            ]
        )
        return _split_runs_by_sorter(
            _merge_adjacent_runs(runs.compress(is_first, axis=1))
        ), _merge_adjacent_runs(links)

    def _sorter_of(self, entries: np.ndarray) -> np.ndarray:
        left, right = entries[1:3].view(np.uint64)
        return _hash_partition(
            (left >> np.uint64(_RUN_BITS)) * GOLDEN_RATIO_64 + (right - left),
            self.blocks,
        )

    def _positions_in(self, columns: np.ndarray) -> int:
        return int(columns[-1].sum())

    def _by_position(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions, ranks, sizes = links
        return concat_ranges(sizes, positions), concat_ranges(sizes, ranks)


def _get_block_ids(links: np.ndarray) -> np.ndarray:
    return links[0] >> OFFSET_BITS


def _hash_partition(keys: np.ndarray, num_nodes: int) -> np.ndarray:
    """Partition keys evenly across nodes by scaling the high 32 bits of a hash, which is cheaper than a modulo."""
    scaled = mix64(keys)
    scaled >>= np.uint64(32)
    scaled *= np.uint64(num_nodes)
    scaled >>= np.uint64(32)
    return scaled.view(np.int64)


def _hash_prefixes(texts: TextBatch, start: int, prefix_length: int) -> np.ndarray:
    """Hash the ``prefix_length`` bytes at each of up to ``_HASH_BATCH_SIZE`` positions, beginning at ``start``."""
    hashed_bytes = min(prefix_length, LANE_BYTES)
    hashes = texts.lanes[
        start : start + _HASH_BATCH_SIZE + prefix_length - hashed_bytes
    ] << np.uint64(8 * (LANE_BYTES - hashed_bytes))
    while hashed_bytes < prefix_length:
        step = min(hashed_bytes, prefix_length - hashed_bytes)
        hashes = mix64(hashes[:-step] + np.uint64(hashed_bytes)) + hashes[step:]
        hashed_bytes += step
    return hashes.view(np.int64)


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence.

    Sorting values is several times faster than ``argsort``, so each index is packed into the low bits of its
    hashed key. The few collisions, where hashes differ only in those bits, are resolved afterwards.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    packed = (keys.view(np.uint64) * GOLDEN_RATIO_64).view(np.int64)
    first_indices = np.arange(len(keys))
    packed &= ~index_mask
    packed |= first_indices
    packed.sort()
    order = packed & index_mask
    packed &= ~index_mask
    starts = run_starts(packed)
    first_indices[order] = np.repeat(order[starts], np.diff(starts, append=len(keys)))
    collisions = np.flatnonzero(keys[first_indices] != keys)
    _, unique_indices, inverse = np.unique(
        keys[collisions], return_index=True, return_inverse=True
    )
    first_indices[collisions] = collisions[unique_indices[inverse]]
    return first_indices


def _find_firsts_and_duplicates(
    first_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of first occurrences and the indices of all entries whose key occurs more than once."""
    is_first = first_indices == np.arange(len(first_indices))
    is_duplicate = ~is_first
    is_duplicate[first_indices.compress(is_duplicate)] = True
    return is_first, np.flatnonzero(is_duplicate)


def _lookup_ranks(runs: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Look up positions in a block's run-length encoded ranks."""
    starts, ranks, sizes = runs
    run_indices = np.searchsorted(starts, positions, "right") - 1
    offsets = positions - starts[run_indices]
    return np.where(
        (run_indices >= 0) & (offsets < sizes[run_indices]),
        ranks[run_indices] + offsets,
        _UNIQUE,
    )


def _align_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split runs so that any two have identical or disjoint rank pairs, and give identical runs the same key.

    The difference between the two ranks is constant along a run, so only runs with the same difference
    can overlap. Each run is split at the endpoints of the other runs with that difference.
    """
    _, left, right, sizes = runs
    endpoints = np.stack([np.append(left, left + sizes), np.tile(right - left, 2)])
    order = np.lexsort(endpoints)
    is_new = np.append(True, np.diff(endpoints.take(order, axis=1)).any(axis=0))
    boundaries = endpoints[0][order[is_new]]
    boundary_ids = np.empty_like(order)
    boundary_ids[order] = np.cumsum(is_new) - 1
    start_ids, end_ids = boundary_ids.reshape(2, -1)
    keys = concat_ranges(end_ids - start_ids, start_ids)
    return (
        _clip_runs(
            runs.repeat(end_ids - start_ids, axis=1),
            boundaries[keys],
            boundaries[keys + 1],
        ),
        keys,
    )


def _split_runs_by_sorter(runs: np.ndarray) -> np.ndarray:
    """Split runs so that all rank pairs in a run map to the same sorter."""
    first_buckets = runs[1] >> _RUN_BITS
    last_buckets = (runs[1] + runs[-1] - 1) >> _RUN_BITS
    lower_bounds = (
        concat_ranges(last_buckets - first_buckets + 1, first_buckets) << _RUN_BITS
    )
    return _clip_runs(
        runs.repeat(last_buckets - first_buckets + 1, axis=1),
        lower_bounds,
        lower_bounds + (1 << _RUN_BITS),
    )


def _clip_runs(
    runs: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """Clip each run in place so that its first rank stays within ``[lower_bounds, upper_bounds)``."""
    lower_bounds = np.maximum(lower_bounds, runs[1])
    runs[-1] = np.minimum(upper_bounds, runs[1] + runs[-1]) - lower_bounds
    runs[:-1] += lower_bounds - runs[1]
    return runs


def _merge_adjacent_runs(runs: np.ndarray) -> np.ndarray:
    """Merge each run into the previous one if their positions and ranks are contiguous."""
    is_new = np.ones(runs.shape[1], bool)
    is_new[1:] = (np.diff(runs[:-1]) != runs[-1, :-1]).any(axis=0)
    merged = runs.compress(is_new, axis=1)
    merged[-1] = np.add.reduceat(runs[-1], np.flatnonzero(is_new))
    return merged


def _extract_ranked_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for message in _to_messages(batches):
        positions, _, sizes = message.columns()
        starts, sizes = _merge_adjacent_runs(
            np.stack([positions & (BLOCK_BYTES - 1), sizes])
        )
        yield pa.record_batch(
            {"block": [message.node], "starts": [starts], "ends": [starts + sizes]}
        )


def _to_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[_Parcel]:
    for batch in batches:
        header_columns = (
            batch[name].to_pylist() for name in ("node", "local", "position")
        )
        for *header, payload in zip(*header_columns, batch["payload"]):
            yield _Parcel(*header, payload.as_py())


def _to_batches(messages: Iterable[_Parcel]) -> Iterator[pa.RecordBatch]:
    for group in batched(messages, 512):
        yield pa.record_batch(
            list(map(pa.array, zip(*group))), names=list(_Parcel._fields)
        )
