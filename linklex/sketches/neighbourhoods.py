"""Propagate HyperLogLog sketches along edges, using compact messages between matrix blocks.

Spark uses Apache DataSketches, which hashes each item to a *coupon*: a register index, a register
value and 16 extra bits. A sparse sketch stores its set of coupons, while a dense (*full*) sketch
keeps only the maximum value per register. Spark shuffles each sketch separately, including empty
slots; this module shuffles only the populated entries, compressed together. Spark still does the
hashing and the estimation from registers, so results match ``hll_union_agg``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, hll_sketch_agg, substring

from linklex.graph.matrix import MatrixBlock, MessagePayload, LinkMatrix

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRECISION = 10
_NUM_REGISTERS = 1 << _PRECISION

# A sketch with more coupons than this is promoted from sparse to dense.
_MAX_COUPONS = 3 * _NUM_REGISTERS // 32

# Header of a serialized dense sketch with one byte per register (HLL_8). The flags mark it as
# merged and its running sums as stale, so the next union recomputes them.
_HLL_HEADER = np.array([10, 1, 7, _PRECISION, 0, 16 | 32, 0, 10] + [0] * 32, np.uint8)

# Approximate number of sketch entries merged per batch.
_ENTRIES_PER_BATCH = 250_000


class _PackedSketches(NamedTuple):
    """Concatenated sketches with sorted entries. Bits, high to low: register, value, extra bits."""

    sizes: np.ndarray
    is_full: np.ndarray
    entries: np.ndarray


def sketch_neighbourhoods(matrix: LinkMatrix, num_hops: int) -> DataFrame:
    """Sketch the set of nodes that can reach each ``node`` within ``num_hops``, including itself.

    A dense result is returned in ``sketch`` and must go through a union before it is read. For a
    sparse result, ``sketch`` is null and ``size`` holds the count.
    """
    singleton_sketch = hll_sketch_agg("node", _PRECISION)
    coupon = (
        conv(F.hex(substring(singleton_sketch, 9, 4)), 16, 10)
        .cast("bigint")
        .alias("coupon")
    )
    coupons = matrix.rows([matrix.filled(0.0)], []).groupBy("node").agg(coupon)
    return matrix.correspond(
        coupons,
        lambda block, state: _send_sketches(block, _build_singleton_sketches(state[0])),
        [_merge_and_send_sketches] * (num_hops - 1),
        lambda block, letters: _to_summary_columns(
            _merge_received_sketches(block, letters)
        ),
        "size bigint, sketch binary",
    )


def _build_singleton_sketches(coupon_bytes: np.ndarray) -> _PackedSketches:
    coupons = coupon_bytes.astype(">u4").view("<u4")
    entries = coupons << 22 | coupons >> 26 << 16 | coupons >> _PRECISION & 0xFFFF
    nonempty = coupons != 0
    return _PackedSketches(
        nonempty.astype(np.int64), np.zeros(len(nonempty), bool), entries[nonempty]
    )


def _send_sketches(
    block: MatrixBlock,
    sketches: _PackedSketches,
    is_target_full: np.ndarray | bool = False,
) -> Iterator[MessagePayload]:
    """Yield this block's own sketches, then one message of propagated sketches per target block.

    Each message also tells its recipient which of its targets are dense. Targets flagged in
    ``is_target_full`` are sent only register values rather than whole coupons.
    """
    yield from _letters(sketches, [0, len(sketches.sizes)])
    outgoing = _union_sketches(
        sketches, block.sources, block.targets, len(block.starts), is_target_full
    )
    *messages, hub_message = _letters(outgoing, [*block.bounds, len(block.starts)])
    for message, full_flags in zip(messages, block.answer(sketches.is_full[None])):
        yield _joined([message, hub_message]) | {
            "are_full": full_flags[0].astype(np.uint8)
        }


def _merge_and_send_sketches(
    block: MatrixBlock, letters: list[MessagePayload]
) -> Iterator[MessagePayload]:
    (full_flags,) = block.at_targets(
        [letter["are_full"][None] for letter in letters[1:]]
    )
    return _send_sketches(
        block, _merge_received_sketches(block, letters), full_flags > 0
    )


def _merge_received_sketches(
    block: MatrixBlock, letters: list[MessagePayload]
) -> _PackedSketches:
    """Merge each node's own sketch with the sketches it received."""
    received = _PackedSketches(*map(np.concatenate, zip(*map(_read, letters))))
    letters.clear()
    node_indices = np.concatenate([np.arange(len(block.nodes)), block.places])
    sort_order = np.argsort(node_indices)
    return _union_sketches(
        received, sort_order, node_indices[sort_order], len(block.nodes)
    )


def _union_sketches(
    sketches: _PackedSketches,
    indices: np.ndarray,
    group_ids: np.ndarray,
    num_groups: int,
    is_full: np.ndarray | bool = False,
) -> _PackedSketches:
    """Union the ``sketches`` at ``indices``, grouped by ``group_ids``, which must be ascending."""
    is_full = is_full | (
        np.bincount(group_ids, sketches.is_full[indices], num_groups) > 0
    )
    starts = np.cumsum(sketches.sizes) - sketches.sizes
    cum_sizes = np.cumsum(sketches.sizes[indices])
    batch_starts = np.flatnonzero(np.diff(cum_sizes // _ENTRIES_PER_BATCH, prepend=-1))
    sizes = np.zeros(num_groups, np.int64)
    entries = [sketches.entries[:0]]
    pending_keys = np.empty(0, np.int64)
    for low, high in pairwise([*batch_starts, len(indices)]):
        batch = indices[low:high]
        first_group = group_ids[low]
        lengths = sketches.sizes[batch]
        positions = (starts[batch] + lengths - np.cumsum(lengths)).repeat(lengths)
        positions += np.arange(len(positions))
        keys = (group_ids[low:high] << 32).repeat(lengths) | sketches.entries[positions]
        keys = np.sort(np.concatenate([pending_keys, keys]))
        keys = keys[np.diff(keys, append=-1) != 0]

        key_bounds = np.arange(first_group, group_ids[high - 1] + 2) << 32
        groups = slice(first_group, group_ids[high - 1] + 1)
        lengths = np.diff(np.searchsorted(keys, key_bounds))
        is_full[groups] |= lengths > _MAX_COUPONS
        keys = keys[
            (np.diff(keys >> 22, append=-1) != 0) | ~is_full[groups].repeat(lengths)
        ]
        sizes[groups] = np.diff(np.searchsorted(keys, key_bounds))

        num_done = np.searchsorted(
            keys, (group_ids[high] if high < len(group_ids) else num_groups) << 32
        )
        entries.append(keys[:num_done].astype(np.uint32))
        pending_keys = keys[num_done:]
    return _PackedSketches(sizes, is_full, np.concatenate(entries))


def _letters(sketches: _PackedSketches, bounds: list[int]) -> Iterator[MessagePayload]:
    """Yield one message per range in ``bounds``, delta-encoding the sketches to compress well."""
    starts = np.concatenate([[0], np.cumsum(sketches.sizes)])
    for low, high in pairwise(bounds):
        sizes = sketches.sizes[low:high]
        is_full = sketches.is_full[low:high]
        entries = sketches.entries[starts[low] : starts[high]]
        gaps = np.diff(entries >> 22, prepend=np.uint32(0)) & _NUM_REGISTERS - 1
        yield {
            "sizes": np.where(is_full, -sizes, sizes).astype(np.int16),
            "gaps": gaps.astype(np.uint8),
            # A value needs only six bits, so the byte also holds the two high bits of the gap.
            "values": (gaps >> 8 << 6 | entries >> 16 & 63).astype(np.uint8),
            "rests": entries[~is_full.repeat(sizes)].astype(np.uint16),
        }


def _joined(letters: list[MessagePayload]) -> MessagePayload:
    """Concatenate messages, recording in ``cuts`` the offsets where delta encoding restarts."""
    combined = {
        name: np.concatenate([letter[name] for letter in letters])
        for name in letters[0]
    }
    return combined | {
        "cuts": np.cumsum([len(letter["gaps"]) for letter in letters[:-1]])
    }


def _read(letter: MessagePayload) -> _PackedSketches:
    """Decode a message produced by :func:`_letters`."""
    sizes = np.abs(letter["sizes"]).astype(np.int64)
    is_full = letter["sizes"] < 0
    values = letter["values"].astype(np.uint32)
    gaps = np.split(values >> 6 << 8 | letter["gaps"], letter.get("cuts", []))
    registers = np.concatenate(
        [np.cumsum(segment, dtype=np.uint32) for segment in gaps]
    )
    entries = registers << 22 | (values & 63) << 16
    entries[~is_full.repeat(sizes)] |= letter["rests"]
    return _PackedSketches(sizes, is_full, entries)


def _to_summary_columns(sketches: _PackedSketches) -> dict[str, pa.Array]:
    sizes, is_full, entries = sketches
    serialized = np.zeros(
        (np.count_nonzero(is_full), len(_HLL_HEADER) + _NUM_REGISTERS), np.uint8
    )
    serialized[:, : len(_HLL_HEADER)] = _HLL_HEADER
    entries = entries[is_full.repeat(sizes)]
    row_indices = np.arange(len(serialized), dtype=np.int32).repeat(sizes[is_full])
    serialized[row_indices, len(_HLL_HEADER) + (entries >> 22)] = entries >> 16 & 63
    offsets = np.concatenate([[0], np.cumsum(is_full)]) * serialized.shape[1]
    buffers = [np.packbits(is_full, bitorder="little"), offsets, serialized.ravel()]
    column = pa.Array.from_buffers(
        pa.large_binary(), len(sizes), list(map(pa.py_buffer, buffers))
    )
    return {"size": pa.array(sizes), "sketch": column.cast(pa.binary())}
