"""Pack documents into training sequences of bounded length using first-fit decreasing.

``chunk_documents`` splits documents into pieces, ``pack_pieces`` assigns each piece to a sequence,
and ``assemble_sequences`` builds the sequences. Only documents longer than a sequence are split
(Ding et al., "Fewer truncations improve language modeling", 2024).

A null or empty text is encoded as just the end token. Every row is packed, including those with
null or duplicate ids. Pieces of equal length are ordered by ``doc_id`` and ``start``. Empty input
gives no sequences.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    element_at,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from linklex.llm.batches import apply_in_slices, list_array, text_or_empty
from linklex.llm.byte_pairs import Codec
from linklex.llm.vocabulary import Vocabulary
from linklex.operators.ranking import require_positive
from linklex.scratch import materialize_with_count

# Token ids are stored as little-endian uint32, the layout that data loaders memory-map.
_ID_TYPE = np.dtype("<u4")

_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into full pieces and a remainder.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens`` (the document's token count) and the piece's ``ids`` as little-endian uint32.
    """
    require_positive(capacity=capacity)

    def encode_and_chunk(codec: Codec, texts: pa.Array) -> pa.Array:
        encoded_docs = (
            np.append(codec.encode(text), end_id) for text in texts.to_pylist()
        )
        pieces = [
            [
                ids[start : start + capacity].tobytes()
                for start in range(0, len(ids), capacity)
            ]
            for ids in (doc.astype(_ID_TYPE) for doc in encoded_docs)
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    def count_tokens(ids: Column | str) -> Column:
        return (octet_length(ids) / _ID_TYPE.itemsize).cast("bigint")

    pieces = apply_in_slices(
        text_or_empty(),
        lambda: partial(encode_and_chunk, Codec(vocabulary)),
        "array<binary>",
    )
    last_piece_start = (size("pieces") - 1).cast("bigint") * capacity
    return (
        docs.select("doc_id", pieces.alias("pieces"))
        .withColumn(
            "doc_tokens", last_piece_start + count_tokens(element_at("pieces", -1))
        )
        .select(
            "doc_id", "doc_tokens", posexplode_outer("pieces").alias("number", "ids")
        )
        .select(
            "doc_id",
            (col("number").cast("bigint") * capacity).alias("start"),
            count_tokens("ids").alias("length"),
            "doc_tokens",
            "ids",
        )
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length to the first bin it fits in; return the bin indices and offsets.

    Bins are the leaves of a tournament tree whose internal nodes store the maximum free space in
    their subtree, so a single root-to-leaf traversal finds the bin.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins = []
    offsets = []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {capacity}"
            )
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, pieces_per_group: int = 4096, seed: int = 0
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing those columns if present.

    Requires ``doc_id``, ``start`` and ``length``; other columns are passed through. Pieces are
    hash-partitioned into groups of about ``pieces_per_group``, which are packed independently. The
    number of groups scales with the corpus, and the pieces of a very large document are spread
    across many groups. The upper 32 bits of ``sequence_id`` hold the group id.
    """
    require_positive(capacity=capacity, pieces_per_group=pieces_per_group)

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        rows = pa.Table.from_struct_array(group["piece"]).sort_by(sort_keys)
        bins, offsets = np.array(
            first_fit(rows["length"].to_pylist(), capacity), np.int64
        )
        rows = rows.append_column(
            "sequence_id", pa.array(bins + (key[0].as_py() << 32))
        )
        return rows.append_column("offset", pa.array(offsets))

    pieces, n_pieces = materialize_with_count(pieces.drop("sequence_id", "offset"))
    n_groups = max(math.ceil(n_pieces / pieces_per_group), 1)
    group_id = pmod(xxhash64(lit(seed), "doc_id", "start", "length"), lit(n_groups))
    return (
        pieces.select(group_id.alias("group"), struct("*").alias("piece"))
        .groupBy("group")
        .applyInArrow(
            pack_group,
            StructType([*pieces.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)]),
        )
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``input_ids`` and ordered ``pieces``.

    Sequences are padded to ``capacity`` unless their length is a power of two, since those can be
    batched without padding.
    """

    def pad(sequences: pa.Array) -> pa.Array:
        rows = (
            np.frombuffer(ids, _ID_TYPE).astype(np.int32)
            for ids in sequences.to_pylist()
        )
        padding = np.full(capacity, pad_id, np.int32)
        return list_array(
            [
                (
                    ids
                    if len(ids).bit_count() == 1
                    else np.append(ids, padding[len(ids) :])
                )
                for ids in rows
            ]
        )

    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequence_ids_bytes = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(piece)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            apply_in_slices(sequence_ids_bytes, lambda: pad, "array<int>").alias(
                "input_ids"
            ),
            transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
        )
    )
