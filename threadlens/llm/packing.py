"""Pack tokenized documents into training sequences by vector best-fit decreasing.

A sequence has three capacities: tokens, pieces, and attention cost, which is the sum of its pieces'
squared lengths when attention is masked at document boundaries. Each piece, longest first, is
assigned to the sequence that satisfies all three and minimizes the weighted residual norm. See
Panigrahy et al., "Heuristics for Vector Bin Packing", 2011, and Ding et al., "Fewer Truncations
Improve Language Modeling", 2024.
"""

import json
import math
import uuid
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from threadlens.llm.texts import map_texts, slice_by_size, select_texts
from threadlens.llm.word_memo import get_worker_memo
from threadlens.llm.words import slice_bytes, sizes_to_offsets, concat_ranges
from threadlens.operators.sieve import temp_column_name
from threadlens.storage.shipping import ship_library

# Target pool size, in pieces or, when token ids are included, in tokens.
POOL_PIECES = 200_000
POOL_TOKENS = 4_000_000
# A deliberately low estimate, used to size pools before tokenization.
_BYTES_PER_TOKEN = 2
# Bytes of text per tokenizer call; the tokenizer's memory overhead is about 100 times its input.
_ENCODE_BYTES = 16 * 2**10


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the weight of each residual capacity when choosing a sequence.

    ``pieces`` and ``attention`` default to the maximum that ``tokens`` allows.
    """

    tokens: int = 1024
    pieces: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self):
        if self.limits.min() < 1 or min(self.weights) < 0:
            raise ValueError("capacities must be positive, and weights not negative")

    @property
    def limits(self) -> np.ndarray:
        """The three capacities as a vector."""
        max_pieces = self.tokens if self.pieces is None else self.pieces
        max_attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, max_pieces, max_attention])

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text with a ``tokenizers`` byte-level BPE file, append ``end_id`` and split it.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    as little-endian 32-bit integers. Only documents over ``max_length`` tokens are split, and only
    their first piece may be shorter than that. A null or empty text yields just ``end_id``.
    Duplicate rows each produce their own pieces.

    Texts are never truncated. Rows with a null ``doc_id`` are dropped, other columns are ignored,
    and an empty input produces no rows.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level(json.loads(tokenizer_json))
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    cache_key = uuid.uuid4().hex

    def tokenize_batch(batch):
        cached_encode = get_worker_memo(
            cache_key, lambda: _Encoder(broadcast_json.value).encode
        )
        chunks, bounds = _split_into_chunks(batch["text"].to_pylist())
        encoded = cached_encode(chunks)
        bounds = encoded.offsets.to_numpy()[bounds].astype(np.int64)
        ids = np.insert(encoded.values.to_numpy().astype("<u4"), bounds[1:], end_id)

        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // max_length)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            np.repeat(doc_lengths - (piece_counts - 1) * max_length, piece_counts)
            + piece_indices * max_length
        )
        starts = np.maximum(ends - max_length, 0)
        return pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": slice_bytes(ids, 4 * sizes_to_offsets(ends - starts)),
            }
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(select_texts(docs), tokenize_batch, schema)


def _require_byte_level(tokenizer_config: dict) -> None:
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            tokenizer_config.get(step)
            for step in ("normalizer", "truncation", "padding")
        )
    ):
        raise ValueError("the tokenizer must be a plain byte-level BPE")


def _split_into_chunks(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe token boundaries; return the chunks and each text's first chunk index.

    Splits occur before a space or line feed that follows a visible ASCII character or a letter from
    U+00C0 to U+07FF. Missing other safe boundaries only makes a chunk longer.
    """
    data = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    padded = np.frombuffer(b"  " + data + b" ", np.uint8)
    curr = padded[2:]
    prev = padded[1:-1]
    prev2 = padded[:-2]
    is_boundary = ((curr == 32) | (curr == 10)) & (
        ((prev > 32) & (prev < 127)) | (prev2 >= 0xC3)
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return slice_bytes(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


class _Encoder:
    """Tokenizes chunks in batches, recovering chunk boundaries from token byte lengths."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.token_bytes = np.zeros(
            max(self.tokenizer.get_vocab().values()) + 1, np.int64
        )
        for token, token_id in self.tokenizer.get_vocab().items():
            self.token_bytes[token_id] = len(token)
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())

    def encode(self, chunks: pa.Array) -> pa.Array:
        texts = [chunk.decode(errors="replace") for chunk in chunks.to_pylist()]
        sizes = np.array([len(text.encode()) for text in texts], np.int64)
        ids = []
        for batch_slice in slice_by_size(sizes, _ENCODE_BYTES):
            (encoded,) = self.tokenizer.encode_batch_fast(
                [texts[batch_slice]], is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
        ids = np.array(ids, np.int32)
        offsets = np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]), sizes_to_offsets(sizes)
        )
        return pa.ListArray.from_arrays(offsets, ids)


def count_pools(docs: DataFrame, capacity: SequenceCapacity, with_ids: bool) -> int:
    """Estimate how many pools are needed to bound the pieces, or token ids, per task."""
    n_rows, total_bytes = (
        select_texts(docs).agg(F.count("*"), F.sum(octet_length("text"))).first()
    )
    estimated_tokens = (total_bytes or 0) / _BYTES_PER_TOKEN
    pools_for_pieces = (
        n_rows + estimated_tokens / capacity.longest_piece
    ) / POOL_PIECES
    return int(max(pools_for_pieces, with_ids * estimated_tokens / POOL_TOKENS)) + 1


def pack_pieces(pieces: DataFrame, capacity: SequenceCapacity, pools: int) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into ``pools`` groups, each packed by one task. Other columns are
    passed through, so drop ``ids`` first if only the packing plan is needed. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Ties in length are broken by ``doc_id`` and
    ``piece``, and ties between sequences by creation order. Duplicate rows are each packed. A
    length that cannot fit in any sequence fails the job.
    """
    ship_library(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    pool_col = temp_column_name("pool")

    def pack_pool(table):
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        table = table.sort_by(sort_keys)
        sequences, offsets = best_fit(table["length"].to_numpy(), capacity)
        sequence_ids = pa.array(sequences * pools + table[pool_col][0].as_py())
        packed = table.drop_columns(pool_col).append_column("sequence_id", sequence_ids)
        return packed.append_column("offset", pa.array(offsets))

    null_long = lit(None).cast("long")
    schema = pieces.withColumns({"sequence_id": null_long, "offset": null_long}).schema
    pooled = pieces.withColumn(pool_col, pmod(xxhash64("doc_id", "piece"), lit(pools)))
    return (
        pooled.repartition(pools, pool_col)
        .groupBy(pool_col)
        .applyInArrow(pack_pool, schema)
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each piece, given lengths in descending order.

    Adding a piece only lowers a sequence's residual norm, so it remains the best fit for pieces of
    the same length while they fit. All pieces of one length can therefore be placed at once.
    """
    if not ((lengths >= 1) & (lengths <= capacity.longest_piece)).all():
        raise ValueError(f"every piece must have 1 to {capacity.longest_piece} tokens")
    limits = capacity.limits
    scale = np.array(capacity.weights) / limits.astype(float) ** 2
    residual = np.tile(limits, (len(lengths), 1))
    n_open = 0
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    for length, start, count in zip(
        *(arr[::-1] for arr in np.unique(lengths, True, False, True))
    ):
        demand = np.array([length, 1, int(length) ** 2])
        feasible = np.flatnonzero(residual[:n_open, 0] >= length)
        feasible = feasible[(residual[feasible] >= demand).all(axis=1)]
        norms = (np.square(residual[feasible] - demand, dtype=float) * scale).sum(
            axis=1
        )
        new_sequences = n_open + np.arange(count)
        ranked = np.append(feasible[np.argsort(norms, kind="stable")], new_sequences)[
            :count
        ]

        cumulative_slots = sizes_to_offsets((residual[ranked] // demand).min(axis=1))
        assigned_counts = np.diff(np.minimum(cumulative_slots, count))
        assignments = np.repeat(ranked, assigned_counts)
        sequences[start : start + count] = assignments
        slot_indices = concat_ranges(np.zeros_like(assigned_counts), assigned_counts)
        offsets[start : start + count] = (
            limits[0] - residual[assignments, 0] + slot_indices * length
        )
        residual[ranked] -= assigned_counts[:, None] * demand
        n_open = max(n_open, assignments.max() + 1)
    return sequences, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the ``doc_ids``, piece ``lengths`` and concatenated ``ids`` per ``sequence_id``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            concatenated_ids.alias("ids"),
        )
    )
