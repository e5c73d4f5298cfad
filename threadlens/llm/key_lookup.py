"""Look up the corpus-wide aggregate of every fingerprint in each block of texts.

This is a group-by and a join back, over about one key per word. One Spark row per key would take
several times the size of the corpus, so keys are shuffled as compressed, sorted runs. A block sends
one run to the reducer for each key range (the ``station`` column) and receives only the values, in
request order.

Keys are deduplicated within each block. With more than ``fan_out`` blocks, the lookup becomes a tree
aggregation: each reducer merges the runs of up to that many senders and forwards them to the next
hop. This keeps runs long and limits each task to ``fan_out`` senders, even for a hot key that
appears in every document.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.words import sizes_to_offsets

FAN_OUT = 1024
REQUEST_SCHEMA = "sender long, station long, keys binary, values binary"
RESPONSE_SCHEMA = "sender long, station long, values binary"

# Takes values grouped by key (one row per field) and the start offset of each group.
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def add_up(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the values for each key."""
    return np.add.reduceat(values, starts, axis=1)


def take_least(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the entry with the smallest first field for each key."""
    sizes = np.diff(starts, append=values.shape[1])
    min_idx = np.flatnonzero(
        values[0] == np.repeat(np.minimum.reduceat(values[0], starts), sizes)
    )
    return values[:, min_idx[np.searchsorted(min_idx, starts)]]


@dataclass(frozen=True)
class KeyLookup:
    """A multi-hop reducer topology for up to ``radix ** hops`` blocks."""

    radix: int
    hops: int

    @classmethod
    def among(cls, n_blocks: int, fan_out: int = FAN_OUT) -> "KeyLookup":
        """Create a lookup for ``n_blocks`` blocks with the fewest hops that ``fan_out`` allows."""
        if fan_out < 2:
            raise ValueError(f"fan_out must be at least 2, got {fan_out}")
        hops = next(hops for hops in count(1) if fan_out**hops >= n_blocks)
        min_radix = math.floor(n_blocks ** (1 / hops))
        return cls(
            next(radix for radix in count(min_radix) if radix**hops >= n_blocks), hops
        )

    def ask(
        self, sender: int, keys: np.ndarray, values: np.ndarray, hop: int = 1
    ) -> pa.Table:
        """Build ``REQUEST_SCHEMA`` rows from a sender's keys and values.

        Runs on executors. ``keys`` must be sorted and distinct.
        """
        n_ranges = self.radix**hop
        key_range = ((keys >> 32) * np.uint64(n_ranges) >> 32).astype(np.int64)
        starts = np.flatnonzero(np.diff(key_range, prepend=-1))
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        offsets = np.append(starts, len(keys))
        return pa.table(
            {
                "sender": np.full(len(starts), sender),
                "station": sender // n_ranges * n_ranges + key_range[starts],
                "keys": _compress_runs(deltas.view(np.int64), offsets),
                "values": _compress_runs(values, offsets),
            }
        )

    def replies(
        self, requests: DataFrame, combine: CombineFn, hop: int = 1
    ) -> DataFrame:
        """Return ``RESPONSE_SCHEMA`` rows with each requested key's aggregate over all senders."""

        def aggregate_and_respond(request_table):
            batch = _RequestBatch(request_table)
            return batch.reply(batch.combined(combine))

        def relay_responses(request_table, response_table):
            return _RequestBatch(request_table).reply(read_responses(response_table))

        by_reducer = requests.groupBy("station")
        if hop == self.hops:
            return by_reducer.applyInArrow(aggregate_and_respond, RESPONSE_SCHEMA)
        responses = self.replies(self._onward(requests, combine, hop), combine, hop + 1)
        return by_reducer.cogroup(responses.groupBy("sender")).applyInArrow(
            relay_responses, RESPONSE_SCHEMA
        )

    def census(self, requests: DataFrame) -> tuple[int, int]:
        """Return the number of distinct keys and the sum of all values."""

        def compute_totals(request_table):
            batch = _RequestBatch(request_table)
            return pa.table(
                {"keys": [len(batch.keys)], "total": [batch.combined(add_up).sum()]}
            )

        for hop in range(1, self.hops):
            requests = self._onward(requests, add_up, hop)
        subtotals = requests.groupBy("station").applyInArrow(
            compute_totals, "keys long, total long"
        )
        n_keys, total = subtotals.agg(F.sum("keys"), F.sum("total")).first()
        return n_keys or 0, total or 0

    def _onward(self, requests: DataFrame, combine: CombineFn, hop: int) -> DataFrame:
        def merge_requests(request_table):
            batch = _RequestBatch(request_table)
            reducer_id = request_table["station"][0].as_py()
            return self.ask(reducer_id, batch.keys, batch.combined(combine), hop + 1)

        return requests.groupBy("station").applyInArrow(merge_requests, REQUEST_SCHEMA)


def read_responses(responses: pa.Table, fields: int = 1) -> np.ndarray:
    """Decode the values for one sender's requested keys, one row per field. Runs on executors."""
    runs = _decompress_runs(responses.sort_by("station")["values"])
    return np.hstack(runs) if runs else np.zeros((fields, 0), np.int64)


class _RequestBatch:
    """The requests received by one reducer."""

    def __init__(self, requests: pa.Table):
        self.asked = requests
        runs = [
            np.cumsum(deltas[0].view(np.uint64))
            for deltas in _decompress_runs(requests["keys"])
        ]
        self.offsets = sizes_to_offsets([len(run) for run in runs])
        keys = np.concatenate(runs)
        self.order = np.argsort(keys)
        keys = keys[self.order]
        self.is_first = np.concatenate([[True], keys[1:] != keys[:-1]])
        self.keys = keys[self.is_first]

    def combined(self, combine: CombineFn) -> np.ndarray:
        values = np.hstack(_decompress_runs(self.asked["values"]))
        return combine(values[:, self.order], np.flatnonzero(self.is_first))

    def reply(self, values: np.ndarray) -> pa.Table:
        key_indices = np.empty_like(self.order)
        key_indices[self.order] = np.cumsum(self.is_first) - 1
        compressed = _compress_runs(values[:, key_indices], self.offsets)
        return self.asked.select(["sender", "station"]).append_column(
            "values", compressed
        )


def _compress_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each run of integers in byte-plane order, so unused high bytes compress away."""
    values = np.ascontiguousarray(np.atleast_2d(values), "<i8")
    planes = values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1)
    header = bytes([len(values)])
    compress = zstandard.ZstdCompressor(level=1).compress
    runs = [
        header + compress(planes[..., a:b].tobytes())
        for a, b in pairwise(offsets.tolist())
    ]
    return pa.array(runs, pa.binary())


def _decompress_runs(compressed: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    runs = []
    for run in compressed.to_pylist():
        planes = np.frombuffer(decompress(run[1:]), np.uint8).reshape(run[0], 8, -1)
        runs.append(planes.transpose(0, 2, 1).copy().view("<i8")[..., 0])
    return runs
