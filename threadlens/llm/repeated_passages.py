"""Remove passages that appear in an earlier document, using sharded Aho-Corasick automata.

1. Prefilter: short fingerprints, about two bytes each, rule out windows unique to one document.
2. Resolve: full fingerprints give each remaining window's first occurrence in the corpus. Windows
   that are consecutive there form a passage, whose words are then read from that source document.
3. Match: each block of documents compiles its candidate passages into automata and streams all
   its documents through them. Text is only removed on an exact match of the words.

Each document is therefore scanned only by its own block's automata, and even a passage shared by
a third of the corpus is processed just once per block.
"""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, floor, lit

from threadlens.llm.key_lookup import (
    FAN_OUT,
    REQUEST_SCHEMA,
    KeyLookup,
    add_up,
    read_responses,
    take_least,
)
from threadlens.llm.texts import Blocks, slice_by_size, select_texts
from threadlens.llm.words import Words, sizes_to_offsets, concat_ranges

BLOCK_BYTES = 5 * 2**20
# Size limits: longer passages are split, and excess words go into an additional automaton.
PASSAGE_WINDOWS = 512
AUTOMATON_WORDS = 300_000

_SPAN_COLUMNS = ["origin", "start", "length"]
_CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, length: long>>, text binary"
)


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 13,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as 0-based word ranges, and
    ``text``: the remaining words joined by single spaces. Windows are matched on the original input.

    Null or empty text yields empty text, and texts shorter than ``width`` words keep every word.
    Repeats within a text are kept. Rows with the same ``doc_id`` each produce an output row and
    are not deduplicated against each other.
    """
    if width < 1:
        raise ValueError(f"a window needs at least one word, got {width}")
    blocks = Blocks.of(select_texts(docs), block_bytes)
    span_requests = _find_repeated_spans(
        blocks, width, KeyLookup.among(blocks.count, fan_out)
    )

    # Read each passage once per group of fan_out blocks, to bound the list of requesting blocks.
    spans = (
        span_requests.groupBy(
            *_SPAN_COLUMNS, floor(col("asker") / fan_out).alias("team")
        )
        .agg(collect_list("asker").alias("askers"))
        .withColumn("home", blocks.home("origin"))
    )
    passages = (
        blocks.grouped()
        .cogroup(spans.groupBy("home"))
        .applyInArrow(
            _attach_span_text, "origin long, askers array<long>, passage binary"
        )
        .select(explode("askers").alias("asker"), "origin", "passage")
    )
    cleaned = (
        blocks.grouped()
        .cogroup(passages.groupBy("asker"))
        .applyInArrow(_remove_passages, _CLEANED_SCHEMA)
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def _find_repeated_spans(blocks: Blocks, width: int, lookup: KeyLookup) -> DataFrame:
    """Return ``(asker, origin, start, length)`` for spans a block repeats from earlier documents."""
    truncated_bits = max(62 - blocks.total_bytes.bit_length(), 0)

    def request_doc_counts(block):
        windows = _Windows(block, width, truncated_bits)
        return lookup.ask(windows.block, windows.short_keys, windows.short_holders())

    def request_origins(block, count_responses):
        windows = _Windows(block, width, truncated_bits)
        candidates = windows.suspects(count_responses)
        return lookup.ask(
            windows.block, windows.keys[candidates], windows.first_places(candidates)
        )

    def build_spans(block, responses):
        windows = _Windows(block, width, truncated_bits)
        candidates = windows.suspects(responses.filter(~pc.field("traced")))
        origins = read_responses(responses.filter(pc.field("traced")), fields=2)
        return windows.repeated_spans(candidates, origins)

    count_responses = lookup.replies(
        blocks.grouped().applyInArrow(request_doc_counts, REQUEST_SCHEMA), add_up
    )
    origin_requests = (
        blocks.grouped()
        .cogroup(count_responses.groupBy("sender"))
        .applyInArrow(request_origins, REQUEST_SCHEMA)
    )
    responses = count_responses.withColumn("traced", lit(False)).unionByName(
        lookup.replies(origin_requests, take_least).withColumn("traced", lit(True))
    )
    return (
        blocks.grouped()
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(build_spans, "asker long, origin long, start long, length long")
    )


class _Windows:
    """A block's windows, grouped by fingerprint and identified by the index of their first word."""

    def __init__(self, block: pa.Table, width: int, truncated_bits: int):
        block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.block = block["block"][0].as_py()
        self.width = width
        self.ids = block["doc_id"].to_numpy()
        self.words = Words(block["text"].to_pylist())
        window_starts, keys = self.words.windows(width)
        order = np.argsort(keys)
        self.windows = window_starts[order]
        keys = keys[order]
        self.key_starts = _run_starts(keys)
        self.keys = keys[self.key_starts]
        truncated_keys = self.keys >> truncated_bits << truncated_bits
        self.short_starts = _run_starts(truncated_keys)
        self.short_keys = truncated_keys[self.short_starts]

    def short_holders(self) -> np.ndarray:
        """Count the texts in this block that contain each short fingerprint, capped at 2."""
        rows = self.words.owners[self.windows]
        starts = self.key_starts[self.short_starts]
        row_changes = np.cumsum(np.diff(rows, prepend=0) != 0)
        return 1 + (
            row_changes[starts + np.diff(starts, append=len(rows)) - 1]
            > row_changes[starts]
        )

    def suspects(self, count_responses: pa.Table) -> np.ndarray:
        """Return the indices of fingerprints whose short form is in multiple texts of the corpus."""
        keys_per_prefix = np.diff(self.short_starts, append=len(self.keys))
        return np.flatnonzero(
            np.repeat(read_responses(count_responses)[0] > 1, keys_per_prefix)
        )

    def first_places(self, candidates: np.ndarray) -> np.ndarray:
        """Return the ``doc_id`` and word offset of each candidate's first occurrence in the block."""
        windows, counts = self._occurrences(candidates)
        first_windows = np.minimum.reduceat(windows, sizes_to_offsets(counts)[:-1])
        rows = self.words.owners[first_windows]
        return np.stack([self.ids[rows], first_windows - self.words.bounds[rows]])

    def repeated_spans(self, candidates: np.ndarray, origins: np.ndarray) -> pa.Table:
        """Merge repeated windows into spans that each text contains either in full or not at all."""
        windows, counts = self._occurrences(candidates)
        origin, start = np.repeat(origins, counts, axis=1)
        duplicates = np.flatnonzero(origin < self.ids[self.words.owners[windows]])
        duplicates = duplicates[np.argsort(windows[duplicates])]
        source_ids, source_indices = np.unique(origin[duplicates], return_inverse=True)
        positions = source_indices << 32 | start[duplicates]

        is_span_start = (np.diff(windows[duplicates], prepend=-2) != 1) | (
            np.diff(positions, prepend=-2) != 1
        )
        is_span_start |= positions % PASSAGE_WINDOWS == 0
        boundaries = np.union1d(
            positions[is_span_start], positions[np.roll(is_span_start, -1)] + 1
        )
        start_indices = np.flatnonzero(np.isin(boundaries, positions))
        return pa.table(
            {
                "asker": np.full(len(start_indices), self.block),
                "origin": source_ids[boundaries[start_indices] >> 32],
                "start": boundaries[start_indices] & (2**32 - 1),
                "length": boundaries[start_indices + 1]
                - boundaries[start_indices]
                + self.width
                - 1,
            }
        )

    def _occurrences(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.diff(self.key_starts, append=len(self.windows))[candidates]
        return self.windows[concat_ranges(self.key_starts[candidates], counts)], counts


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=~sorted_values[:1]))


def _join_words(
    words: Words, word_indices: np.ndarray, group_sizes: np.ndarray
) -> pa.Array:
    """Join the selected words with spaces, producing one value per entry in ``group_sizes``."""
    word_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(group_sizes), words.spelled(word_indices)
    )
    return pc.binary_join(word_lists, pa.scalar(b" "))


def _attach_span_text(block: pa.Table, spans: pa.Table) -> pa.Table:
    """Attach each span's text, read from every row of its source document that is long enough."""
    block = block.filter(pc.is_in(block["doc_id"], spans["origin"])).sort_by("doc_id")
    words = Words(block["text"].to_pylist())
    doc_ids = block["doc_id"].to_numpy()
    origin, start, length = (spans[name].to_numpy() for name in _SPAN_COLUMNS)
    first_row = np.searchsorted(doc_ids, origin)
    row_count = np.searchsorted(doc_ids, origin, "right") - first_row
    span_indices = np.repeat(np.arange(len(spans)), row_count)
    rows = concat_ranges(first_row, row_count)
    in_bounds = (start + length)[span_indices] <= words.counts[rows]
    span_indices = span_indices[in_bounds]
    rows = rows[in_bounds]
    word_indices = concat_ranges(
        words.bounds[rows] + start[span_indices], length[span_indices]
    )
    passages = _join_words(words, word_indices, length[span_indices])
    requesters = spans["askers"].take(span_indices).cast(pa.list_(pa.int64()))
    return pa.table(
        {"origin": origin[span_indices], "askers": requesters, "passage": passages}
    )


def _remove_passages(block: pa.Table, passages: pa.Table) -> pa.Table:
    """Remove each passage from the block's texts that have a larger ``doc_id`` than its source."""
    words = Words(block["text"].to_pylist() + passages["passage"].to_pylist())
    doc_ids = block["doc_id"].to_numpy()
    origins = passages["origin"].to_numpy()
    num_texts = len(block)
    coverage_deltas = np.zeros(words.bounds[num_texts] + 1, np.int64)
    for last_words, passage_indices in _find_matches(words, num_texts):
        is_duplicate = origins[passage_indices] < doc_ids[words.owners[last_words]]
        np.add.at(
            coverage_deltas,
            last_words[is_duplicate]
            + 1
            - words.counts[num_texts + passage_indices[is_duplicate]],
            1,
        )
        np.add.at(coverage_deltas, last_words[is_duplicate] + 1, -1)
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0

    removed_words = np.flatnonzero(is_removed)
    rows = words.owners[removed_words]
    n_removed = np.bincount(rows, minlength=num_texts)
    span_starts = np.flatnonzero(np.diff(removed_words + rows, prepend=-2) != 1)
    spans = pa.StructArray.from_arrays(
        [
            removed_words[span_starts] - words.bounds[rows[span_starts]],
            np.diff(span_starts, append=len(removed_words)),
        ],
        ["start", "length"],
    )
    span_offsets = sizes_to_offsets(np.bincount(rows[span_starts], minlength=num_texts))
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.counts[:num_texts],
            "n_removed": n_removed,
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "text": _join_words(
                words, np.flatnonzero(~is_removed), words.counts[:num_texts] - n_removed
            ),
        }
    )


def _find_matches(words: Words, texts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield last-word and passage indices of matches in the first ``texts`` rows, per automaton."""
    if len(words.counts) == texts:
        return
    encoded, code_length = _encode_words(words)
    bounds = (words.bounds[texts:] * code_length).tolist()
    for shard in slice_by_size(words.counts[texts:], AUTOMATON_WORDS):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_index in range(shard.start, shard.stop):
            automaton.add_word(
                encoded[bounds[passage_index] : bounds[passage_index + 1]],
                passage_index,
            )
        automaton.make_automaton()
        ends, passage_indices = np.fromiter(
            automaton.iter(encoded[: bounds[0]]), "2i8"
        ).T
        last_words = ends // code_length
        in_one_text = (
            words.owners[last_words]
            == words.owners[last_words + 1 - words.counts[texts + passage_indices]]
        )
        yield last_words[in_one_text], passage_indices[in_one_text]


def _encode_words(words: Words) -> tuple[str, int]:
    """Dictionary-encode words as fixed-length codes; return the encoded string and the code length.

    This keeps the automata small regardless of word length. The first character of each code comes
    from a separate alphabet, so a match cannot start inside a word.
    """
    encoded = words.spelled(np.arange(len(words))).dictionary_encode()
    shifts = np.arange(
        0, max(len(encoded.dictionary).bit_length(), 1), 6, dtype=np.int32
    )
    codes = (encoded.indices.to_numpy()[:, None] >> shifts[::-1] & 63).astype(
        np.uint8
    ) + 1
    codes[:, 0] += 64
    return codes.tobytes().decode("latin-1"), len(shifts)
