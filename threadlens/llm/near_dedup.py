"""Group near-duplicate documents with HyperMinHash sketches, LSH banding and exact verification.

1. Documents with identical shingle sets are deduplicated to one representative, the smallest id.
2. Representatives whose sketches match in a band share an LSH bucket.
3. In an oversized bucket, each member is first verified against one leader, which connects large
   groups of near-duplicates in linear time.
4. Similarity is estimated for pairs that share a bucket and are not yet connected. The resulting
   candidate pairs connect documents into clusters.
5. Within a cluster, candidate pairs are verified against their full shingle sets.
6. Oversized buckets left unresolved by step 3, such as different pages with the same footer, go
   through steps 4 and 5 last. Counting the shingles that each member shares with others first
   prunes, exactly and in linear time, the pairs that have only boilerplate in common.

Groups are compared in tiles of bounded size, and a tile emits at most one edge per document rather
than every matching pair. Nothing is truncated. An edge is missed only if no band matches or its
similarity is underestimated by five standard errors: about 6 in a million exactly at the default
threshold, and far fewer above it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from threadlens.llm import hyperminhash
from threadlens.llm.texts import drop_null_ids, map_texts, select_texts
from threadlens.llm.words import Words
from threadlens.operators.components import connected_components
from threadlens.operators.sieve import KeySet
from threadlens.operators.skew import salted_join
from threadlens.storage.scratch import materialize_as_parquet

# Bands are made narrow enough for a pair at the threshold to be missed at most this often.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# When sizing tiles, a document counts as one member, plus one more per this many shingles.
SHINGLES_PER_MEMBER = 2048

_LINKS_SCHEMA = "doc_id long, other_id long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Match texts whose shingles of ``words`` words have at least ``percent``% Jaccard similarity.

    ``tile_members`` bounds the documents on each side of a tile and does not change the result.
    """

    words: int = 5
    percent: int = 75
    tile_members: int = 1024

    def __post_init__(self):
        if min(self.words, self.tile_members) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and tile_members must be positive, and percent from 1 to 100"
            )

    @property
    def band_registers(self) -> int:
        """The largest band width, in registers, that satisfies ``MAX_FALSE_NEGATIVE_RATE``."""

        def false_negative_rate(width: int) -> float:
            return (1 - (self.percent / 100) ** width) ** (
                hyperminhash.REGISTERS // width
            )

        widths = range(1, hyperminhash.REGISTERS + 1)
        return max(
            (w for w in widths if false_negative_rate(w) <= MAX_FALSE_NEGATIVE_RATE),
            default=1,
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    marked ``kept``. ASCII letters are lowercased first. A text with too few words forms a single
    shingle; a null or blank text has none and matches nothing. Rows with the same ``doc_id`` are
    assumed to have the same text, and get the same result.
    """
    texts = select_texts(docs)
    all_sketches = materialize_as_parquet(_compute_sketches(texts, config.words))
    sketches, duplicate_edges = _select_representatives(
        all_sketches.filter(col("n_shingles") > 0)
    )
    roots = _find_component_roots(
        _NearDuplicateSearch(texts, sketches, config)
        .links()
        .unionByName(duplicate_edges)
    )
    grouped = _with_components(all_sketches.select("doc_id", "n_shingles"), roots)
    return grouped.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with their columns unchanged."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, config).filter(~col("kept")).select("doc_id")
    )
    return KeySet.of(duplicate_ids).drop(drop_null_ids(docs))


def _shingle_sets(batch: pa.RecordBatch, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words([text.lower() for text in batch["text"].to_pylist()])
    window_starts, hashes = words.windows(shingle_size, keep_short=True)
    bounds = np.searchsorted(window_starts, words.bounds)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_new = np.append(np.diff(hashes, prepend=np.uint64(0)) != 0, True)
    is_new[bounds] = True
    unique_indices = np.flatnonzero(is_new)
    return np.split(
        hashes[unique_indices[:-1]], np.searchsorted(unique_indices, bounds[1:-1])
    )


def _compute_sketches(texts: DataFrame, shingle_size: int) -> DataFrame:
    def sketch_batch(batch):
        sets = _shingle_sets(batch, shingle_size)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "sketch": hyperminhash.sketch_sets(sets),
            }
        )

    schema = "doc_id long, n_shingles long, digest binary, sketch binary"
    return map_texts(texts, sketch_batch, schema, row_bytes=8 * hyperminhash.REGISTERS)


def _select_representatives(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative per distinct shingle set, and edges to it from its duplicates."""
    min_id = F.min("doc_id").alias("other_id")
    digest_stats = sketches.groupBy("digest").agg(min_id, count("*").alias("rows"))
    duplicated = materialize_as_parquet(digest_stats.filter(col("rows") > 1))
    digests = KeySet(duplicated.select("digest"), duplicated.count())
    matched = salted_join(
        sketches, duplicated, "digest", row_id="doc_id", few_bound=digests.count
    )
    is_first = col("doc_id") == col("other_id")
    representatives = materialize_as_parquet(
        matched.filter(is_first).select(*sketches.columns).distinct()
    )
    return digests.drop(sketches).union(representatives), matched.filter(
        ~is_first
    ).select("doc_id", "other_id")


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(doc_id, root)`` for each non-root document in a connected component."""
    return connected_components(edges.distinct(), "doc_id", "other_id").toDF(
        "doc_id", "root"
    )


def _with_components(df: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return df.withColumn("component_id", col("doc_id"))
    joined = df.join(roots, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop("root")


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Runs steps 2 to 6 on the representatives' ``(doc_id, n_shingles, digest, sketch)`` rows."""

    texts: DataFrame
    sketches: DataFrame
    likeness: SimilarityConfig

    def links(self) -> DataFrame:
        """Return enough verified edges to recover the components of the full similarity graph."""
        members = materialize_as_parquet(self._bucket_members())
        oversized = members.filter(col("size") > self.likeness.tile_members)
        if oversized.isEmpty():
            return self._links_in_buckets(members, None)

        roots = _find_component_roots(self._links_to_leaders(oversized))
        unresolved = self._divided_crowds(oversized, roots)
        edges = self._links_in_buckets(unresolved.drop(members), roots).union(roots)
        if not unresolved.count:
            return edges

        roots = _find_component_roots(edges)
        oversized = unresolved.keep(oversized)
        candidate_roots = materialize_as_parquet(self._sides(oversized, roots))
        candidates = oversized.join(candidate_roots, "doc_id", "left_semi")
        return self._links_in_buckets(candidates, candidate_roots).union(roots)

    def _links_in_buckets(
        self, members: DataFrame, roots: DataFrame | None
    ) -> DataFrame:
        """Find and verify candidate pairs (steps 4 and 5), skipping pairs with the same root."""
        bucket_members = _with_components(members.select("group", "doc_id"), roots)
        tiles = self._tiles(bucket_members.withColumn("weight", lit(1.0)))
        cluster_roots = _find_component_roots(
            self._compare(tiles.join(self.sketches.drop("digest"), "doc_id"))
        )

        endpoints = explode(array("doc_id", "root")).alias("doc_id")
        clusters = cluster_roots.select(
            col("root").alias("group"), endpoints
        ).distinct()
        cluster_members = _with_components(clusters, roots).join(
            self._weights(), "doc_id"
        )
        return self._confirm(self._tiles(cluster_members))

    def _divided_crowds(self, oversized: DataFrame, roots: DataFrame) -> KeySet:
        """Return buckets with more than ``tile_members`` members outside the largest component."""
        component_sizes = (
            _with_components(oversized, roots).groupBy("group", "component_id").count()
        )
        bucket_stats = component_sizes.groupBy("group").agg(
            (F.sum("count") - F.max("count")).alias("outside")
        )
        unresolved = bucket_stats.filter(col("outside") > self.likeness.tile_members)
        return KeySet.of(unresolved.select("group"))

    def _sides(self, oversized: DataFrame, roots: DataFrame) -> DataFrame:
        """Return ``(doc_id, root)`` for members that could still match one with a different root.

        If ``u`` of a document's ``n`` shingles are unique to its component, its similarity to any
        document outside it is at most (n - u) / n, or (n - u) / (n + u) if that document has at
        least as many unique shingles. Two documents whose second bound is below the threshold
        therefore cannot match, so all such documents get the same root to skip comparing them.
        """
        shingle_size = self.likeness.words
        percent = self.likeness.percent

        def explode_shingles(batch):
            sets = _shingle_sets(batch, shingle_size)
            row_indices = np.repeat(
                np.arange(len(sets)), [len(shingles) for shingles in sets]
            )
            exploded = batch.select(["doc_id", "component_id"]).take(row_indices)
            return exploded.append_column(
                "shingle", pa.array(np.concatenate(sets).view(np.int64))
            )

        texts = KeySet.of(oversized.select("doc_id").distinct()).keep(self.texts)
        texts = materialize_as_parquet(
            _with_components(texts.dropDuplicates(["doc_id"]), roots)
        )
        doc_shingles = map_texts(
            texts, explode_shingles, "doc_id long, component_id long, shingle long"
        )
        is_shared = (F.min("component_id") < F.max("component_id")).alias("is_shared")
        shared = (
            doc_shingles.groupBy("shingle")
            .agg(is_shared)
            .filter("is_shared")
            .select("shingle")
        )
        counts = (
            KeySet.of(shared)
            .keep(doc_shingles)
            .groupBy("doc_id", "component_id")
            .count()
        )

        n_shingles = col("n_shingles")
        n_shared = col("count")
        passes_strict_bound = 100 * n_shared >= percent * (2 * n_shingles - n_shared)
        return (
            counts.join(self.sketches.select("doc_id", "n_shingles"), "doc_id")
            .filter(100 * n_shared >= percent * n_shingles)
            .select(
                "doc_id",
                xxhash64(when(passes_strict_bound, col("component_id"))).alias("root"),
            )
        )

    def _weights(self) -> DataFrame:
        weight = 1 + col("n_shingles") / SHINGLES_PER_MEMBER
        return self.sketches.select("doc_id", weight.alias("weight"))

    def _bucket_members(self) -> DataFrame:
        """Return ``(group, doc_id, size, leader)`` for shared buckets, one per member set."""
        bands = hyperminhash.band_keys(col("sketch"), self.likeness.band_registers)
        entries = self.sketches.select(
            "doc_id", "digest", explode(bands).alias("group")
        )
        buckets = entries.groupBy("group").agg(
            count("*").alias("size"),
            F.min("doc_id").alias("leader"),
            # Representatives have unique digests, so no two cancel out in the XOR.
            bit_xor(xxhash64("digest")).alias("roster"),
        )
        shared = buckets.filter(col("size") > 1).groupBy("size", "leader", "roster")
        buckets = materialize_as_parquet(
            shared.agg(F.min("group").alias("group")).drop("roster")
        )
        entries = entries.drop("digest")
        return salted_join(
            entries, buckets, "group", row_id="doc_id", few_bound=buckets.count()
        )

    def _links_to_leaders(self, oversized: DataFrame) -> DataFrame:
        """Verify each member of the oversized buckets against its most frequent leader."""
        non_leaders = oversized.filter(col("doc_id") != col("leader"))
        leader_counts = non_leaders.groupBy("doc_id", "leader").count()
        top_leader = max_by("leader", struct("count", bitwise_not("leader")))
        followers = leader_counts.groupBy("doc_id").agg(top_leader.alias("group"))
        # Give a leader's followers one synthetic component id to skip comparisons between them.
        leaders = followers.select(col("group").alias("doc_id"), "group").distinct()
        members = followers.withColumn(
            "component_id", bitwise_not("group")
        ).unionByName(leaders.withColumn("component_id", col("group")))
        return self._confirm(self._tiles(members.join(self._weights(), "doc_id")))

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles covering every pair in a group, except pairs within its largest component.

        That component is hash-partitioned into blocks (column ``lot``) numbered from -1 down, and
        the other members into blocks from 0 up. A tile compares a non-negative block with a
        lower-numbered block and, if the lower block is -1, also with itself.
        """
        members = materialize_as_parquet(members)
        tile_members = self.likeness.tile_members
        component_weights = members.groupBy("group", "component_id").agg(
            F.sum("weight").alias("weight")
        )
        layouts = component_weights.groupBy("group").agg(
            max_by("component_id", struct("weight", "component_id")).alias("main"),
            ceil(F.max("weight") / tile_members).alias("main_lots"),
            ceil((F.sum("weight") - F.max("weight")) / tile_members).alias(
                "other_lots"
            ),
        )
        unresolved = materialize_as_parquet(layouts.filter(col("other_lots") > 0))

        is_main = col("component_id") == col("main")
        doc_hash = xxhash64("doc_id")
        block = when(is_main, -1 - pmod(doc_hash, "main_lots")).otherwise(
            pmod(doc_hash, "other_lots")
        )
        min_partner_block = when(is_main, 0).otherwise(-col("main_lots"))
        partner_block = explode(sequence(min_partner_block, col("other_lots") - 1))
        return (
            salted_join(
                members,
                unresolved,
                "group",
                row_id="doc_id",
                few_bound=unresolved.count(),
            )
            .withColumns({"lot": block, "partner": partner_block})
            .filter(col("lot") != col("partner"))
            .withColumns(
                {"low": least("lot", "partner"), "high": greatest("lot", "partner")}
            )
            .select("group", "low", "high", "lot", "doc_id", "component_id")
        )

    def _confirm(self, tiles: DataFrame) -> DataFrame:
        """Verify pairs against full shingle sets, computed only for the documents in ``tiles``."""
        tiles = materialize_as_parquet(tiles)
        shingle_size = self.likeness.words

        def shingle_batch(batch):
            sets = _shingle_sets(batch, shingle_size)
            return pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "sketch": hyperminhash.sketch_sets(sets),
                    "shingles": [shingles.tobytes() for shingles in sets],
                }
            )

        candidate_texts = KeySet.of(tiles.select("doc_id").distinct()).keep(self.texts)
        schema = "doc_id long, n_shingles long, sketch binary, shingles binary"
        sets = map_texts(candidate_texts, shingle_batch, schema).dropDuplicates(
            ["doc_id"]
        )
        return self._compare(tiles.join(sets.filter(col("n_shingles") > 0), "doc_id"))

    def _compare(self, tiles: DataFrame) -> DataFrame:
        percent = self.likeness.percent
        return tiles.groupBy("group", "low", "high").applyInArrow(
            lambda tile: _spanning_links(tile, percent), _LINKS_SCHEMA
        )


def _spanning_links(tile: pa.Table, percent: int) -> pa.Table:
    """Return edges spanning the components of the tile's matching pairs, at most one per document.

    Pairs are matched by their sketches, then verified exactly if there is a ``shingles`` column.
    """
    ids = tile["doc_id"].to_numpy()
    components = tile["component_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    sketches = hyperminhash.Sketches(tile["sketch"].to_pylist(), sizes)
    verify_pairs = (
        _make_pair_verifier(tile, percent) if "shingles" in tile.column_names else None
    )
    in_high_block = tile["lot"].to_numpy() == tile["high"][0].as_py()
    is_partner = ~in_high_block | (tile["low"][0].as_py() == -1)

    labels = np.arange(len(ids))
    for i in np.flatnonzero(in_high_block).tolist():
        is_partner[i] = False
        is_disconnected = (labels != labels[i]) & (components != components[i])
        candidates = np.flatnonzero(is_partner & is_disconnected)
        if len(candidates):
            size, other_sizes = sizes[i], sizes[candidates]
            is_similar_size = 100 * np.minimum(
                size, other_sizes
            ) >= percent * np.maximum(size, other_sizes)
            candidates = sketches.plausible(
                i, candidates[is_similar_size], percent / 100
            )
        if len(candidates) and verify_pairs:
            candidates = verify_pairs(i, candidates)
        if len(candidates):
            merge_mask = np.zeros(len(ids), bool)
            merge_mask[labels[candidates]] = True
            labels[merge_mask[labels]] = labels[i]
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    is_non_root = ids != min_ids[labels]
    return pa.table(
        {"doc_id": ids[is_non_root], "other_id": min_ids[labels[is_non_root]]}
    )


def _make_pair_verifier(
    tile: pa.Table, percent: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = tile["n_shingles"].to_numpy()
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets, in_doc = np.split(shingle_ids, np.cumsum(sizes)[:-1]), np.zeros(
        len(vocabulary), bool
    )

    def verify_pairs(i: int, candidates: np.ndarray) -> np.ndarray:
        in_doc[sets[i]] = True
        hits = in_doc[np.concatenate([sets[j] for j in candidates.tolist()])]
        in_doc[sets[i]] = False
        n_shared = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        return candidates[
            100 * n_shared >= percent * (sizes[i] + sizes[candidates] - n_shared)
        ]

    return verify_pairs
