"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

Each of the 64 bit positions is assigned a non-zero vector of r + 1 bits. For every non-zero vector v, one mask
selects the positions whose vector has an odd dot product with v. For any r positions some v is orthogonal to
all of them, so two fingerprints within Hamming distance r are equal under at least one mask and there are no
false negatives.

Identical fingerprints are deduplicated before the search. A bucket that is still too large for one task is split
recursively on the bits its mask ignores. Each bucket emits a spanning forest of its edges rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.llm.text import pack_row, map_texts, unpack_row
from saldora.operators.graphs import connected_components
from saldora.operators.keyed import union_by_name
from saldora.operators.skew import lookup_join, materialize_lookup
from saldora.operators.staging import materialize

_BITS = 64
_HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)
_BUCKET_KEYS = ["mask", "kept_bits"]


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the signed 64-bit SimHash, where a bit is set if it is set in over half the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lower-cased. Repeated shingles count every time, and a
    text shorter than ``shingle_words`` is a single shingle. A null text or one without words has fingerprint 0.
    """
    return map_texts(
        text,
        lambda texts: [
            _compute_fingerprint(doc_text, shingle_words) for doc_text in texts
        ],
        "bigint",
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the smallest id in the
    connected component, or null if all its ids are null. ``bucket_size`` limits the work per task and does not
    affect the result.
    """
    fingerprints, groups, is_small = _group_fingerprints(
        documents, shingle_words, radius, bucket_size
    )
    return lookup_join(fingerprints, groups, ["fingerprint"], small=is_small).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ``doc_id``, with its columns unchanged.

    Null, empty and blank texts form one group. Null ids sort last, and ties on id are broken by the smallest text.
    """
    fingerprints, groups, is_groups_small = _group_fingerprints(
        documents, shingle_words, radius, bucket_size
    )
    members = lookup_join(fingerprints, groups, ["fingerprint"], small=is_groups_small)
    id_flags, is_flags_small = materialize_lookup(
        members.groupBy("doc_id")
        .agg(
            F.expr("count(*) > 1 OR doc_id IS NULL AS shared"),
            F.expr("bool_or(doc_id > component_id) AS beaten"),
        )
        .filter("shared OR beaten")
    )
    flagged_rows = lookup_join(
        pack_row(documents, "doc_id"), id_flags, ["doc_id"], small=is_flags_small
    )
    retained_rows = flagged_rows.filter("shared IS NULL AND doc_id IS NOT NULL").select(
        "row"
    )
    if id_flags.filter("shared").isEmpty():
        return unpack_row(retained_rows)
    # A null or duplicate id does not identify a single row, so join these rows on the fingerprint of their text.
    ambiguous_rows = flagged_rows.filter("shared OR doc_id IS NULL").withColumn(
        "fingerprint", simhash("row.text", shingle_words)
    )
    resolved_rows = (
        lookup_join(
            materialize(ambiguous_rows), groups, ["fingerprint"], small=is_groups_small
        )
        .filter("component IS NULL OR doc_id <=> component_id")
        .groupBy(F.coalesce("component", "fingerprint"))
        .agg(F.min_by("row", F.struct("row.text", F.to_json("row"))).alias("row"))
    )
    return unpack_row(retained_rows.unionByName(resolved_rows.select("row")))


def build_covering_masks(mask: int, radius: int) -> list[int]:
    """Return signed 64-bit extensions of ``mask`` such that any ``radius`` of its unset bits stay unset in at least one."""
    unset_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    vectors = range(1, 2 ** (radius + 1))
    extended_masks = (
        mask
        | sum(
            1 << bit
            for index, bit in enumerate(unset_bits)
            if (vectors[index % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    )
    return sorted(
        {(extended_mask + 2**63) % 2**_BITS - 2**63 for extended_mask in extended_masks}
    )


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return ``source``/``target`` edges between distinct ``fingerprint`` values within Hamming distance ``radius``.

    The edges give the same connected components as the full set of such pairs.
    """
    spark = fingerprints.sparkSession
    # A bucket above this size has enough unmasked bits for every child mask to add some, so splitting terminates.
    bucket_size = max(bucket_size, 2 ** (2**radius - 1))
    initial_masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in build_covering_masks(0, radius))
    )
    entries = fingerprints.select("fingerprint", F.explode(initial_masks).alias("mask"))
    entries_within_limit = []
    while True:
        entries = entries.withColumn(
            "kept_bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized_buckets, is_small = materialize_lookup(
            entries.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > float(bucket_size))
        )
        # Safe to collect: masks depend only on the radius and depth, so there are few regardless of the bucket count.
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            return _build_spanning_edges(
                union_by_name([*entries_within_limit, entries]), radius
            )
        with_counts = lookup_join(
            entries, oversized_buckets, _BUCKET_KEYS, small=is_small
        )
        entries_within_limit.append(with_counts.filter("count IS NULL").drop("count"))
        child_masks = spark.createDataFrame(
            pa.table(
                {
                    "mask": masks,
                    "finer": [build_covering_masks(m, radius) for m in masks],
                }
            )
        )
        entries_to_split = materialize(with_counts.filter("count IS NOT NULL")).join(
            F.broadcast(child_masks), "mask"
        )
        entries = entries_to_split.select(
            "fingerprint", F.explode("finer").alias("mask")
        ).distinct()


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)).ravel(),
        minlength=2048,
    )
    bit_counts = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(
        np.packbits(bit_counts * 2 > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def _group_fingerprints(
    documents: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> tuple[DataFrame, DataFrame, bool]:
    """Return all fingerprints, a group lookup table and whether that lookup is small enough to broadcast.

    The lookup maps ``fingerprint`` to ``component`` and ``component_id`` for groups with more than one row.
    """
    fingerprints = materialize(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")
        )
    )
    components = connected_components(
        build_hamming_edges(distinct_fingerprints, radius, bucket_size)
    )
    group_members = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "doc_id", "coalesce(component, fingerprint) AS component"
        )
    )
    component_ids, is_small = materialize_lookup(
        group_members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return fingerprints, *materialize_lookup(
        lookup_join(
            group_members.drop("doc_id"),
            component_ids,
            ["component"],
            "inner",
            small=is_small,
        )
    )


def _build_spanning_edges(entries: DataFrame, radius: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = {
                edge
                for bucket in batch["members"]
                for edge in _spanning_forest(bucket.values.to_numpy(), radius)
            }
            sources, targets = np.array(sorted(edges), np.int64).reshape(-1, 2).T
            yield pa.record_batch({"source": sources, "target": targets})

    buckets = entries.groupBy(*_BUCKET_KEYS).agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )
    return (
        buckets.filter("size(members) > 1")
        .select("members")
        .mapInArrow(find_edges, "source bigint, target bigint")
    )


def _spanning_forest(unvisited: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Traverse a bucket's fingerprints and yield a ``(parent, child)`` edge when each child is first discovered."""
    while len(unvisited) > 1:
        stack = [int(unvisited[0])]
        unvisited = unvisited[1:]
        while stack and len(unvisited):
            source = stack.pop()
            is_neighbor = (
                np.bitwise_count((unvisited ^ source).view(np.uint64)) <= radius
            )
            targets = unvisited[is_neighbor].tolist()
            unvisited = unvisited[~is_neighbor]
            stack += targets
            yield from zip(repeat(source), targets)
