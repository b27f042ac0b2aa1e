"""SimHash near-duplicate detection with no false negatives, using covering LSH (Pagh, SODA 2016)."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lit,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from perdure.llm.batches import map_column, slice_batches, flatten_list_array
from perdure.llm.components import connected_components
from perdure.llm.documents import (
    ROW_KEY,
    join_annotations,
    fold_case,
    row_key,
    text_or_empty,
    split_words,
)
from perdure.operators.joins import lookup_join
from perdure.sources.storage import materialize, new_scratch_path, write_table

FINGERPRINT_BITS = 64
_FINGERPRINTS_PER_SLICE = 16_384


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 512,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns `doc_id`, `fingerprint`, `component_id` (the component's smallest id) and `row_key` for each input row.
    Only distinct fingerprints are searched, so exact duplicates add no search cost. Null, empty and blank texts have
    fingerprint zero, which is matched like any other, and long texts are not truncated. Duplicate rows get identical
    results. `component_id` is null only if every id in the component is null. Empty input returns no rows.
    `max_bucket` limits the work per task and does not affect the result.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_near_duplicate_edges(
            distinct.select("fingerprint"), max_distance, max_bucket
        )
    )
    members = lookup_join(
        distinct, roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    members = materialize(members.withColumn("root", coalesce("root", "fingerprint")))
    components = lookup_join(
        members,
        members.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
    return lookup_join(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", ROW_KEY
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate component, preserving all columns."""
    keys_to_keep = (
        find_near_duplicates(documents, **options)
        .filter("doc_id <=> component_id")
        .select(ROW_KEY)
        .distinct()
    )
    return join_annotations(documents, keys_to_keep, "inner", once=True)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id`, `row_key` and SimHash `fingerprint`.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are word n-grams
    with A-Z lowercased, duplicates included. A text with fewer than `shingle_words` words forms a single shingle.
    """
    words = col("words")
    starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
    hashes = transform(
        starts,
        lambda start: xxhash64(
            concat_ws(" ", *(get(words, start + k) for k in range(shingle_words)))
        ),
    )
    hashed = documents.select(
        "doc_id", row_key(), split_words(fold_case(text_or_empty())).alias("words")
    ).select("doc_id", ROW_KEY, when(size(words) > 0, hashes).alias("hashes"))
    return map_column(
        hashed, "hashes", "fingerprint long", _compute_simhash_batch, size=1 << 18
    )


def _compute_simhash_batch(batch: pa.RecordBatch) -> dict:
    """Compute each text's SimHash, deriving the per-bit votes from a histogram of each hash byte."""
    hashes, offsets = flatten_list_array(batch["hashes"])
    counts = np.diff(offsets)
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    votes = [
        np.bincount(bin_offsets + byte, minlength=len(counts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > counts[:, None]
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view(np.int64)
        .ravel()
    }


def build_covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Build masks extending `base_mask` such that any `max_distance` free bits are all unset in at least one mask.

    Each free bit (one not in `base_mask`) is assigned a non-zero vector of `max_distance + 1` bits, and the mask for
    a vector v contains the bits whose vectors have an odd dot product with v. `max_distance` vectors cannot span the
    space, so some v is orthogonal to all of them. Unit vectors are assigned first so that every mask includes at
    least one free bit.
    """
    vectors = sorted(range(1, 2 << max_distance), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1]
    # The top bit has a negative weight (two's complement), so the masks are signed 64-bit integers.
    weights = [
        *(1 << bit for bit in range(FINGERPRINT_BITS - 1)),
        -1 << FINGERPRINT_BITS - 1,
    ]
    return [
        base_mask
        + sum(
            weights[bit]
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    ]


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return edges that produce the same connected components as all fingerprint pairs within `max_distance`.

    Any such pair is equal under at least one mask, and therefore shares a bucket. Members of a bucket larger than
    `max_bucket` differ only outside its mask, so it is split again with covering masks over those bits until no
    bucket is oversized. Each task then compares within buckets and emits a spanning forest instead of every pair.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must not be negative, and max_bucket must be at least 2 ** max_distance"
        )
    pending, masks, buckets = (
        distinct_fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        masks_json = json.dumps(
            {mask: build_covering_masks(max_distance, mask) for mask in masks}
        )
        refined_masks = from_json(lit(masks_json), "map<string, array<long>>")[
            col("mask").cast("string")
        ]
        members = pending.select("fingerprint", explode(refined_masks).alias("mask"))
        members = members.withColumn("bucket", expr("fingerprint & mask"))
        candidate_buckets = (
            members.groupBy("mask", "bucket").count().filter("count > 1")
        )
        is_oversized = col("count") > max_bucket
        members, metrics = write_table(
            lookup_join(members, candidate_buckets, ["mask", "bucket"], "inner"),
            new_scratch_path(distinct_fingerprints.sparkSession),
            masks=collect_set(when(is_oversized, col("mask"))),
        )
        small_buckets = members.filter(~is_oversized).groupBy("mask", "bucket")
        buckets.append(
            small_buckets.agg(collect_list("fingerprint").alias("members")).select(
                "members"
            )
        )
        pending, masks = (
            members.filter(is_oversized).select("fingerprint", "mask").distinct(),
            metrics["masks"],
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "members", _FINGERPRINTS_PER_SLICE):
            yield _build_spanning_edges(
                *flatten_list_array(batch["members"]), max_distance
            )

    return reduce(DataFrame.unionByName, buckets).mapInArrow(
        build_edges, "fingerprint long, linked_to long"
    )


def _build_spanning_edges(
    members: np.ndarray, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one in its connected component within these buckets."""
    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    indices, gap = np.arange(len(members)), 1
    while len(indices := indices[indices + gap < bucket_ends[indices]]):
        matches = indices[
            np.bitwise_count(
                (members[indices] ^ members[indices + gap]).view(np.uint64)
            )
            <= max_distance
        ]
        roots = _union_components(roots, node_ids[matches], node_ids[matches + gap])
        gap += 1
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"fingerprint": nodes[is_non_root], "linked_to": nodes[roots[is_non_root]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
