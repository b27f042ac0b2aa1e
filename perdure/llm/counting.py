"""Corpus-wide counts, and frequency filtering to make them small enough to fit in each task's memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2

from perdure.llm.batches import EncodedWords, splitmix64, slice_batches
from perdure.llm.documents import text_or_empty

_BINS_PER_DOUBLING = 32
# Texts are near-duplicates if they match on this many MinHash values, computed over shingles of this many words.
_MIN_HASHES, _SHINGLE_WORDS = 4, 5


def minhash_cluster_keys(words: EncodedWords) -> np.ndarray:
    """Return a key per text, shared by exact duplicates and, with probability similarity ** 4, by near-duplicates."""
    hashes = words.hashes[words.codes].view(np.uint64)
    text_indices = words.owners
    shingles = hashes.copy()
    for shift in range(1, _SHINGLE_WORDS):
        # Shingles do not cross text boundaries, so the last ones in each text are shorter.
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles[:-shift] += hashes[shift:] * (
            text_indices[:-shift] == text_indices[shift:]
        )
    keys = np.zeros(len(words.counts), np.uint64)
    has_words = words.counts > 0
    shingles = splitmix64(shingles)
    for _ in range(_MIN_HASHES):
        shingles *= np.uint64(0xD1342543DE82EF95)
        keys[has_words] = splitmix64(keys[has_words]) + np.minimum.reduceat(
            shingles, words.offsets[:-1][has_words]
        )
    return keys.view(np.int64)


def count_words(documents: DataFrame, *, fold_case: bool = False) -> DataFrame:
    """Return each distinct `word` with its `count`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = EncodedWords.split(
                pc.ascii_lower(batch["text"]) if fold_case else batch["text"]
            )
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )

    partial_counts = documents.select(text_or_empty()).mapInArrow(
        count_batches, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def filter_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `count`. Rows with equal counts are kept or dropped together.

    The cutoff comes from a log-scale histogram, which avoids a global sort and lets each task see only its own rows.
    """
    bucket = floor(log2("count") * _BINS_PER_DOUBLING)
    for bucket_id, row_count in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= row_count
        if limit < 0:
            return counts.filter(bucket > bucket_id)
    return counts
