"""Detect periodic runs of repeated words, such as those produced by looping generators and broken crawls.

A run with period q contains a full aligned block of width b, the power of two with b <= q < 2b, and the same block again
q words later. The index is therefore queried for each aligned block's occurrences between b and 2b words ahead. These
form an arithmetic progression whose first two terms give a few candidate periods, each extended in both directions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from perdure.llm.batches import (
    EncodedWords,
    range_coverage_mask,
    map_column,
    build_list_array,
)
from perdure.llm.documents import text_or_empty
from perdure.llm.text_index import TextIndex

RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"

# Small enough that the index for one slice of text fits in the CPU cache.
_SLICE_BYTES = 1 << 19


def collapse_periodic_runs(
    documents: DataFrame, *, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Find all periodic runs in each text and collapse each run to its first period.

    A run is a maximal span of at least `min_length` words that repeats its smallest period at least `min_repeats` times.
    Runs may overlap or nest; a word is removed if it falls after the first period of any run.
    No shuffle is needed, and a text of n words uses O(n log n) memory regardless of its content.

    Returns the documents with `text` set to the remaining words joined by single spaces, and with `runs` (`start`,
    `length` and `period` in words, sorted by start and then period), replacing any column of that name. A null or blank
    text becomes empty and has no runs. Long texts are indexed in full. Rows are processed independently of each other
    and of their ids, so duplicate rows get identical results. Empty input gives empty output.
    """
    if min_repeats < 3:
        raise ValueError(
            f"min_repeats must be at least 3, not {min_repeats}: a shorter run may hold no aligned block"
        )

    def collapse_batch(batch: pa.RecordBatch) -> dict:
        words = EncodedWords.split(batch["text"])
        row_indices = words.owners
        # Give each text a disjoint symbol range so that matches cannot cross text boundaries.
        starts, ends, periods = find_runs(
            row_indices * len(words.distinct) + words.codes, min_length, min_repeats
        )
        runs = pa.StructArray.from_arrays(
            [starts - words.offsets[row_indices[starts]], ends - starts, periods],
            ["start", "length", "period"],
        )
        return {
            "text": words.joined(
                ~range_coverage_mask(starts + periods, ends, len(row_indices))
            ),
            "runs": build_list_array(runs, np.searchsorted(starts, words.offsets)),
        }

    texts = documents.withColumn("text", text_or_empty())
    return map_column(
        texts, "text", f"text string, runs {RUNS_SCHEMA}", collapse_batch, _SLICE_BYTES
    )


def find_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Return the starts, ends and periods of all runs in non-negative `symbols`, sorted by start and then period."""
    index = TextIndex(symbols)
    runs_by_level = [np.zeros((3, 0), np.int64)]
    for level in range(index.levels):
        blocks, periods = _find_candidate_periods(
            index, level, index.aligned_blocks(level, min_repeats - 1)
        )
        starts = blocks - index.match_before(blocks, blocks + periods)
        ends = blocks + periods + index.match_after(blocks, blocks + periods)
        is_run = ends - starts >= np.maximum(min_length, min_repeats * periods)
        runs_by_level.append(np.stack([starts, ends, periods])[:, is_run])
    runs = np.concatenate(runs_by_level, axis=1)
    # Deduplicate by span, keeping the smallest period: many blocks find the same run, some at a multiple of its period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_candidate_periods(
    index: TextIndex, level: int, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return block positions paired with candidate periods in [width, 2 * width), where width is the block width."""
    width = 1 << level
    first_matches = index.next_occurrence(
        level, blocks, blocks + width, blocks + 2 * width
    )
    blocks, first_matches = (
        blocks[first_matches >= 0],
        first_matches[first_matches >= 0],
    )
    second_matches = index.next_occurrence(
        level, blocks, first_matches + 1, blocks + 2 * width
    )
    periodic_blocks, first, second = (
        positions[second_matches >= 0]
        for positions in (blocks, first_matches, second_matches)
    )
    # Overlapping occurrences mean that the block itself has period `step`. A run with a longer period must align the
    # positions where that periodicity breaks, so only two more terms of the progression need to be checked.
    step = second - first
    end_aligned = (
        first
        + index.match_after(first, second)
        - index.match_after(periodic_blocks, periodic_blocks + step)
    )
    start_aligned = (
        first
        - index.match_before(first, second)
        + index.match_before(periodic_blocks, periodic_blocks + step)
    )
    blocks = np.concatenate([blocks, periodic_blocks, periodic_blocks, periodic_blocks])
    occurrences = np.concatenate([first_matches, second, end_aligned, start_aligned])
    in_range = (occurrences >= blocks + width) & (
        occurrences < np.minimum(blocks + 2 * width, index.size)
    )
    return blocks[in_range], (occurrences - blocks)[in_range]
