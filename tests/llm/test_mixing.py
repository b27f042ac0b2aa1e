import math
from collections import Counter

import pytest

from perdure.llm.mixing import mix_sources
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_multiset,
    create_corpus_df,
    split_words,
)

pytestmark = pytest.mark.independent

SOURCES = ["big"] * 12 + ["mid"] * 4 + ["other"] * 3 + [None]
ROWS = [
    (n, "word " * (n * 37 % 90), "en", "tiny" if n == 7 else SOURCES[n % 20])
    for n in range(300)
]


def compute_expected_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = sizes.total() - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_targets = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not capped_targets:
            return sizes, targets | shares
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


@pytest.mark.parametrize("rows", [ROWS, EDGE_CASE_ROWS], ids=["plain", "odd"])
def test_each_source_meets_its_target_word_count(spark, rows):
    sizes, targets = compute_expected_targets(rows)
    actual = (
        mix_sources(create_corpus_df(spark, rows), (1, 2, 3), block_words=50)
        .taken()
        .collect()
    )
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= min(math.ceil(epochs), 3) * row.size
        )
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in actual if row.source == source) - target)
            <= 0.5
        )


def test_schedule_is_balanced_at_every_prefix_and_independent_of_row_order(spark):
    columns = (
        "slot",
        "slot_offset",
        "source",
        "row_key.doc_id",
        "first_word",
        "n_words",
    )
    plans = [
        mix_sources(create_corpus_df(spark, rows), (1, 2, 3), block_words=20)
        for rows in (ROWS, ROWS[::-1])
    ]
    segments, reversed_input_segments = (
        sorted(collect_row_multiset(plan.schedule, *columns).elements())
        for plan in plans
    )
    assert segments == reversed_input_segments

    block_sizes = Counter()
    for slot, offset, source, _, _, n_words in segments:
        assert offset == block_sizes[slot, source]
        block_sizes[slot, source] += n_words
    block_counts = Counter(source for _, source in block_sizes)
    assert sum(size != 20 for size in block_sizes.values()) <= len(block_counts)
    running_counts = Counter()
    for _, source in block_sizes:
        running_counts[source] += 1
        assert all(
            abs(
                running_counts[s]
                - running_counts.total() * block_counts[s] / len(block_sizes)
            )
            < 5
            for s in block_counts
        )


def test_slots_are_assigned_to_sources_by_van_der_corput_sequence(spark):
    _, targets = compute_expected_targets(ROWS)
    sorted_sources = sorted(targets, key=lambda source: (source is None, source))
    grid = [
        source
        for source in sorted_sources
        for _ in range(math.ceil(round(targets[source]) / 20))
    ]
    bits = (len(grid) - 1).bit_length()
    expected = set()
    block_counts = Counter()
    for slot in range(2**bits):
        if (point := int(f"{slot:0{bits}b}"[::-1], 2)) < len(grid):
            expected.add((slot, grid[point], block_counts[grid[point]]))
            block_counts[grid[point]] += 1
    plan = mix_sources(create_corpus_df(spark, ROWS), (1, 2, 3), block_words=20)
    segments = plan.schedule.orderBy("slot", ascending=False).collect()
    assert {
        (segment.slot, segment.source, segment.block) for segment in segments
    } == expected
    first_slots = dict.fromkeys(range(len(ROWS))) | {
        segment.row_key.doc_id: segment.slot for segment in segments
    }
    assert dict(plan.taken().select("doc_id", "first_slot").collect()) == first_slots


def test_named_weights_upsample_and_downsample_whole_documents(spark):
    rows = [
        (n, "five words in a text", "en", source)
        for n, source in enumerate(["a"] * 8 + ["b", "b", None, None])
    ]
    documents_df = create_corpus_df(spark, rows)
    mixed_df = mix_sources(documents_df, {"a": 1, None: 1}).whole_documents(
        documents_df
    )
    assert mixed_df.columns == documents_df.columns
    copy_counts = collect_row_multiset(mixed_df, "source", "doc_id")
    assert Counter((source, count) for (source, _), count in copy_counts.items()) == {
        ("a", 1): 6,
        (None, 3): 2,
    }


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mix_sources(create_corpus_df(spark, ROWS), (1, -1))
