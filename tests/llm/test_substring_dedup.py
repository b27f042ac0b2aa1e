import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest

from perdure.llm import substring_dedup
from perdure.llm.queries import repeated_passage_report
from perdure.llm.substring_dedup import drop_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_multiset,
    create_corpus_df,
    generate_text,
    rows_in,
    split_words,
)

pytestmark = pytest.mark.independent


def brute_force_substring_dedup(rows, window_size):
    """Yield each row's ID, deduplicated text, word count, removed word count and removed ranges."""
    word_seqs = [tuple(split_words(row[1])) for row in rows]
    window_counts = Counter(
        words[start : start + window_size]
        for words in word_seqs
        for start in range(len(words) - window_size + 1)
    )
    for row, words in zip(rows, word_seqs):
        is_removed = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            if window_counts[words[start : start + window_size]] > 1:
                is_removed[start : start + window_size] = [True] * window_size
        removed_runs = (
            list(positions)
            for removed, positions in groupby(range(len(words)), is_removed.__getitem__)
            if removed
        )
        deduped_text = " ".join(
            word for word, removed in zip(words, is_removed) if not removed
        )
        yield row[0], deduped_text, len(words), sum(is_removed), tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        )


def collect_dedup_results(spark, rows, **options):
    deduped_df = drop_repeated_passages(create_corpus_df(spark, rows), **options)
    result_df = deduped_df.select("doc_id", "text", "n_words", "n_removed", "removed")
    return Counter(
        (*row[:4], tuple(map(tuple, row.removed))) for row in result_df.collect()
    )


def test_removes_all_copies_of_passages_at_least_one_window_long(spark):
    def make_passage(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    long = make_passage("long", 35)
    short = make_passage("short", 34)
    rows = [
        (1, f"a {long} b {short} c"),
        (2, f"d {short} e\n{long.replace(' ', '  ')}"),
        (3, long.upper()),
    ]
    assert collect_dedup_results(spark, rows) == Counter(
        [
            (1, f"a b {short} c", 72, 35, ((1, 36),)),
            (2, f"d {short} e", 71, 35, ((36, 71),)),
            (*rows[2], 35, 0, ()),
        ]
    )


@pytest.mark.parametrize(
    "options",
    [
        {"window": 1},
        {"window": 3, "first_length": 1, "passes": 1},
        {
            "window": 13,
            "first_length": 1,
            "passes": 3,
            "chunk_places": 300,
            "bucket_windows": 5_000,
        },
        {"window": 35},
    ],
    ids=lambda options: str(options["window"]),
)
def test_edge_cases_match_brute_force_across_window_sizes_and_partitioning(
    spark, options
):
    rng = random.Random(3)
    two_symbol_rows = [
        (100 + n, " ".join(rng.choices("HT", k=rng.randrange(90)))) for n in range(60)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *two_symbol_rows,
        (200, "again " * 36),
        (201, "once " * 35),
        *[(202, generate_text(1, 80))] * 2,
    ]
    assert collect_dedup_results(spark, rows, **options) == Counter(
        brute_force_substring_dedup(rows, options["window"])
    )


def test_passage_repeated_in_every_chunk_is_deduplicated_in_batches(spark):
    rows = [(n, f"own{n} {generate_text(2, 40)} own{n}") for n in range(30)]
    actual = collect_dedup_results(
        spark, rows, passes=1, chunk_places=1, bucket_windows=200
    )
    assert actual == Counter(brute_force_substring_dedup(rows, 35))


def test_chunk_routes_frequent_window_to_its_bucket_once():
    windows = np.array(
        [(7 << 16, position) for position in range(1_000)],
        substring_dedup._WINDOW_DTYPE,
    )
    packets = substring_dedup._route_to_buckets(5, windows, buckets=10).to_pylist()
    assert {
        packet["bucket"]: len(packet["windows"]) // windows.itemsize
        for packet in packets
    } == {-6: 1_000, 7: 1}


def test_prefix_doubling_stops_without_repeats_and_preserves_extra_columns(spark):
    assert collect_dedup_results(spark, []) == Counter()
    deduped_df = drop_repeated_passages(
        create_corpus_df(spark, [(1, generate_text(4, 100))])
    )
    assert collect_row_multiset(
        deduped_df, "text", "n_removed", "`a.b`", "_own_0"
    ) == Counter([(generate_text(4, 100), 0, "extra", "extra")])


def test_report_matches_brute_force_on_corpus(spark, data_root):
    expected = Counter(
        (doc_id, n_words, n_removed, sha256(text.encode()).hexdigest())
        for doc_id, text, n_words, n_removed, _ in brute_force_substring_dedup(
            rows_in(data_root / "sf0.01"), 35
        )
    )
    report_df = repeated_passage_report(spark, str(data_root / "sf0.01"))
    assert collect_row_multiset(report_df, *report_df.columns) == expected and any(
        row[2] for row in expected
    )
