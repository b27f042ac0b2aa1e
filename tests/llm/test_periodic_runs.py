import random
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from perdure.llm.periodic_runs import collapse_periodic_runs, find_runs
from perdure.llm.queries import periodic_run_report
from perdure.llm.text_index import TextIndex, WaveletTree
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_multiset,
    create_corpus_df,
    split_words,
)

pytestmark = pytest.mark.independent


def brute_force_runs(symbols, min_length=6, min_repeats=4):
    """Return each periodic run as (start, length, period), found by checking every candidate period."""
    codes = np.unique(symbols, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(codes) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_repeated_runs(words, runs):
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def build_expected_report(doc_id, words):
    runs = brute_force_runs(words)
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    texts = (
        "".join("{},{},{}\n".format(*run) for run in runs),
        collapse_repeated_runs(words, runs),
    )
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(rng, depth):
    if not depth:
        return [rng.randrange(3)]
    unit = [
        symbol
        for _ in range(rng.randint(1, 3))
        for symbol in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 9)[rng.randrange(len(unit)) : rng.randint(len(unit), 9 * len(unit))]


def detect_runs(symbols, *limits):
    starts, ends, periods = find_runs(np.array(symbols, np.int64), *limits).tolist()
    return [
        (start, end - start, period)
        for start, end, period in zip(starts, ends, periods)
    ]


def test_wavelet_tree_successor_matches_brute_force():
    values = np.random.default_rng(1).permutation(16).astype(np.int32)
    queries = [
        (start, end, lower_bound)
        for start, end, lower_bound in product(range(17), range(17), range(40))
        if start <= end
    ]
    expected = [
        min((v for v in values[start:end] if v >= lower_bound), default=-1)
        for start, end, lower_bound in queries
    ]
    assert WaveletTree(values).successor(*np.array(queries).T).tolist() == expected


def test_suffix_array_is_sorted():
    symbols = generate_nested_repeats(random.Random(5), 4)
    assert TextIndex(np.array(symbols)).suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("limits", [(6, 4), (3, 3)])
def test_runs_match_brute_force_on_nested_and_overlapping_repeats(limits):
    rng = random.Random(7)
    fibonacci, previous = [0], [1]
    while len(fibonacci) < 600:
        fibonacci, previous = fibonacci + previous, fibonacci
    padded = [
        ([0] * num_zeros + [1]) * 4 + [0] * tail_length
        for num_zeros in range(1, 20)
        for tail_length in (0, 3)
    ]
    nested = [
        generate_nested_repeats(rng, 3) + generate_nested_repeats(rng, 3)
        for _ in range(150)
    ]
    for symbols in (
        fibonacci,
        [],
        [0],
        [0] * 1_000,
        *padded,
        *(sequence[2:] for sequence in padded),
        *nested,
    ):
        assert detect_runs(symbols, *limits) == brute_force_runs(symbols, *limits)


def test_collapses_runs_in_example_text(spark):
    result_df = collapse_periodic_runs(
        create_corpus_df(
            spark, [(1, "so ha ha ha ha\nha ha  a b a b a b a b a end no no no no no")]
        )
    )
    (row,) = result_df.select("text", "runs", "`a.b`").collect()
    assert (row.text, list(map(tuple, row.runs))) == (
        "so ha a b end no no no no no",
        [(1, 6, 1), (7, 9, 2)],
    )


def test_edge_cases_match_brute_force_and_runs_do_not_span_documents(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "x x x x x") for n in range(9)),
        (200, "é " * 50_000),
    ]
    report_df = periodic_run_report(create_corpus_df(spark, rows))
    assert collect_row_multiset(report_df, *report_df.columns) == Counter(
        build_expected_report(row[0], split_words(row[1])) for row in rows
    )


def test_handles_empty_input_and_rejects_min_repeats_below_three(spark):
    assert collapse_periodic_runs(create_corpus_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least 3"):
        collapse_periodic_runs(create_corpus_df(spark, []), min_repeats=2)
