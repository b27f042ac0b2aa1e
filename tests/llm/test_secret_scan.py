"""All keys and passwords in this module are synthetic test data."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyspark
import pytest

from perdure.llm.secret_scan import (
    ENCODINGS,
    run_randomness_tests,
    scan_secrets,
    find_secret_spans,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df

pytestmark = pytest.mark.independent

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NON_RANDOM_TOKENS = [
    "AbstractSingletonProxyFactoryBean",
    "Donaudampfschifffahrtsgesellschaft",
    "internationalizations",
    "usr/local/share/applications/editor",
    "this_is_a_rather_long_variable_name",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "00000000000000000000000a",
    "0f0f0f0f0f0f0f0f0f0f0f",
    "12345678901234567890123",
]


def find_base_spans(text):
    assignment_regex = re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII)
    rules = [
        ("assign", assignment_regex, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_pattern_spans_match_regex_reference(spark):
    rng = random.Random(7)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "Passwd'",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "ABCD2345", "0123456789ab", "x"]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(fragments, k=150))) for n in range(200)),
    ]
    rows += [rows[-1], (None, "token=token = abcdef"), (900, "secret=abcdef " * 5_000)]
    results = scan_secrets(create_corpus_df(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, tuple(tuple(span) for span in row.spans if span.kind != "random"))
        for row in results
    )
    assert actual == Counter((row[0], find_base_spans(row[1])) for row in rows)
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_keys_in_every_encoding_and_ignores_non_random_tokens(spark):
    rng = random.Random(8)
    alphabets = ["".join(char_classes) for char_classes in ENCODINGS.values()]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in [28, 40, 64, 200] * 25
    ]
    tokens = keys + NON_RANDOM_TOKENS * 30
    spans_df = find_secret_spans(
        create_corpus_df(spark, [(n, f"é {token}.") for n, token in enumerate(tokens)])
    )
    detected = {
        row.row_key.doc_id: (row.start, row.end)
        for row in spans_df.filter("kind = 'random'").collect()
    }
    assert all(span == (2, 2 + len(tokens[n])) for n, span in detected.items())
    assert {tokens[n] for n in detected if n >= len(keys)} == set()
    assert len(detected) >= 0.97 * len(keys)


@pytest.mark.parametrize("encoding", ["base62", "base64", "base64url"])
def test_detects_random_keys_in_path_matching_no_encoding(spark, encoding):
    rng = random.Random(10)
    keys = [
        "".join(rng.choices("".join(ENCODINGS[encoding]), k=40)) for _ in range(100)
    ]
    paths = [
        f"é https://example.com/my-app/{token}/user_files/{token}."
        for token in keys + NON_RANDOM_TOKENS * 10
    ]
    spans_by_doc = {
        row.doc_id: row.spans
        for row in scan_secrets(create_corpus_df(spark, enumerate(paths))).collect()
    }
    detected = [
        [(span.start, span.end) for span in spans_by_doc[n] if span.kind == "random"]
        for n in range(len(paths))
    ]
    assert detected[: len(keys)].count([(29, 69), (81, 121)]) >= 0.9 * len(keys)
    assert sum(
        len(doc_spans) == 2 for doc_spans in detected[: len(keys)]
    ) >= 0.97 * len(keys)
    assert not any(detected[len(keys) :])


def test_each_randomness_test_is_calibrated_and_rejects_its_target_pattern(spark):
    rng = random.Random(9)
    alphabet = "".join(ENCODINGS["base62"])
    patterns = {"p_symbols": "aB3cD" * 12, "p_classes": alphabet[25:52]}
    patterns |= {"p_runs": "08192a3b4c5d6e7f" * 2, "p_serial": alphabet}
    tokens = [
        *patterns.values(),
        *("".join(rng.choices(alphabet, k=120)) for _ in range(1_000)),
    ]
    results = {
        row.token: row
        for row in run_randomness_tests(
            spark.createDataFrame(pa.table({"token": tokens}))
        ).collect()
    }
    for column, token in patterns.items():
        assert results[token][column] < 1e-4
        assert (
            0.06
            < sum(results[token][column] < 0.1 for token in tokens[4:]) / 1_000
            < 0.14
        )


def collect_scan_results(spark, texts):
    spans_df = find_secret_spans(create_corpus_df(spark, enumerate(texts))).filter(
        "kind = 'random'"
    )
    return {row.row_key.doc_id: row for row in spans_df.collect()}


def test_detects_keys_after_prefix_and_in_url_and_ignores_real_identifiers(spark):
    rng = random.Random(11)
    keys = [
        "".join(rng.choices("".join(ENCODINGS["base62"]), k=32)) for _ in range(200)
    ]
    templates = (
        "production_service_account_{}",
        "example.com/services/webhooks/incoming/{}/messages/latest",
    )
    texts = [template.format(key) for template in templates for key in keys]
    sources = (
        file.read_text() for file in (Path(pyspark.__file__).parent / "ml").glob("*.py")
    )
    identifiers = sorted(
        {
            name
            for source in sources
            for name in re.findall(r"(?:def|class) (\w{20,})", source)
        }
    )
    detected = collect_scan_results(spark, texts + identifiers)
    true_positives = [
        n
        for n, span in detected.items()
        if n < 400 and keys[n % 200] in texts[n][span.start : span.end]
    ]
    assert (
        sum(n < 200 for n in true_positives) >= 194
        and sum(n >= 200 for n in true_positives) >= 194
    )
    assert len(identifiers) > 200 and sum(n >= 400 for n in detected) <= 0.01 * len(
        identifiers
    )


def compute_randomness_p_values(token):
    """Return the p-values of the four randomness tests, using the exact normal survival function."""
    char_classes = next(
        classes for classes in ENCODINGS.values() if set(token) <= set("".join(classes))
    )
    alphabet, n = "".join(char_classes), len(token)

    def normal_sf(z):
        return math.erfc(z / math.sqrt(2)) / 2

    def chi_squared_p_value(cells):
        expected = {cell: n * len(cell) / len(alphabet) for cell in cells}
        statistic = sum(
            (sum(symbol in cell for symbol in token) - e) ** 2 / e
            for cell, e in expected.items()
        )
        variance = 2 / (9 * (len(cells) - 1))
        return normal_sf(
            ((statistic / (len(cells) - 1)) ** (1 / 3) - 1 + variance)
            / math.sqrt(variance)
        )

    products = [
        a * b
        for a, b in pairwise(
            alphabet.index(symbol) - (len(alphabet) - 1) / 2 for symbol in token
        )
    ]
    runs_z = abs(2 * sum(product < 0 for product in products) - (n - 1)) / math.sqrt(
        n - 1
    )
    serial_z = abs(sum(products)) / ((len(alphabet) ** 2 - 1) / 12) / math.sqrt(n - 1)
    return [
        chi_squared_p_value(alphabet),
        chi_squared_p_value(char_classes),
        2 * normal_sf(runs_z),
        2 * normal_sf(serial_z),
    ]


def test_p_values_and_fdr_control_match_python_reference(spark):
    rng = random.Random(12)
    alphabet = "".join(ENCODINGS["base62"])
    tokens = [
        "7" + "".join(rng.choices(alphabet[n % 50 :], k=rng.randint(20, 100)))
        for n in range(600)
    ]
    results = {
        row.token: row
        for row in run_randomness_tests(
            spark.createDataFrame(pa.table({"token": tokens}))
        ).collect()
    }
    length_buckets = defaultdict(list)
    for n, token in enumerate(tokens):
        assert list(results[token][2:6]) == pytest.approx(
            compute_randomness_p_values(token), rel=0.13, abs=1e-200
        )
        # P-values are rounded up in steps of 1/50 on a log10 scale.
        rounded_p = 10 ** (
            math.ceil(50 * math.log10(max(results[token].p_value, 1e-30))) / 50
        )
        length_buckets[len(token).bit_length()].append((rounded_p, n))
    expected = set()
    for bucket in map(sorted, length_buckets.values()):
        num_rejected = max(
            (
                rank
                for rank, (p, _) in enumerate(bucket, 1)
                if p <= 0.01 * rank / len(bucket)
            ),
            default=0,
        )
        expected |= {n for _, n in bucket[num_rejected:]}
    assert (
        set(collect_scan_results(spark, tokens)) == expected
        and 100 < len(expected) < 500
    )
