import math
import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from perdure.llm.batches import EncodedWords
from perdure.llm.documents import read_table
from perdure.llm.quality import (
    PartitionConfig,
    QualityRules,
    assess_quality,
    drop_low_quality,
    hash_word_shapes,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_multiset,
    create_corpus_df,
    generate_text,
    rows_in,
    split_words,
)

pytestmark = pytest.mark.independent

TEXTS = [generate_text(n, 150) for n in range(40)] + [""]
PERPLEXITY_COLUMNS = [
    prefix + name
    for name in ("perplexity", "shape_perplexity")
    for prefix in ("", "min_", "max_")
]
BEGIN, END = " begin", " end"


def shapes(text):
    encoded = EncodedWords.split(pa.array([text]))
    return hash_word_shapes(encoded)[encoded.codes].tolist()


def extract_ngrams(sequence, order):
    padded = [*[BEGIN] * (order - 1), *sequence, END]
    return list(zip(*(padded[k:] for k in range(order))))


class ReferenceKneserNey:
    """Dictionary-based Kneser-Ney model. Reuses the discounts and vocabulary size of the `whole` model, if given."""

    def __init__(self, sequences, order, whole=None):
        self.counts = {
            order: Counter(
                ngram
                for sequence in sequences
                for ngram in extract_ngrams(sequence, order)
            )
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.followers, self.discounts, self.symbols = (
            defaultdict(Counter),
            {},
            len(self.counts[1]) + 1,
        )
        for length, ngram_counts in self.counts.items():
            n = Counter(ngram_counts.values())
            for k in (1, 2, 3):
                estimate = (
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    if n[k] and n[1]
                    else 0
                )
                self.discounts[length, k] = estimate if 0 < estimate < k else k / 2
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][count] += 1
        if whole:
            self.discounts = whole.discounts
            self.symbols = whole.symbols

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / self.symbols
        )
        if not (count_histogram := self.followers[ngram[:-1]].items()):
            return lower_order_prob
        count = self.counts[len(ngram)][ngram]
        backoff_mass = sum(
            self.discounts[len(ngram), min(c, 3)] * n for c, n in count_histogram
        )
        discounted_count = count - self.discounts.get((len(ngram), min(count, 3)), 0)
        return (discounted_count + backoff_mass * lower_order_prob) / sum(
            c * n for c, n in count_histogram
        )

    def surprisals(self, sequence, backoff_steps=0):
        return [
            -math.log(self.probability(ngram[backoff_steps:]))
            for ngram in extract_ngrams(sequence, len(self.counts))
        ]


def fit_leave_one_out_models(sequences, order):
    """Return one model per sequence, each fitted on all the other sequences."""
    full_model = ReferenceKneserNey(sequences, order)
    return [
        ReferenceKneserNey(sequences[:n] + sequences[n + 1 :], order, full_model)
        for n in range(len(sequences))
    ]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey(list(map(split_words, TEXTS)), 3)
    for context in [(BEGIN, BEGIN), ("enb", "enb"), ("enb", "enc"), ("never", "seen")]:
        outcomes = [*model.counts[1], ("unseen",)]
        assert sum(
            model.probability(context + outcome) for outcome in outcomes
        ) == pytest.approx(1)


def test_perplexities_match_leave_one_out_reference_models(spark):
    held_out = [generate_text(100, 300), generate_text(101, 80, "de"), TEXTS[0]]
    documents_df = create_corpus_df(
        spark,
        [*enumerate(TEXTS + held_out), (-1, generate_text(0, 500), "another language")],
    )
    assessed = assess_quality(
        documents_df, QualityRules(word_order=3), learn_from=col("doc_id") < len(TEXTS)
    )
    assessed = assessed.filter("doc_id >= 0").orderBy("doc_id").collect()
    for column, tokenize in (("perplexity", split_words), ("shape_perplexity", shapes)):
        train_sequences = list(map(tokenize, TEXTS))
        models = fit_leave_one_out_models(train_sequences, 3) + [
            ReferenceKneserNey(train_sequences, 3)
        ] * len(held_out)
        expected = [
            math.exp(np.mean(model.surprisals(tokenize(text))))
            for model, text in zip(models, TEXTS + held_out)
        ]
        assert [row[column] for row in assessed] == pytest.approx(expected)


def test_results_are_independent_of_partition_config(spark):
    rows = [
        *enumerate(TEXTS),
        (97, TEXTS[3]),
        (98, generate_text(1, 90), None),
        (99, generate_text(0, 500, "de"), "de"),
    ]
    documents_df = create_corpus_df(spark, rows)
    columns = ("doc_id", "kept", *PERPLEXITY_COLUMNS)
    partitioned_df = assess_quality(
        documents_df,
        layout=PartitionConfig(chunk_bytes=1_500, bucket_words=1_000, passes=3),
    )
    assert collect_row_multiset(partitioned_df, *columns) == collect_row_multiset(
        assess_quality(documents_df.repartition(1)), *columns
    )


def compute_base_metrics(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_reference(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "a ", "b\n", "<é>\t", "\n", " "]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(fragments, k=n))) for n in range(120)),
        (300, "x " * 9),
    ]
    assessed_df = assess_quality(create_corpus_df(spark, rows))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_row_multiset(assessed_df, "doc_id", *columns) == Counter(
        (row[0], *compute_base_metrics(row[1])) for row in rows
    )
    assert assessed_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_drops_word_and_shape_perplexity_outliers_and_keeps_duplicated_prose(spark):
    clean = [
        (n, generate_text(n, 40 + n % 200, lang), lang)
        for n, lang in enumerate(["en", "de"] * 300)
    ]
    duplicates = [(1000 + n, generate_text(999, 200), "en") for n in range(30)]
    item_lists = [
        (2000 + n, " | ".join(f"Item{n}x{k}" for k in range(80)), "en")
        for n in range(5)
    ]
    wrong_language = [(3000, generate_text(998, 200, "de"), "en")]
    documents_df = create_corpus_df(
        spark, clean + duplicates + item_lists + wrong_language
    )
    filtered_df = drop_low_quality(documents_df, learn_from=col("doc_id") < 3000)
    assert filtered_df.columns == documents_df.columns
    assert collect_row_multiset(filtered_df, "doc_id") == Counter(
        row[:1] for row in clean + duplicates
    )


@pytest.mark.parametrize("copies", [153, 1_224], ids=["a third", "four fifths"])
def test_duplicates_do_not_affect_perplexities_or_thresholds(spark, copies):
    clean = [(n, generate_text(n, 40 + n % 200)) for n in range(301)]
    item_lists = [
        (2000 + n, " | ".join(f"Item{n}x{k}" for k in range(80))) for n in range(5)
    ]
    duplicates = [(3000 + n, clean[150][1]) for n in range(copies)]
    baseline_df, with_duplicates_df = (
        assess_quality(create_corpus_df(spark, clean + item_lists + extra_rows))
        for extra_rows in ([], duplicates)
    )
    assert collect_row_multiset(with_duplicates_df, "doc_id", "kept") == Counter(
        (row[0], row not in item_lists) for row in clean + item_lists + duplicates
    )
    assert set(collect_row_multiset(with_duplicates_df, *PERPLEXITY_COLUMNS)) == set(
        collect_row_multiset(baseline_df, *PERPLEXITY_COLUMNS)
    )


def test_filter_decisions_agree_with_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    assessed_df = assess_quality(read_table(spark, data_dir)).filter("NOT base_failed")
    confusion_matrix = collect_row_multiset(
        assessed_df.join(read_table(spark, data_dir, "labels"), "doc_id"),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 2 * confusion_matrix[0, True]


def randomize_letters(text, rng):
    """Deliberately corrupt the text by replacing each ASCII letter with a random letter of the same case."""
    return re.sub(
        "[A-Za-z]",
        lambda match: rng.choice(
            ascii_lowercase if match[0].islower() else ascii_uppercase
        ),
        text,
    )


def test_drops_gibberish_and_stays_accurate_when_a_third_of_rows_are_near_duplicates(
    spark, data_root
):
    rows = rows_in(data_root / "sf0.01")
    rng = random.Random(5)
    labels = dict(
        read_table(spark, data_root / "sf0.01", "labels")
        .select("doc_id", "quality")
        .collect()
    )
    clean = [
        text
        for doc_id, text, lang, _ in rows
        if lang == "en" and labels.get(doc_id) == 1 and len(split_words(text)) > 100
    ]
    gibberish = [
        (-1 - n, randomize_letters(text, rng)) for n, text in enumerate(clean[:20])
    ]
    near_duplicates = [(-100 - n, f"{clean[20]} {n}") for n in range(len(rows) // 2)]
    assessed_df = assess_quality(
        create_corpus_df(spark, rows + gibberish + near_duplicates)
    ).filter("NOT base_failed AND lang = 'en'")
    is_kept = dict(assessed_df.select("doc_id", "kept").collect())
    assert not any(is_kept[doc_id] for doc_id, _ in gibberish) and all(
        is_kept[doc_id] for doc_id, _ in near_duplicates
    )
    confusion_matrix = Counter(
        (labels[doc_id], is_kept[doc_id]) for doc_id in is_kept if doc_id in labels
    )
    assert (
        confusion_matrix[0, False] >= 10 * confusion_matrix[0, True]
        and confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    )


def test_drops_scrambled_rare_words_and_keyword_stuffing(spark):
    # All 2,000 words have the same frequency and shape, and each has three possible successors.
    rng = random.Random(7)
    vocabulary = [f"w{n:04}x" for n in range(2_000)]

    def generate_random_walk(index):
        return [
            vocabulary[index := (7 * index + rng.randrange(3)) % len(vocabulary)]
            for _ in range(120)
        ]

    ordered = [(n, " ".join(generate_random_walk(n))) for n in range(300)]
    scrambled = [
        (-1 - n, " ".join(rng.sample(generate_random_walk(n), 120))) for n in range(5)
    ]
    german = [(1000 + n, generate_text(n, 120, "de"), "de") for n in range(100)]
    keyword_stuffed = [
        (
            -10,
            " ".join(rng.choices(["deb", "dec", "ded", "debaa"], [8, 4, 3, 2], k=60)),
            "de",
        )
    ]
    assessed = assess_quality(
        create_corpus_df(spark, ordered + scrambled + german + keyword_stuffed)
    ).collect()
    assert all(
        row.kept == (row.doc_id >= 0) and not row.base_failed for row in assessed
    )
    assert {row.doc_id for row in assessed if row.perplexity > row.max_perplexity} == {
        doc_id for doc_id, _ in scrambled
    }
    assert {row.doc_id for row in assessed if row.perplexity < row.min_perplexity} == {
        -10
    }


def test_filter_decisions_match_reference_across_language_sample_sizes(spark):
    sizes = {"en": 60, "de": 9, "fr": 8, "it": 2, "es": 0}
    rng = random.Random(6)
    rows = [
        (generate_text(n, 60 + 3 * n, lang), lang)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    rows += [(" | ".join(f"Item{lang}{k}" for k in range(80)), lang) for lang in sizes]
    rows += [(randomize_letters(generate_text(99, 150), rng), "en")]
    ids_by_lang = {
        lang: [n for n, row in enumerate(rows) if row[1] == lang] for lang in sizes
    }

    def compute_deviations(tokenize, order, backoff_steps, min_ratio):
        surprisals_by_id, lang_stats = {}, {}
        for lang, doc_ids in ids_by_lang.items():
            sequences = [tokenize(rows[n][0]) for n in doc_ids]
            for n, sequence, model in zip(
                doc_ids, sequences, fit_leave_one_out_models(sequences, order)
            ):
                surprisals_by_id[n] = model.surprisals(sequence, backoff_steps)
            q1, median, q3 = np.percentile(
                [round(np.mean(surprisals_by_id[n]), 2) for n in doc_ids], [25, 50, 75]
            )
            variance = np.median(
                [round(np.var(surprisals_by_id[n]), 1) for n in doc_ids]
            )
            lang_stats[lang] = median, np.array([(q3 - q1) / 1.349, variance])
        pooled_stats = sum(
            len(doc_ids) * lang_stats[lang][1] for lang, doc_ids in ids_by_lang.items()
        ) / len(rows)
        for n, (_, lang) in enumerate(rows):
            robust_std, variance = (
                len(ids_by_lang[lang]) * lang_stats[lang][1] + 10 * pooled_stats
            ) / (len(ids_by_lang[lang]) + 10)
            margin = max(
                4 * math.sqrt(robust_std**2 + variance / len(surprisals_by_id[n])),
                math.log(min_ratio),
            )
            yield (np.mean(surprisals_by_id[n]) - lang_stats[lang][0]) / margin

    deviations = zip(
        compute_deviations(split_words, 2, 0, 4),
        compute_deviations(split_words, 2, 1, 4),
        compute_deviations(shapes, 3, 0, 2),
    )
    expected = [
        bigram <= 1 and max(bigram, unigram) >= -1 and abs(shape) <= 1
        for bigram, unigram, shape in deviations
    ]
    assessed_df = assess_quality(
        create_corpus_df(spark, [(n, *row) for n, row in enumerate(rows)])
    )
    assert [row.kept for row in assessed_df.orderBy("doc_id").collect()] == expected
    # The item list is dropped whether its language has ten documents or nine. The gibberish is dropped too.
    assert all(expected[:-6]) and not any(expected[-6:-3]) and not expected[-1]
