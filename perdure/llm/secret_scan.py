"""Secret detection using regex patterns for known formats and statistical randomness tests for all others.

Every long token that fits an encoding is tested against the null hypothesis that its characters were drawn at random
from that encoding's alphabet. The tests reject it for words, identifiers, paths and counters, but not for keys.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    arrays_zip,
    broadcast,
    call_function,
    cbrt,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    exp,
    expm1,
    floor,
    greatest,
    inline,
    instr,
    least,
    length,
    lit,
    log10,
    log2,
    pi,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from perdure.llm.documents import ROW_KEY, row_key, text_or_empty
from perdure.sources.storage import materialize

# The pattern for each kind of span. This order breaks ties between spans with the same start.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,}",
}
MIN_ASSIGNED_LENGTH = 6

# Encodings in ascending order of alphabet size, with each alphabet split into character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "HEX": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "BASE36": (digits, ascii_uppercase),
    "base62": (ascii_uppercase, ascii_lowercase, digits),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "_-"),
}

# Paths and prefixed names are split on each pattern in turn, so a key that contains separators stays intact in one split.
_SEPARATORS = ("[+/]", "[_-]", "[+/_-]")
# Plain path words that remain on either side of a key after splitting on the other pair of separators.
_LEADING_WORDS_PATTERN = "^(?:[a-z]{2,}+[+/_-])++"
# A word delimited by separators or the ends of the token marks it as a path or a prefixed name.
_PATH_WORD_PATTERN = "(?:^|[+/_-])(?:[A-Za-z][a-z]{2,}+|[A-Z]{3,}+)(?:[+/_-]|$)"
# A camelCase or snake_case identifier, which the tests can distinguish from random only when it is long.
_ONLY_WORDS_PATTERN = "^(?:[A-Z]*+[a-z]{2,}+|[A-Z]{2,}+|[+/_-])++$"

# P-values are rounded up into log-scale bins with this many steps per decade, down to this many decades.
_STEPS_PER_DECADE = 50
_DECADES = 30


def scan_secrets(
    documents: DataFrame, *, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return `doc_id`, `row_key` and `spans` per input row. Spans are (kind, start, end), sorted by start, then kind.

    Offsets are zero-based code point positions with an exclusive end. Spans of the same kind are the leftmost
    non-overlapping matches, while spans of different kinds may overlap. Null and empty texts have no spans, and long
    texts are never truncated. Duplicate rows get identical results and count once in the statistics. Null ids are
    preserved, and empty input produces empty output.
    """
    spans = find_secret_spans(documents, false_discovery_rate=false_discovery_rate)
    kind_rank = array_position(lit(list(PATTERNS)), col("kind"))
    span = struct("kind", "start", "end").alias("span")
    sorted_spans = sort_array(
        collect_list(struct("start", kind_rank.alias("rank"), span))
    )
    spans_by_row = spans.groupBy(ROW_KEY).agg(sorted_spans["span"].alias("spans"))
    joined_df = documents.select("doc_id", row_key()).join(
        spans_by_row, ROW_KEY, "left"
    )
    return joined_df.select(
        "doc_id", coalesce("spans", array()).alias("spans"), ROW_KEY
    )


def find_secret_spans(
    documents: DataFrame, *, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return one row per span with `row_key`, `kind`, `start` and `end`, plus a random token's `encoding` and `p_value`.

    A token is reported unless the tests reject its randomness. Within each length class, the expected fraction of
    dismissed tokens that were actually random is at most `false_discovery_rate`. Paths and prefixed names are tested
    both whole and as subtokens, and tokens made up only of words are skipped. Overlapping reported tokens are merged
    into one span with the `encoding` and `p_value` of the longest. Secret values are never persisted.
    """
    is_token = col("kind") == "random"
    tested_df = run_randomness_tests(
        _add_subtokens(_find_pattern_matches(documents)).withColumn(
            "token", when(is_token, col("match"))
        )
    )
    spans = materialize(
        tested_df.select(ROW_KEY, "kind", "start", "end", "encoding", "p_value")
    )
    random_tokens = _filter_random_tokens(
        spans.filter("p_value IS NOT NULL"), false_discovery_rate
    )
    return spans.filter(~is_token).unionByName(_merge_overlapping_spans(random_tokens))


def _find_pattern_matches(documents: DataFrame) -> DataFrame:
    """Find all matches of each pattern. End offsets are the running total of gap and match lengths."""
    matches_by_kind = [
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(pattern), 0).alias("match"),
        )
        for kind, pattern in PATTERNS.items()
    ]
    gaps = coalesce(
        *(
            when(col("kind") == kind, split("text", pattern))
            for kind, pattern in PATTERNS.items()
        )
    )
    running_window = Window.partitionBy(ROW_KEY, "kind").orderBy("place")
    assigned_value = regexp_extract("match", PATTERNS["assign"], 2)
    return (
        documents.select(row_key(), text_or_empty())
        .select(ROW_KEY, "text", inline(array(*matches_by_kind)))
        .filter(size("match") > 0)
        .select(
            ROW_KEY,
            "kind",
            posexplode(arrays_zip("match", gaps.alias("gap"))).alias("place", "pair"),
        )
        .select(ROW_KEY, "kind", "place", "pair.match", length("pair.gap").alias("gap"))
        .filter("match IS NOT NULL")
        .distinct()
        .withColumn("end", F.sum(col("gap") + length("match")).over(running_window))
        .withColumn("start", col("end") - length("match"))
        .filter(
            (col("kind") != "assign") | (length(assigned_value) >= MIN_ASSIGNED_LENGTH)
        )
    )


def _add_subtokens(matches: DataFrame) -> DataFrame:
    """Add the long subtokens, with their offsets, of each token that contains a word or two encodings' separators."""
    match = col("match")
    is_token = col("kind") == "random"
    is_path = is_token & (
        match.rlike(_PATH_WORD_PATTERN)
        | match.rlike(_SEPARATORS[0]) & match.rlike(_SEPARATORS[1])
    )
    splits = array(
        array(match),
        *(when(is_path, split(match, separator)) for separator in _SEPARATORS),
    )
    running_window = Window.partitionBy(ROW_KEY, "kind", "start", "cut").orderBy(
        "place"
    )

    def strip_leading_words(subtoken: Column) -> Column:
        return when(
            col("is_cut"), regexp_replace(subtoken, _LEADING_WORDS_PATTERN, "")
        ).otherwise(subtoken)

    return (
        matches.select(
            ROW_KEY, "kind", "start", posexplode(splits).alias("cut", "parts")
        )
        .select(
            ROW_KEY, "kind", "start", "cut", posexplode("parts").alias("place", "match")
        )
        .withColumn("is_cut", col("cut") > 0)
        .withColumn(
            "end", col("start") + F.sum(length(match) + 1).over(running_window) - 1
        )
        .withColumn("match", strip_leading_words(match))
        .withColumn("start", col("end") - length(match))
        .withColumn("match", reverse(strip_leading_words(reverse(match))))
        .filter(
            ~is_token
            | match.rlike(PATTERNS["random"]) & ~match.rlike(_ONLY_WORDS_PATTERN)
        )
        .select(
            ROW_KEY, "kind", "start", (col("start") + length(match)).alias("end"), match
        )
        .distinct()
    )


def _merge_overlapping_spans(tokens: DataFrame) -> DataFrame:
    """Merge each group of overlapping tokens into one span."""
    span_window = Window.partitionBy(ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    longest = F.max(struct(col("end") - col("start"), "p_value", "encoding"))
    return (
        tokens.withColumn("is_first", col("start") >= zeroifnull(prev_max_end))
        .withColumn("group", count_if("is_first").over(span_window))
        .groupBy(ROW_KEY, "kind", "group")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            longest.alias("longest"),
        )
        .select(ROW_KEY, "kind", "start", "end", "longest.encoding", "longest.p_value")
    )


def run_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add each `token`'s `encoding`, one p-value per test, and their Sidak-corrected minimum as `p_value`.

    The encoding is the smallest one whose alphabet contains all the token's characters. A token that fits none, or
    that is all digits or all letters of one case, has no encoding and gets nulls.
    """
    token = col("token")
    n = length("token").cast("double")
    values = col("values")
    is_mixed = ~token.rlike("^([0-9]+|[a-z]+|[A-Z]+)$")
    encoding = coalesce(
        *(
            when(is_mixed & token.rlike(f"^[{''.join(classes)}]+$"), name)
            for name, classes in ENCODINGS.items()
        )
    )
    classes_by_encoding = create_map(
        *(
            lit(item)
            for name, classes in ENCODINGS.items()
            for item in (name, list(classes))
        )
    )
    alphabet_size = length("alphabet")
    # Map each character to its alphabet index, centred on zero. No value is zero, as every alphabet size is even.
    centred_values = transform(
        split(token, ""), lambda char: instr("alphabet", char) - (alphabet_size + 1) / 2
    )
    lag_products = zip_with(
        values,
        F.slice(values, 2, size(values)),
        lambda value, next_value: value * zeroifnull(next_value),
    )
    encoded_df = (
        tokens.withColumn("encoding", encoding)
        .withColumn("classes", classes_by_encoding[col("encoding")])
        .withColumn("alphabet", array_join("classes", ""))
        .withColumn("values", centred_values)
        .withColumn("products", lag_products)
    )

    def chi_squared_p_value(categories: Column) -> Column:
        def chi_squared_term(chars: Column) -> Column:
            expected = n * length(chars) / alphabet_size
            return (
                n - length(call_function("translate", token, chars, lit(""))) - expected
            ) ** 2 / expected

        return _chi_squared_tail(
            _array_sum(transform(categories, chi_squared_term)), size(categories) - 1
        )

    sign_changes = size(F.filter("products", lambda product: product < 0))
    tests = {
        "p_symbols": chi_squared_p_value(split("alphabet", "")),
        "p_classes": chi_squared_p_value(col("classes")),
        "p_runs": 2 * _normal_tail(F.abs(2 * sign_changes - (n - 1)) / sqrt(n - 1)),
        "p_serial": 2
        * _normal_tail(
            F.abs(_array_sum(col("products")))
            / ((alphabet_size**2 - 1) / 12)
            / sqrt(n - 1)
        ),
    }
    p_values = (
        when(col("encoding").isNotNull(), p).alias(name) for name, p in tests.items()
    )
    tested_df = encoded_df.select(*tokens.columns, "encoding", *p_values)
    return tested_df.withColumn("p_value", 1 - (1 - least(*tests)) ** len(tests))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normal_tail(z: Column) -> Column:
    """Return P(Z > z) using the Karagiannidis-Lioumpas approximation, which stays accurate far into the tail."""

    def tail_probability(value: Column) -> Column:
        x = greatest(F.abs(value), lit(1e-9))
        upper_tail = -expm1(-1.4 * x) * exp(-x * x / 2) / (1.135 * sqrt(2 * pi()) * x)
        return when(value >= 0, upper_tail).otherwise(1 - upper_tail)

    # Wrap z in a one-element array so it is evaluated once, although the formula references it several times.
    return transform(array(z), tail_probability)[0]


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return P(X > statistic) using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _filter_random_tokens(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Keep the tokens whose randomness is not rejected by a corpus-wide Benjamini-Hochberg procedure.

    The procedure runs separately for each power-of-two length class, because the tests have low power on short tokens
    and high power on long ones. It uses a histogram of the p-values to avoid sorting the tokens.
    """
    binned_df = tokens.withColumns(
        {
            "length_class": floor(log2(col("end") - col("start"))),
            "step": ceil(
                log10(greatest("p_value", lit(10.0**-_DECADES))) * _STEPS_PER_DECADE
            ),
        }
    )
    class_window = Window.partitionBy("length_class")
    cumulative_fraction = F.sum("count").over(class_window.orderBy("step")) / F.sum(
        "count"
    ).over(class_window)
    thresholds = (
        binned_df.groupBy("length_class", "step")
        .count()
        .withColumn(
            "rejects",
            F.pow(10.0, col("step") / _STEPS_PER_DECADE)
            <= false_discovery_rate * cumulative_fraction,
        )
        .filter("rejects")
        .groupBy("length_class")
        .agg(F.max("step").alias("last_cleared"))
    )
    # Safe to broadcast: a text has fewer than 2^31 characters, so there are at most 31 length classes.
    joined_df = binned_df.join(broadcast(thresholds), "length_class", "left")
    return joined_df.filter("last_cleared IS NULL OR step > last_cleared").select(
        tokens.columns
    )
