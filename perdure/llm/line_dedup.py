"""Boilerplate removal by line-level deduplication: a line shared by several documents is kept in only one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
)

from perdure.llm.documents import (
    ROW_KEY,
    WHITE_SPACE,
    join_annotations,
    fold_case,
    row_key,
    text_or_empty,
)
from perdure.operators.joins import lookup_join
from perdure.sources.storage import materialize

_HASH_BYTES = 16


def drop_repeated_lines(
    documents: DataFrame, *, min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """Deduplicate lines found in at least `min_documents` documents, keeping them in the one with the smallest id.

    Lines are compared by a 128-bit hash after trimming whitespace and lower-casing A-Z. Lines shorter than
    `min_length` code points are always kept. Finding duplicates shuffles only hashes and positions; the texts are
    shuffled once, to remove the lines.

    Returns the documents with the remaining lines as `text`, plus `n_lines` (before dropping) and `n_dropped`, which
    overwrite any existing columns with those names. A null text counts as one empty line and is returned as an empty
    string, as is a text whose lines are all dropped. Very long texts are processed in full. Rows with the same id count
    as one document. Rows with a null id do not count toward `min_documents`, but lines duplicated across other
    documents are still removed from them. Empty input returns no rows.
    """
    lines = split(text_or_empty(), "\n")
    trimmed = btrim(col("line"), lit(WHITE_SPACE))
    line_hash = substring(unhex(sha2(fold_case(trimmed), 256)), 1, _HASH_BYTES)
    line_hashes_df = materialize(
        documents.select(row_key(), "text")
        .select(ROW_KEY, posexplode(lines).alias("position", "line"))
        .filter(length(trimmed) >= min_length)
        .select(ROW_KEY, "position", line_hash.alias("hash"))
    )
    doc_id = col(f"{ROW_KEY}.doc_id")
    duplicate_hashes_df = (
        line_hashes_df.groupBy("hash")
        .agg(count_distinct(doc_id).alias("documents"), F.min(doc_id).alias("owner"))
        .filter(col("documents") >= min_documents)
    )
    dropped_positions_df = (
        lookup_join(line_hashes_df, duplicate_hashes_df, "hash", "inner")
        .filter(~doc_id.eqNullSafe(col("owner")))
        .groupBy(ROW_KEY)
        .agg(collect_set("position").alias("n_dropped"))
    )

    # `n_lines` and `n_dropped` temporarily hold arrays; the final step replaces them with their sizes.
    annotated_df = join_annotations(documents, dropped_positions_df).withColumns(
        {
            "n_lines": lines,
            "n_dropped": coalesce("n_dropped", array().cast("array<int>")),
        }
    )
    remaining_positions = array_except(
        sequence(lit(0), size("n_lines") - 1), "n_dropped"
    )
    return annotated_df.withColumns(
        {
            "text": array_join(
                transform(
                    remaining_positions, lambda position: get("n_lines", position)
                ),
                "\n",
            ),
            "n_lines": size("n_lines").cast("long"),
            "n_dropped": size("n_dropped").cast("long"),
        }
    )
