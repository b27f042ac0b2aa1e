"""Per-document reports that run each corpus operator on a directory of tables.

Reports contain digests instead of texts and spans, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from perdure.llm.batches import map_column, flatten_list_array
from perdure.llm.conversation_repair import COUNTS, repair_conversations
from perdure.llm.documents import ROW_KEY, fold_case, read_table, row_key, text_or_empty
from perdure.llm.exact_dedup import find_exact_duplicates
from perdure.llm.line_dedup import drop_repeated_lines
from perdure.llm.lm_scoring import score_documents
from perdure.llm.mixing import mix_sources
from perdure.llm.periodic_runs import collapse_periodic_runs
from perdure.llm.piece_model import PieceModel
from perdure.llm.quality import assess_quality
from perdure.llm.secret_scan import scan_secrets
from perdure.llm.sentence_pieces import encode_pieces
from perdure.llm.simhash import find_near_duplicates
from perdure.llm.substring_dedup import drop_repeated_passages
from perdure.llm.token_store import read_token_store, write_token_store
from perdure.llm.toxicity import fit_toxicity_chain, score_toxicity
from perdure.operators.joins import lookup_join
from perdure.sources.storage import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_report_sql(report: str) -> str:
    """Return the DuckDB query, over a `documents` view, for the report columns that can be expressed in SQL."""
    return (files("perdure.llm") / "sql" / f"{report}.sql").read_text()


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring ASCII case, and whether it survives deduplication."""
    documents = read_table(spark, data_dir)
    digests = documents.select(
        row_key(), sha2(fold_case(text_or_empty()), 256).alias("text_sha256")
    ).distinct()
    return find_exact_duplicates(documents).join(digests, ROW_KEY).drop(ROW_KEY)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over three-word shingles and its cluster at a Hamming distance of up to 2."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return clusters.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix, capped at three epochs per source."""
    return mix_sources(
        read_table(spark, data_dir), SOURCE_WEIGHTS, budget=1.0, max_epochs=3
    ).taken()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, perplexities and per-language bands, and whether it passes the filter."""
    return assess_quality(read_table(spark, data_dir)).drop(ROW_KEY)


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines each document drops as duplicates of an earlier one's, and a digest of the cleaned text."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir), min_length=10, min_documents=2
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def sentence_piece_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece ids and whether they round-trip to the original text."""
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    texts = read_table(spark, data_dir).select(
        "doc_id", sha2(text_or_empty(), 256).alias("text_sha256"), "text"
    )
    encoded = encode_pieces(texts, model, with_decoded=True)
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).select(
        "doc_id",
        size("ids").cast("long").alias("n_pieces"),
        "ids",
        "decoded_sha256",
        (col("decoded_sha256") == col("text_sha256")).alias("round_trips"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts per kind and a digest of the known-format spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_table(spark, data_dir)).select(
        *("doc_id", count_spans("assign"), count_spans("access"), count_spans("hex")),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("random"),
    )


def token_store_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus's token ids to a store, read it back, and report each document's location and checksum."""
    store_path = out_dir or new_scratch_path(spark)
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_token_store(
        read_table(spark, data_dir),
        store_path,
        tokenizer_path,
        end_id=1,
        word_by_word=True,
    )
    return map_column(
        read_token_store(spark, store_path), "ids", "ids_crc32 long", _compute_checksums
    )


def _compute_checksums(batch: pa.RecordBatch) -> dict:
    ids, offsets = flatten_list_array(batch["ids"])
    ids = ids.astype("<u4")
    return {
        "ids_crc32": np.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], np.int64
        )
    }


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability under a recurrent model and a count-based model, with a 10% holdout."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    return score_documents(read_table(spark, data_dir), held_out).drop(ROW_KEY)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is toxic, and in which of three categories, using a chain fitted to `labels`."""
    documents = read_table(spark, data_dir)
    chain = fit_toxicity_chain(
        documents, read_table(spark, data_dir, "labels"), ["toxic"], kinds=3
    )
    return score_toxicity(documents, chain).drop(ROW_KEY)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document drops in duplicate 35-word passages, and a digest of the cleaned text."""
    cleaned = drop_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each document's periodic run count and longest run, with digests of all runs and the collapsed text."""
    collapsed = collapse_periodic_runs(
        documents.select("doc_id", "text"), min_length=6, min_repeats=4
    )
    longest_run_sql = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    run_lines_sql = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    return collapsed.withColumn("longest", expr(longest_run_sql)).selectExpr(
        *("doc_id", "bigint(size(runs)) AS n_runs", "longest.*"),
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
    )


def conversation_repair_report(
    turns: DataFrame, conversations: DataFrame, block_turns: int = 512
) -> DataFrame:
    """Report the errors, minimum-cost repair and repaired-transcript digest for each `conv_id` in `conversations`.

    A conversation without turns needs no repair. SHA-256 must be computed sequentially, so the blocks of a multi-block
    conversation are streamed through a single task, which accumulates the digest and the audit log.
    """
    transcript_sql = "array_join(transform(messages, message -> message.role || ':' || message.text), '\\n') AS transcript"
    blocks = repair_conversations(turns, block_turns=block_turns).selectExpr(
        "* EXCEPT (messages)", transcript_sql
    )
    single_block_df = blocks.filter("is_whole").select(
        "conv_id", *COUNTS, "audit", sha2("transcript", 256).alias("repaired_sha256")
    )
    multi_block_df = (
        blocks.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
    )
    repairs = single_block_df.union(
        multi_block_df.mapInArrow(
            _summarize_blocks, single_block_df.schema.toNullable()
        )
    )
    defaults = {
        **dict.fromkeys(COUNTS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return lookup_join(
        conversations.select("conv_id").distinct(), repairs, "conv_id"
    ).fillna(defaults)


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    for conv_id, conv_blocks in groupby(blocks, lambda block: block["conv_id"]):
        counts = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = ""
        for (block,) in map(pa.RecordBatch.to_pylist, conv_blocks):
            counts.update({name: block[name] for name in COUNTS})
            audits.append(block["audit"])
            if block["transcript"]:
                digest.update((separator + block["transcript"]).encode())
                separator = "\n"
        summary = {
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.record_batch(
            {"conv_id": conv_id, **{name: [value] for name, value in summary.items()}}
        )
