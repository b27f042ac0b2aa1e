"""Store token ids as ORC files in document order, so a training job can read them in parallel or by document id.

A store is a directory with two tables. `tokens` has one row per document with its token ids as an array, which ORC
stores as one run-length encoded integer stream per stripe. Row indexes and Bloom filters on `doc_id` let readers skip
files, stripes and row groups. `shards` holds each file's start offset in the full token sequence and is written last.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from perdure.llm.batches import (
    WordCache,
    EncodedWords,
    build_list_array,
    slice_batches,
    flatten_list_array,
)
from perdure.llm.documents import text_or_empty

_TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long"
_TEXTS_PER_CALL = 256
# Letters that are unchanged by lowercasing and Unicode composition.
_PLAIN_LETTERS = ascii_lowercase + "".join(
    filter(str.islower, map(chr, range(0xDF, 0x100)))
)
_END_OF_WORD_PATTERN = f"([{_PLAIN_LETTERS}])([[:punct:][:digit:]])"
_LATIN1_ONLY_PATTERN = r"^[\x00-\xFF]*$"
_PROBE_TEXT = "It's  A probe, (of) WORDS...\n\twith 12 signs&more; Été à façon!"


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    word_by_word: bool = False,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each text without truncation, append `end_id`, and write a new store at `path` sorted by `doc_id`.

    `word_by_word` requires a tokenizer that lowercases, discards whitespace and splits words at punctuation. It
    produces the same ids many times faster, because each worker tokenizes a word once and caches the result.

    Null and empty texts produce only `end_id`. Duplicate rows are all stored. Null ids sort first, and rows with the
    same id are ordered by text hash. Other columns are not stored, and empty input produces an empty store.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    probe = pa.array([_PROBE_TEXT])
    if word_by_word and _build_encoder(tokenizer_json, True)(probe) != _build_encoder(
        tokenizer_json, False
    )(probe):
        raise ValueError(
            "this tokenizer's ids depend on case or white space, so it cannot work word by word"
        )
    # Workers reuse a broadcast value across tasks, so the encoder and its cache are stored in it too.
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        tokens_written = 0
        if "encoder" not in worker_state:
            worker_state["encoder"] = _build_encoder(
                worker_state["definition"], word_by_word
            )
        for batch in slice_batches(
            batches, "text", 4 << 20 if word_by_word else 1 << 20
        ):
            ids, offsets = flatten_list_array(worker_state["encoder"](batch["text"]))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            token_columns = {
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": build_list_array(ids, offsets),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shard": batch["shard"], **token_columns}
            )
            tokens_written += len(ids)

    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.stripe.size.check.ratio": 1.0,
        "orc.rows.between.memory.checks": 1,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "compression": "zstd",
    }
    (
        documents.select(col("doc_id").cast("long"), text_or_empty())
        .withColumn("text_hash", xxhash64("text"))
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
        .select("doc_id", spark_partition_id().alias("shard"), "text")
        .mapInArrow(tokenize_partition, _TOKENS_SCHEMA)
        .write.options(**orc_options)
        .orc(f"{path}/tokens")
    )
    preceding_shards = (
        Window.partitionBy(lit(0))
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shard_start = zeroifnull(F.sum(F.sum("n_tokens")).over(preceding_shards)).alias(
        "shard_start"
    )
    spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens").groupBy("shard").agg(
        shard_start
    ).write.orc(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's `doc_id`, `start` (its offset in the full token sequence), `n_tokens` and `ids`.

    Stripes are read in parallel, filters on `doc_id` are pushed down to the ORC indexes, and `ids` is pruned if unused.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    # Safe to broadcast: there is at most one shard per shuffle partition.
    joined = tokens.join(broadcast(shards), "shard")
    return joined.selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
    )


def _build_encoder(
    tokenizer_json: str, word_by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    # Spark allocates one core per task, so the tokenizer should run single-threaded.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        encode = tokenizer.encode_batch_fast
        return _encode_in_batches(
            texts,
            lambda batch: [
                encoded.ids for encoded in encode(batch, add_special_tokens=False)
            ],
        )

    if not word_by_word:
        return encode_texts
    translation_table = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in _PLAIN_LETTERS
    }
    tokenize_word = tokenizer.model.tokenize

    def encode_plain_words(words: list[str]) -> list[list[int]]:
        return [
            [token.id for token in tokenize_word(word)]
            for word in " ".join(words).translate(translation_table).split(" ")
        ]

    def encode_uncached_words(words: pa.Array) -> pa.ListArray:
        """Encode cache misses. Words of plain letters need no normalization or splitting and go directly to the model."""
        is_plain = pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        other_ids = encode_texts(words.filter(~is_plain))
        plain_ids = _encode_in_batches(words.filter(is_plain), encode_plain_words)
        return pa.concat_arrays([other_ids, plain_ids]).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    cache = WordCache(encode_uncached_words)
    special_tokens = tokenizer.get_added_tokens_decoder().values()

    def encode_word_by_word(texts: pa.Array) -> pa.ListArray:
        words = EncodedWords.split(texts)
        # Uppercase and lowercase letters can compose differently with a following accent, and special tokens are
        # matched verbatim. Only Latin-1 words without special tokens are therefore lowercased and split here.
        can_normalize = pc.match_substring_regex(words.distinct, _LATIN1_ONLY_PATTERN)
        for token in special_tokens:
            can_normalize = pc.and_not(
                can_normalize,
                pc.match_substring(
                    pc.ascii_lower(words.distinct), token.content.lower()
                ),
            )
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(words.distinct), _END_OF_WORD_PATTERN, r"\1 \2"
        )
        return words.concatenate(
            cache.encode(
                EncodedWords.split(
                    pc.if_else(can_normalize, normalized, words.distinct)
                )
            )
        )

    return encode_word_by_word


def _encode_in_batches(
    texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    """Encode texts in small batches, since token ids use far more memory as Python objects."""
    starts = range(0, len(texts), _TEXTS_PER_CALL)
    encoded_batches = (
        encode(texts.slice(start, _TEXTS_PER_CALL).to_pylist()) for start in starts
    )
    return pa.concat_arrays(
        [pa.array(ids, pa.list_(pa.int32())) for ids in chain([[]], encoded_batches)]
    )
