import random
import zlib
from itertools import accumulate
from string import ascii_letters

import numpy as np
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from perdure.llm.queries import (
    WORD_TOKENIZER_FILE,
    token_store_report,
    get_tokenizer_path,
)
from perdure.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_text, rows_in

pytestmark = pytest.mark.independent


def encode_with_reference_tokenizer(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_store_returns_reference_token_ids_in_order(
    spark, tmp_path, name, word_by_word
):
    rng = random.Random(2)
    fragments = [
        *"aAsSΣİé'.,!?;:<|1 \n\t ̸́\x1c\x85",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(fragments, k=30))) for n in range(500)),
    ]
    store_path = str(tmp_path / "store")
    write_token_store(
        create_corpus_df(spark, rows),
        store_path,
        get_tokenizer_path(name),
        end_id=1,
        word_by_word=word_by_word,
    )
    actual = read_token_store(spark, store_path).orderBy("start").collect()
    expected = zip(
        (row[0] for row in rows),
        encode_with_reference_tokenizer(name, (row[1] for row in rows)),
    )
    assert sorted(((row.doc_id, row.ids) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )


@pytest.mark.parametrize(
    "neighbour", ["", " <|endoftext|>"], ids=["alone", "beside a special token"]
)
def test_letters_with_combining_marks_match_reference_tokenizer(
    spark, tmp_path, neighbour
):
    rng = random.Random(3)
    texts = [
        " ".join(f"{letter}{chr(mark)}amal," for mark in range(0x300, 0x370))
        for letter in ascii_letters
    ]
    texts += [
        "".join(rng.choices("aAJHÉµªßİé'.,<1 \xa0\x85\u030c\u0331\u0338", k=30))
        for _ in range(500)
    ]
    texts, store_path = [text + neighbour for text in texts], str(tmp_path / "store")
    documents_df = create_corpus_df(spark, enumerate(texts))
    write_token_store(
        documents_df,
        store_path,
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=1,
        word_by_word=True,
    )
    actual = read_token_store(spark, store_path).orderBy("doc_id").collect()
    assert [row.ids for row in actual] == encode_with_reference_tokenizer(
        WORD_TOKENIZER_FILE, texts
    )


def test_report_contains_offset_and_checksum_per_document(spark, data_root):
    rows = sorted(rows_in(data_root / "sf0.001"))
    token_ids = encode_with_reference_tokenizer(
        WORD_TOKENIZER_FILE, (row[1] for row in rows)
    )
    offsets = accumulate(map(len, token_ids), initial=0)
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in token_ids)
    expected = list(
        zip((row[0] for row in rows), offsets, map(len, token_ids), checksums)
    )
    assert (
        sorted(token_store_report(spark, str(data_root / "sf0.001")).collect())
        == expected
    )


def test_orc_files_use_stripes_rle_indexes_and_predicate_pushdown(spark, tmp_path):
    store_path = tmp_path / "store"
    texts = [generate_text(n, 60) for n in range(100)]
    documents_df = create_corpus_df(
        spark, [(2 * n, texts[n % 100]) for n in range(12_000)]
    )
    options = {"end_id": 1, "word_by_word": True, "stripe_bytes": 1 << 16}
    write_token_store(
        documents_df,
        str(store_path),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        **options,
    )
    largest_file = max(
        (store_path / "tokens").glob("*.orc"), key=lambda path: path.stat().st_size
    )
    assert (
        orc.ORCFile(largest_file).nstripes > 1
        and orc.ORCFile(largest_file).row_index_stride == 1000
    )

    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(largest_file)), options
    )
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes().get(0)).toString().split()
    )
    assert (
        "ROW_INDEX column: 1 " in footer
        and "BLOOM_FILTER_UTF8 column: 1 " in footer
        and "DIRECT_V2" in footer
    )

    filtered_df = read_token_store(spark, str(store_path)).filter("doc_id = 5000")
    assert (
        "EqualTo(doc_id,5000)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert [
        row.ids for row in filtered_df.collect()
    ] == encode_with_reference_tokenizer(WORD_TOKENIZER_FILE, texts[:1])


def test_word_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError):
        write_token_store(
            create_corpus_df(spark, []),
            str(tmp_path),
            tokenizer_path,
            end_id=1,
            word_by_word=True,
        )
