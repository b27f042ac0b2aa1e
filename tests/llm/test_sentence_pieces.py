import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from perdure.llm.piece_model import PieceModel
from perdure.llm.queries import PIECE_MODEL_FILE, get_tokenizer_path
from perdure.llm.sentence_pieces import decode_pieces, encode_pieces, occurrences
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, rows_in


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL_FILE))


def test_suffix_array_finds_all_piece_occurrences(model):
    text = " the responsibilities of" + " " * 20 + "internationalization 中文 😀 aaaa"
    starts, piece_ids = occurrences(
        model.letters.take([ord(char) for char in text], mode="clip"), model
    )
    surfaces = {
        piece_id: model.surfaces[piece_id].as_py().decode()
        for piece_id in np.flatnonzero(model.lengths)
    }
    expected = [
        (pos, piece_id)
        for pos in range(len(text))
        for piece_id, surface in surfaces.items()
        if text.startswith(surface, pos)
    ]
    assert sorted(zip(starts, piece_ids)) == expected


def test_encoding_matches_sentencepiece_and_round_trips(
    spark, data_root, model, library
):
    rng = random.Random(5)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, 32_000)]
    texts = [
        *(row[1] for row in [*EDGE_CASE_ROWS, *rows_in(data_root / "sf0.01")]),
        *(
            "".join(rng.choices(pieces, k=30)).replace("▁", rng.choice(["", " "]))
            for _ in range(2_000)
        ),
        *("".join(rng.choices("   aab=-*\n�🦆", k=40)) for _ in range(500)),
        *(char * count + "x" for char in " -=a" for count in range(70)),
        *("<s>", "</s> <unk>", "<0x41>", "a▁b ▁", "ab" * 5_000),
    ]
    encoded_df = encode_pieces(create_corpus_df(spark, enumerate(texts)), model)
    decoded = (
        decode_pieces(encoded_df.withColumn("kept_ids", encoded_df["ids"]), model)
        .toArrow()
        .sort_by("doc_id")
    )
    assert decoded["kept_ids"].to_pylist() == library.encode(
        [text or "" for text in texts]
    )
    assert decoded["text"].to_pylist() == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert set(decoded["a.b"].to_pylist()) == {"extra"}


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    id_lists = [
        [],
        [1, 272, 2],
        [0, 272],
        [3 + 0xFF, 272],
        [3 + 0x20, 272],
        [28705, 28705, 272],
        [259, 272],
    ]
    table = pa.table(
        {
            "row_no": range(len(id_lists) + 1),
            "ids": pa.array([*id_lists, None], pa.list_(pa.int32())),
        }
    )
    decoded = (
        decode_pieces(spark.createDataFrame(table), model).toArrow().sort_by("row_no")
    )
    assert decoded["text"].to_pylist() == [
        *(library.decode(ids) or "" for ids in id_lists),
        "",
    ]
