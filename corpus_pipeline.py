"""Build training tokens from raw documents: filter, strip boilerplate, deduplicate, mix and encode.

Each stage consumes the full output of the previous one. The first stage drops null, empty and short texts, and the
third removes duplicate rows; see the operators' docstrings for other edge cases. Columns outside the `documents` schema
are dropped, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from perdure.llm.documents import read_table, with_positions
from perdure.llm.line_dedup import drop_repeated_lines
from perdure.llm.mixing import mix_sources
from perdure.llm.piece_model import PieceModel
from perdure.llm.quality import drop_low_quality
from perdure.llm.queries import PIECE_MODEL_FILE, SOURCE_WEIGHTS, get_tokenizer_path
from perdure.llm.sentence_pieces import encode_pieces
from perdure.llm.simhash import drop_near_duplicates
from perdure.session import build_session, apply_scale_settings
from perdure.sources.storage import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outside the perplexity ranges for their language.

    Null and empty texts are dropped, long texts are not truncated, and a null language forms its own group. Rows with
    identical text are kept or dropped together, whether or not they have an id.
    """
    apply_scale_settings(spark)
    return drop_low_quality(docs.select(COLUMNS))


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it, and update `n_chars`.

    No documents are dropped. Null text becomes an empty string, and long texts are not truncated. Rows with the same id
    count as one document, and rows without an id lose any lines that other documents repeat.
    """
    apply_scale_settings(spark)
    cleaned_df = drop_repeated_lines(
        docs.select(COLUMNS), min_length=10, min_documents=2
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linking SimHash fingerprints within Hamming distance 2.

    All texts with no words, including nulls, form one cluster. Long texts are not truncated, and duplicate rows are
    removed.
    """
    apply_scale_settings(spark)
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight and return them in training order, each zero to three times.

    Every prefix of the output approximates the weights. A null source forms its own group, and texts with no words are
    never sampled. Duplicate rows and rows without an id each count separately.
    """
    apply_scale_settings(spark)
    documents_df = docs.select(COLUMNS)
    return mix_sources(
        documents_df, SOURCE_WEIGHTS, budget=1.0, max_epochs=3
    ).whole_documents(documents_df)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token `ids`, and add the token count `n_pieces` and `position`.

    `position` is the row's zero-based index in the stored order of the mix. Null text has no ids, long texts are not
    truncated, and duplicate rows get distinct positions.
    """
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL_FILE))
    encoded_df = with_positions(
        docs.select(COLUMNS), lambda indexed_df: encode_pieces(indexed_df, model)
    )
    return encoded_df.withColumn("n_pieces", size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_repeated_lines),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("destination", help="a new folder for the encoded mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.destination)
