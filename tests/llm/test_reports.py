from collections import Counter
from hashlib import sha256
from inspect import signature

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from perdure.llm import queries
from perdure.llm.documents import read_table
from perdure.llm.mixing import mix_sources
from perdure.sources.storage import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_multiset,
    create_corpus_df,
    write_corpus,
    generate_text,
    run_sql,
)

REPORT_NAMES = [
    name
    for name, job in vars(queries).items()
    if name.endswith("_report") and "data_dir" in signature(job).parameters
]


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        EDGE_CASE_ROWS,
        [(1, 1), (4, None), (5, 1), (5, 0), (7, 0), (None, 1)],
    )


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("name", ["exact_duplicate_report", "repeated_line_report"])
def test_reports_match_reference_sql(spark, data_root, odd_folder, name):
    for data_dir in (str(data_root / "sf0.01"), odd_folder):
        assert_same_rows(
            getattr(queries, name)(spark, data_dir),
            run_sql(queries.get_report_sql(name), data_dir),
        )


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_reports_include_every_edge_case_row(spark, odd_folder, side_by_side, name):
    actual = side_by_side(
        lambda report_name: getattr(queries, report_name)(spark, odd_folder).collect(),
        name,
    )
    assert Counter(row.doc_id for row in actual) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("name", [*REPORT_NAMES, "run"])
def test_empty_corpus_returns_no_rows(spark, empty_folder, side_by_side, name):
    jobs = {**vars(queries), "run": corpus_pipeline.run}
    assert (
        side_by_side(
            lambda job_name: jobs[job_name](spark, empty_folder).collect(), name
        )
        == []
    )


def test_secret_report_orders_spans_by_start_and_kind(spark, tmp_path):
    # The token is a dummy value, not a real credential.
    data_dir = write_corpus(
        tmp_path, [(1, "é token = '3f9a61c07be2d48a5c1e90b7d6' end")]
    )
    (row,) = queries.secret_report(spark, data_dir).collect()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        1,
        0,
        1,
        "assign:2:37,hex:11:37,random:11:37",
    )
    assert row.base_sha256 == sha256(b"assign:2:37,hex:11:37").hexdigest()


@pytest.mark.independent
def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    footer = "\nall rights reserved"
    clean_rows = [
        (
            n,
            generate_text(n, 60) + footer * (n in (3, 4)),
            "en",
            "few" if n < 5 else "many",
        )
        for n in range(80)
    ]
    double_spaced = generate_text(9, 60).replace(" ", "  ")
    dirty_rows = [
        (90, None),
        (91, "too short"),
        (92, "again " * 50),
        (93, double_spaced + footer),
        clean_rows[8],
    ]
    data_dir = write_corpus(tmp_path, clean_rows + dirty_rows)
    documents_df = create_corpus_df(spark, clean_rows + dirty_rows).selectExpr(
        "*", "0L AS n_chars"
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, data_dir))
        assert documents_df.dtypes == read_table(spark, data_dir).dtypes
        stage_outputs[name] = collect_row_multiset(documents_df, "doc_id", "text")

    deduplicated = Counter(
        (n, text if n == 3 else text.removesuffix(footer))
        for n, text, _, _ in clean_rows
    )
    assert stage_outputs["quality_rules"] == Counter(
        row[:2] for row in clean_rows + dirty_rows[3:]
    )
    assert stage_outputs["line_dedup"] == deduplicated + Counter(
        [(93, double_spaced), clean_rows[8][:2]]
    )
    assert stage_outputs["simhash_near_dedup"] == deduplicated
    mixed = stage_outputs["source_mixing"]
    assert set(mixed) < set(deduplicated) and all(
        count == (3 if n < 5 else 1) for (n, _), count in mixed.items()
    )

    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter((row.doc_id, tokenizer.decode(row.ids)) for row in encoded) == mixed


@pytest.mark.independent
def test_positions_follow_mix_order_and_prefixes_approximate_source_weights(spark):
    documents_df = create_corpus_df(
        spark, [(n, generate_text(n, 256), "en", "abc"[n % 3]) for n in range(960)]
    )
    documents_df = documents_df.selectExpr("*", "0L AS n_chars")
    scheduled_df = mix_sources(documents_df, queries.SOURCE_WEIGHTS).in_order(
        documents_df
    )
    materialized_df = materialize(
        scheduled_df.repartitionByRange(7, "slot").sortWithinPartitions(
            "slot", "slot_offset"
        )
    )
    encoded = (
        corpus_pipeline.encode(spark, materialized_df, "").orderBy("position").collect()
    )
    assert [row.position for row in encoded] == list(range(960))
    mixed = corpus_pipeline.mix(spark, documents_df, "").collect()
    assert [row.doc_id for row in encoded] == [row.doc_id for row in mixed]
    for prefix_size in range(0, 960, 8):
        source_counts = Counter(row.source for row in encoded[:prefix_size])
        # Each schedule block holds eight of these documents.
        assert all(
            abs(source_counts[source] - prefix_size * weight / 6) <= 24
            for source, weight in zip("abc", (1, 2, 3))
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_handles_edge_case_rows(spark, side_by_side, name):
    documents_df = create_corpus_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "bigint(NULL) AS n_chars", "'extra' AS position"
    )
    actual = side_by_side(
        lambda stage_name: dict(corpus_pipeline.STAGES)[stage_name](
            spark, documents_df, ""
        ).collect(),
        name,
    )
    output_ids = Counter(row.doc_id for row in actual)
    input_ids = Counter(row[0] for row in EDGE_CASE_ROWS)
    if name == "quality_rules":
        assert not output_ids
    elif name == "simhash_near_dedup":
        assert output_ids == Counter([1, 4, 5, 7, 7, None, -8, 2**62])
    elif name == "source_mixing":
        assert output_ids[4] == output_ids[None] == 3 and not {1, 2, 3} & set(
            output_ids
        )
    else:
        assert output_ids == input_ids


def test_sentencepiece_encoding_round_trips(spark, odd_folder):
    expected = Counter(
        (row[0], sha256((row[1] or "").encode()).hexdigest(), True)
        for row in EDGE_CASE_ROWS
    )
    assert (
        collect_row_multiset(
            queries.sentence_piece_report(spark, odd_folder),
            "doc_id",
            "decoded_sha256",
            "round_trips",
        )
        == expected
    )
