"""End-to-end tests for the corpus pipeline, using documents with injected data quality issues."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadsweep.llm import queries
from tests.builders import make_arrow_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    table,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_tables(data_dir, docs, labels):
    pq.write_table(
        make_arrow_table(f"{DOCUMENT_SCHEMA}, size string", docs),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = {n: prose(n) for n in range(80)} | {80: prose(80, 3000)}
    rejected = {
        100: None,
        101: "too short",
        102: "again and " * 30,
        103: prose(103).replace(" ", "$$$ "),
    }
    duplicates = {110: clean[5], 111: f"{clean[80]} more"}
    # The email address is synthetic.
    texts = (
        clean | rejected | duplicates | {120: f"{prose(120)} someone@mail.example end"}
    )
    docs = [
        (n, text, "xa", "small" if n % 10 == 5 else None, len(text or ""), "mine")
        for n, text in texts.items()
    ]
    data_dir = write_tables(
        tmp_path, [*docs, docs[0]], [*((n, 1) for n in clean), (103, 0)]
    )

    result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    filtered, deduplicated, masked, mixed = (
        pq.read_table(tmp_path / "out" / name) for name in STAGE_NAMES[:4]
    )
    assert {
        tuple(output.column_names) for output in (filtered, deduplicated, masked, mixed)
    } == {tuple(table(data_dir, "documents")[0])}
    assert set(filtered["doc_id"].to_pylist()) == texts.keys() - rejected.keys()
    assert sorted(deduplicated["doc_id"].to_pylist()) == [*clean, 120]
    expected_texts = clean | {120: f"{prose(120)} [EMAIL] end"}
    assert {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in masked.to_pylist()
    } == {n: (text, len(text)) for n, text in expected_texts.items()}
    copy_counts = Counter(mixed["doc_id"].to_pylist())
    assert {(n % 10 == 5, copy_counts[n]) for n in expected_texts} == {
        (True, 3),
        (False, 1),
        (False, 0),
    }

    encoded = result.toArrow()
    decoded = (
        queries.load_default_tokenizer()
        .decode(encoded["token_ids"].combine_chunks())
        .cast(pa.string())
    )
    assert Counter(encoded["doc_id"].to_pylist()) == copy_counts
    assert decoded.to_pylist() == [
        expected_texts[n] for n in encoded["doc_id"].to_pylist()
    ]


@pytest.mark.parametrize(
    ("stage", "rows"),
    [
        (corpus_pipeline.filter_quality, 4),
        (corpus_pipeline.deduplicate, 7),
        (corpus_pipeline.mask, 11),
        (corpus_pipeline.mix, 11),
        (corpus_pipeline.tokenize, 11),
    ],
)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, stage, rows):
    passthrough_columns = (
        "row",
        "name",
        "place",
        "kept",
        "stratum",
        "draw",
        "_draw",
        "moves",
    )
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *[(10, prose(0))] * 2,
            (11, prose(1, 30_000)),
            (None, prose(2)),
            (None,),
        ],
    )
    docs = docs.withColumns(dict.fromkeys(passthrough_columns, F.lit("mine")))
    result = stage(
        spark, docs, write_tables(tmp_path, [], [(10, 1), (None, None)])
    ).collect()
    assert len(result) == rows
    assert {
        row[name]
        for row in result
        for name in (*CONFLICTING_COLUMNS, *passthrough_columns)
    } == {"mine"}


def test_empty_input_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path, [], []))
    assert result.isEmpty() and "token_ids" in result.columns
