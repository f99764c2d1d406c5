"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.support import generate_random_words
from ticktrail.llm.staging import stage
from ticktrail.session import create_local_dataframe
from ticktrail.sources.tables import read_table, table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(count, seed):
    return " ".join(generate_random_words(count, seed, "abcdef"))


def write_corpus_inputs(spark, data_dir, documents, items):
    rows = [
        (doc_id, body, lang, None, body and len(body) or 0)
        for doc_id, body, lang in documents
    ]
    create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        table_path(data_dir, "documents")
    )
    benchmark_df = create_local_dataframe(spark, items, "item_id long, text string")
    benchmark_df.write.parquet(table_path(data_dir, "benchmark"))
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    shared_passage = text(60, 100)
    benchmark_item = text(20, 101)
    unique_text = text(150, 102)
    clean_rows = [(doc_id, text(150, doc_id), "xx") for doc_id in range(20)] + [
        (20, text(30_000, 20), None)
    ]
    edge_cases = [
        clean_rows[1],
        (30, None, "xx"),
        (31, "", None),
        (32, " ".join(generate_random_words(150, 1, "абвгде")), None),
        (40, f"{clean_rows[0][1]} cab", "xx"),
        (50, f"{text(150, 103)}\n{shared_passage}", "xx"),
        (51, f"{unique_text}.{shared_passage}", "xx"),
        (60, f"{text(150, 104)} {benchmark_item}", "xx"),
        (None, text(150, 105), "xx"),
    ]
    data_dir = write_corpus_inputs(
        spark, tmp_path, clean_rows + edge_cases, [(1, benchmark_item), (None, None)]
    )
    docs_df, dropped_ids_by_stage = read_table(spark, data_dir, "documents"), []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, stage(transform(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids_by_stage.append(sorted(row.doc_id for row in dropped_df.collect()))
    assert dropped_ids_by_stage == [[30, 31, 32], [1, 40], [], [60]]
    output_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert (output_by_id[51].text, output_by_id[51].n_chars) == (
        f"{unique_text}.",
        len(unique_text) + 1,
    )
    assert all(output_by_id[doc_id].text == body for doc_id, body, _ in clean_rows)
    pieces = corpus_pipeline.pack_into_sequences(spark, docs_df, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == set(output_by_id)


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_inputs(spark, tmp_path, [], [])
        ).collect()
        == []
    )
