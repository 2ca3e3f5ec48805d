"""Test each corpus pipeline stage with input that only that stage removes."""

from __future__ import annotations

from random import Random

import corpus_pipeline
from earshot.llm.tables import read_table
from earshot.sources.staging import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    generate_text,
    count_row_occurrences,
)


def write_tables(spark, folder, documents, labels, benchmark):
    schemas = {
        "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
        "labels": "doc_id bigint, quality int, toxic int",
        "benchmark": "item_id bigint, text string",
    }
    for (name, schema), rows in zip(schemas.items(), (documents, labels, benchmark)):
        make_df(spark, rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    rng = Random(1)
    benchmark_text = generate_text(rng, 30)
    repeated_lines = "\n".join(generate_text(rng, 9) for _ in range(3))
    texts = {doc_id: generate_text(rng, 150) for doc_id in range(160)}
    clean_ids = set(texts)
    # Synthetic low-quality and toxic documents.
    texts |= {
        doc_id: generate_text(rng, 60).upper().replace(" ", "!! ")
        for doc_id in range(200, 250)
    }
    texts |= {
        doc_id: f"{generate_text(rng, 140)} {'you nincompoop ' * 5}"
        for doc_id in range(300, 350)
    }
    labels = [
        (doc_id, int(doc_id // 100 != 2), int(doc_id >= 300))
        for doc_id in texts
        if doc_id % 10
    ]
    unique_text = generate_text(rng, 120)
    texts |= {
        400: f"{generate_text(rng, 120)}\n{repeated_lines}",
        401: f"{repeated_lines}\n{unique_text}",
    }
    texts |= {402: texts[400], 403: texts[3]}
    texts |= {
        500: texts[1].replace(" ", "  ", 1),
        501: replace_random_words(rng, texts[2], 1),
    }
    texts |= {
        600: f"{generate_text(rng, 60)} {benchmark_text} {generate_text(rng, 60)}",
        700: None,
        701: " ",
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    data_dir = write_tables(
        spark, tmp_path, [*rows, rows[0]], labels, [(1, benchmark_text)]
    )

    docs_df, dropped_ids_by_stage = read_table(spark, data_dir, "documents"), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(transform(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage.append(
            {
                doc_id
                for (doc_id,) in count_row_occurrences(docs_df, "doc_id")
                - count_row_occurrences(filtered_df, "doc_id")
            }
        )
        docs_df = filtered_df
    rejected_ids = {*range(200, 250), *range(300, 350), 700, 701}
    assert dropped_ids_by_stage == [rejected_ids, {402, 403}, {0, 500, 501}, {600}]
    assert (401, unique_text, len(unique_text), "clash") in count_row_occurrences(
        docs_df, "doc_id", "text", "n_chars", "keep"
    )

    pieces = corpus_pipeline.run(spark, data_dir)
    assert {
        doc_id for (doc_id,) in count_row_occurrences(pieces, "doc_id")
    } == clean_ids | {400, 401}


def test_every_stage_handles_edge_case_rows_and_empty_tables(spark, tmp_path):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (None, "a")]
    ]
    data_dir = write_tables(spark, tmp_path / "odd", rows + rows, [], [])
    for _, transform in corpus_pipeline.STAGES:
        assert transform(
            spark, read_table(spark, data_dir, "documents"), data_dir
        ).collect()
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path / "none", [], [], [])
    ).isEmpty()
