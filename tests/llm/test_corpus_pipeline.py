from collections import Counter

import corpus_pipeline
from martwright.runtime.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    prose,
)


def test_each_stage_transforms_previous_stage_output(spark):
    rows = [
        (n, prose(n, 90, lang), lang, "web" if n < 150 else "books")
        for n, lang in enumerate(["aa", "bb"] * 85)
    ]
    # The password is a dummy test value.
    rows += [
        (200, rows[0][1]),
        (201, replace_random_words(rows[2][1], 0, 1)),
        (202, prose(202, 90) + " password=madeupmadeup"),
    ]
    input_df = make_documents_df(spark, rows + make_edge_case_rows(), clashing=True)

    rows_by_stage, docs_df = {}, input_df
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        rows_by_stage[name] = docs_df.collect()
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
    ids_by_stage = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }

    assert Counter(row[0] for row in rows + make_edge_case_rows()) - ids_by_stage[
        "language_id"
    ] == Counter([9001, 9002, 9003, 9004])
    assert ids_by_stage["language_id"] - ids_by_stage["near_duplicates"] == Counter(
        [200, 201, 9008]
    )
    (redacted_row,) = set(rows_by_stage["secret_scan"]) - set(
        rows_by_stage["near_duplicates"]
    )
    assert (redacted_row.text, redacted_row.n_chars) == (
        prose(202, 90) + " [REDACTED]",
        len(redacted_row.text),
    )
    assert (
        set() < set(rows_by_stage["source_mixing"]) < set(rows_by_stage["secret_scan"])
    )
    assert ids_by_stage["packing"].keys() == ids_by_stage["source_mixing"].keys()


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
