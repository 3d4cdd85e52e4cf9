from itertools import accumulate

import pytest

import corpus_pipeline
from doorplate.session import create_small_dataframe
from doorplate.storage.scratch import materialize
from tests.helpers import records, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_corpus,
    replace_random_words,
    generate_words,
    generate_text,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = generate_text(999, 25)


def write_tables(spark, output_dir, docs_df):
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    create_small_dataframe(
        spark, [(0, QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_stage_handles_its_target_rows_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    texts = {
        seed: (generate_text(seed, 120, lang), lang)
        for seed, lang in enumerate(list(SYLLABLES) * 20)
    }
    texts[100] = ("12345 !!!", "aa")
    texts[101] = (" ".join(replace_random_words(generate_words(0, 120), 0, 2)), "aa")
    texts[102] = (f"{generate_text(102, 60)} {QUESTION}", "aa")
    # The password is synthetic test data.
    texts[103] = (f"{generate_text(103, 60)} password=hunter2x end", None)
    rows = [
        (doc_id, text, lang, f"source{doc_id % 4}", len(text))
        for doc_id, (text, lang) in texts.items()
    ]
    docs_df = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    input_dir = write_tables(spark, tmp_path, docs_df)

    def apply_stage(df, stage):
        return materialize(stage[1](spark, df, input_dir))

    _, *cleaned_dfs, mixed_df = accumulate(
        corpus_pipeline.STAGES, apply_stage, initial=docs_df
    )
    assert all(
        df.dtypes == docs_df.dtypes and collect_sorted_tuples(df)[:60] == rows[:60]
        for df in cleaned_dfs
    )
    assert [
        [row[0] for row in collect_sorted_tuples(df)[60:]] for df in cleaned_dfs
    ] == [[101, 102, 103], [102, 103], [103], [103]]
    (redacted,) = records(cleaned_dfs[-1].where("doc_id = 103"))
    assert redacted["text"].endswith("password=[REDACTED] end") and redacted[
        "n_chars"
    ] == len(redacted["text"])
    assert set(collect_sorted_tuples(mixed_df.drop("copy_no"))) < set(
        collect_sorted_tuples(cleaned_dfs[-1])
    )
    assert mixed_df.count() == pytest.approx(1.5 * 61, abs=4)

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: spark)
    corpus_pipeline.main([input_dir, f"{input_dir}/prepared"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{input_dir}/prepared")
    ) == collect_sorted_tuples(mixed_df)


@pytest.mark.parametrize(
    "rows",
    [[], [*EDGE_CASE_ROWS, (6, generate_text(6, 150_000))]],
    ids=["empty", "odd"],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    docs_df = create_corpus(spark, rows).selectExpr(
        "*",
        "IF(doc_id > 4, 'aa', NULL) AS lang",
        "IF(doc_id > 2, 'web', NULL) AS source",
        "BIGINT(NULL) AS n_chars",
    )
    input_dir = write_tables(spark, tmp_path, docs_df)
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, input_dir).drop("copy_no")
        output_rows = set(collect_sorted_tuples(result_df, "doc_id", "text"))
        assert result_df.dtypes == docs_df.dtypes and set(
            rows[-1:]
        ) <= output_rows <= set(rows)
