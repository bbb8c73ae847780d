"""Stage-by-stage tests of the corpus pipeline, using a synthetic corpus with one targeted case per stage."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    sort_rows,
    prose,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.compare import collect_by_key, get_physical_plan

pytestmark = pytest.mark.slow

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, texts, toxicity_labels):
    rows = [
        (n, text, None, "site" if n % 2 else None, text and len(text) or 0)
        for n, text in texts.items()
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, SCHEMA),
        "score",
        "n_lines",
        "repeated_spans",
        "aside",
        "a.b",
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    documents(spark, toxicity_labels.items(), "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = {n: prose(n, 120) for n in range(100)} | {100: None, 101: ""}
    passage = prose(500, 60)
    texts = (
        clean
        | {n: f"Subscribe!\n{clean[n]}" for n in range(20)}
        | {110: "Subscribe!", 111: f"{clean[30]} extra"}
    )
    texts |= {
        40: f"{clean[40]}({passage})",
        41: f"{clean[41]}[{passage}]",
        112: passage,
    }
    texts |= {n: f"{prose(n, 100)} zorp" for n in range(200, 230)}
    docs = write_corpus(
        spark, tmp_path, texts, {n: int(n >= 200) for n in texts if n < 220}
    )

    after_toxicity_filter = {n: text for n, text in texts.items() if n < 200}
    after_line_dedup = {
        n: text for n, text in after_toxicity_filter.items() if n != 110
    } | {n: clean[n] for n in range(20)}
    after_near_dedup = {n: text for n, text in after_line_dedup.items() if n != 111}
    after_substring_dedup = {
        n: text for n, text in after_near_dedup.items() if n != 112
    } | {41: f"{clean[41]}[]"}
    expected_outputs = [
        after_toxicity_filter,
        after_line_dedup,
        after_near_dedup,
        after_substring_dedup,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_outputs):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        stage_output = spark.read.parquet(f"{tmp_path}/{name}")
        assert stage_output.dtypes == docs.dtypes
        actual = collect_by_key(stage_output, "doc_id", "text", "n_chars", "score")
        assert actual == {
            n: (text, len(text or ""), "score") for n, text in expected.items()
        }
        docs = stage_output

    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    ) == sorted(after_substring_dedup)
    assert all(len(sequence.token_ids) <= 2048 for sequence in sequences)


def test_clean_documents_bypass_python_workers_on_output(scattered, tmp_path):
    texts = {n: prose(n, 50) + " zorp" * (n >= 100) for n in range(130)}
    write_corpus(scattered, tmp_path, texts, {n: int(n >= 100) for n in texts})
    clean_rows = [
        *((n, texts[n]) for n in range(100)),
        (0, texts[0]),
        (None, texts[1]),
        (None, None),
        (500, texts[2]),
    ]
    toxic_rows = [
        *((n, texts[n]) for n in range(100, 130)),
        (100, texts[100]),
        (None, texts[101]),
        (500, texts[102]),
    ]
    filtered_docs = corpus_pipeline.drop_toxic_documents(
        scattered, documents(scattered, clean_rows + toxic_rows), str(tmp_path)
    )
    assert to_sorted_tuples(filtered_docs, "*") == sort_rows(clean_rows)
    assert "MapInArrow" not in get_physical_plan(filtered_docs)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, {}, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
