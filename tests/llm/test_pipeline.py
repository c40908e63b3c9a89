"""Test that each pipeline stage applies its filter and clean documents pass through. The bad records are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from halfstar.llm.tokens import BYTE_TOKENIZER
from halfstar.storage.publish import OutputFolder
from halfstar.storage.scratch import materialize
from tests.helpers import rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    reference_token_ids,
    generate_text,
)

RESULT_COLUMNS = ("n_lines", "fingerprint", "spans", "lang_pred")
PASSAGE = generate_text(90, 30).replace("\n", " ")


def with_metadata(docs):
    lang = when(col("doc_id") % 7 != 0, "ka")
    source = lit(None).cast("string")
    return docs.withColumns(
        {"lang": lang, "source": source, "n_chars": length("text").cast("bigint")}
    )


@pytest.fixture
def data_dir(table, tmp_path):
    table("item_id bigint, text string", [(1, PASSAGE)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_filters_bad_records_and_packs_clean_documents(spark, table, data_dir):
    clean_texts = {n: generate_text(n, 60).replace("\n", " ") for n in range(12)}
    bad_texts = {
        20: "12 34 !!",
        21: None,
        28: "xq zzv wqj fhp ygb cdx jjw qpz hfv bgy",
        22: clean_texts[0],
        23: f"{clean_texts[1]}!\nkalo mine rusa tevo",
        24: clean_texts[2].upper(),
        25: f"kaka {PASSAGE.upper()} lolo",
    }
    docs = table(
        DOCUMENTS_SCHEMA,
        [*clean_texts.items(), *bad_texts.items(), (3, clean_texts[3])],
    )
    with_metadata(docs).write.parquet(f"{data_dir}/documents.parquet")
    tokens_by_doc = {}
    for segment in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    expected = clean_texts | {23: "kalo mine rusa tevo"}
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(BYTE_TOKENIZER, text), 1]
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=list(dict(corpus_pipeline.STAGES))
)
def test_every_stage_handles_edge_cases_and_empty_input(
    spark, docs, no_docs, data_dir, name, stage
):
    input_df = with_metadata(docs).withColumns(
        {column: lit(column) for column in RESULT_COLUMNS}
    )
    result_df = materialize(stage(spark, input_df, data_dir))
    assert result_df.count() >= 30
    if name != "packing":
        assert result_df.dtypes == input_df.dtypes
        for row in result_df.collect():
            assert row.n_chars == (None if row.text is None else len(row.text))
            assert all(
                row[column] == column
                for column in (*CONFLICTING_COLUMNS, *RESULT_COLUMNS)
            )
    assert rows(stage(spark, with_metadata(no_docs), data_dir)) == []


def test_resumes_after_interruption_and_reruns_when_inputs_change(
    spark, table, data_dir, tmp_path, monkeypatch
):
    calls, pending_failures = [], ["second"]

    def make_filter_stage(name, doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            if name in pending_failures:
                raise InterruptedError(pending_failures.pop())
            return docs.filter(col("doc_id") != doc_id)

        return name, stage

    def publish_and_get_ids():
        versions = corpus_pipeline.publish(
            spark, data_dir, OutputFolder(spark, str(tmp_path / "output"))
        )
        return sorted(row.doc_id for row in versions["second"].table("rows").collect())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage("first", 1), make_filter_stage("second", 2)],
    )
    table(DOCUMENTS_SCHEMA, [(1, "a"), (2, "b"), (3, "c")]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    with pytest.raises(InterruptedError):
        publish_and_get_ids()
    assert publish_and_get_ids() == publish_and_get_ids() == [3]
    assert calls == ["first", "second", "second"]

    table(DOCUMENTS_SCHEMA, [(4, "d")]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert publish_and_get_ids() == [3, 4]
    assert calls[3:] == ["first", "second"]

    (tmp_path / BYTE_TOKENIZER).write_text("another tokenizer")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    assert publish_and_get_ids() == [3, 4]
    assert calls[5:] == ["first", "second"]
