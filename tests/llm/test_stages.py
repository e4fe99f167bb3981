"""Test the corpus pipeline end to end and check which jobs avoid Python on the executors."""

import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tillbook.llm import reports
from tillbook.llm.__main__ import main
from tillbook.llm.corpus import read_table, tokenizer_file
from tillbook.llm.secret_scan import MASK
from tillbook.runtime import materialize

# Fake credential, used only for testing.
TOKEN = "3f9a0c71d2e84b56a7c19e0f5b3d8a64c2e7f190"


def run_all_stages(spark, docs_df, corpus):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        cleaned_df = materialize(stage(spark, docs_df, corpus), name)
        assert cleaned_df.dtypes == docs_df.dtypes
        docs_df = cleaned_df
    return corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus)


def test_pipeline_applies_every_stage_with_edge_case_rows(spark, corpus):
    rows = [
        (1, generate_text(1, 200)),
        (2, generate_text(1, 200)),
        (3, generate_text(1, 200) + " And more."),
        (4, generate_text(4, 200).replace(" ", "$$$ ")),
        (5, f"{generate_text(5, 200)} {generate_text(1, 60)}"),
        (6, f'{generate_text(6, 200)} token = "{TOKEN}"'),
    ]
    packed_df = run_all_stages(
        spark, create_documents_df(spark, rows + EDGE_CASE_ROWS), corpus
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_file(reports.BYTE_PAIR_VOCABULARY)))
    assert {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in collect_rows(
            packed_df.where("doc_id < 9000"), "doc_id", "ids"
        )
    } == {
        1: generate_text(1, 200),
        5: generate_text(5, 200),
        6: f'{generate_text(6, 200)} token = "{MASK}"',
    }
    edge_case_df = packed_df.where("piece = 0 AND coalesce(doc_id > 9000, true)")
    assert collect_rows(edge_case_df, "doc_id") == [
        (None,),
        (None,),
        (9005,),
        (9007,),
        (9008,),
        (9008,),
    ]


def test_pipeline_handles_empty_input(spark, corpus):
    assert run_all_stages(spark, create_documents_df(spark, []), corpus).collect() == []


def test_sample_corpus_is_quality_filtered_and_deduplicated(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus).where("piece = 0")
    high_quality_df = reports.quality_verdicts(spark, corpus).where("kept")
    texts_df = (
        read_table(spark, corpus, "documents").join(packed_df, "doc_id").select("text")
    )
    assert packed_df.join(high_quality_df, "doc_id", "anti").isEmpty()
    assert (
        texts_df.distinct().count() == packed_df.count() > 0.8 * high_quality_df.count()
    )


def test_cli_writes_report(spark, corpus, tmp_path):
    main(["chat_examples", "--source", corpus, "--output", str(tmp_path / "examples")])
    output_df = spark.read.parquet(str(tmp_path / "examples"))
    assert collect_rows(output_df) == collect_rows(reports.chat_examples(spark, corpus))


@pytest.mark.parametrize(
    "job", [reports.license_summary, reports.secret_findings, reports.chat_examples]
)
def test_scan_and_chat_formatting_plans_have_no_python_operators(
    spark, corpus, capsys, job
):
    job(spark, corpus).explain()
    assert not re.search(
        "Python|Arrow|Pandas|UDF|ExistingRDD|NestedLoop", capsys.readouterr().out
    )
