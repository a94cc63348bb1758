"""Tests that the packed output reflects every stage. All texts and addresses are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import create_df, listed, make_edge_case_rows, generate_text
from tests.llm.test_quality_classifier import LABEL_SCHEMA, make_document_text
from tests.llm.test_tokens import load_reference_tokenizer

BENCHMARK_ITEM = generate_text(777, 30)
INJECTED_DOCS = [
    (501, make_document_text(1)),
    (502, make_document_text(2).replace(" ", "  ")),
    (503, f"{generate_text(503, 90)} {BENCHMARK_ITEM} {generate_text(504, 20)}"),
    (505, f"{generate_text(505, 90)} ada@mail.example.org {generate_text(506, 20)}"),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return create_df(
        spark,
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(
            spark,
            [(n, make_document_text(n)) for n in range(120)]
            + INJECTED_DOCS
            + make_edge_case_rows(),
        ),
        "labels": create_df(
            spark, [(n, int(n % 4 > 0)) for n in range(90)], LABEL_SCHEMA
        ),
        "benchmark": create_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_drops_low_quality_duplicate_and_contaminated_docs_and_redacts_pii(
    spark, folder
):
    packed_df = corpus_pipeline.run(spark, folder)
    retained_ids = listed(
        packed_df.filter("piece = 0 AND doc_id BETWEEN 0 AND 999"), "doc_id"
    )
    assert retained_ids == [(n,) for n in [*range(120), 505] if n % 4]
    token_ids = np.frombuffer(
        packed_df.filter("doc_id = 505").first().ids, "<u4"
    ).tolist()
    text = load_reference_tokenizer("byte_bpe_50k.json").decode(token_ids[:-1])
    assert text == INJECTED_DOCS[-1][1].replace("ada@mail.example.org", "[EMAIL]")


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_and_edge_case_input(spark, folder, name, stage, rows):
    docs = documents(spark, rows)
    result = stage(spark, docs, folder)
    if name == "best_fit_packing":
        assert result.filter("piece = 0").count() == len(rows)
    else:
        assert result.dtypes == docs.dtypes
        assert len(result.collect()) <= len(rows)
