from __future__ import annotations

import pytest

from coinassay.llm.corpus import read_table
from coinassay.session import materialize
from corpus_pipeline import STAGES
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, records, sample_data_dir


@pytest.fixture(scope="module")
def data():
    return sample_data_dir("sf0.01")


def collect_stage_outputs(spark, docs, data_dir):
    results = {}
    for name, stage in STAGES:
        input_columns, (docs, _) = docs.columns, materialize(
            stage(spark, docs, data_dir)
        )
        assert docs.columns == input_columns or name == "mixing"
        results[name] = records(docs)
    return results


def test_each_stage_removes_only_its_target_rows(spark, data):
    labelled_df = read_table(spark, data, "documents").join(
        read_table(spark, data, "labels"), "doc_id"
    )
    injected_texts = {
        100: labelled_df.filter("toxic = 1 AND quality = 1 AND lang = 'en'")
        .orderBy("n_chars")
        .tail(1)[0]
        .text,
        101: generate_text(101, 200),
        102: generate_text(101, 199),
        103: read_table(spark, data, "benchmark").first().text,
        # Synthetic email address.
        104: "ask kalo@example.com",
    }
    injected_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, None, len(text))
            for doc_id, text in injected_texts.items()
        ],
    )
    docs = make_edge_case_corpus(spark).union(with_conflicting_columns(injected_df))
    results = collect_stage_outputs(spark, docs, data)

    remaining_ids = [row["doc_id"] for row in records(docs)]
    for name, removed_ids in zip(results, [[100], [50, 102], [103], [], [0, 1, 2]]):
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert sorted(map(str, remaining_ids)) == sorted(
            str(row["doc_id"]) for row in results[name]
        ), name
    (redacted,) = (row for row in results["mixing"] if row["doc_id"] == 104)
    assert (redacted["text"], redacted["n_chars"], redacted["key"]) == (
        "ask <email>",
        11,
        "own key",
    )


def test_every_stage_handles_empty_input(spark, data):
    assert not any(
        collect_stage_outputs(
            spark, make_df(spark, DOCUMENTS_SCHEMA, []), data
        ).values()
    )
