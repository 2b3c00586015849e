"""Tests for the end-to-end pipeline and for queries on empty or edge-case tables."""

import inspect
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tests.llm.samples import documents, edge_case_rows, generate_text
from touchledger.frames import create_local_df
from touchledger.llm import queries
from touchledger.llm.corpus import read_table
from touchledger.scratch import materialize

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if "sf_dir" in function.__annotations__ and function is not queries.toxicity_model
]


def write_corpus(
    spark, corpus_dir, docs: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    tables = {
        "documents": documents(spark, docs),
        "labels": create_local_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_local_df(spark, items, "item_id long, text string"),
        "embeddings": create_local_df(spark, [], "vec_id long, embedding array<float>"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(120)}
    # "grmblz" is a synthetic toxic word.
    texts |= {
        doc_id: f"{generate_text(doc_id, 60)} grmblz {generate_text(-doc_id - 500, 60)}"
        for doc_id in range(200, 230)
    }
    texts |= {
        300: texts[0],
        301: texts[1].replace("a", "A"),
        400: f"{generate_text(400, 99)} {generate_text(5000, 25)}",
    }
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}", len(text))
        for doc_id, text in texts.items()
    ] + edge_case_rows()[:6]
    labels = [
        (doc_id, 1, int(doc_id >= 200)) for doc_id in [*range(100), *range(200, 225)]
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, rows, labels, [(1, generate_text(5000, 25))]
    )

    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(docs.schema == stage_dfs[0].schema for docs in stage_dfs[:-1])
    (
        input_ids,
        non_toxic_ids,
        deduped_ids,
        decontaminated_ids,
        mixed_ids,
        sharded_ids,
    ) = (sorted(row.doc_id for row in docs.collect()) for docs in stage_dfs)
    assert non_toxic_ids == [doc_id for doc_id in input_ids if not 200 <= doc_id < 230]
    assert deduped_ids == sorted(set(non_toxic_ids) - {300, 301, 1001, 1002})
    assert decontaminated_ids == [doc_id for doc_id in deduped_ids if doc_id != 400]
    assert (
        set(mixed_ids) < set(decontaminated_ids)
        and len(set(mixed_ids)) < len(mixed_ids)
        and sharded_ids == mixed_ids
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [], [], [])
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: query(spark.newSession(), corpus_dir).collect(),
            [corpus_pipeline.run, *QUERIES],
        )
        assert list(results) == [[]] * 11


@pytest.mark.parametrize(("text", "content"), [(None, b""), ("né", "né".encode())])
def test_shard_summary_reports_size_in_bytes(spark, tmp_path, text, content):
    [row] = queries.curve_shards(
        spark, write_corpus(spark, tmp_path, [(5, text)], [], [])
    ).collect()
    assert row[:7] == (5, len(content) + 1, zlib.crc32(content), "rows", 0, 0, None)
