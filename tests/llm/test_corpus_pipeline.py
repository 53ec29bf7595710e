"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from rinkhouse.sources.folders import materialize
from rinkhouse.sources.tables import create_local_df
from tests.llm.support import create_corpus_df, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

FOOTER = "Subscribe to our newsletter."
CLEAN_DOC_IDS = set(range(20))


def generate_sentence(seed, num_words=80):
    return f"{generate_text(seed, num_words).capitalize()}."


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    documents = create_corpus_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    tables = {
        "documents": with_conflicting_columns(
            documents, "kept", "score", "class_id", "contaminated"
        ),
        "labels": create_local_df(
            spark, labels, {"doc_id": "bigint", "quality": "int"}
        ),
        "benchmark": create_local_df(
            spark, benchmark_items, {"item_id": "bigint", "text": "string"}
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture
def planted(spark, tmp_path):
    rows = [
        (n, f"{generate_sentence(n)}\n{FOOTER}", "big" if n < 14 else None)
        for n in CLEAN_DOC_IDS
    ]
    rows += [(20, None, "big"), (21, "", "big"), (22, "spam " * 50, "big")]
    rows += [
        (n, generate_text(n).upper().replace(" ", "$$ "), "big") for n in range(30, 40)
    ]
    rows += [
        (40, generate_sentence(0, 79), "big"),
        rows[1],
        (41, generate_sentence(41, 30_000), "big"),
    ]
    labels = [(n, int(n in CLEAN_DOC_IDS)) for n in (*CLEAN_DOC_IDS, *range(30, 40))]
    return write_tables(
        spark, tmp_path, rows, labels, [(1, generate_text(41, 30_000)[-140:])]
    )


def test_each_stage_removes_only_expected_documents(spark, planted):
    documents = spark.read.parquet(f"{planted}/documents.parquet")
    columns = documents.columns
    remaining_ids = [n for (n,) in collect_sorted_rows(documents, "doc_id")]
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filter_stages, ([20, 21, 22], range(30, 40), [40, 1], [41])
    ):
        documents = materialize(stage(spark, documents, planted), "stage")
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert documents.columns == columns
        assert [n for (n,) in collect_sorted_rows(documents, "doc_id")] == remaining_ids
    expected = [
        (n, generate_sentence(n), len(generate_sentence(n)))
        for n in sorted(CLEAN_DOC_IDS)
    ]
    assert collect_sorted_rows(documents, "doc_id", "text", "n_chars") == expected
    source_counts = dict(
        mix_stage(spark, documents, planted).groupBy("source").count().collect()
    )
    assert source_counts == {"big": 12, None: 8}


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
