import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtcast.sources.scratch import materialize
from tests.llm.corpus import (
    preserves_conflicting_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import make_arrow_table, assert_same_rows, collect_by_key, make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
ITEM, FOOTER = prose(500, 30), prose(501, 60)


def write_tables(output_dir, texts):
    rows = [
        (i, text, "en", ("web", None)[i % 2], len(text or ""))
        for i, text in texts.items()
    ]
    labels = [(i, int(i < 40)) for i in texts if i < 55]
    tables = {
        "documents": make_arrow_table(DOCUMENT_SCHEMA, rows),
        "labels": make_arrow_table({"doc_id": "bigint", "quality": "int"}, labels),
        "benchmark": make_arrow_table(
            {"item_id": "bigint", "text": "string"}, [(1, ITEM)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def planted_dir(tmp_path):
    # Synthetic corpus with low-quality text, duplicates and benchmark contamination.
    texts = {i: prose(i, 5 + 30 * i) for i in range(40)}
    texts |= {i: prose(i).upper().replace(" ", " $$ ") for i in range(40, 60)}
    texts |= {i: f"{prose(i)}\n{FOOTER}" for i in (60, 61)}
    texts |= {
        62: texts[39].replace(" ", "  ", 1),
        63: f"{prose(63)} {ITEM}",
        64: None,
        65: "",
    }
    return write_tables(tmp_path, texts)


def test_each_stage_removes_expected_content(spark, planted_dir):
    docs = add_conflicting_columns(
        spark.read.parquet(f"{planted_dir}/documents.parquet")
    )
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, planted_dir))
        assert docs.columns == columns
        stage_outputs.append(collect_by_key(docs, "doc_id"))

    filtered, trimmed, deduplicated, decontaminated = stage_outputs
    assert sorted(filtered) == [*range(40), *range(60, 66)]
    assert (trimmed[60], trimmed[61].text) == (filtered[60], prose(61))
    assert trimmed[61].n_chars == len(prose(61))
    assert trimmed.keys() - deduplicated.keys() == {62, 65}
    assert deduplicated.keys() - decontaminated.keys() == {63}

    mixed = corpus_pipeline.mix_sources(spark, docs, planted_dir).collect()
    assert 10 < len(mixed) < len(decontaminated) and preserves_conflicting_columns(
        mixed
    )
    assert all(row.text == decontaminated[row.doc_id].text for row in mixed)


def test_stages_handle_edge_cases_and_drop_duplicates_without_leaving_fragments(
    spark, planted_dir
):
    base_df = spark.read.parquet(f"{planted_dir}/documents.parquet").filter(
        "doc_id < 60"
    )
    duplicate_text = f"{prose(70)}\nThe end\n{prose(71)}\n\nOK"
    long_text = prose(72, 60_000)
    edge_cases = [
        (70, duplicate_text),
        (71, duplicate_text),
        (72, long_text),
        (None, prose(73)),
    ]
    edge_cases += [(74, prose(74)), (74, prose(74)), (75, prose(75)), (75, prose(76))]
    edge_cases_df = make_df(
        spark, DOCUMENT_SCHEMA, [(*row, None, "web", len(row[1])) for row in edge_cases]
    )
    user_columns = {
        name: F.lit("mine")
        for name in ("topic", "n_tokens", "copies", "n_lines", "N_Dropped")
    }
    docs = base_df.union(edge_cases_df).withColumns(user_columns)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, planted_dir))
        assert docs.select(*user_columns).distinct().collect() == [
            ("mine",) * len(user_columns)
        ]
        stage_outputs.append(
            docs.filter("doc_id >= 70 OR doc_id IS NULL")
            .select("doc_id", "text")
            .collect()
        )

    assert_same_rows(stage_outputs[0], edge_cases)
    assert_same_rows(stage_outputs[1], [row for row in edge_cases if row[0] != 71])
    assert_same_rows(stage_outputs[2], set(stage_outputs[1]))
    assert_same_rows(stage_outputs[3], stage_outputs[2])
    assert set(stage_outputs[4]) <= set(stage_outputs[3])


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, {})).collect() == []
