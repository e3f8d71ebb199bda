import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from feedstats.folders import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_results,
)
from tests.llm.test_packing import validate_and_group_sequences

FOOTER = "All rights to this made-up page are reserved"


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text("item", 30)]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    input_rows = [
        *((n, f"{generate_text(n, 40)}\n{FOOTER}") for n in range(1, 8)),
        (10, generate_text("short", 19)),
        *(
            (20, generate_text("near", 200)),
            (21, generate_text("near", 195)),
            (22, generate_text("near", 200)),
        ),
        *(
            (n, f"{generate_text(n, 60)} {generate_text('passage', 51)}")
            for n in (30, 31)
        ),
        (32, generate_text("passage", 51)),
        (40, f"{generate_text(40, 50)} {generate_text('item', 30)}"),
    ]
    docs_df = make_documents_df(
        spark,
        [(*row, None) for row in input_rows + make_edge_case_documents()],
        "source",
    )
    docs_df = docs_df.withColumns(
        {
            "n_chars": length("text").cast("long"),
            "kept": lit("mine"),
            "n_words": lit(-1),
        }
    )
    input_dtypes, ids_per_stage = docs_df.dtypes, []
    for name, run_stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = materialize(run_stage(spark, docs_df, data_dir), name)
        rows = collect_results(docs_df)
        assert docs_df.dtypes == input_dtypes
        assert all(
            (row["n_chars"], row["kept"], row["n_words"])
            == (len(row["text"]), "mine", -1)
            for row in rows
        )
        ids_per_stage.append({row["doc_id"] for row in rows})

    input_ids = {doc_id for doc_id, _ in input_rows + make_edge_case_documents()}
    dropped_ids = [
        before - after
        for before, after in zip([input_ids, *ids_per_stage], ids_per_stage)
    ]
    assert dropped_ids == [
        {10, 9001, 9002, 9003, 9004, 9005, 9008},
        {21, 22},
        {32},
        {40},
    ]
    texts = {row["doc_id"]: row["text"] for row in rows}
    expected = {
        1: generate_text(1, 40),
        20: generate_text("near", 200),
        30: generate_text(30, 60),
        9009: generate_text("twice", 60),
    }
    assert expected.items() <= texts.items()

    pieces = (
        corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, data_dir)
        .toArrow()
        .to_pylist()
    )
    assert validate_and_group_sequences(pieces, 2048) and sum(
        piece["piece"] == 0 for piece in pieces
    ) == len(rows)


def test_empty_input(spark, data_dir):
    make_documents_df(spark, [], "source").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()
