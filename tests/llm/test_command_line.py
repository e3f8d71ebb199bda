from feedstats.llm import __main__ as command_line
from tests.llm.corpus import pages


def test_job_reads_input_table_and_writes_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    pages(spark, [(1, "http://example.com/", "<p>text</p>")]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    command_line.main(
        ["page_texts", "--data", str(tmp_path), "--output", f"{tmp_path}/out"]
    )
    assert tuple(spark.read.parquet(f"{tmp_path}/out").first()) == (
        1,
        "http://example.com/",
        "text",
        4,
    )
