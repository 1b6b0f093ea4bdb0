from blotter.llm import __main__ as command_line
from tests.llm.samples import create_docs_df


def test_cli_runs_named_query_and_writes_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    create_docs_df(spark, {7: "Released under the MIT License."}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    command_line.main(
        ["license_scan", "--data", str(tmp_path), "--output", str(tmp_path / "found")]
    )
    assert spark.read.parquet(str(tmp_path / "found")).first().licenses == ["MIT"]
