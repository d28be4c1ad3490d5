from payscope.__main__ import main, reports


def test_cli_lists_and_runs_a_report(spark, sf001, tmp_path, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "merchant_watchlist" in listed and "stream_transactions" in listed
    assert set(listed) == set(reports())
    out = str(tmp_path / "overview")
    assert main(["daily_overview", "--folder", sf001, "--out", out, "--as-of", "2025-11-30"]) == 0
    assert spark.read.parquet(out).count() == 1
