"""The query catalogue and the command line."""

from footfall.__main__ import main


def test_command_line_lists_and_runs(spark, data_root, scratch_dir, capsys):
    assert main(["--list"]) == 0
    assert "daily_review_counts" in capsys.readouterr().out
    assert main(["weather_day_flags", f"{data_root}/sf0.001", "--out", f"{scratch_dir}/flags"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/flags").count() > 0
