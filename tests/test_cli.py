"""The command line lists the jobs that take (spark, data_dir) and return a DataFrame."""

from tickbars.__main__ import jobs, main


def test_list_prints_one_line_per_job(capsys):
    main(["--list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs()) and any(line.startswith("bars_latest ") for line in lines)
