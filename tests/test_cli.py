"""The command line lists the jobs and rejects malformed calls."""

from vitalake.__main__ import jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(jobs())
    assert {"patient_batch_job", "streaming_gold_maintenance", "gold_top_preview"} <= set(listed)


def test_unknown_job_or_missing_arguments_print_usage(capsys):
    assert main(["run", "no_such_job", "a", "b"]) == 2
    assert main(["run", "gold_top_preview"]) == 2
    assert "python -m vitalake run" in capsys.readouterr().err
