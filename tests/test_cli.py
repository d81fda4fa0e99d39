"""The command-line runner lists every job of the scheduler module."""

from melodia import cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "song_popularity_rank" in listed and "integrity_report" in listed and "seed_catalog" in listed
    assert listed == sorted(listed) and "placeholder_albums" not in listed
