from vltava.__main__ import main


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "top_content_words:" in out and "merge_viewed_edge:" in out


def test_unknown_job():
    assert main(["run", "no_such_job", "/nowhere"]) == 2
