import runpy

import pytest


def test_help_lists_text_jobs(monkeypatch, capsys):
    monkeypatch.setattr("sys.argv", ["hammerlot.llm", "--help"])
    with pytest.raises(SystemExit):
        runpy.run_module("hammerlot.llm", run_name="__main__")
    assert {"near_duplicate_groups", "page_texts"} <= set(
        capsys.readouterr().out.split()
    )
