import os

import pytest

from reelrank.llm.__main__ import JOBS, main
from tests.llm.support import read_stored_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("reelrank.cli.build_session", lambda: spark)


def test_every_job_has_a_subcommand_with_help(capsys):
    assert len(JOBS) == 10
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(sample_dir, tmp_path, monkeypatch):
    options = [
        "--tokenizer-dir",
        os.environ["TOKENIZER_DIR"],
        "--save",
        str(tmp_path / "tokens.parquet"),
    ]
    monkeypatch.delenv("TOKENIZER_DIR")
    main(["token_digests", "--data-dir", sample_dir, *options])
    saved_rows = read_stored_rows(tmp_path, "tokens")
    docs = read_stored_rows(sample_dir, "documents")
    assert [row["doc_id"] for row in saved_rows] == [doc["doc_id"] for doc in docs]
