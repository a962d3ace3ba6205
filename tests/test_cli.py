import pytest

from pannier.cli import find_jobs, parse_job_args
from pannier.plans import training


def test_option_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        parse_job_args(["recommend_one_basket", "tables"])
    assert "--basket-key" in capsys.readouterr().err


def test_job_that_writes_output_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        parse_job_args(["bpr_fit", "tables"])
    assert "--out-dir" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        parse_job_args(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())
