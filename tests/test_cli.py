import json
from dataclasses import replace

import pandas as pd
import pytest

from riskloom.cli import build_parser, main
from riskloom.jobs import JOBS
from riskloom.plans.features.profiles import FULL_PROFILE
from riskloom.plans.modelling.training import LIGHT_SETTINGS
from riskloom.streaming.feeds import TriggerOptions


def parse(command_line):
    return build_parser().parse_args(command_line.split())


def test_runs_job_with_options_and_writes_result(spark, tiny_dir, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "recent_payment_stats",
            tiny_dir,
            "--last-n",
            "1",
            "2",
            "--result",
            result_path,
        ]
    )
    assert set(pd.read_parquet(result_path).last_n) == {1, 2}


def test_training_jobs_use_their_default_settings():
    assert parse("risk_scoring_light in").settings == LIGHT_SETTINGS
    full_settings = parse("risk_scoring_full in").settings
    assert (full_settings.max_rounds, full_settings.patience) == (6000, 300)
    assert (full_settings.trees_per_step, full_settings.max_bins) == (1, 255)
    assert not parse(
        "risk_scoring_full in --settings skip_copies=false"
    ).settings.skip_copies


def test_parses_settings_from_key_value_pairs_or_json_file(tmp_path):
    expected = replace(LIGHT_SETTINGS, max_rounds=50, learning_rate=0.05)
    inline_args = parse(
        "risk_scoring_light in --settings max_rounds=50,learning_rate=0.05"
    )
    (tmp_path / "s.json").write_text(
        json.dumps({"max_rounds": 50, "learning_rate": 0.05})
    )
    file_args = parse(
        f"train_scoring_model in out --profile full --settings {tmp_path}/s.json"
    )
    assert (inline_args.settings, file_args.settings, file_args.profile) == (
        expected,
        expected,
        FULL_PROFILE,
    )
    assert parse(
        "stream_latest_card_state in --pace files_per_batch=7"
    ).pace == TriggerOptions(7)


@pytest.mark.parametrize(
    "settings", ["depth_limit=3", "max_rounds=many", "max_rounds=0"]
)
def test_rejects_invalid_settings_before_spark_starts(settings, capsys):
    with pytest.raises(SystemExit):
        parse(f"risk_scoring_light in --settings {settings}")
    assert "argument --settings" in capsys.readouterr().err


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for job_name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([job_name, "--help"])
        assert "--result" in capsys.readouterr().out
