"""Tests for the CLI and the summary email."""

import json
from unittest import mock

import pytest

from certfleet import cli
from certfleet.operators.probing import LiveNetwork
from certfleet.plans.catalog import all_jobs
from tests.support.rows import (
    DAY,
    NOW,
    SECOND,
    make_attempt,
    make_certificate,
    collect_sorted_rows,
    write_fleet,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def write_settings_file(tmp_path, **overrides: object) -> str:
    # An endpoint with a null hostname fails before any connection is opened.
    write_fleet(tmp_path, host_list=[(1, None, 443)])
    settings = {
        "hosts_table": f"{tmp_path}/host_list.parquet",
        "results_table": f"{tmp_path}/results",
        "log_dir": f"{tmp_path}/log",
        "report_dir": f"{tmp_path}/reports",
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings | overrides))
    return str(tmp_path / "settings.json")


def test_monitor_prints_and_emails_summary(tmp_path, capsys, monkeypatch):
    # Dummy credentials for this test.
    account = {"server": "mail.invalid", "user": "robot"}
    monkeypatch.setenv("CERTFLEET_SMTP_PASSWORD", "not-a-password")
    mail = account | {"sender": "robot@mail.invalid", "recipients": "ops@mail.invalid"}

    with mock.patch("smtplib.SMTP") as smtp:
        cli.main(["monitor", write_settings_file(tmp_path, mail=mail)])

    stdout = capsys.readouterr().out
    assert stdout.startswith(
        "Expired Certificates (Count: 0)\n  No expired certificates.\n"
    )
    assert (
        f"Invalid Certificates (Count: 1)\n\nFull report: {tmp_path}/reports/" in stdout
    )
    smtp_client = smtp.return_value.__enter__.return_value
    assert [name for name, *_ in smtp_client.method_calls] == [
        "starttls",
        "login",
        "send_message",
    ]
    smtp_client.login.assert_called_once_with("robot", "not-a-password")
    (message,) = smtp_client.send_message.call_args.args
    assert (message["To"], message.get_content()) == ("ops@mail.invalid", stdout)


def test_resume_completes_interrupted_run_once(tmp_path, capsys):
    settings_path = write_settings_file(tmp_path)
    with mock.patch.object(LiveNetwork, "probe", side_effect=OSError), pytest.raises(
        OSError
    ):
        cli.main(["monitor", settings_path])

    cli.main(["resume", settings_path])
    assert "Invalid Certificates (Count: 1)" in capsys.readouterr().out
    cli.main(["resume", settings_path])
    assert capsys.readouterr().out == "There is nothing to resume.\n"


def test_rejects_string_threshold_before_probing(tmp_path):
    with pytest.raises(ValueError, match="expiry_threshold"):
        cli.main(["monitor", write_settings_file(tmp_path, expiry_threshold="30")])
    assert not (tmp_path / "log").exists()


def test_run_applies_job_options_and_saves_result(spark, tmp_path):
    data_dir = write_fleet(
        tmp_path, probe_attempts=[make_attempt(1, **make_certificate(NOW + 45 * DAY))]
    )
    output_path = f"{tmp_path}/saved"

    cli.main(
        [
            "run",
            "expiry_status",
            data_dir,
            "--expiry-threshold",
            "60",
            "--save",
            output_path,
        ]
    )

    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (1, 45, "expiring soon")
    ]


def test_expiring_report_includes_last_second_of_threshold_day(spark, tmp_path):
    expiries = {1: NOW + 15 * DAY - SECOND, 2: NOW + 15 * DAY}
    attempts = [
        make_attempt(key, endpoint_id=key, **make_certificate(expiry))
        for key, expiry in expiries.items()
    ]
    data_dir = write_fleet(
        tmp_path, probe_runs=[(1, NOW, NOW)], probe_attempts=attempts
    )
    output_path = f"{tmp_path}/saved"

    cli.main(
        [
            "run",
            "expiring_report",
            data_dir,
            "--expiry-threshold",
            "14",
            "--save",
            output_path,
        ]
    )

    assert collect_sorted_rows(spark.read.parquet(output_path), "days_to_expiry") == [
        (14,)
    ]


@pytest.mark.parametrize(("options", "due"), [([], 1), (["--now", NOW.isoformat()], 0)])
def test_now_option_defaults_to_current_time(spark, tmp_path, options, due):
    data_dir = write_fleet(
        tmp_path, host_list=[(1, "a.example", 443)], probe_attempts=[make_attempt(1)]
    )
    cli.main(["run", "endpoints_due", data_dir, "--save", f"{tmp_path}/due", *options])
    assert spark.read.parquet(f"{tmp_path}/due").count() == due


def test_rejects_unsupported_job_option(tmp_path):
    with pytest.raises(SystemExit, match="run_diff does not take seed"):
        cli.main(["run", "run_diff", str(tmp_path), "--seed", "1"])


def test_lists_all_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _description in listed_jobs] == list(all_jobs())
