"""Command-line interface. See ``python -m certfleet --help``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime, timezone

from certfleet import mail
from certfleet.monitor import Monitor, Report
from certfleet.operators.runs import get_latest_run
from certfleet.plans.catalog import all_jobs
from certfleet.session import build_session
from certfleet.settings import MonitorSettings
from certfleet.sources.tables import replace_table
from certfleet.sources.workspace import tidy_workspace

# Options that the "run" command forwards to the job, as name -> (type, help text).
_JOB_OPTIONS = {
    "output_dir": (str, "where the job keeps the tables that it writes"),
    "now": (
        datetime.fromisoformat,
        "the present, as in 2024-02-01T12:00:00Z; else the clock's",
    ),
    "cutoff": (
        datetime.fromisoformat,
        "the time up to which a model learns, or checks retire",
    ),
    "expiry_threshold": (float, "days left at which a certificate is expiring soon"),
    "batches": (int, "how many batches to make"),
    "seed": (int, "seed of a random sample"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _run_monitor(options: argparse.Namespace) -> None:
    settings = MonitorSettings.from_file(options.settings)
    spark = build_session()
    with tidy_workspace(spark):
        _publish_summary(Monitor(spark, settings).run(), settings)


def _resume_run(options: argparse.Namespace) -> None:
    settings = MonitorSettings.from_file(options.settings)
    spark = build_session()
    monitor = Monitor(spark, settings)
    now = datetime.now(timezone.utc)
    with tidy_workspace(spark):
        # Only resume the latest run; an earlier run would overwrite newer results.
        if monitor.resume(
            get_latest_run(monitor.log.runs()), monitor.log.attempts(), now
        ).isEmpty():
            print("There is nothing to resume.")
        else:
            _publish_summary(monitor.report(now), settings)


def _publish_summary(report: Report, settings: MonitorSettings) -> None:
    summary = mail.format_summary(report.headings.collect(), report.location)
    print(summary)
    if settings.mail:
        mail.send_summary(summary, settings.mail)


def _list_jobs(_options: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in all_jobs().items()
    }
    print(
        "".join(f"{name:28}{summary}\n" for name, summary in summaries.items()), end=""
    )


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in _JOB_OPTIONS
    }
    job_params = inspect.signature(job).parameters.keys()
    if unsupported := job_kwargs.keys() - job_params:
        raise SystemExit(
            f"{options.job} does not take {', '.join(sorted(unsupported))}"
        )
    if "now" in job_params:
        job_kwargs.setdefault("now", datetime.now(timezone.utc))
    spark = build_session()
    with tidy_workspace(spark):
        result = job(spark, options.data_dir, **job_kwargs)
        if options.save:
            replace_table(result, options.save, options.format)
        else:
            result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "certfleet", description="TLS certificate monitoring on Spark"
    )
    commands = parser.add_subparsers(required=True)

    monitor = commands.add_parser(
        "monitor", help="probe a host table and publish the day's report"
    )
    monitor.add_argument("settings", help="a JSON file of settings")
    monitor.set_defaults(command=_run_monitor)

    resume = commands.add_parser(
        "resume", help="finish the latest run, if it stopped early"
    )
    resume.add_argument("settings", help="a JSON file of settings")
    resume.set_defaults(command=_resume_run)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", help="run a job over a folder of tables")
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--save", metavar="TABLE", help="store the result instead of previewing it"
    )
    run.add_argument("--format", default="parquet", help="format of the stored result")
    for name, (arg_type, help_text) in _JOB_OPTIONS.items():
        flag = f"--{name.replace('_', '-')}"
        run.add_argument(flag, type=arg_type, default=argparse.SUPPRESS, help=help_text)
    run.set_defaults(command=_run_job)
    return parser
