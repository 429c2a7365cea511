"""Settings for a monitoring run."""

import json
from dataclasses import dataclass
from pathlib import Path

from certfleet.functions.certificates import (
    DEFAULT_EXPIRY_THRESHOLD,
    validate_threshold,
)


@dataclass(frozen=True)
class MailSettings:
    """SMTP settings for the run summary email. ``recipients`` is a comma-separated list.

    The password is never stored in a file: ``password_variable`` names the environment variable
    that holds it. Authentication is skipped if ``user`` is not set.
    """

    server: str
    sender: str
    recipients: str
    port: int = 587
    subject: str = "TLS certificate report"
    user: str | None = None
    password_variable: str = "CERTFLEET_SMTP_PASSWORD"


@dataclass(frozen=True)
class MonitorSettings:
    """Input and output settings for a run, validated on construction before probing starts.

    Both table settings are treated as paths if they contain a slash, otherwise as catalog names.

    Attributes:
        hosts_table: Endpoints with ``hostname``, ``port`` and an optional unique ``endpoint_id``.
            Without that column, rows get stable IDs from a registry in ``log_dir``.
        results_table: Atomically overwritten by each run. If a path, read it with ``load_table``.
        log_dir: Location of the ``probe_runs`` and ``probe_attempts`` tables each run appends to.
        report_dir: Holds one report per day.
        expiry_threshold: A certificate with at most this many whole days left is expiring soon.
        table_format: Format of the results table, and of a host table given by path.
        waves: Number of batches to probe the host list in, each saved before the next begins. An
            interrupted run keeps its completed batches and can be resumed.
        csv_report: Whether to also write a human-readable CSV copy of each report.
        mail: If set, the CLI emails a summary of each run.
    """

    hosts_table: str
    results_table: str
    log_dir: str
    report_dir: str
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD
    table_format: str = "parquet"
    waves: int = 1
    csv_report: bool = False
    mail: MailSettings | None = None

    def __post_init__(self) -> None:
        validate_threshold(self.expiry_threshold)
        if not isinstance(self.waves, int) or self.waves < 1:
            raise ValueError(
                f"waves must be a positive whole number, not {self.waves!r}"
            )

    @classmethod
    def from_file(cls, path: str) -> "MonitorSettings":
        """Load settings from a JSON file whose keys match the attribute names."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        mail_config = config.pop("mail", None)
        return cls(**config, mail=MailSettings(**mail_config) if mail_config else None)

    @classmethod
    def in_folder(
        cls,
        hosts_table: str,
        output_dir: str,
        expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    ) -> "MonitorSettings":
        """Create settings that write all output under ``output_dir``."""
        return cls(
            hosts_table=hosts_table,
            results_table=f"{output_dir}/results",
            log_dir=output_dir,
            report_dir=f"{output_dir}/reports",
            expiry_threshold=expiry_threshold,
        )
