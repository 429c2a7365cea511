"""Email notifications for published reports.

Reports can be arbitrarily large, so the email contains only summary counts and the report location.
"""

import os
import smtplib
import ssl
from collections.abc import Iterable
from email.message import EmailMessage

from pyspark.sql import Row

from certfleet.settings import MailSettings

_TIMEOUT_S = 60


def format_summary(headings: Iterable[Row], location: str) -> str:
    """Format a report's section headings and location as plain text."""
    sections = [
        f"{row.heading}\n  {row.empty_note}" if row.empty_note else row.heading
        for row in sorted(headings, key=lambda row: row.section_no)
    ]
    return "\n".join([*sections, "", f"Full report: {location}"])


def send_summary(body: str, settings: MailSettings) -> None:
    """Email a summary over a verified TLS connection. Raises if delivery fails."""
    message = EmailMessage()
    message["Subject"] = settings.subject
    message["From"] = settings.sender
    message["To"] = settings.recipients
    message.set_content(body)

    with smtplib.SMTP(settings.server, settings.port, timeout=_TIMEOUT_S) as smtp:
        smtp.starttls(context=ssl.create_default_context())
        if settings.user:
            smtp.login(settings.user, os.environ[settings.password_variable])
        smtp.send_message(message)
