"""Default timestamps for jobs.

Jobs over stored tables do not read the system clock, so reruns are deterministic. Each takes its
timestamps as keyword arguments, which default to the values here. The CLI passes the current time
as ``now``.
"""

from datetime import datetime, timezone

AS_OF = datetime(2024, 2, 1, 12, tzinfo=timezone.utc)

# Models are trained on observations before these cutoffs and evaluated on the rest.
TRAINING_CUTOFF = datetime(2024, 1, 15, tzinfo=timezone.utc)
RENEWAL_CUTOFF = datetime(2024, 1, 12, tzinfo=timezone.utc)

# Logged checks before this cutoff are eligible for archiving.
RETENTION_CUTOFF = datetime(2024, 1, 2, 12, tzinfo=timezone.utc)
