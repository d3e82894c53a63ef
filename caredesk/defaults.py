"""Default values for job parameters.

Jobs never read the system clock. Run times and as-of dates are arguments, so runs are reproducible.
"""

from datetime import datetime

RUN_TIME = datetime(2025, 12, 1)
AS_OF = RUN_TIME.date()

RESOLUTION_TARGET_HOURS = 24
WEB_FORM_SCHEMA = "support"
