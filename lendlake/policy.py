"""The library chain's lending rules and the default reporting dates for jobs."""

from datetime import date

LOAN_LIMIT = 3
LOAN_DAYS = 20
HIGH_DEMAND_LOANS = 10

# Jobs never read the system clock, so reruns are deterministic. Pass ``as_of`` to override.
REPORT_DATE = date(2023, 12, 15)
BILLING_DATE = date(2024, 12, 31)
