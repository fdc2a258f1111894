"""Business rules that can be configured per deployment."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ReportRules:
    """Ticket filters and warning cutoff for the report.

    Attributes:
        level3_queue: The queue whose open tickets make up the backlog.
        breakdown_queue: The queue whose tickets are broken down by classification.
        cancelled_status: The only order status treated as inactive.
        cutoff_days: Number of calendar days from the snapshot to the warning cutoff.
        cutoff_hour: Hour of day (0-23) of the warning cutoff.
    """

    level3_queue: str = "SSOD"
    breakdown_queue: str = "CSOD"
    cancelled_status: str = "ОТКАЖАН"
    cutoff_days: int = 1
    cutoff_hour: int = 16

    def __post_init__(self) -> None:
        if self.cutoff_days < 0 or not 0 <= self.cutoff_hour <= 23:
            raise ValueError(
                "cutoff_days must not be negative and cutoff_hour must be 0 to 23"
            )


@dataclass(frozen=True)
class MailRules:
    """Criteria for matching the message that contains a run's export.

    Attributes:
        subject_keyword: Case-insensitive substring that the subject must contain.
        days_back: Length of the lookback window, in 24-hour periods.
        message_limit: Maximum number of recent messages a run examines, or None for no limit.
        spreadsheet_suffixes: Case-insensitive file extensions accepted for an export.
    """

    subject_keyword: str = "otvoreniprecki"
    days_back: int = 1
    message_limit: int | None = 10
    spreadsheet_suffixes: tuple[str, ...] = (".xlsx", ".xls")

    def __post_init__(self) -> None:
        if self.days_back < 1 or (
            self.message_limit is not None and self.message_limit < 1
        ):
            raise ValueError("days_back and message_limit must be at least 1")


REPORT_RULES = ReportRules()
MAIL_RULES = MailRules()
