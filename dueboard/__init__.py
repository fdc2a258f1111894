"""Deadline reporting and backlog analytics for fault-ticket exports, on Apache Spark."""

from dueboard.rules import MailRules, ReportRules

__all__ = ["MailRules", "ReportRules"]
