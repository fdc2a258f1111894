"""Tests for locating an export in a mailbox. All messages, addresses and payloads are synthetic."""

import hashlib
from datetime import timedelta

import pytest
from dueboard.sources.mail import read_attachments, read_messages
from tests.support.compare import collect_sorted_rows
from tests.support.tables import AS_OF, make_dataframe, make_message, make_page, run


def make_inbox_df(spark, *entries):
    return read_messages(
        make_dataframe(spark, "message_pages", [make_page(1, list(entries))])
    )


def test_read_messages_takes_all_fields_from_latest_duplicate(spark):
    pages = [
        make_page(
            3,
            [make_message("a", AS_OF, subject="earlier")],
            fetched_utc=AS_OF - timedelta(hours=1),
        ),
        make_page(1, [make_message("a", AS_OF, subject="lower page")]),
        make_page(
            2, [make_message("a", AS_OF, subject="first place"), None, {"id": "a"}]
        ),
        make_page(4, '{"value": [{"id": "a", "subject": "cut off"}'),
    ]
    messages_df = read_messages(make_dataframe(spark, "message_pages", pages))
    assert collect_sorted_rows(messages_df) == [(1, "a", 2, None, "", "", False)]
