import base64
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from dueboard import MailRules, ReportRules
from dueboard.functions.deadlines import deadline_bucket, sla_cutoff, sla_status
from dueboard.functions.numbers import (
    to_int_or_default,
    format_percent,
    row_total,
    share_percent,
)
from dueboard.functions.payloads import (
    decode_payload,
    encode_payload,
    parse_json_object,
)
from dueboard.functions.text import escape_markup, normalize_label, report_name
from dueboard.functions.times import (
    hours_between,
    parse_day_first,
    parse_utc,
    timestamp_ntz_lit,
    week_start,
)
from tests.support.tables import AS_OF, dataframe_from_columns
from tests.support.times import parse_timestamp_reference


def evaluate_expression(spark, expression, values):
    """Evaluate ``expression`` on a column ``x`` of ``values`` and map each input to its result."""
    rows = dataframe_from_columns(spark, x=list(values)).select(expression).collect()
    return dict(zip(values, (row[0] for row in rows)))


def test_parse_day_first_accepts_supported_formats(spark):
    expected = {
        "01.02.2024": datetime(2024, 2, 1),
        "  1/2/2024 3:04 ": datetime(2024, 2, 1, 3, 4),
        "01-02-2024T23:59:59": datetime(2024, 2, 1, 23, 59, 59),
        "2024-02-29 7:00": datetime(2024, 2, 29, 7),
        "31.03.2024 02:30": datetime(2024, 3, 31, 2, 30),
        "10.10.1582": datetime(1582, 10, 10),
        "01.01.0001": datetime(1, 1, 1),
    }
    assert evaluate_expression(spark, parse_day_first("x"), expected) == expected


def test_parse_day_first_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "31.02.2024",
        "03/25/2024",
        "14.03.24",
        "1.2-2024",
        "2024-2-1",
        "2024.02.01",
    ]
    texts += [
        "1.2.2024 24:00",
        "1.2.2024 1:60",
        "1.2.2024 1:00:60",
        "1.2.2024  1:00",
        "1.2.2024 1",
    ]
    texts += [
        "1.2.2024\n",
        "\t1.2.2024",
        "1.2.2024 1:00:00.5",
        "1.2.2024T",
        "١.2.2024",
        "1.1.0000",
    ]
    assert set(evaluate_expression(spark, parse_day_first("x"), texts).values()) == {
        None
    }


TIMESTAMP_LIKE_STRINGS = st.from_regex(
    r" ?([0-3]?[0-9][./-][01]?[0-9][./-][0-9]{4}|[0-9]{4}-[01][0-9]-[0-3]?[0-9])"
    r"([ T][0-2]?[0-9]:[0-6][0-9](:[0-6][0-9])?)? ?",
    fullmatch=True,
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TIMESTAMP_LIKE_STRINGS, min_size=20, max_size=40))
def test_parse_day_first_matches_reference_parser(spark, texts):
    expected = {text: parse_timestamp_reference(text) for text in texts}
    assert evaluate_expression(spark, parse_day_first("x"), expected) == expected


def test_parse_day_first_preserves_timestamp_input(spark):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 250)
    assert (
        spark.range(1).select(parse_day_first(timestamp_ntz_lit(timestamp))).first()[0]
        == timestamp
    )


def test_parse_utc_normalizes_offsets_to_utc(spark):
    expected = {
        "2024-03-31T02:30:00Z": datetime(2024, 3, 31, 2, 30),
        "2024-10-27T01:30:00.25Z": datetime(2024, 10, 27, 1, 30, 0, 250_000),
        "2024-04-11T09:15:00+02:00": datetime(2024, 4, 11, 7, 15),
        "2024-02-30T00:00:00Z": None,
        "2024": None,
    }
    assert evaluate_expression(spark, parse_utc("x"), expected) == expected


def test_hours_between_and_week_start_use_wall_clock_time(spark):
    saturday = timestamp_ntz_lit("2024-03-30 12:00")
    sunday = timestamp_ntz_lit("2024-03-31 12:30")
    actual = (
        spark.range(1)
        .select(hours_between(saturday, sunday), week_start(sunday))
        .first()
    )
    assert tuple(actual) == (24.5, datetime(2024, 3, 25).date())


def test_sla_status_and_deadline_bucket_boundaries(spark):
    due_soon_status = "will be overdue tomorrow at 4"
    expected = {
        "15.01.2024 09:59:59": ("overdue", "breached"),
        "15.01.2024 10:00:00": ("overdue", None),
        "15.01.2024 23:59:59": ("not overdue", "due_soon"),
        "16.01.2024 00:00:00": (due_soon_status, "due_soon"),
        "16.01.2024 16:00:00": (due_soon_status, "due_soon"),
        "16.01.2024 16:00:01": ("not overdue", "on_track"),
        "never": ("unknown", None),
    }
    timestamp_cols = parse_day_first("x"), timestamp_ntz_lit(AS_OF)
    status_and_bucket = struct(
        sla_status(*timestamp_cols), deadline_bucket(*timestamp_cols)
    )
    assert evaluate_expression(spark, status_and_bucket, expected) == expected


def test_sla_cutoff_uses_custom_rules(spark):
    cutoff = sla_cutoff(
        timestamp_ntz_lit("2024-03-28 23:00"), ReportRules(cutoff_days=3, cutoff_hour=2)
    )
    assert spark.range(1).select(cutoff).first()[0] == datetime(2024, 3, 31, 2)


def test_invalid_rules_raise_value_error():
    with pytest.raises(ValueError, match="cutoff_hour"):
        ReportRules(cutoff_hour=24)
    with pytest.raises(ValueError, match="message_limit"):
        MailRules(message_limit=0)


def test_share_percent_rounds_half_to_even_after_scaling(spark):
    expected = {
        (1, 1): "50.0%",
        (1, 2): "33.33%",
        (5, 155): "3.12%",
        (23, 3977): "0.57%",
    }
    expected |= {(0, 4): "0.0%", (4, 0): "100.0%", (0, 0): None}
    share = format_percent(share_percent(col("x")[0], col("x")[1]))
    assert evaluate_expression(spark, share, expected) == expected


def test_format_percent_has_no_floating_point_artifacts(spark):
    formatted = evaluate_expression(
        spark, format_percent(col("x") / 100), range(10_001)
    )
    assert formatted == {
        hundredths: f"{hundredths / 100}%" for hundredths in range(10_001)
    }


def test_to_int_or_default_truncates_decimals_and_defaults_to_zero(spark):
    expected = {"12.0": 12, "12.9": 12, "-12.9": -12, " 7 ": 7, "1e2": 100}
    expected |= dict.fromkeys(["33.3%", "NaN", "Infinity", "1e40", "", None], 0)
    assert evaluate_expression(spark, to_int_or_default("x"), expected) == expected


def test_row_total_treats_nulls_as_zero(spark):
    assert evaluate_expression(spark, row_total(["x", lit(2)]), [1, None]) == {
        1: 3,
        None: 2,
    }


def test_normalize_label_trims_only_surrounding_whitespace(spark):
    expected = {"\t\xa0вкупно \r\n": "ВКУПНО", " a  b ": "A  B", "  ": "", None: None}
    assert (
        evaluate_expression(spark, normalize_label("x", "upper"), expected) == expected
    )
    assert evaluate_expression(spark, normalize_label("x"), [" Ab\n"]) == {
        " Ab\n": "Ab"
    }


def test_report_name_and_escape_markup(spark):
    name = report_name(timestamp_ntz_lit("2024-03-01 23:59"), suffix=".xlsx")
    actual = spark.range(1).select(name, escape_markup(lit("<'&lt;\">"))).first()
    assert tuple(actual) == (
        "Lista na precki - TT 01-03-2024.xlsx",
        "&lt;'&amp;lt;\"&gt;",
    )


def test_payloads_round_trip_as_single_line_base64(spark):
    payloads = [bytes(range(size)) for size in (0, 1, 2, 57, 58, 256)]
    encoded = {payload: base64.b64encode(payload).decode() for payload in payloads}
    assert evaluate_expression(spark, encode_payload("x"), payloads) == encoded
    decoded = evaluate_expression(spark, decode_payload(encode_payload("x")), payloads)
    assert list(decoded.values()) == payloads


def test_decode_payload_accepts_only_standard_base64(spark):
    # The malformed inputs are synthetic.
    expected = {"YWJj": b"abc", "YQ": b"a", "Y Q\t=\r\n=\n": b"a", " ": b""}
    expected |= dict.fromkeys(["Y", "YQ=", "YQ==YQ==", "YW-_", "YW\fJj", "====", None])
    assert evaluate_expression(spark, decode_payload("x"), expected) == expected


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    # The malformed inputs are synthetic.
    expected = dict.fromkeys(["{}", ' {"a": [1, {"b": null}], "a": 2}\n'], True)
    expected |= dict.fromkeys(
        [None, "", "null", "[{}]", '{"a": 1', "{} {}", "{},{}"], False
    )
    expected |= dict.fromkeys(
        ["{'a': 1}", '{"a": NaN}', '{"a": 1,}', "{}]", "{}}"], False
    )
    expected |= dict.fromkeys(["{},null] <html>", '{},{"_end":"x"}]'], False)
    is_object = parse_json_object("x", "a array<struct<b: string>>").isNotNull()
    assert evaluate_expression(spark, is_object, expected) == expected
