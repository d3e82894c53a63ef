"""Test column expressions against input/output pairs. Malformed values are synthetic."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import to_json

from caredesk.functions import documents, parsing, text, times
from caredesk.functions.segments import segment_columns
from caredesk.session import create_local_df

BASE_TIME = datetime(2025, 11, 20, 10)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, configure, request):
    """Return a helper asserting that an expression over `x` maps each dict key to its value."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_expression(expression, cases: dict, data_type: str = "string") -> None:
        df = create_local_df(spark, zip(cases), f"x {data_type}").repartition(1)
        assert dict(df.select("x", expression).collect()) == cases

    return assert_expression


def test_read_time_accepts_only_valid_dates_and_timestamps(check):
    valid_cases = {
        "2025-11-20": datetime(2025, 11, 20),
        "2025-11-20 10:00": BASE_TIME,
        "2025-11-20T10:00:00": BASE_TIME,
        "2025-11-20T10:00Z": BASE_TIME,
        "2025-11-20T10:00:00+02:00": BASE_TIME,
        "2025-11-20 10:00:00-23:59": BASE_TIME,
        "2025-11-20 10:00:00.9999999": BASE_TIME.replace(microsecond=999999),
        "2025-09-07 00:30:00": datetime(2025, 9, 7, 0, 30),
        "0001-01-01 00:00:00": datetime.min,
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid_inputs = [
        *(
            None,
            "",
            "2025",
            "2025-11",
            "2025-1-20",
            "2025-02-30",
            "0000-01-01 00:00:00",
        ),
        *("2025-11-20 24:00:00", "2025-11-20 10:00:60", "2025-11-20 10", "2025-11-20Z"),
        *(" 2025-11-20", "2025-11-20\n", "2025-11-20 10:00:00\n", "2025-11-20 junk"),
        *("2025-11-20 10:00:00.", "٢٠٢٥-11-20", "1763632800", "now"),
    ]
    check(parsing.read_time("x"), {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_read_date_drops_time_component(check):
    check(
        parsing.read_date("x"),
        {"2025-11-20T23:59:59-05:00": date(2025, 11, 20), "x": None},
    )


def test_read_stamp_infers_epoch_unit_from_magnitude(check):
    epoch_cases = {"1763632800" + "0" * zeros: BASE_TIME for zeros in (0, 3, 6, 9)}
    edge_cases = {
        "0": datetime(1970, 1, 1),
        "0001763632800": BASE_TIME,
        "99999999999": datetime(5138, 11, 16, 9, 46, 39),
        "100000000000": datetime(1973, 3, 3, 9, 46, 40),
        "1763632800000001999": BASE_TIME.replace(microsecond=1),
        "2025-11-20 10:00": BASE_TIME,
    }
    invalid_inputs = [str(2**63), "-5", "+5", "1763632800.0", " 1", ""]
    check(
        parsing.read_stamp("x"),
        {**epoch_cases, **edge_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_read_number_rounds_half_away_from_zero(check):
    valid_cases = {
        "1001.0": 1001,
        "12.5": 13,
        "-12.5": -13,
        "+007": 7,
        f"{2**63 - 1}.4": 2**63 - 1,
    }
    invalid_inputs = [
        "",
        "abc",
        "1e3",
        "1.",
        ".5",
        " 1",
        "1,204",
        f"{2**63 - 1}.5",
        "9" * 50,
    ]
    check(
        parsing.read_number("x"),
        {**valid_cases, **dict.fromkeys(invalid_inputs), "0.4" + "9" * 50: 0},
    )


def test_proper_case(check):
    cases = {
        "mary-jane o'NEIL": "Mary-Jane O'neil",
        "BILLING/payment": "Billing/Payment",
        " tv  &  RADIO- ": " Tv  &  Radio- ",
        "a_b\tc\nd\\e$f": "A_B\tC\nD\\E$F",
        "éQUIPE ЖОРА 2ND 'EM": "Équipe Жора 2nd 'em",
        "a\u00a0b–c": "A\u00a0b–c",
        "": "",
        None: None,
    }
    check(text.proper_case("x"), cases)


def test_normalize_text_trims_only_spaces(check):
    check(
        text.normalize_text("x"),
        {"  ÉQUIPE  B ": "équipe  b", "\tA": "\ta", "  ": None, None: None},
    )


def test_count_hour_boundaries_ignores_session_time_zone(check):
    start = datetime(2025, 9, 6, 23, 59)
    hours_by_minute_offset = {2: 1, 0: 0, 62: 2, -60: -1, 24 * 60: 24}
    cases = {
        start + timedelta(minutes=minutes): hours
        for minutes, hours in hours_by_minute_offset.items()
    }
    hours = times.count_hour_boundaries(f"TIMESTAMP_NTZ'{start}'", "x")
    check(hours, {**cases, None: None}, "timestamp_ntz")


def test_day_start_and_epoch_micros_ignore_session_time_zone(check):
    noon = datetime(2025, 9, 7, 12)
    check(times.day_start("x"), {noon: datetime(2025, 9, 7)}, "timestamp_ntz")
    check(times.epoch_micros("x"), {BASE_TIME: 1763632800 * 10**6}, "timestamp_ntz")


def test_time_literal_converts_aware_datetime_to_utc(check):
    aware_time = BASE_TIME.replace(hour=12, tzinfo=timezone(timedelta(hours=2)))
    check(times.time_literal(aware_time), {"": BASE_TIME})


def test_segment_boundaries(check):
    as_of = date(2025, 12, 1)
    segments = segment_columns("x", "x", f"DATE'{as_of}'")
    age_labels = {
        -1: "Youth",
        24: "Youth",
        25: "Adult",
        44: "Adult",
        45: "Middle-Aged",
        65: "Senior",
    }
    tenure_labels = {
        -1: "New",
        179: "New",
        180: "Regular",
        1095: "Regular",
        1096: "Loyal",
    }
    birth_date_cases = {
        date(2025 - age, 12, 31): label for age, label in age_labels.items()
    }
    signup_date_cases = {
        as_of - timedelta(days): label for days, label in tenure_labels.items()
    }
    check(segments["age_segment"], birth_date_cases, "date")
    check(segments["tenure_segment"], signup_date_cases, "date")
    check(segments["customer_segment"], {None: "Senior_Loyal"}, "date")


JSON_WITH_TRAILING_DATA = [
    '{"a":"BAD"},"x":{"y":1}',
    '{"a":1},{"a":2}',
    '{"a":1}],"x":[{}',
    '{"a":1}}',
]


def test_parse_variant_object_requires_single_json_object(check):
    parsed = to_json(documents.parse_variant_object("x"))
    check(
        parsed,
        {
            ' {"a": [1]} ': '{"a":[1]}',
            **dict.fromkeys([*JSON_WITH_TRAILING_DATA, "[1]", ""]),
        },
    )


def test_parse_document_preserves_number_formatting(check):
    cases = {
        '{"a": 1.50, "b": 1e3, "c": "x: 1.5,"}': {
            "a": "1.50",
            "b": "1e3",
            "c": "x: 1.5,",
        },
        '{"a": true, "b": null, "c": [1, 2]}': {"a": "true", "b": None, "c": "[1,2]"},
        '{"a": {"score": 0.5, "b": "0.5"}}': {"a": '{"score":0.5,"b":"0.5"}'},
        **dict.fromkeys(JSON_WITH_TRAILING_DATA),
        **dict.fromkeys(
            ['{"a": 1} {"a": 2}', '{"a": 1', "[1]", "{'a': 1}", '{"a": 01.5}', ""]
        ),
    }
    check(documents.parse_document("x"), cases)


def test_variant_keys_match_exactly(check):
    cases = {
        '{"Unnamed: 0": 7}': "7",
        '{"unnamed: 0": 7}': None,
        '{"Unnamed: 0": null}': None,
    }
    check(documents.variant_text("parse_json(x)", "Unnamed: 0"), cases)
