import hashlib
import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from sparkmart import functions
from sparkmart.functions.json_members import parse_json_object, get_typed_member
from sparkmart.functions.text import KEY_NULL_TEXT, slugify_name
from sparkmart.functions.times import period_label, period_start
from tests.builders import parse_ts


@pytest.fixture
def evaluate(frame):
    return lambda schema, rows, column: [
        value for (value,) in frame(schema, rows).select(column).collect()
    ]


def test_safe_add_and_subtract_treat_null_as_zero_and_avoid_int32_overflow(evaluate):
    int32_max = 2**31 - 1
    rows = [
        (1, None, 3),
        (None, None, None),
        (None, None, 2),
        (int32_max, int32_max, int32_max),
    ]
    assert evaluate(
        "a int, b int, c int", rows, functions.safe_add(["a", "b", "c"])
    ) == [4, 0, 2, 3 * int32_max]
    assert evaluate(
        "a int, b int, c int", rows, functions.safe_subtract(["a", "b", "c"])
    ) == [-2, 0, -2, -int32_max]


@pytest.mark.parametrize("columns", ["a", []])
def test_safe_subtract_requires_non_empty_list(spark, columns):
    with pytest.raises(ValueError):
        functions.safe_subtract(columns)


def test_safe_divide(evaluate):
    rows = [(6, 0), (10, 4), (0, 5), (None, 1), (1, None)]
    assert evaluate("a int, b int", rows, functions.safe_divide("a", "b")) == [
        None,
        2.5,
        0,
        None,
        None,
    ]


def test_width_bucket_assigns_boundary_values_to_upper_bucket(evaluate):
    buckets = {
        -5.0: 0,
        9.99: 0,
        10.0: 1,
        math.nextafter(20, 0): 1,
        20.0: 2,
        209.9: 20,
        210.0: 21,
        1e9: 21,
        None: None,
    }
    assert evaluate(
        "x double", buckets, functions.width_bucket("x", 10, 210, 20)
    ) == list(buckets.values())


def test_haversine_distance(evaluate):
    schema = "a double, b double, c double, d double"
    rows = [
        (0.0, 0.0, 0.0, 90.0),
        (40.0, -100.0, -40.0, 80.0),
        (40.0, -100.0, 140.0, 80.0),
        (1.0, None, 2.0, 3.0),
    ]
    half_circumference = 3961 * math.pi
    miles = evaluate(schema, rows, functions.haversine_distance("a", "b", "c", "d"))
    assert miles == pytest.approx(
        [half_circumference / 2, half_circumference, 0, None], abs=1e-3
    )
    [km] = evaluate(
        schema, rows[:1], functions.haversine_distance("a", "b", "c", "d", unit="km")
    )
    assert km == pytest.approx(miles[0] * 1.60934)
    with pytest.raises(ValueError):
        functions.haversine_distance("a", "b", "c", "d", unit="m")


def test_distance_from_paris_to_amsterdam(spark):
    distances = [
        functions.haversine_distance(48.864716, 2.349014, 52.379189, 4.899431, unit)
        for unit in ("mi", "km")
    ]
    assert spark.range(1).select(*distances).first() == pytest.approx(
        (267, 430), abs=0.5
    )


def test_surrogate_key_matches_externally_generated_keys(evaluate):
    keys = {
        ("a", "b", "c"): "7b193b3d33184464106f41ddf733783b",
        ("a", None, "c"): "4f32a73dc87b7bbb7a654d8898d58c7e",
    }
    assert evaluate(
        "x string, y string, z string", keys, functions.surrogate_key(list("xyz"))
    ) == list(keys.values())


def test_surrogate_key_distinguishes_null_from_empty_except_in_legacy_mode(evaluate):
    def compute_md5_digests(*texts):
        return [hashlib.md5(text.encode()).hexdigest() for text in texts]

    rows = [("é", 1), (None, 1), ("", 1)]
    keys = evaluate("a string, b int", rows, functions.surrogate_key(["a", "b"]))
    legacy_keys = evaluate(
        "a string, b int",
        rows,
        functions.surrogate_key(["a", "b"], nulls_as_empty=True),
    )
    assert keys == compute_md5_digests("é-1", f"{KEY_NULL_TEXT}-1", "-1")
    assert legacy_keys == compute_md5_digests("é-1", "-1", "-1")


def test_slugify(evaluate):
    slugs = {
        "3D Grain & Seed": "_3d_grain__seed",
        " A - b ": "_a_b_",
        "É1\t–x": "_1x",
        "!?": "",
        "a\n2": "a2",
    }
    assert evaluate("x string", [*slugs, None], functions.slugify("x")) == [
        *slugs.values(),
        None,
    ]
    assert [slugify_name(text) for text in slugs] == list(slugs.values())


def test_url_host_and_path(evaluate):
    cases = {
        "https://a.example/v1/x/?p=1": ("a.example", "v1/x/"),
        "a.example:8443/x#top": ("a.example:8443", "x#top"),
        "http://a.example": ("a.example", ""),
        "a.example?to=https://b/c": ("a.example", "c"),
        "android-app://b/c": ("b", "/b/c"),
        "HTTPS://a.example": ("HTTPS:", "/a.example"),
        "": ("", ""),
        None: (None, None),
    }
    assert evaluate(
        "u string", cases, F.struct(functions.url_host("u"), functions.url_path("u"))
    ) == [*cases.values()]


def test_url_parameter_requires_exact_name_match(evaluate):
    cases = {
        "a?uid=7&id=8": "8",
        "a?id=a%20b#id=2": "a%20b",
        "a?id=&id=3": None,
        "a?ID=1": None,
        None: None,
    }
    assert evaluate("u string", cases, functions.url_parameter("u", "id")) == list(
        cases.values()
    )
    assert evaluate(
        "u string", ["?axb[]=1&a.b[]=2"], functions.url_parameter("u", "a.b[]")
    ) == ["2"]


def test_instant_key_ignores_session_time_zone(evaluate):
    # The first timestamp falls in a DST gap in the session time zone.
    keys = [
        "2025-03-09 02:30:00+00",
        "2025-03-04 14:30:07.12+00",
        "1969-12-31 23:59:50.000001+00",
    ]
    timestamps = [parse_ts(key.removesuffix("+00")) for key in keys]
    assert evaluate("t timestamp_ntz", timestamps, functions.instant_key("t")) == keys


def test_to_utc_distinguishes_timestamps_in_dst_overlap(evaluate):
    naive_timestamps = [datetime(2025, 11, 2, hour, 30) for hour in (5, 6)]
    aware_timestamps = [ts.replace(tzinfo=timezone.utc) for ts in naive_timestamps]
    assert (
        evaluate("t timestamp", aware_timestamps, functions.to_utc("t"))
        == naive_timestamps
    )


@pytest.mark.parametrize(
    "time, datepart, origin, expected",
    [
        ("2025-03-09 02:30", "hour", "1970-01-01", "2025-03-09 02:00"),
        ("1969-12-31 23:59:59.5", "second", "1970-01-01", "1969-12-31 23:59:59"),
        ("2024-11-29", "month", "2024-10-31", "2024-10-31"),
        ("2024-12-30", "month", "2024-10-31", "2024-11-30"),
        ("2024-10-30", "quarter", "2024-10-31", "2024-07-31"),
    ],
)
def test_period_start(evaluate, time, datepart, origin, expected):
    assert evaluate(
        "t timestamp_ntz",
        [parse_ts(time)],
        period_start("t", datepart, parse_ts(origin)),
    ) == [parse_ts(expected)]


def test_period_label(evaluate):
    assert evaluate(
        "t timestamp_ntz",
        [parse_ts("2025-03-31 23:30"), None],
        period_label("t", "month"),
    ) == ["2025-03", None]


def test_parse_json_object_accepts_exactly_one_well_formed_object(evaluate):
    # Synthetic test data: the invalid payloads are intentionally malformed.
    valid_payloads = [
        "{}",
        ' {"a": [1, {"b": 2}]}\n',
        '{"a": 1, "a": 2}',
        '{"a": {"b": 1, "b": 2}}',
    ]
    invalid_payloads = [None, "", "null", "[]", "[{}]", "5", "<html>"]
    invalid_payloads += [
        '{"a":',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
        '{"z":NaN}',
    ]
    invalid_payloads += [
        '{"shortName":"bad"},null],"x":[{}',
        '{}],"values":[{}',
        "{},null",
        '{"a":[1}',
        r'{"a":"\"}',
        '{"a":01}',
    ]
    is_parsed = evaluate(
        "p string",
        valid_payloads + invalid_payloads,
        parse_json_object("p", ["a"]).isNotNull(),
    )
    assert is_parsed == [True] * len(valid_payloads) + [False] * len(invalid_payloads)


def test_get_typed_member_does_not_coerce_types(evaluate):
    cases = {
        r'{"a": "\u00e9 "}': ("é ", None),
        '{"a": ""}': ("", None),
        '{"a": "5"}': ("5", None),
        '{"a": -9223372036854775808}': (None, -(2**63)),
        '{"a": 9223372036854775808}': (None, None),
        '{"a": 5.0}': (None, None),
        '{"a": 1e3}': (None, None),
        '{"a": true}': (None, None),
        r'{"\u0061": "_\\\" \\"}': ('_\\" \\', None),
        '{"a": ["x"]}': (None, None),
        '{"A": "x", "nested": {"a": "y"}}': (None, None),
    }
    member = parse_json_object("p", ["a"])["a"]
    typed_values = F.struct(
        get_typed_member(member, "string"), get_typed_member(member, "bigint")
    )
    assert evaluate("p string", cases, typed_values) == list(cases.values())


def test_duplicate_key_in_nested_object_does_not_affect_other_members(evaluate):
    response = parse_json_object("p", ["shortName", "city"])
    typed_values = F.struct(
        get_typed_member(response["shortName"], "string"),
        get_typed_member(response["city"], "string"),
    )
    assert evaluate(
        "p string", ['{"shortName":"ok","city":{"a":1,"a":2}}'], typed_values
    ) == [("ok", None)]
