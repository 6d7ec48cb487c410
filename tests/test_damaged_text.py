"""Fuzz the strict parsers against Python reference implementations using randomly corrupted synthetic inputs."""

import json
import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparkmart.functions.csv_fields import parse_value, split_fields, unquote
from sparkmart.functions.times import to_naive_utc
from sparkmart.sources.csv_files import read_csv, write_csv
from sparkmart.sources.profiles import parse_responses
from tests.compare import assert_rows, rows


def generate_corrupted_variants(
    text: str, alphabet: str, num_samples: int
) -> list[str]:
    """Return every prefix of `text`, plus variants with up to two characters inserted, deleted or replaced."""
    rng = random.Random(0)
    variants = {text[:length] for length in range(len(text) + 1)}
    for _ in range(num_samples):
        characters = list(text)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randint(0, 1)] = rng.choice(["", *alphabet])
        variants.add("".join(characters))
    return sorted(variants)


def reference_split_fields(line: str) -> list[str | None] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += character if state == "quoted" else ""
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character != '"' and state != "closed":
            fields[-1] += character
            state = "bare"
        else:
            return None
    return None if state == "quoted" else [field or None for field in fields]


def test_split_fields_matches_python_reference(frame):
    lines = generate_corrupted_variants('a,"b,""c""",,"", d', '",x \\\n\x85', 5_000)
    fields_df = frame("line string", lines).select(
        F.transform(split_fields(F.col("line")), unquote)
    )
    assert rows(fields_df) == [(reference_split_fields(line),) for line in lines]


def reference_parse_value(text: str, type_name: str):
    try:
        if type_name == "timestamp":
            ts_format = (
                "%Y-%m-%d %H:%M:%S.%f%z" if "." in text else "%Y-%m-%d %H:%M:%S%z"
            )
            ts = datetime.strptime(text, ts_format)
            iso_text = ts.isoformat(" ")
            is_canonical = (
                text[:19] == iso_text[:19]
                and text[-6:].replace("-00:00", "+00:00") == iso_text[-6:]
            )
            return (
                to_naive_utc(ts)
                if is_canonical and abs(ts.utcoffset()) <= timedelta(hours=18)
                else None
            )
        if text != text.strip():
            return None
        if type_name == "bigint":
            return int(text) if -(2**63) <= int(text) < 2**63 else None
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


@pytest.mark.parametrize(
    "type_name, text",
    [
        ("bigint", "-9223372036854775808"),
        ("double", "-12.5e30"),
        ("timestamp", "2024-02-29 23:59:50.12345-04:30"),
    ],
)
def test_parse_value_matches_python_reference(frame, type_name, text):
    texts = generate_corrupted_variants(text, "0123469+-.:e dT,", 10_000)
    parsed_df = frame("text string", texts).select(
        "text", parse_value(F.col("text"), type_name)
    )
    assert rows(parsed_df) == [
        (text, reference_parse_value(text, type_name)) for text in texts
    ]


def test_parse_responses_matches_json_loads(frame):
    valid_payload = r'{"shortName": "A \"\u00e9\"", "more": {"zip": [1, null]}, "enterpriseValue": -120, "zip": "07"}'
    payloads = generate_corrupted_variants(valid_payload, '{}[]",:\\ \t0e.x', 20_000)
    expected = []
    for payload in payloads:
        try:
            members = json.loads(payload)
        except ValueError:
            continue
        field_types = {"shortName": str, "zip": str, "enterpriseValue": int}
        expected.append(
            (
                payload,
                *[
                    members[n] if type(members.get(n)) is t else None
                    for n, t in field_types.items()
                ],
            )
        )
    feed_df = frame("text string, payload string", zip(payloads, payloads))
    assert_rows(
        parse_responses(feed_df, ["short_name", "zip", "enterprise_value"]), expected
    )


def test_csv_round_trip_preserves_random_strings(spark, frame, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('",\\\n\r \t#\0é\ufeffx', k=rng.randint(0, 4)))
        for _ in range(20_000)
    ]
    pairs = list(zip(texts[::2], texts[1::2]))
    write_csv(frame("a string, b string", pairs), str(tmp_path))
    assert_rows(
        read_csv(spark, str(tmp_path), "a string, b string", keep_empty_strings=True),
        pairs,
    )
