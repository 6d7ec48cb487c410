import itertools

import pytest
from pyspark.sql import functions as F
from sparkmart.sources.csv_files import read_csv, read_staged, write_csv, write_staged
from sparkmart.sources.layouts import COMPANIES, PRICES
from sparkmart.sources.staged_lines import infer_schemas, parse_lines, read_lines
from tests.builders import (
    LINES_SCHEMA,
    STOCKS_SCHEMA,
    parse_ts,
    make_bar,
    make_file_lines,
)
from tests.compare import assert_rows, rows

# Synthetic test data: strings that CSV writers and readers often corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    "\t",
    'a"b',
    '""',
    "a,b",
    "\\",
    'a\\"',
    "\r",
    "a\r\nb",
    "\n",
    "null",
    "007",
    "#",
    "東京",
]


def test_csv_round_trip_preserves_edge_case_strings(spark, frame, tmp_path):
    pairs = [*itertools.product(EDGE_CASE_STRINGS, repeat=2), ("x" * 100_000, "a")]
    write_csv(frame("a string, b string", pairs), str(tmp_path))
    assert_rows(
        read_csv(spark, str(tmp_path), "a string, b string", keep_empty_strings=True),
        pairs,
    )
    assert_rows(
        read_csv(spark, str(tmp_path), "a string, b string"),
        [(a or None, b or None) for a, b in pairs],
    )


def test_write_staged_preserves_precision_and_overwrites_existing_files(
    spark, frame, tmp_path
):
    bars = [
        make_bar("A", "2025-03-09 02:30:00.000001", 0.1 + 0.2, 1e-300),
        make_bar("A", "2025-11-02 06:30", -1e22),
        (None,) * 4,
    ]
    write_staged(
        frame(STOCKS_SCHEMA, [make_bar("OLD", "2020-01-01", 1.0)]),
        PRICES,
        str(tmp_path),
    )
    write_staged(frame(STOCKS_SCHEMA, bars), PRICES, str(tmp_path))
    assert_rows(read_staged(spark, PRICES, str(tmp_path)), bars)
    assert {
        path.read_text().splitlines()[0] for path in tmp_path.glob("prices/*.csv")
    } == {"Date,Open,Close,symbol"}
    assert_rows(
        parse_lines(read_lines(spark, str(tmp_path)), PRICES).select(*PRICES.columns),
        bars,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_infers_types_and_respects_encoding(spark, tmp_path, line_end):
    (tmp_path / "a.csv").write_bytes(
        line_end.join(["name,n,x", "Zürich,7,1.5", ""]).encode("latin-1")
    )
    assert rows(read_csv(spark, str(tmp_path), encoding="ISO-8859-1")) == [
        ("Zürich", 7, 1.5)
    ]


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(frame, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(frame("a int", [1]), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_parse_company_lines_preserves_strings_and_requires_int64_valuations(frame):
    escaped_name = '""' * 50_000
    lines = make_file_lines(
        "f",
        "header",
        f'"{escaped_name}",NA,null,007,,,{2**63 - 1},A',
        f",,,,,,{2**63},B",
        ",,,,,,1.0,C",
    )
    valid_df = parse_lines(frame(LINES_SCHEMA, lines), COMPANIES).filter(
        F.col("reason").isNull()
    )
    assert rows(valid_df.select(*COMPANIES.columns)) == [
        ('"' * 50_000, "NA", "null", "007", None, None, 2**63 - 1, "A")
    ]


def test_line_numbers_are_sequential_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 500)
    lines = [
        b"" if line_number % 50 == 1 else b"\xe9%d" % line_number
        for line_number in range(1, 401)
    ]
    for file_name in ("a.csv", "b.csv"):
        (tmp_path / file_name).write_bytes(b"\n".join(lines))
    assert_rows(
        read_lines(spark, str(tmp_path)).drop("file_name"), [*enumerate(lines, 1)] * 2
    )


def test_infer_schemas(frame):
    timestamp = "2025-06-16 00:00:00-04:00"
    lines = [
        *make_file_lines(
            "f",
            "n,x,t,s,",
            f"007,1,{timestamp},1,",
            f"-1,{2**63},,N/A,",
            "too,short",
            'a,b,c,d,e"',
        ),
        *make_file_lines("header only", "a"),
        *make_file_lines("bad header", 'a"', "1"),
    ]
    assert_rows(
        infer_schemas(frame(LINES_SCHEMA, lines)),
        [
            ("f", 1, "n", 2, "bigint"),
            ("f", 2, "x", 2, "double"),
            ("f", 3, "t", 1, "timestamp"),
            ("f", 4, "s", 2, "string"),
            ("f", 5, None, 0, "string"),
            ("header only", 1, "a", 0, "string"),
        ],
    )
