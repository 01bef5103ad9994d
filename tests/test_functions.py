"""Tests for column functions using hand-picked and generated inputs. All data is synthetic."""

import csv
import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform

from podiumfit.functions import csv_fields, dates, durations
from podiumfit.functions.hashing import (
    key_hash_fraction,
    is_key_hash_below,
    row_hash_fraction,
)
from podiumfit.functions.numbers import (
    is_finite,
    lenient_integer,
    parse_unsigned_decimal,
)
from podiumfit.sources.inline import inline_table
from tests.support import brute_force


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on each input. Multi-column inputs are passed as tuples."""

    def evaluate(function, inputs, *types):
        types = types or ("string",)
        rows = [value if len(types) > 1 else (value,) for value in inputs]
        df = inline_table(
            spark,
            rows,
            ", ".join(f"c{index} {data_type}" for index, data_type in enumerate(types)),
        )
        return dict(
            zip(
                inputs,
                (
                    row[0]
                    for row in df.select(function(*map(col, df.columns))).collect()
                ),
            )
        )

    return evaluate


def enumerate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for size in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=size)
    ]


def test_lenient_integer_truncates_decimals_and_returns_null_for_invalid_input(apply):
    cases = {
        "218.700": 218,
        "-1.9": -1,
        "5.": 5,
        " 7 ": 7,
        "+3": 3,
        "057": 57,
        "2147483647.9": 2147483647,
    }
    cases |= dict.fromkeys(["0.5", ".5", "-.5", ".", "0.99999999999999999999"], 0)
    cases |= dict.fromkeys(
        [
            None,
            "",
            "\\N",
            "1e3",
            "1:27.452",
            "NaN",
            "2147483648",
            "-",
            "1.2.3",
            "\u0665",
        ]
    )
    assert apply(lenient_integer, cases) == cases


def test_lenient_integer_parses_bigint(apply):
    cases = {
        "2147483648": 2**31,
        "-9223372036854775808.5": -(2**63),
        "9223372036854775808": None,
    }
    assert apply(lambda text: lenient_integer(text, "bigint"), cases) == cases


def test_lenient_integer_matches_non_ansi_cast(apply, configure):
    texts = enumerate_strings("09.+- \te", 5)
    parsed = apply(lenient_integer, texts)
    assert parsed == {text: brute_force.to_integer(text) for text in texts}
    configure({"spark.sql.ansi.enabled": "false"})
    assert (
        parsed
        == apply(lambda text: text.cast("int"), texts)
        == apply(lenient_integer, texts)
    )


def test_parses_unsigned_decimals(apply):
    cases = {
        "1": Decimal(1),
        "1e-05": Decimal("0.00001"),
        "0.30000000000000004": Decimal("0.3"),
        ".5": Decimal("0.5"),
    }
    cases |= {
        "0.0000005": Decimal("0.000001"),
        "0.00000049999999999999999999": 0,
        "1e-99999999999": 0,
        "0e999": 0,
    }
    cases |= {
        "999999.9999999": 10**6,
        "999999.99999999999999999999": 10**6,
        "0.001e5": 100,
    }
    cases |= dict.fromkeys(
        ["1000000", "1e6", "1e99999999999", "-1", "+1", ".", "1f", "NaN", "", None]
    )
    assert apply(lambda text: parse_unsigned_decimal(text, 6, 6), cases) == cases


def test_is_finite_rejects_null_nan_and_infinity(apply):
    cases = {0.0: True, -1e308: True} | dict.fromkeys(
        [None, float("nan"), float("inf"), float("-inf")], False
    )
    assert apply(is_finite, cases, "double") == cases


def test_parses_durations(apply):
    lap_cases = {
        "1:27.452": 87452,
        " 01:27.452 ": 87452,
        "61:27.452": 3687452,
        "0:00.000": 0,
    }
    lap_cases |= dict.fromkeys(
        [None, "\\N", "1:75.000", "1:27.4", "1:02:27.452", "-1:27.452", "1:27.452\n"]
    )
    assert apply(durations.lap_millis, [*lap_cases, "87.452"]) == lap_cases | {
        "87.452": None
    }
    stop_cases = lap_cases | {
        "87.452": 87452,
        "3.001": 3001,
        "100.000": None,
        "22.5": None,
    }
    assert apply(durations.stop_millis, stop_cases) == stop_cases
    clock_cases = {
        "1:27.952": 87,
        "59:59.999": 3599,
        "60:00.000": None,
        "001:27.452": None,
    }
    assert apply(durations.clock_seconds, clock_cases) == clock_cases


def test_age_increments_on_birthday(apply):
    leap_day = date(2000, 2, 29)
    ages = {
        date(2021, 2, 28): 20,
        date(2021, 3, 1): 21,
        date(2024, 2, 29): 24,
        leap_day: 0,
        date(2000, 2, 28): None,
    }
    date_pairs = [(leap_day, as_of_date) for as_of_date in ages]
    assert list(apply(dates.age_years, date_pairs, "date", "date").values()) == list(
        ages.values()
    )
    assert list(apply(dates.age_days, date_pairs, "date", "date").values()) == [
        7670,
        7671,
        8766,
        0,
        None,
    ]


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"]
)
def test_timestamp_functions_ignore_session_time_zone(apply, configure, session_zone):
    configure({"spark.sql.session.timeZone": session_zone})
    dst_gap_time = datetime(2021, 3, 14, 2, 30)
    parse_cases = {
        "14/03/2021 02:30": dst_gap_time,
        "30/02/2021 02:30": None,
        "soon": None,
    }
    assert (
        apply(lambda text: dates.parse_timestamp(text, "dd/MM/yyyy HH:mm"), parse_cases)
        == parse_cases
    )
    assert apply(dates.parse_timestamp, ["2021-03-14 02:30:00"]) == {
        "2021-03-14 02:30:00": dst_gap_time
    }
    epoch_cases = {
        dst_gap_time: 1615689000,
        datetime(1969, 12, 31, 23, 59, 59, 900000): -1,
    }
    assert apply(dates.epoch_seconds, epoch_cases, "timestamp_ntz") == epoch_cases
    lap_seconds = apply(
        lambda text: dates.epoch_seconds(dates.parse_timestamp(text, "m:ss.SSS")),
        ["1:27.452"],
    )
    assert lap_seconds == {"1:27.452": 87}
    format_cases = {87: "00:01:27.000000", 1615689000: "02:30:00.000000", None: None}
    assert (
        apply(
            lambda seconds: dates.format_epoch(seconds, "HH:mm:ss.SSSSSS"),
            format_cases,
            "bigint",
        )
        == format_cases
    )


def test_key_hashes_match_md5_reference(apply):
    keys = [*range(-50, 200), 2**63 - 1]
    expected = dict(zip(keys, brute_force.uniform_hashes(keys, "split", 9)))
    assert (
        apply(lambda key: key_hash_fraction(key, "split", 9), keys, "bigint")
        == expected
    )
    for threshold in (0.0, 0.03, 0.9, 1.0, expected[17]):
        actual = apply(
            lambda key, threshold=threshold: is_key_hash_below(
                key, "split", 9, threshold
            ),
            [*keys, None],
            "bigint",
        )
        assert actual == {
            key: fraction < threshold for key, fraction in expected.items()
        } | {None: None}


def test_row_hash_depends_on_null_position(apply):
    hashes = apply(
        lambda *values: row_hash_fraction(values, 1),
        [("a", None), (None, "a")],
        "string",
        "string",
    )
    assert len(set(hashes.values())) == 2


def test_csv_line_is_well_formed_iff_fields_round_trip(apply):
    def parse_strict(line):
        fields = next(csv.reader([line])) or [""]
        encodings = [
            {'"' + field.replace('"', '""') + '"'}
            | ({field} - invalid_encodings(field))
            for field in fields
        ]
        return fields if line in map(",".join, itertools.product(*encodings)) else None

    def invalid_encodings(field):
        return {field} if set(field) & set('",') else set()

    expected = {line: parse_strict(line) for line in enumerate_strings('a",\\', 7)}
    assert apply(csv_fields.is_well_formed, expected) == {
        line: bool(fields) for line, fields in expected.items()
    }
    has_three_fields = apply(lambda line: csv_fields.is_well_formed(line, 3), expected)
    assert has_three_fields == {
        line: len(fields or []) == 3 for line, fields in expected.items()
    }
    values = {
        line: [field or None for field in fields]
        for line, fields in expected.items()
        if fields
    }
    assert (
        apply(
            lambda line: transform(
                csv_fields.split_fields(line), csv_fields.field_value
            ),
            values,
        )
        == values
    )


def test_large_csv_field_does_not_cause_stack_overflow(apply):
    line = '1,"' + 'a""' * 200_000 + '"'
    assert apply(lambda text: csv_fields.is_well_formed(text, 2), [line])[line]
    assert len(apply(csv_fields.split_fields, [line])[line]) == 2
