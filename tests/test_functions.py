"""Tests for scalar expressions, using known results and deliberately corrupted text. All inputs are synthetic."""

from datetime import UTC, date, datetime

import pytest

from tests.support import column, make_df
from tidyledger.functions import identifiers, lease, months, numbers, storeys, text


@pytest.fixture
def check(spark):
    def assert_expr_results(build_expr, expected, dtype="string"):
        input_df = make_df(
            spark,
            [{"id": index, "x": value} for index, value in enumerate(expected)],
            f"id int, x {dtype}",
        )
        assert (
            dict(
                zip(
                    expected,
                    column(
                        input_df.selectExpr("id", f"{build_expr('x')} AS y"),
                        "y",
                        by="id",
                    ),
                )
            )
            == expected
        )

    return assert_expr_results


def test_whitespace_handling_matches_python(check):
    padded = [
        f"{chr(code)}a{chr(code) * 2}b{chr(code)}"
        for code in [*range(0x100), *range(0x1680, 0x3001), 0xFEFF]
    ]
    check(
        text.squeeze_spaces,
        {None: None, " \t": ""} | {value: " ".join(value.split()) for value in padded},
    )
    check(
        text.strip_spaces,
        {None: None, " \t": ""} | {value: value.strip() for value in padded},
    )


def test_categories_are_upper_cased_by_unicode_rules(check):
    check(
        text.category_value,
        {"  éskavel   old town ": "ÉSKAVEL OLD TOWN", "straße": "STRASSE"},
    )


def test_literal_escapes_quotes_and_backslashes(check):
    special_chars = "it's \\n \\' \"x\""
    check(lambda _: text.literal(special_chars), {"": special_chars})


def test_parse_number_accepts_only_finite_ascii_decimals(check):
    valid = {
        "90": 90.0,
        " 4.5e+05\n": 450000.0,
        "-.5": -0.5,
        "+7.": 7.0,
        "\x0b1\x0c": 1.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        ".",
        "450,000",
        "inf",
        "NaN",
        "90f",
        "1d",
        "0x1p3",
        "1e999",
        "1e",
        "９",
        "\xa090",
        "1_000",
        "1 2",
    ]
    check(numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parse_whole_number_accepts_only_64_bit_integers(check):
    valid = {
        "1985": 1985,
        " +1985.0 ": 1985,
        "\x0b1985\r\n": 1985,
        "1.985e3": 1985,
        str(2**63 - 1): 2**63 - 1,
    }
    valid |= {
        "19850e-1": 1985,
        ".1985e4": 1985,
        "-0.0": 0,
        "0e999": 0,
        "1980.": 1980,
        f"{2**53 + 1}.0": 2**53 + 1,
    }
    invalid = [
        "1985.5",
        str(2**63),
        "1e19",
        "1e999",
        "1985-01-01",
        None,
        "1985e-1",
        "1e-999",
        f"1985.{'0' * 60}1",
    ]
    check(
        numbers.parse_whole_number,
        valid | dict.fromkeys([*invalid, "1985.0000000000000001"]),
    )


def test_parse_month_requires_strict_format(check):
    valid = {
        "2012-01": date(2012, 1, 1),
        "2012-1": date(2012, 1, 1),
        "0001-12": date(1, 12, 1),
    }
    invalid = [
        None,
        " 2012-01",
        "2012-01\n",
        "2012/01",
        "2012-001",
        "2012-01-01",
        "２012-01",
    ]
    invalid += ["2012-13", "2012-00", "0000-01"]
    check(months.parse_month, valid | dict.fromkeys(invalid))


def test_month_number_round_trips_to_month_start(check):
    expected = {
        date(2016, 2, 29): date(2016, 2, 1),
        date(1, 1, 5): date(1, 1, 1),
        None: None,
    }
    check(lambda day: months.month_start(months.month_number(day)), expected, "date")


def test_utc_day_ignores_session_time_zone(check):
    timestamps = [
        datetime(2016, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    check(
        months.utc_day,
        {timestamp: timestamp.date() for timestamp in timestamps},
        "timestamp",
    )


def test_storey_range_parsing(check):
    check(
        storeys.is_descending,
        {"09 TO 07": True, "12-10": True, "9 TO 7": True, "7 TO 9": False, None: False},
    )
    check(
        storeys.middle_floor,
        {
            "07 TO 09": 8,
            "01 TO 02": 1.5,
            "09 TO 07": None,
            "7 TO 9": None,
            "07 TO 09\n": None,
        },
    )


def test_remaining_lease_ignores_day_of_month_and_clamps_to_zero(check):
    expected = {
        1985: "57 years 06 months",
        1900: "0 years 00 months",
        2026: "98 years 06 months",
        None: None,
    }
    check(
        lambda year: lease.format_lease(
            lease.months_left(year, "DATE '2026-07-17'", "99")
        ),
        expected,
        "bigint",
    )


def test_stated_lease_parsing(check):
    valid = {"68": 816, " 68.0 ": 816, "68 YEARS": 816, "68 years 04 months": 820}
    check(
        lease.stated_months,
        valid
        | dict.fromkeys(["68.5", "1000", "68 years 4", "68.0 years", "\t68", "", None]),
    )


def test_identifier_parts(check):
    check(
        identifiers.block_code,
        {
            "12A": "012",
            "1234": "123",
            "1B2": "012",
            "ABC": "000",
            "１2": "002",
            None: None,
        },
    )
    prices = {
        456789.0: "45",
        99999.5: "10",
        10.5: "10",
        11.5: "12",
        7.0: "07",
        0.2: "00",
        3.1e30: "31",
        None: None,
    }
    check(identifiers.price_code, prices, "double")


def test_identifier_and_hash(check):
    towns = {"TORVANE": "S0124507T", "ÉSKAVEL": "S0124507É", "": None}
    check(
        lambda town: identifiers.resale_identifier(
            "'12A'", "'45'", "DATE '2016-07-01'", town
        ),
        towns,
    )
    digest = "d855afcf31e0b67cb670244fb22d0eb89317effd7c5adb5b261d3a8e0083d10f"
    check(identifiers.identifier_hash, {"S0124507T": digest, None: None})
