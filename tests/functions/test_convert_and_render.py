import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
)

from marketmill.functions.convert import (
    ACCOUNTING_NUMBER_CONVERTER,
    PLAIN_NUMBER_CONVERTER,
    get_default_converter,
)
from marketmill.functions.render import render
from marketmill.functions.text import trim
from tests.support.frames import assert_column_results

# This timestamp falls in the session time zone's DST gap.
DST_GAP_TIMESTAMP = datetime.datetime(2012, 3, 11, 2, 30, 9, 999_999)
LEAP_DAY = datetime.date(2012, 2, 29)


@pytest.mark.parametrize(
    "converter, good, bad",
    [
        (
            get_default_converter(IntegerType()),
            {"+7": 7, "-007": -7},
            ["", "1.0", "2147483648", "٣"],
        ),
        (
            get_default_converter(DateType()),
            {"2012-02-29": LEAP_DAY},
            ["2011-02-29", "2012-2-9"],
        ),
        (
            get_default_converter(BooleanType()),
            {"TRUE": True, "false": False},
            ["y", "1"],
        ),
        (
            get_default_converter(DoubleType()),
            {"1e3": 1000.0, ".5": 0.5},
            ["NaN", "1d"],
        ),
        (PLAIN_NUMBER_CONVERTER, {"-1.50": -1.5}, ["1e3", ".5", "1."]),
        (
            ACCOUNTING_NUMBER_CONVERTER,
            {"(1,200.5)": -1200.5, "-8%": -8.0, "-": None},
            ["(-1)", "(1)%", ","],
        ),
    ],
)
def test_converters_accept_only_supported_formats(spark, converter, good, bad):
    assert_column_results(spark, converter.value, good | dict.fromkeys(bad))
    expected_flags = dict.fromkeys([*good, None], False) | dict.fromkeys(bad, True)
    assert_column_results(
        spark,
        lambda text: converter.is_bad(text, converter.value(text)),
        expected_flags,
    )


def test_trim_strips_control_characters_but_keeps_non_breaking_spaces(spark):
    assert_column_results(
        spark, trim, {"\t\0 a b\r\n": "a b", "\xa0a": "\xa0a", "  ": ""}
    )


@pytest.mark.parametrize(
    "kind, cases",
    [
        ("boolean", {True: "true", None: "false"}),
        ("bigint", {-(2**63): str(-(2**63)), None: ""}),
        ("decimal(18,2)", {Decimal("0.5"): "0.50"}),
        ("date", {LEAP_DAY: "29-Feb-2012", None: ""}),
        ("timestamp_ntz", {DST_GAP_TIMESTAMP: "11-Mar-2012 02:30:09"}),
        ("binary", {b"x": ""}),
    ],
)
def test_renders_values_by_data_type(spark, kind, cases):
    assert_column_results(
        spark, lambda value: render(value, DataType.fromDDL(kind)), cases, kind
    )


def test_custom_renderer_overrides_default(spark):
    def render_hex(value):
        return render(value, IntegerType(), {IntegralType: F.hex})

    assert_column_results(spark, render_hex, {255: "FF", None: ""}, "int")
