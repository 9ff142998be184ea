"""Display text of report numbers: fixed examples and a parse-back check."""

import math
from decimal import Decimal

import pytest

from tests.conftest import tables_dir
from tripwise import jobs
from tripwise.functions.text import fixed_2, grouped_2, six_digits, trim_zeros, with_percent


@pytest.mark.parametrize(
    "value,text",
    [
        (100 / 3, "33.3333"),
        (50.0, "50"),
        (0.0, "0"),
        (100.0, "100"),
        (7.721393034825871, "7.72139"),
        (-12.5, "-12.5"),
        (123456.4, "123456"),
        (None, None),
    ],
)
def test_six_digits(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(six_digits("x")).first()[0] == text


def test_other_formats(spark):
    df = spark.createDataFrame(
        [(1234.5, Decimal("12.50"), Decimal("-3.00"), None)],
        "a double, b decimal(10,2), c decimal(10,2), n double",
    )
    row = df.select(
        grouped_2("a"),
        fixed_2("b"),
        trim_zeros("b"),
        trim_zeros("c"),
        with_percent(six_digits("n")),
        with_percent(six_digits("a"), space=True),
    ).first()
    assert tuple(row) == ("1,234.50", "12.50", "12.5", "-3", "%", "1234.5 %")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_reads_back_as_its_value(spark, folder):
    """Every text parses back to its number within the precision of its format."""
    rows = jobs.formatted_report_text(spark, tables_dir(folder)).collect()
    assert {r["report"] for r in rows} >= {"trip_type_share", "city_fare_trip_summary"}
    for r in rows:
        text, value = r["text"], r["value"]
        if value is None:
            assert text in (None, "%", " %"), r
            continue
        number = float(text.replace(",", "").rstrip("%").strip())
        if r["report"] in ("trip_type_share", "monthly_revenue_growth"):
            assert abs(number - value) <= 0.005 + 1e-9, r
        else:
            assert math.isclose(number, value, rel_tol=5e-6, abs_tol=1e-12), r
