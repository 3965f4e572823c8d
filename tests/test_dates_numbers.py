"""Form dates and US-formatted numbers."""

import datetime as dt

from pyspark.sql import functions as F

from lobbylens.functions.dates import parse_form_date
from lobbylens.functions.numbers import parse_us_number, parse_us_percent


def values(spark, fn, items):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], "i int, s string")
    return [r["r"] for r in df.select("i", fn(F.col("s")).alias("r")).orderBy("i").collect()]


def test_date_formats_in_order(spark):
    got = values(spark, parse_form_date, [
        "1/24/2010", "1/18/2018 3:33:00 AM", "1/18/2018 12:05:09 PM", "6-14-12", "5/17/14", "2013/4/2",
        "03/031/2008", "2/30/2008", "  ", "7/4/69", "7/4/68",
    ])
    assert got == [
        dt.datetime(2010, 1, 24), dt.datetime(2018, 1, 18, 3, 33), dt.datetime(2018, 1, 18, 12, 5, 9),
        dt.datetime(2012, 6, 14), dt.datetime(2014, 5, 17), dt.datetime(2013, 4, 2),
        None, None, None, dt.datetime(1969, 7, 4), dt.datetime(2068, 7, 4),
    ]


def test_numbers_and_percentages(spark):
    from decimal import Decimal

    assert values(spark, parse_us_number, ["120,000.00", "5000", "12,34", "", "abc"]) == [
        Decimal("120000.000000"), Decimal("5000.000000"), None, None, None]
    assert values(spark, parse_us_percent, ["12.5%", "50", "x%"]) == [Decimal("0.125000"), Decimal("0.500000"), None]
