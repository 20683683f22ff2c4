"""Edge cases of the column cleansers, evaluated by Spark on built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cleanload.functions import cleanse as C


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_proper_case(spark):
    assert apply(spark, C.proper_case, ["JOHN", None, "   ", "mary JANE", "New York", " \tx"]) == \
        ["John", None, "", "Mary jane", "New york", "\tx"]


def test_clean_name_defaults(spark):
    assert apply(spark, C.clean_name, [None, "", "   ", " ann "]) == ["Unknown"] * 3 + ["Ann"]


def test_clean_city_blank_is_null(spark):
    assert apply(spark, C.clean_city, ["", "  ", "los angeles", None]) == [None, None, "Los angeles", None]


def test_clean_email(spark):
    kept = ["a@bc.de", "a b@cd.ef", "a@@b.cd", " A@BC.DE "]
    dropped = ["a@b.com", "a@bc.d", "@bc.de", "user.mail.com", "", None]
    assert apply(spark, C.clean_email, kept) == ["a@bc.de", "a b@cd.ef", "a@@b.cd", "a@bc.de"]
    assert apply(spark, C.clean_email, dropped) == [None] * len(dropped)


def test_assessment_email_is_untrimmed(spark):
    # ' @bc.de' passes the untrimmed assessment check but cleanses to NULL.
    assert apply(spark, C.email_looks_valid, [" @bc.de", "", "  ", None, "a@b.com"]) == \
        [True, False, False, False, False]
    assert apply(spark, C.clean_email, [" @bc.de"]) == [None]


def test_format_phone(spark):
    assert apply(spark, C.format_phone, ["5551234567", "555-123-4567", "(555) 123-4567",
                                         "555.123.4567", " 555 123 4567 "]) == ["(555) 123-4567"] * 5
    assert apply(spark, C.format_phone, ["+1 5551234567", "555/123/4567", "", "5551234",
                                         "555-123-4567 x12", None, "555\t1234567"]) == [None] * 7


def test_clean_state(spark):
    assert apply(spark, C.clean_state, ["Texas", " ca", "x", "", "N.Y.", None]) == \
        ["TE", "CA", "X", None, "N.", None]


def test_parse_date(spark):
    got = apply(spark, C.parse_date, ["1/2/2023", "15-FEB-2023", "15-feb-2023", "2023/2/10",
                                      " 2023-01-15 ", "2023-02-30", "13/01/2023", "", "n/a",
                                      "2023-01", "2023-01-15 junk", "01/20/23", None,
                                      "\t2023-01-15", "15-Sept-2023", "2023-001-05"])
    assert got == [dt.date(2023, 1, 2), dt.date(2023, 2, 15), dt.date(2023, 2, 15),
                   dt.date(2023, 2, 10), dt.date(2023, 1, 15)] + [None] * 11


def test_parse_amount(spark):
    got = apply(spark, C.parse_amount, ["$1,200.50", "1.005", "12,50", " 45.99 ", "200", "-12",
                                        ".5", "5.", "+3", "1e3", "USD 12.00", "$", "99999999.995",
                                        "99999999.994", "N/A", "", None, "1.2.3", "--1"])
    assert got == [Decimal("1200.50"), Decimal("1.01"), Decimal("1250.00"), Decimal("45.99"),
                   Decimal("200.00"), Decimal("-12.00"), Decimal("0.50"), Decimal("5.00"),
                   Decimal("3.00"), None, None, None, None, Decimal("99999999.99"), None, None,
                   None, None, None]


def test_amount_as_written_keeps_symbols_invalid(spark):
    got = apply(spark, C.parse_amount_as_written, ["$85.00", "1,200.50", "1e3", "N/A", "",
                                                   " 45.99 ", "200", "-12.00", ".5"])
    assert got == [None] * 5 + [Decimal("45.99"), Decimal("200.00"), Decimal("-12.00"), Decimal("0.50")]


def test_standardize_status(spark):
    assert apply(spark, C.standardize_status, [" PENDING ", "canceled", "Cancelled", "shipped",
                                               "COMPLETED", "Returned", "", None]) == \
        ["Pending", None, "Cancelled", "Shipped", "Completed", None, None, None]


def test_cleansers_never_raise_on_arbitrary_text(spark):
    # Made-up junk text, including control and non-ASCII characters.
    junk = ["\x00", "ß", "İstanbul", "𝔘𝔫𝔦", "-" * 300, "9" * 60, "(((", "$$$", "1.", "0/0/0000",
            "31-Xyz-2020", "\n2023-01-01"]
    df = spark.createDataFrame([(j,) for j in junk], "x string")
    cols = [C.proper_case("x"), C.clean_name("x"), C.clean_email("x"), C.format_phone("x"),
            C.clean_state("x"), C.parse_date("x"), C.parse_amount("x"),
            C.parse_amount_as_written("x"), C.standardize_status("x"), C.date_shape("x")]
    assert len(df.select(*cols).collect()) == len(junk)


@pytest.mark.parametrize("value,shape", [(None, "NULL"), ("  ", "blank"), ("2023-1-5", "yyyy-M-d"),
                                         ("1/5/2023", "M/d/yyyy"), ("2023/01/05", "yyyy/M/d"),
                                         ("05-xyz-2023", "d-MMM-yyyy"), ("2023-02-30", "yyyy-M-d"),
                                         ("n/a", "other")])
def test_date_shape(spark, value, shape):
    assert apply(spark, C.date_shape, [value]) == [shape]
