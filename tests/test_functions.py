from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feewise.functions import (
    allocate_terms,
    clean_text,
    normalize_class_label,
    parse_amount,
    parse_amount_or_null,
    parse_date,
    parse_int,
    parse_whole_amount,
    strip_ws,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_removes_unicode_white_space(spark):
    assert one(spark, strip_ws, "  10041\t　") == "10041"
    assert one(spark, strip_ws, "a b") == "a b"
    assert one(spark, clean_text, "   ") is None
    assert one(spark, clean_text, None) is None


@pytest.mark.parametrize(
    "raw,expected",
    [("1200.0", "1200.00"), ("1,200", "1200.00"), ("-", "0.00"), ("NIL", "0.00"), ("nan", "0.00"),
     ("1,2OO", "0.00"), ("", "0.00"), (None, "0.00"), (" 8,380,300 ", "8380300.00")],
)
def test_parse_amount(spark, raw, expected):
    assert one(spark, parse_amount, raw) == Decimal(expected)


def test_parse_amount_or_null_keeps_bad_as_null(spark):
    assert one(spark, parse_amount_or_null, "abc") is None
    assert one(spark, parse_amount_or_null, "9,200") == Decimal("9200.00")


def test_parse_whole_amount_truncates(spark):
    assert one(spark, parse_whole_amount, "1,234.99") == 1234
    assert one(spark, parse_whole_amount, "None") == 0
    assert one(spark, parse_whole_amount, "-7.9") == -7


def test_parse_int_is_strict(spark):
    assert one(spark, parse_int, " 7 ") == 7
    assert one(spark, parse_int, "7.5") is None
    assert one(spark, parse_int, "7a") is None


def test_parse_date_rejects_impossible_and_other_formats(spark):
    def d(c):
        return parse_date(c, ("dd-MM-yyyy",))

    assert str(one(spark, d, "15-05-2020")) == "2020-05-15"
    assert one(spark, d, "31-02-2015") is None
    assert one(spark, d, "12/03/2016") is None

    def multi(c):
        return parse_date(c, ("dd-MM-yyyy", "dd/MM/yyyy", "yyyy-MM-dd"))

    assert str(one(spark, multi, "12/03/2016")) == "2016-03-12"
    assert str(one(spark, multi, "2016-03-12")) == "2016-03-12"


def test_normalize_class_label(spark):
    assert one(spark, normalize_class_label, "ICSE (V - A)") == "V - A"
    assert one(spark, normalize_class_label, "V/A") == "V - A"
    assert one(spark, normalize_class_label, "Pre KG - ") == "Pre KG"


# Class, fee, paid, discount and the expected four terms.
TERM_VECTORS = [
    ("I - A", 29000, 29000, 0, (7150, 7550, 7150, 7150)),
    ("I - A", 29000, 7000, 0, (0, 0, 0, 0)),
    ("I - A", 29000, 7150, 0, (7150, 0, 0, 0)),
    ("I - A", 29000, 10000, 0, (7150, 2850, 0, 0)),
    ("I - A", 29000, 20000, 0, (7150, 7550, 5300, 0)),
    ("I - A", 29000, 21850, 0, (7150, 7550, 7150, 0)),
    ("I - A", 29000, 21851, 0, (7150, 7550, 7150, 7150)),
    ("I - A", 29000, 28500, 500, (7150, 7550, 7150, 6650)),
    ("I - A", 29003, 29003, 0, (7150, 7550, 7150, 7150)),
    ("I - A", 29000, 22000, 8000, (7150, 7550, 7150, -850)),
    ("X - A", 41800, 20900, 0, (10450, 10450, 0, 0)),
    ("IX - A", 42200, 42200, 0, (10450, 10850, 10450, 10450)),
    ("Pre KG", 10500, 10500, 0, (2525, 2925, 2525, 2525)),
]


def test_allocate_terms_vectors(spark):
    df = spark.createDataFrame(
        [(c, Decimal(f), Decimal(p), Decimal(d)) for c, f, p, d, _ in TERM_VECTORS],
        "class string, fee decimal(12,2), paid decimal(12,2), discount decimal(12,2)",
    )
    terms = allocate_terms("fee", "paid", "discount", "class")
    got = df.select(*[t.alias(f"t{i}") for i, t in enumerate(terms)]).collect()
    for row, (_, _, _, _, expected) in zip(got, TERM_VECTORS):
        assert tuple(int(x) for x in row) == expected


def test_allocate_terms_null_amounts_give_zeros(spark):
    df = spark.createDataFrame([("I - A", None, None, None)], "class string, fee decimal(12,2), paid decimal(12,2), discount decimal(12,2)")
    row = df.select(*allocate_terms("fee", "paid", "discount", "class")).first()
    assert all(v == 0 for v in row)
