import datetime as dt

from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.functions import text as T
from quarry.functions.stemming import stem


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr).first()[0]


def test_match_profile_example(spark):
    assert one(spark, T.clean_match("x"), "Built REST APIs with FastAPI!") == "built rest apis with fastapi"


def test_markup_decodes_entities_before_stripping_tags(spark):
    assert one(spark, T.clean_markup("x"), "<b>Fish &amp; chips</b>\t&lt;b&gt;  x") == "Fish & chips x"


def test_plain_drops_nul_and_bullets(spark):
    assert one(spark, T.clean_plain("x"), "• one\u0000 ◦ two") == "one two"


def test_truncate(spark):
    assert one(spark, T.truncate(F.col("x"), 8), "abcd efgh ijk") == "abcd..."
    assert one(spark, T.truncate(F.col("x"), 2), "abcdef") == "ab"
    assert one(spark, T.truncate(F.col("x"), 20), "short") == "short"


def test_extract_ids_first_seen_distinct(spark):
    got = one(spark, T.extract_ids("x", "TKT"), "see tkt-12, TKT-3 and tkt-12; xTKT-9 no")
    assert got == ["TKT-12", "TKT-3"]


def test_bool_and_number_coercion(spark):
    assert one(spark, C.to_bool("x"), " YES ") is True
    assert one(spark, C.to_bool("x"), "maybe") is None
    assert one(spark, C.to_number("x"), "$12.00") is None
    assert one(spark, C.to_number("x", "int"), "2.5") is None


def test_first_parsing_format_wins(spark):
    expr = C.parse_timestamp("x", ["yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm:ss", "MM-dd-yyyy"])
    assert one(spark, expr, "2024/03/05 10:11:12") == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert one(spark, expr, "03-05-2024") == dt.datetime(2024, 3, 5)
    assert one(spark, expr, "soon") is None


def test_band_null_gets_last_label(spark):
    expr = C.band("x", [1000, 500], ["high", "mid", "low"])
    assert one(spark, expr, None, "double") == "low"
    assert one(spark, expr, 500.0, "double") == "mid"


def test_porter_examples():
    for word, want in {"caresses": "caress", "ponies": "poni", "relational": "relat", "hopping": "hop",
                       "generalization": "gener", "adjustment": "adjust", "happy": "happi"}.items():
        assert stem(word) == want
