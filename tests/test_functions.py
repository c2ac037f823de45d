import datetime as dt
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from chartlake.functions.chart import file_date, file_region, parse_count, strip_quotes, uri_to_id
from chartlake.functions.dates import chart_date_for_run, epoch_to_local, months_before
from chartlake.functions.text import clean_text, tokens
from chartlake.plans.catalog import is_kpop, primary_artist_id, release_date
from chartlake.functions.audio import scaled


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("o")).first()["o"]


def test_uri_and_quotes(spark):
    assert one(spark, uri_to_id, "spotify:track:abc") == "abc"
    assert one(spark, uri_to_id, "abc") == "abc"
    assert one(spark, strip_quotes, "''a\"b'") == "ab"
    assert one(spark, strip_quotes, "\"'a'\"") == "'a'"
    assert one(spark, strip_quotes, None) is None


def test_parse_count(spark):
    for text, want in [("123", 123), ("123.0", 123), ("123.00", 123), ("007", 7), ("", None), ("N/A", None),
                       (None, None), ("12.5", None), (" 1", None), ("1e3", None), ("99999999999999999999", None)]:
        assert one(spark, parse_count, text) == want, text


def test_clean_text_edge_cases(spark):
    assert one(spark, clean_text, "see https://a.b/c?d=1#frag ok") == "see frag ok"
    assert one(spark, clean_text, "HTTP://A.B x_y") == "HTTPAB x_y"
    assert one(spark, clean_text, "한글 café!\nx\r\ny") == "한글 café x\r y"


PY_URL = re.compile(r"https?://[!\x24-\x5Fa-z]+")
PY_PUNCT = re.compile(r"[^\w\s]")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(list("ab Z_9!?.:/\n\t\r-#~한é") + ["http://", "https://x.y/"]), max_size=20).map("".join))
def test_clean_text_matches_python_re(spark, text):
    expected = PY_PUNCT.sub("", PY_URL.sub("", text)).replace("\n", " ")
    assert one(spark, clean_text, text) == expected


def test_tokens_lower_and_split(spark):
    got = one(spark, lambda c: tokens(c), "A  bC\tD e ")
    assert got == ["a", "bc", "d", "e"]


def test_dates(spark):
    assert one(spark, lambda c: epoch_to_local(c), 1688050800.0, "v double") == dt.datetime(2023, 6, 30, 0, 0)
    assert one(spark, chart_date_for_run, dt.date(2023, 7, 1), "v date") == dt.date(2023, 6, 29)
    assert months_before("2024-02-29", 12) == dt.date(2023, 2, 28)
    assert months_before("2024-12-31", 72) == dt.date(2018, 12, 31)


def test_file_names(spark):
    assert one(spark, file_region, "regional-kr-weekly-2023-06-29.csv") == "KR"
    assert one(spark, file_date, "regional-kr-weekly-2023-06-29.csv") == dt.date(2023, 6, 29)
    assert one(spark, file_date, "regional-kr-weekly-2023-02-30.csv") is None


def test_release_dates(spark):
    for text, want in [("2019", dt.date(2019, 1, 1)), ("2019-05", dt.date(2019, 5, 1)), ("0000", None),
                       ("2019-05-17", dt.date(2019, 5, 17)), ("soon", None)]:
        assert one(spark, release_date, text) == want


def test_genre_rule_and_primary_artist(spark):
    rows = spark.createDataFrame([(["pop", "k-rap"],), (["K-Pop"],), ([],), (None,)], "g array<string>")
    assert [r[0] for r in rows.select(is_kpop("g")).collect()] == [True, False, False, False]
    credits = spark.createDataFrame([([],), ([("\"x\"", "n")],), (None,)], "a array<struct<id:string,name:string>>")
    assert [r[0] for r in credits.select(primary_artist_id("a")).collect()] == [None, "x", None]


def test_audio_scaling(spark):
    df = spark.createDataFrame([(-4.0, 65.0), (0.0, 0.0)], "loudness double, tempo double")
    rows = df.select(scaled("loudness"), scaled("tempo")).collect()
    assert (rows[0][0], rows[0][1]) == (0.5, 0.5)
    assert str(rows[1][0]) == "0.0"
