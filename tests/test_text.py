"""Cleaning steps on hand-made cases, in Spark and in the DuckDB spelling."""

from __future__ import annotations


import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emotide.functions import text

# Hand-made inputs with the text expected after all four cleaning steps.
CASES = [
    ("c01", "Great debate tonight", "Great debate tonight"),
    ("c02", "RT @amy: I love it \U0001F600 #vote https://t.co/x", "RT : I love it"),
    ("c03", "a @b c", "a  c"),
    ("c04", "@a #b http://c \U0001F600", ""),
    ("c05", "bob@example.com", "bob.com"),
    ("c06", "@José #élection ok", "ok"),
    ("c07", "#café ok", "́ ok"),
    ("c08", "#x² ok", "ok"),
    ("c09", "C# @ 5 ##a", "C# @ 5 #"),
    ("c10", "it&#39;s &amp; ok", "it&;s &amp; ok"),
    ("c11", "HTTPS://T.CO/X httpd http", "http"),
    ("c12", "see (http://a.b), ok", "see ( ok"),
    ("c13", "xhttp://a éhttp://b www.c.d", "xhttp://a éhttp://b www.c.d"),
    ("c14", "http://a kept", "kept"),
    ("c15", "wow\U0001F600http://a", "wowhttp://a"),
    ("c16", "#tag\U0001F600word ok", "ok"),
    ("c17", "#taghttp://a.b", "://a.b"),
    ("c18", "hi 中文한あﬁ�", "hi"),
    ("c19", "©™⏰…ⓁⓂ", "©™⏰…Ⓛ"),
    ("c20", "a‍⌚⏏⏩b", "ab"),
    ("c21", "1️⃣", "1⃣"),
    ("c22", "\t\u001f\u0085 a\nb \r\n", "a\nb"),
    ("c23", "​", "​"),
    ("c24", "http://a　gone ok", "ok"),
    ("c25", "http://a http://b\nhttp://c z", "z"),
    ("c26", "   ", ""),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(i, s) for i, s, _ in CASES], "id string, raw string")
    out = df.select("id", text.clean_text("raw").alias("nested"))
    staged = text.with_clean_text(df, "raw", "staged").select("id", "staged")
    return {r["id"]: (r["nested"], r2["staged"]) for r, r2 in zip(out.orderBy("id").collect(), staged.orderBy("id").collect())}


@pytest.mark.parametrize("case_id,raw,expected", CASES, ids=[c[0] for c in CASES])
def test_clean_text_in_spark(cleaned, case_id, raw, expected):
    nested, staged = cleaned[case_id]
    assert nested == expected
    assert staged == expected


@pytest.mark.parametrize("case_id,raw,expected", CASES, ids=[c[0] for c in CASES])
def test_clean_text_in_duckdb(case_id, raw, expected):
    con = duckdb.connect()
    got = con.execute(f"SELECT {text.clean_text_sql('?')}", [raw]).fetchall()[0][0]
    assert got == expected


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "raw string")
    assert df.select(text.clean_text("raw")).first()[0] is None


def test_tokens_from_raw_text(spark):
    df = spark.createDataFrame(
        [("#Vote #vote @Amy x@bob.com http://A.b/c?d HTTP://x https://y.z/p#f httpd \U0001F1FA\U0001F1F8",)], "raw string"
    )
    row = df.select(
        text.hashtags("raw").alias("h"),
        text.mentions("raw").alias("m"),
        F.transform(text.links("raw"), text.link_host).alias("l"),
        text.emoji_code_points("raw").alias("e"),
    ).first()
    assert row["h"] == ["vote", "f"]  # the fragment "#f" of a link counts too
    assert row["m"] == ["amy", "bob"]
    assert row["l"] == ["a.b", "x", "y.z", None]
    assert row["e"] == [0x1F1FA, 0x1F1F8]


def test_word_count_uses_unicode_whitespace(spark):
    df = spark.createDataFrame([("a　b  c d​e",)], "s string")
    assert df.select(text.word_count("s")).first()[0] == 4  # a, b, c and d+ZWSP+e


_ALPHABET = st.sampled_from(
    list("ab hH@#_:/.ttpPé́²\n\t 　​ⓂⓁ") + ["\U0001F600", "http", "HTTP", "#x"]
)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(_ALPHABET, max_size=12).map("".join), min_size=1, max_size=20))
def test_cleaning_never_lengthens_and_matches_duckdb(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")
    rows = df.select("i", "raw", text.clean_text("raw").alias("c"), text.strip_emoji(text.strip_emoji("raw")).alias("e2"), text.strip_emoji("raw").alias("e1")).collect()
    con = duckdb.connect()
    for r in rows:
        assert len(r["c"]) <= len(r["raw"])
        assert r["e1"] == r["e2"]
        assert r["c"] == con.execute(f"SELECT {text.clean_text_sql('?')}", [r["raw"]]).fetchall()[0][0]
