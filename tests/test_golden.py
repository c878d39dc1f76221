"""Hand-worked cases for the per-value expressions and the scoring rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.functions import codec
from postlens.functions.normalize import display_count, post_time, utc_text
from postlens.functions.text import cleaned, hashtags, mentions, strip_ws, truncate
from postlens.operators import messages as msg
from postlens.operators import posts as ops
from postlens.operators import sentiment as sm


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


CLEANING = [
    ("see https://t.example/x1 now", "see  now"),
    ("HTTP://A.B", "HTTP A B"),
    ("x http://a.b y", "x  y"),
    ("go bit.ly/abc now", "go  now"),
    ("go bitXly/abc now", "go  now"),
    ("[link] good [link]", " good "),
    ("i like milk", " like m"),
    ("nice", "ce"),
    ("thank\n", "thank\n"),
    ("RT @bob_1: great day", "  great day"),
    ("START @bob go", "STA go"),
    ("hey @a and @9lives", "hey  a and  lives"),
    ("me@example.com", "me com"),
    ("a\\b", "a\\b"),
    ("don't it’s", "don t it’s"),
    ("château • 5*", "ch teau    "),
    ("gr8t", "grt"),
    ("so #good_day #a #2023 #b2b", "so  day #a # "),
    ("#café", "é"),
    ("", ""),
    (None, None),
]


def test_cleaning_steps(spark):
    got = one_col(spark, [c[0] for c in CLEANING], cleaned)
    assert got == [c[1] for c in CLEANING]


COUNTS = [
    ("1,234", 1234), ("1.2K", 1200), ("3M", 3000000), ("2.5b", 2500000000), ("4.1M", 4099999),
    ("1.2345k", 1234), ("k5", 5000), (" 12 ", 12), ("-3", -3), ("00", 0), ("1.5", 0), ("1km", 0),
    ("nank", 0), ("abc", 0), ("", 0), (None, 0), ("n/a", 0), ("681k", 681000),
]


def test_display_counts(spark):
    assert one_col(spark, [c[0] for c in COUNTS], display_count) == [c[1] for c in COUNTS]


TIMES = [
    ("2024-03-05T07:08:09.000Z", "2024-03-05 07:08:09"),
    ("2024-03-05T07:08:09.999999Z", "2024-03-05 07:08:09"),
    ("2024-3-5T7:8:9.1Z", "2024-03-05 07:08:09"),
    ("2024-03-05T07:08:09Z", None),
    ("2024-03-05T07:08:09.1234567Z", None),
    ("2024-03-05T07:08:09.000+01:00", None),
    ("2024-02-30T00:00:00.000Z", None),
    ("2024-03-05 07:08:09", None),
    ("2024-03-05T07:08:60.000Z", None),
    ("", None),
    (None, None),
]


def test_post_times(spark):
    got = one_col(spark, [t[0] for t in TIMES], lambda c: utc_text(post_time(c)))
    assert got == [t[1] for t in TIMES]


def test_post_time_keeps_microseconds(spark):
    got = one_col(spark, ["2024-3-5T7:8:9.1Z"], lambda c: F.unix_micros(post_time(c)))
    expected = dt.datetime(2024, 3, 5, 7, 8, 9, 100000, tzinfo=dt.timezone.utc)
    assert got == [int(expected.timestamp()) * 1_000_000 + 100000]


def test_post_time_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = one_col(spark, ["2024-03-05T23:59:59.5Z"], lambda c: utc_text(post_time(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-03-05 23:59:59"]


TAGS = [
    ("#A #a #A", ["#A", "#a", "#A"], []),
    ("#café #2023 #a_b-c", ["#café", "#2023", "#a_b"], []),
    ("me@example.com @9x", [], ["@example", "@9x"]),
    ("http://x.example/#top", ["#top"], []),
    ("", [], []),
    (None, [], []),
]


def test_hashtags_and_mentions(spark):
    values = [t[0] for t in TAGS]
    assert one_col(spark, values, hashtags) == [t[1] for t in TAGS]
    assert one_col(spark, values, mentions) == [t[2] for t in TAGS]


def test_strip_unicode_space(spark):
    got = one_col(spark, ["　 a b \n", " \t ", None, "x"], strip_ws)
    assert got == ["a b", "", None, "x"]


def test_truncate(spark):
    got = one_col(spark, ["a" * 100, "b" * 101, "é" * 101, None], lambda c: truncate(c, 100))
    assert got[0] == "a" * 100
    assert got[1] == "b" * 100 + " ..." and len(got[1]) == 104
    assert got[2] == "é" * 100 + " ..."
    assert got[3] is None


@pytest.fixture(scope="module")
def fixed_model(spark):
    # Integer weights invented for the test, so every score is exact.
    rows = [
        ("", 0.0, 1.0, 0.0), ("awful", 4.0, -1.0, -4.0), ("bad", 3.0, -1.0, -3.0), ("good", -2.0, -1.0, 3.0),
        ("great", -3.0, -1.0, 4.0), ("love", -3.0, -1.0, 3.0), ("okay", -1.0, 2.0, -1.0),
    ]
    return spark.createDataFrame(rows, "term string, w_negative double, w_neutral double, w_positive double")


LABELS = [
    ("bad experience", "Negative", (3, 0, -3)),
    ("GREAT", "Positive", (-3, 0, 4)),
    ("okay", "Neutral", (-1, 3, -1)),
    ("", "Neutral", (0, 1, 0)),
    ("good bad", "Negative", (1, -1, 0)),
    ("good good bad", "Positive", (-1, -2, 3)),
    ("love bad", "Negative", (0, -1, 0)),
    (None, "Error", None),
]


@pytest.mark.parametrize("by_join", [False, True])
def test_scoring_rule(spark, fixed_model, by_join, monkeypatch):
    if by_join:
        monkeypatch.setattr(sm, "MODEL_BROADCAST_MAX_TERMS", 0)
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(LABELS)], "i int, text string")
    scored = sm.score_text(df, "text", fixed_model)
    scored = scored.withColumn("sentiment", sm.sentiment_label(F.col("class"), F.col("text"))).orderBy("i").collect()
    for row, (_, label, scores) in zip(scored, LABELS):
        assert row["sentiment"] == label
        got = None if row["score_negative"] is None else tuple(row[c] for c in sm.SCORE_COLUMNS)
        assert got == (None if scores is None else tuple(float(s) for s in scores))


def test_decoding_cases(spark):
    values = [
        b'{"url":"u","content":"c","likes":3}', b'{"url":"u"}', b'{"content":12}', b"oops",
        b'[{"content":"c"}]', b"", None, b'{"URL":"x","content":null}', b"\xff\xfe{}",
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    rows = msg.decode_posts(df, with_status=True).orderBy("i").collect()
    assert [(r.url, r.content) for r in rows[:3]] == [("u", "c"), ("u", None), (None, "12")]
    assert all(r.url is None and r.content is None for r in rows[3:7])
    assert rows[7].url is None and rows[7].content is None and rows[7].status == "ok"
    assert [r.status for r in rows] == ["ok", "ok", "ok"] + ["rejected"] * 4 + ["ok", "rejected"]


def test_binary_values(spark):
    df = spark.createDataFrame([(0, b"hi"), (1, b"\xff\xfe"), (2, b""), (3, None), (4, b"x" * 200)], "i int, v binary")
    rows = df.orderBy("i").select(codec.json_safe_text("v"), codec.base64_text("v")).collect()
    assert [tuple(r) for r in rows[:4]] == [("hi", "aGk="), ("//4=", "//4="), ("", ""), (None, None)]
    assert "\n" not in rows[4][1] and len(rows[4][1]) == 268


def test_routing(spark):
    rows = [
        (0, None),
        (1, {"kafka.topic": "alt", "kafka.brokers": "a:1,b:2", "kafka.key": "k", "kafka.partition": "3"}),
        (2, {}),
        (3, {"kafka.partition": "x1"}),
    ]
    df = spark.createDataFrame(rows, "i int, meta map<string,string>")
    out = msg.route_records(df, "posts").orderBy("i").collect()
    assert (out[0].topic, out[0].key, out[0].partition, out[0].brokers) == ("posts", None, None, None)
    assert (out[1].topic, bytes(out[1].key), out[1].partition, out[1].brokers) == ("alt", b"k", 3, ["a:1", "b:2"])
    assert (out[2].topic, out[3].partition) == ("posts", None)


def test_drop_nested_paths(spark):
    df = spark.createDataFrame([(1, (1, (2, 3)))], "id int, x struct<a:int, b:struct<c:int, d:int>>")
    out = ops.drop_paths(df, ["x.b.c", "nope", "x.zz"])
    assert out.schema.simpleString() == "struct<id:int,x:struct<a:int,b:struct<d:int>>>"
    assert out.collect()[0].x.b.d == 3


def test_select_fields_without_empty(spark):
    df = spark.createDataFrame([("c", "u")], "content string, url string")
    assert ops.select_fields(df, ["url", "shares", "content"], include_empty=False).columns == ["url", "content"]
    assert ops.select_fields(df, ["url", "shares"]).collect()[0].shares == ""


def test_sentiment_column(spark, fixed_model):
    df = spark.createDataFrame([(0, "bad experience"), (1, "i love it, GREAT"), (2, None), (3, "okay")], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(sm.sentiment(F.col("t"), fixed_model)).collect()]
    assert got == ["Negative", "Positive", "Error", "Neutral"]


def test_apply_serializers(spark):
    df = spark.createDataFrame([("a", "x")], "url string, author string")
    out = ops.apply_serializers(df, {"url": F.upper, "missing": F.lower}).collect()[0]
    assert (out.url, out.author) == ("A", "x")
