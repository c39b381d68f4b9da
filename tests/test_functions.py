"""Column functions and the stemmer on hand-derived values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickloom.functions import columns as C
from clickloom.functions.stemmer import stem


def one(spark, expr, value=None, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_offsets_to_hours(spark):
    df = spark.createDataFrame([(0,), (2,)], "t long")
    hours = [r.h for r in df.select(C.hour_start(C.offset_to_timestamp("t")).alias("h")).collect()]
    assert hours == [dt.datetime(2016, 6, 14, 3, 0), dt.datetime(2016, 6, 14, 4, 0)]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2023, 8, 26),)], "d date")
    r = df.select(*C.calendar_parts("d")).first()
    assert (r.year, r.month, r.day, r.weekend) == (2023, 8, 26, 1)


@pytest.mark.parametrize("geo,parts", [("US>CA>807", ("US", "CA", "807")), ("US>CA", ("US", "CA", "")),
                                       (None, ("", "", "")), ("US>CA>807>X", ("US", "CA", "807")),
                                       ("--", ("--", "", ""))])
def test_split_geo(spark, geo, parts):
    df = spark.createDataFrame([(geo,)], "g string")
    assert tuple(df.select(*C.split_geo("g")).first()) == parts


def test_country_prefix_keeps_null(spark):
    assert one(spark, C.country_prefix("v"), None) is None
    assert one(spark, C.country_prefix("v"), "--") == "--"


@pytest.mark.parametrize("text,value", [("type 12", 12), ("group 7", 7), (None, 0)])
def test_decode_category(spark, text, value):
    assert one(spark, C.decode_category("v"), text) == value


def test_words_and_substring_hits(spark):
    df = spark.createDataFrame([("in in bolt nut", "stainless bolts"), ("", "x"), ("  a b ", "ab")],
                               "q string, t string")
    rows = df.select(C.word_count("q").alias("n"), C.substring_hits(C.words("q"), F.col("t")).alias("h")).collect()
    assert [(r.n, r.h) for r in rows] == [(4, 3), (0, 0), (2, 2)]


def test_hash_index(spark):
    assert one(spark, C.hash_index(F.col("v")), "ad_id_42") == 891174


def test_bounded_logloss(spark):
    df = spark.createDataFrame([(0.0, 1.0)], "p double, y double")
    assert df.select(C.bounded_logloss("p", "y")).first()[0] == pytest.approx(32.236191, abs=1e-6)


def test_bounded_sigmoid_clips_and_keeps_null(spark):
    df = spark.createDataFrame([(1000.0,), (None,), (0.0,)], "x double")
    vals = [r[0] for r in df.select(C.bounded_sigmoid("x")).collect()]
    assert vals[0] == pytest.approx(1 / (1 + 2.718281828459045 ** -35)) and vals[1] is None
    assert vals[2] == 0.5


# English Snowball stems of common words, from the published algorithm's examples.
STEMS = {
    "consign": "consign", "consigned": "consign", "consigning": "consign",
    "consignment": "consign", "consist": "consist", "consisted": "consist",
    "consistency": "consist", "consistent": "consist", "consistently": "consist",
    "consisting": "consist", "consists": "consist", "consolation": "consol",
    "consolations": "consol", "consolatory": "consolatori", "console": "consol",
    "consoled": "consol", "consoles": "consol", "consolidate": "consolid",
    "consolidated": "consolid", "consolidating": "consolid", "consoling": "consol",
    "consolingly": "consol", "consols": "consol", "consonant": "conson",
    "conspicuous": "conspicu", "conspicuously": "conspicu", "conspiracy": "conspiraci",
    "conspirator": "conspir", "conspirators": "conspir", "conspire": "conspir",
    "conspired": "conspir", "conspiring": "conspir", "constable": "constabl",
    "constables": "constabl", "constance": "constanc", "constancy": "constanc",
    "constant": "constant", "knack": "knack", "knackeries": "knackeri", "knaves": "knave",
    "kneaded": "knead", "kneeling": "kneel", "knees": "knee", "knightly": "knight",
    "knitting": "knit", "knives": "knive", "knocked": "knock", "generously": "generous",
    "running": "run", "hopping": "hop", "hoped": "hope", "cries": "cri", "ties": "tie",
    "gas": "gas", "gaps": "gap", "kiwis": "kiwi", "happy": "happi", "bolts": "bolt",
    "stainless": "stainless", "skies": "sky", "dying": "die", "news": "news",
    "inning": "inning", "proceed": "proceed", "succeeding": "succeed", "agreed": "agre",
    "feed": "feed", "sky": "sky", "by": "by", "say": "say", "cry": "cri",
}


@pytest.mark.parametrize("word,expected", sorted(STEMS.items()))
def test_stem(word, expected):
    assert stem(word) == expected


@pytest.mark.parametrize("slots", [1 << 20, 1000, 16])
def test_hash_index_matches_md5_prefix(spark, slots):
    import hashlib

    tokens = ["ad_id_42", "uuid_00ab", "geo_location_US>CA>807", "", "é_token"]
    df = spark.createDataFrame([(t,) for t in tokens], "v string")
    got = [r[0] for r in df.select(C.hash_index(F.col("v"), slots)).collect()]
    want = [int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16) % slots for t in tokens]
    assert got == want
