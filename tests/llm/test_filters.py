"""Quality, boilerplate, leaks, URL verdicts, secrets and personal data on small invented rows."""

from __future__ import annotations

import random
import re
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm import boilerplate, contamination, personal_data, quality, secrets, url_filter

WORDS = "river stone window garden letter morning bridge silver quiet market under yellow paper".split()


def prose(seed: int, words: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def junk(seed: int) -> str:
    return " ".join(w.upper() + "!!" for w in random.Random(seed).choices(WORDS, k=80))


def test_quality_tells_junk_from_prose(spark):
    rows = [(i, prose(i) if i % 2 else junk(i), i % 2) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None), (1, prose(1), 1)],
                                 "doc_id long, text string, quality int")
    model = quality.train_quality(docs, docs.where("doc_id < 120"))
    # An input column of the result's name is replaced.
    scored = docs.withColumn("score", F.lit("old")).withColumn("score", quality.quality_score(model)).collect()
    held = [r for r in scored if 120 <= r.doc_id < 200]
    assert all((r.score >= 0.5) == (r.quality == 1) for r in held)
    assert all(0 <= r.score <= 1 for r in scored)
    empty = {r.doc_id: r.score for r in scored if r.doc_id >= 900}
    assert empty[900] == empty[901]


def test_quality_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, quality int")
    model = quality.train_quality(none, none)
    assert none.withColumn("score", quality.quality_score(model)).count() == 0
    assert quality_of(spark, model, "any text") == pytest.approx(0.5, abs=0.01)


def quality_of(spark, model, text):
    return spark.createDataFrame([(text,)], "text string").select(quality.quality_score(model).alias("s")).first().s


def test_boilerplate_goes_from_all_texts(spark):
    notice, local, ends = "All rights reserved.", "Only on two sites.", ["", "\t", "\r"]
    rows = [(i, f"site{i % 12}", f"{prose(i)}\n  {notice}{ends[i % 3]}\n\r\n{prose(i + 500)}", "x") for i in range(24)]
    rows += [(50 + i, f"site{i}", f"{prose(50 + i)}\n{local}", "x") for i in range(2)]
    rows += [(60, "site1", notice, "x"), (61, None, None, "x"), (62, "site1", "", "x"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, removed_lines string")
    out = boilerplate.remove_boilerplate(docs)
    assert out.columns == docs.columns
    got = out.collect()
    assert len(got) == len(rows)
    for r in got:
        before = next(x[2] for x in rows if x[0] == r.doc_id)
        if r.doc_id < 24:
            assert r.text == before.replace(f"  {notice}{ends[r.doc_id % 3]}\n", "") and r.removed_lines == 1
        elif r.doc_id == 60:
            assert r.text == "" and r.removed_lines == 1
        else:
            assert r.text == before and r.removed_lines == 0


def test_boilerplate_goes_from_short_texts_but_copies_are_none(spark):
    passage, copied = prose(1, 60), f"{prose(2)}\n{prose(3)}"
    rows = [(i, f"site{i}", f"{passage}\n{prose(10 + i, 5)}") for i in range(12)]
    rows += [(100 + i, f"site{i}", copied + " " * (i % 2)) for i in range(30)]
    out = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    got = {r.doc_id: (r.text, r.removed_lines) for r in out.collect()}
    assert got == {i: (text.removeprefix(f"{passage}\n"), int(i < 100)) for i, _, text in rows}


def test_boilerplate_threshold_is_exact(spark):
    lines = spark.createDataFrame([(line, f"s{i}") for line, n in ((1, 9), (2, 10), (3, 11), (4, 400)) for i in range(n)
                                   for _ in range(3)], "line long, site string")
    assert {r.line for r in boilerplate.boilerplate_lines(lines, 10).collect()} == {2, 3, 4}
    assert boilerplate.remove_boilerplate(spark.createDataFrame([], "source string, text string")).count() == 0


def edited(text: str, edits: int, seed: int) -> str:
    chars, r = list(text), random.Random(seed)
    for at in r.sample(range(len(chars)), edits):
        chars[at] = r.choice(["", "z", chars[at] + "q"])
    return "".join(chars)


def test_leaks_are_found_with_edits_and_in_part(spark):
    items = [(i, " ".join("".join(random.Random(100 * i + j).choices("abcdefgh", k=6)) for j in range(30))) for i in range(4)]
    text = dict(items)
    docs = [(0, f"{prose(1)} {text[0]} {prose(2)}"), (1, f"é {prose(3)} {edited(text[1], 8, 1)}"), (2, text[2][:150].upper()),
            (3, prose(4, 3000)), (4, None), (5, ""), (6, text[0][:40]), (0, f"{prose(1)} {text[0]} {prose(2)}"),
            (7, f"{text[0]} {prose(5)} {text[3]}")]
    bench = spark.createDataFrame([*items, items[0], (8, None), (9, "short")], "item_id long, text string")
    out = contamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench)
    got = [(r.doc_id, sorted(x.item for x in r.leaks)) for r in out.collect()]
    assert sorted(got) == [(0, [0]), (0, [0]), (1, [1]), (2, [2]), (3, []), (4, []), (5, []), (6, []), (7, [0, 3])]
    leak = next(r for r in out.collect() if r.doc_id == 0).leaks[0]
    assert docs[0][1][leak.start:leak.end] == text[0] and leak.edits == 0
    none = contamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench.where("false"))
    assert none.where("size(leaks) > 0").count() == 0


def test_url_parts_and_rules(spark):
    rules = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "example.org/es/")]
    urls = ["http://A.Example.org/es/1?q=/x", "http://example.org/en/", "http://notexample.org", "ftp://x.net?a=1&b=2", "no scheme", "",
            None, "http://myexample.org/es/", "http://org/é"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("example.org", "/en/", "org/", "allow")
    assert got[2][:3] == ("notexample.org", "", None)
    assert got[3][:3] == ("x.net", "", None)
    assert all(got[i][:3] == ("", "", None) for i in (4, 5, 6))
    assert got[7][2:] == ("org/", "allow") and got[8][2] == "org/"
    assert all(v[3] in ("allow", "block") for v in got.values())
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0


def test_url_trees_learn_from_labels(spark):
    r = random.Random(1)
    rows = [(f"http://site.com/{'/'.join(str(r.randrange(10**6)) for _ in range(4))}?a={i}&b=1", 1.0) if i % 2
            else (f"http://site.com/{r.choice(WORDS)}", 0.0) for i in range(300)]
    data = spark.createDataFrame(rows, "url string, blocked double")
    model = url_filter.train_url_model(data)
    judged = model.blocked(data.withColumnRenamed("blocked", "label"), out="guess")
    assert judged.where("guess = (label = 1)").count() == 300


def test_secrets_are_told_from_long_words(spark):
    # Invented hexadecimal strings in the place of credentials.
    r = random.Random(2)
    key = lambda: "".join(r.choices("0123456789abcdef", k=40))
    rows = [(i, "a/b.txt", f'{prose(i, 20)} token = "{key()}" {prose(i + 99, 20)}') for i in range(60)]
    rows += [(100 + i, "a/c.txt", f"{prose(i, 20)} {''.join(r.choices(WORDS, k=4))} {prose(i, 20)}") for i in range(60)]
    rows += [(300, None, None), (301, "a", ""), rows[0]]
    out = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert sum(x.is_secret for x in out) == 61 and all(x.is_secret == (x.doc_id < 100) for x in out)
    assert not secrets.find_secrets(spark.createDataFrame([], "doc_id long, source string, text string")).collect()


def test_short_passwords_are_candidates(spark):
    # Invented passwords.
    values = ["Zq7!x", "p", "it's 4 me", r"a\"b9", "c:\\\\"]
    rows = [(i, "a", f'x = "no" db_Password: "{v}", y = "no"') for i, v in enumerate(values)]
    rows += [(10, "a", "'passwd' = 'k\"3' and token = '' or 'no'"), (11, "a", 'password = "open'), (12, "a", 'the password "no"')]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.key: (r.value, r.assigned) for r in secrets.candidates(docs).collect()}
    assert got == {**{i: (v, True) for i, v in enumerate(values)}, 10: ('k"3', True)}
    assert {r.doc_id for r in secrets.find_secrets(docs).collect()} == set(got)


def test_short_items_count_letter_by_letter(spark):
    bench = spark.createDataFrame([(1, "red kettle song"), (2, "so")], "item_id int, text string")
    docs = spark.createDataFrame([(0, "They sang the Red kettle song."), (1, "They sang the red kettle sung.")],
                                 "doc_id long, text string")
    found = contamination.benchmark_leaks(docs, bench).orderBy("doc_id").collect()
    assert [[(x.item, x.start, x.end) for x in r.leaks] for r in found] == [[(1, 14, 29)], []]


def test_repeated_signs_are_compared_in_bounded_memory():
    index = contamination.LeakIndex.build(["-" * 100, "a line of text and then" + "-" * 77])
    text = np.frombuffer(b"-" * 50_000, np.uint8)
    tracemalloc.start()
    found = index.leaks(text, np.array([0, len(text)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(found[:, 1]) == {0} and found[:, 2].min() == 0 and found[:, 3].max() == len(text)
    assert peak < 200_000_000


def test_pattern_spans_equal_the_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    r = random.Random(5)
    for _ in range(20_000):
        text = "".join(r.choices(["a", "b-", "@", "@c.d", ".", "..", "_", " ", "+", "+1", "é", "(", "0", "1.2.", "256", "4242 4242"],
                                 k=r.randint(0, 16)))
        want = sorted((m.start(), personal_data.KINDS.index(kind), m.end()) for kind, pattern in plain.items()
                      for m in re.finditer(pattern, text) if personal_data.valid(kind, m[0]))
        assert personal_data.pattern_spans(text) == [(a, personal_data.KINDS[k], b) for a, k, b in want], text


def test_very_long_numbers_and_addresses_are_read_once():
    start = time.monotonic()
    assert personal_data.pattern_spans("7" * 1_000_000) == []
    assert personal_data.pattern_spans("x" * 1_000_000 + " @ " + "a@" * 300_000) == []
    assert personal_data.pattern_spans("x" * 1_000_000 + "@y.z") == [(0, "email", 1_000_004)]
    assert time.monotonic() - start < 10


def test_personal_data_patterns():
    # Invented addresses and numbers.
    text = "é a.b@mail.example.com, 10.0.0.255 and 10.0.0.256, 4111 1111 1111 1111, +1 (555) 010-9999."
    found = [(kind, text[a:b]) for a, kind, b in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999")]
    assert personal_data.pattern_spans("1.2.3." + "0" * 5000) == [(0, "ip", 5006)]


def test_tagger_adds_other_forms_and_keeps_patterns(spark):
    # Invented phone numbers, some in a form that the patterns do not know.
    r = random.Random(3)
    rows = [(i, f"{prose(i, 12)} +1 ({r.randrange(200, 999)}) 555-{r.randrange(1000, 9999)} {prose(i + 1, 12)}") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    tagger = personal_data.corpus_tagger(docs)
    other = f"{prose(5, 40)} 415-555-2671 {prose(6, 40)}"
    both = spark.createDataFrame([(0, other), (1, rows[0][1]), (2, None), (3, prose(7)), (4, "7" * 3000)], "doc_id long, text string")
    got = {x.doc_id: x.found for x in both.select("doc_id", personal_data.personal_data(tagger).alias("found")).collect()}
    assert [(other[s.start:s.end], s.kind, s.pattern) for s in got[0]] == [("415-555-2671", "phone", False)]
    assert [(s.kind, s.pattern) for s in got[1]] == [("phone", True)]
    assert got[2] == [] and got[3] == []


def test_tagger_gradients():
    tagger = personal_data.Tagger.new()
    tagger.weights = [w.astype(np.float64) for w in tagger.weights]
    r = np.random.default_rng(0)
    signs, tags = r.integers(0, personal_data.SIGNS, (3, 6)), r.integers(0, 5, (3, 6))

    def loss():
        scores, moves = tagger.emissions(signs).astype(float), tagger.weights[5]
        total = scores[:, 0]
        for t in range(1, 6):
            total = scores[:, t] + np.log(np.exp(total[:, :, None] + moves).sum(1))
        gold = scores[np.arange(3)[:, None], np.arange(6), tags].sum(1) + moves[tags[:, :-1], tags[:, 1:]].sum(1)
        return (np.log(np.exp(total).sum(1)) - gold).mean()

    for weight, slope in zip(tagger.weights, tagger.gradients(signs, tags)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept = weight[at]
        weight[at] = kept + 0.01
        more = loss()
        weight[at] = kept - 0.01
        assert (more - loss()) / 0.02 == pytest.approx(slope[at], rel=0.02)
        weight[at] = kept
