"""Near duplicates, tokens, fingerprints and likelihood against plain versions on small invented rows."""

from __future__ import annotations

import itertools
import math
import os
import pickle
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from clickloom.llm import byte_pairs, components, fingerprints, language_model, near_duplicates, tokens


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghij", k=5)) for _ in range(n)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 51), (52, 51), (60, 60)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 31)}, 50: 50, 51: 50, 52: 50}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def near_copies() -> list[tuple[int, str]]:
    rows, r = [], random.Random(4)
    for base in range(6):
        text = words(base, 120)
        for copy in range(12):
            new = list(text)
            for at in r.sample(range(120), r.choice([0, 1, 2, 4, 9])):
                new[at] = "changed" + str(r.random())
            rows.append((100 * base + copy, " ".join(new)))
    return rows


def test_classes_hold_all_similar_texts_and_no_others(spark):
    rows = near_copies()
    extra = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "One  two"), (905, "two one"), (None, rows[0][1]), rows[0]]
    docs = spark.createDataFrame([*rows, *extra], "doc_id long, text string").withColumn("class_id", F.lit("old"))
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(got) == len(rows) + len(extra)
    of = {r.doc_id: r.class_id for r in got}
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    groups = {i: i for i in sets}
    texts = {" ".join((t or "").lower().split()): sets.get(i, set()) for i, t in [*extra, *rows]}
    found_in = Counter(s for shingles in texts.values() for s in shingles)
    weight = lambda shingles: sum(1 + math.log((1 + len(texts)) / (1 + found_in[s])) for s in shingles)
    for a, b in itertools.combinations(sets, 2):
        likeness = weight(sets[a] & sets[b]) / weight(sets[a] | sets[b])
        assert likeness < 0.83 or of[a] == of[b]
        if likeness >= 0.77:
            groups = {k: groups[a] if v == groups[b] else v for k, v in groups.items()}
    assert all(groups[a] == groups[b] for a, b in itertools.combinations(sets, 2) if of[a] == of[b])
    assert of[900] == of[901] == of[902] == 900 and of[903] == of[904] == 903 and of[905] == 905 and of[None] == 0

    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(of.values()))
    assert near_duplicates.drop_near_duplicates(docs.where("false")).count() == 0


def test_shared_passages_weigh_less_but_copies_do_not(spark):
    passage, copied = words(1, 184), words(2, 120)
    rows = [(i, passage + words(100 + i, 20)) for i in range(20)]
    rows += [(i, words(100 + i, 60)) for i in range(20, 400)]
    rows += [(i, copied) for i in range(400, 500)] + [(500, copied[:-8] + words(3, 8))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: min(i, 400) for i in range(501)}


def ranks() -> byte_pairs.Vocabulary:
    return byte_pairs.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("common", [byte_pairs.COMMON_PIECES, 2])
def test_tokens_equal_the_library_and_decode_to_the_text(spark, common):
    vocabulary = ranks()
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, special_tokens={},
                                mergeable_ranks={p: i for i, p in enumerate(vocabulary.pieces)})
    r = random.Random(5)
    signs = "aaabbcdeeéñß  \n\t.,!?'st10٣中文😀\x1c\x85​{}$|İ"
    texts = [None, "", " ", "a" * 300, "aba" * 30, "it's we'll DON'T <|endoftext|>", "\n\n  x  "]
    texts += ["".join(r.choices(signs, k=r.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    encoded = byte_pairs.encode(docs, vocabulary, common_pieces=common)
    for row in encoded.withColumn("back", byte_pairs.decode("tokens", vocabulary)).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.tokens, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.back).decode() == text


def test_a_task_holds_no_object_for_each_common_piece():
    pieces = [f"piece{i}" for i in range(50_000)]
    sent = pickle.dumps(byte_pairs.PieceTable.of(pa.array(pieces), pa.array([bytes(8)] * len(pieces), pa.binary())))
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    table = pickle.loads(sent)
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert held < 50 * len(pieces)
    assert table.find(pa.array(["piece7", "other", None, "piece0"])).tolist() == [7, -1, -1, 0]


def test_decoding_holds_few_texts_as_objects(monkeypatch):
    monkeypatch.setattr(byte_pairs.F, "arrow_udf", lambda kind: lambda function: lambda column: function)
    decoded = byte_pairs.decode("tokens", byte_pairs.Vocabulary([b"long piece"]))
    ids = pa.array([bytes(4000)] * 5000, pa.binary())
    tracemalloc.start()
    try:
        texts = decoded(ids)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(texts) == 5000 and texts[4999].as_py() == b"long piece" * 1000
    assert most < texts.nbytes / 4


def test_no_documents_have_no_tokens(spark):
    vocabulary = ranks()
    encoded = byte_pairs.encode(spark.createDataFrame([], "text string"), vocabulary)
    assert encoded.withColumn("back", byte_pairs.decode("tokens", vocabulary)).collect() == []


def test_fingerprints_tell_equality_and_locate_edits(spark):
    text = ". ".join(" ".join(words(i, 12)) for i in range(60)) + "."
    changed = text.replace(" ".join(words(30, 12)), "something else entirely that is long enough to stand alone")
    frame = spark.createDataFrame([(text, text), (text, changed), (text, None), (None, "")], "a string, b string")
    prints = frame.select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    got = prints.select((F.col("a") == F.col("b")).alias("same"), fingerprints.likeness(F.col("a"), F.col("b")).alias("near"),
                        fingerprints.changed_paragraphs(F.col("a"), F.col("b")).alias("at"),
                        fingerprints.changed_sections(F.col("a"), F.col("b")).alias("sections")).collect()
    assert [r.same for r in got] == [True, False, False, True]
    assert got[0].near == 1 and 0.9 < got[1].near < 1 and got[2].near == 0 and got[3].near == 1
    assert got[0]["at"] == [] and got[1]["at"] == [30]
    assert [r.sections for r in got] == [[], [1], [], []]


def test_next_document_in_descending_order(spark):
    rows = [(i * 7 % 101, f"text {i}") for i in range(101)]
    got = {r.k: r.next for r in fingerprints.with_next(spark.createDataFrame(rows, "k long, v string"), "k", "v", "next").collect()}
    value = dict(rows)
    assert got == {k: value[k - 1 if k else 100] for k in value}
    odd = spark.createDataFrame([(None, "n"), (3, "b"), (3, "a")], "k long, v string")
    assert {r.v: r.next for r in fingerprints.with_next(odd, "k", "v", "next").collect()} == {"a": "b", "b": "n", "n": "a"}
    one = spark.createDataFrame([(1, "a")], "k long, v string")
    assert fingerprints.with_next(one, "k", "v", "next").first().next == "a"
    assert fingerprints.edit_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_bigrams(texts: list[str]):
    """Interpolated modified Kneser-Ney written out with dictionaries."""
    pairs = Counter(p for t in texts for p in itertools.pairwise(["<s>", *(t or "").lower().split(), "</s>"]))
    before = Counter(b for _, b in pairs)
    context = Counter()
    for (a, _), n in pairs.items():
        context[a] += n

    def discounts(counts):
        t = [sum(c == n for c in counts) for n in range(1, 5)]
        if not all(t):
            return [0, 0.5, 0.5, 0.5]
        y = t[0] / (t[0] + 2 * t[1])
        return [0] + [min(max(n - (n + 1) * y * t[n] / t[n - 1], 0.01), n - 0.01) for n in (1, 2, 3)]

    high, low = discounts(pairs.values()), discounts(before.values())
    total = sum(before.values())
    spare = sum(low[min(n, 3)] for n in before.values()) / total

    def chance(a, b):
        under = (before[b] - low[min(before[b], 3)]) / total + spare / (len(before) + 1)
        if not context[a]:
            return under
        left = sum(high[min(n, 3)] for (x, _), n in pairs.items() if x == a)
        return (pairs[a, b] - high[min(pairs[a, b], 3)]) / context[a] + left / context[a] * under

    return lambda t: sum(math.log10(chance(a, b)) for a, b in itertools.pairwise(["<s>", *t.lower().split(), "</s>"]))


def test_likelihood_equals_the_formula(spark):
    r = random.Random(6)
    texts = [" ".join(r.choices("abcdefghijklmnop", weights=range(1, 17), k=r.randrange(30))) for _ in range(80)] + [None, "", "A b"]
    model = language_model.train_bigrams(spark.createDataFrame([(t,) for t in texts], "text string"))
    plain = plain_bigrams(texts)
    new = ["a b c", "never seen a", "", "p p p p"]
    rows = spark.createDataFrame([(t,) for t in new], "text string").select("text", language_model.text_scores(model).alias("s")).collect()
    for row in rows:
        assert row.s.score == pytest.approx(plain(row.text), rel=1e-6)
    assert [r.s.n_tokens for r in rows] == [4, 4, 1, 5] and rows[1].s.n_known == 2
    empty = language_model.train_bigrams(spark.createDataFrame([], "text string"))
    score = spark.createDataFrame([("a",)], "text string").select(language_model.text_scores(empty).alias("s")).first().s
    assert score.n_known == 0 and math.isfinite(score.score)


def test_words_of_any_length_are_one_token():
    long, other = "ab" * (tokens.PIECE + 3), "ab" * (tokens.PIECE + 2) + "ac"
    text = pa.array([f"one {long} two", f"{long}", f"{other}", "one two"])
    found = [hashes.tolist() for _, hashes, _ in tokens.token_hashes(text)]
    assert [len(hashes) for hashes in found] == [3, 1, 1, 2]
    assert found[0][1] == found[1][0] != found[2][0]
    assert [found[0][0], found[0][2]] == found[3]
    # The same sum in one piece and in several.
    word = np.frombuffer(b"abc" * 1000, np.uint8)
    whole = tokens.token_hashes(pa.array(["abc" * 1000]), values=tokens.EXACT)
    assert next(whole)[1] == tokens._long_token(word, tokens.WORDS, tokens.EXACT)
