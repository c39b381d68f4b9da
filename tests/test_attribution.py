"""One-to-one visit attribution against a plain per-key replay of its definition."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pandas as pd
import pyarrow as pa
import pytest

from clickloom.operators import attribution
from clickloom.operators.attribution import attribute_visits, visits_in_window
from clickloom.plans import visits

W = 3_600_000


def replay(imps, views, mode, window=W):
    """Brute force over whole key timelines: imps (display_id, ad_id, key, shown), views (key, ts)."""
    by_key_i, by_key_v = defaultdict(list), defaultdict(list)
    for d, a, k, s in imps:
        by_key_i[k].append((s, d, a))
    for k, t in views:
        by_key_v[k].append(t)
    out = {}
    for k, il in by_key_i.items():
        il.sort()
        vl = sorted(by_key_v.get(k, []))
        if mode == "expire":
            used = set()
            for t in vl:
                for idx, (s, d, a) in enumerate(il):
                    if idx not in used and s < t < s + window:
                        used.add(idx)
                        out[(d, a)] = t
                        break
        else:
            j = 0
            for s, d, a in il:
                while j < len(vl):
                    t = vl[j]
                    j += 1
                    if s < t < s + window:
                        out[(d, a)] = t
                        break
    return out


def run(spark, imps, views, mode, window=W):
    idf = spark.createDataFrame(
        [(d, a, k[0], k[1], s) for d, a, k, s in imps],
        "display_id long, ad_id long, uuid string, document_id long, shown long")
    vdf = spark.createDataFrame([(k[0], k[1], t) for k, t in views],
                                "uuid string, document_id long, timestamp long")
    rows = attribute_visits(idf, vdf, window, mode).collect()
    return {(r.display_id, r.ad_id): r.view_ts for r in rows}


# (impression times, view times, cursor result, expire result): the matched view times.
VECTORS = [
    ([100], [200], [200], [200]),
    ([], [200], [], []),
    ([100], [], [], []),
    ([100, 110], [80, 120], [120], [120]),
    ([1000, 3000], [10000, 30000], [10000, 30000], [10000, 30000]),
    ([100], [100], [], []),
    ([100], [3600100], [], []),
    ([0, 10000000], [10000100], [], [10000100]),
]


@pytest.mark.parametrize("imp_times,view_times,cursor,expire", VECTORS)
def test_vectors(spark, imp_times, view_times, cursor, expire):
    key = ("u1", 7)
    imps = [(i + 1, 10 + i, key, s) for i, s in enumerate(imp_times)]
    views = [(key, t) for t in view_times]
    if not imps:
        imps = [(99, 99, ("other", 1), 0)]
    assert sorted(run(spark, imps, views, "cursor").values()) == cursor
    assert sorted(run(spark, imps, views, "expire").values()) == expire


def test_random_timelines_match_replay(spark):
    # Made-up timelines: a few busy keys with repeated views and shown-time ties.
    rng = random.Random(5)
    imps, views = [], []
    keys = [(f"u{i}", i % 3) for i in range(6)]
    did = 0
    for k in keys:
        for _ in range(rng.randint(0, 12)):
            did += 1
            imps.append((did, rng.randint(1, 3), k, rng.choice([0, 1, 2, 5, 9]) * W // 2
                         + rng.randint(0, 3) * 1000))
        for _ in range(rng.randint(0, 15)):
            t = rng.randint(0, 6 * W)
            views.extend([(k, t)] * rng.choice([1, 1, 2]))
    for mode in ("expire", "cursor"):
        assert run(spark, imps, views, mode) == replay(imps, views, mode)


def _table_inputs(root):
    ct = pd.read_parquet(f"{root}/clicks_test.parquet").drop_duplicates(["display_id", "ad_id"])
    pc = pd.read_parquet(f"{root}/promoted_content.parquet")[["ad_id", "document_id"]]
    de = pd.read_parquet(f"{root}/display_events.parquet")[["display_id", "uuid", "timestamp"]]
    pv = pd.read_parquet(f"{root}/page_views.parquet")[["uuid", "document_id", "timestamp"]]
    m = ct.merge(pc, on="ad_id").merge(de, on="display_id")
    imps = [(int(r.display_id), int(r.ad_id), (r.uuid, int(r.document_id)), int(r.timestamp))
            for r in m.itertuples()]
    keys = {k for _, _, k, _ in imps}
    views = [((r.uuid, int(r.document_id)), int(r.timestamp)) for r in pv.itertuples()
             if (r.uuid, int(r.document_id)) in keys]
    return imps, views


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("mode", ["expire", "cursor"])
def test_tables_match_replay(spark, request, which, mode):
    root = request.getfixturevalue(which)
    imps, views = _table_inputs(root)
    got = visits.one_to_one_visits(spark, root, mode).collect()
    assert {(r.display_id, r.ad_id): r.view_ts for r in got} == replay(imps, views, mode)


def test_window_join_is_strict(spark):
    key = ("u", 1)
    idf = spark.createDataFrame([(1, 1, "u", 1, 1000)],
                                "display_id long, ad_id long, uuid string, document_id long, shown long")
    vdf = spark.createDataFrame([("u", 1, t) for t in (1000, 1001, 1000 + W - 1, 1000 + W, 1001)],
                                "uuid string, document_id long, timestamp long")
    got = sorted(r.view_ts for r in visits_in_window(idf, vdf).collect())
    assert key and got == [1001, 1001, 1000 + W - 1]


@pytest.mark.parametrize("mode", ["expire", "cursor"])
def test_long_segments_are_matched_as_they_arrive(mode):
    """A made-up user who sees an ad and opens its page every ten seconds without end."""
    def endless():
        for n in itertools.count():
            times = [t * 10_000 for t in range(n * 100, n * 100 + 100) for _ in range(2)]
            kinds = [0, 1] * 100
            ids = [t if kind == 0 else None for t, kind in zip(times, kinds)]
            times = [t + kind for t, kind in zip(times, kinds)]
            yield pa.RecordBatch.from_pydict({"uuid": ["u"] * 200, "document_id": [1] * 200, "_seg": [0] * 200, "_kind": kinds,
                                              "_t": times, "_n": [1] * 200, "display_id": ids, "ad_id": ids})

    found = attribution.match_in_order(endless(), 3_600_000, mode)
    rows = [row for batch in itertools.islice(found, 50) for row in batch.to_pylist()]
    assert [(r["display_id"], r["view_ts"]) for r in rows] == [(t * 10_000, t * 10_000 + 1) for t in range(5000)]
