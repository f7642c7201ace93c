"""Pair counts, player groups, balanced ranking and sketch estimates against brute force.

Inputs are small random rows made up for the tests, with a hot key (one
camera or one player in a large share of the rows) to exercise the paths
that spread such keys over several tasks.
"""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from builders import uid
from trailboard.operators import components
from trailboard.operators.components import connected_components
from trailboard.operators import graph, topk
from trailboard.plans import activity


@pytest.fixture(scope="module")
def members(spark):
    rng = random.Random(7)
    rows = set()
    for sess in range(60):
        size = 40 if sess == 0 else rng.randint(1, 8)  # session 0 is far larger than the rest
        for user in rng.sample(range(80), size):
            rows.add((uid(sess, 1), uid(user)))
        rows.add((uid(sess, 1), uid(0)))  # user 0 plays in every session
    rows.add((uid(99, 1), uid(500)))  # a player alone in a session: a group of one
    rows.add((uid(98, 1), uid(600)))
    rows.add((uid(98, 1), uid(601)))  # a separate group of two
    return sorted(rows)


def test_players_together_matches_brute_force(spark, members):
    df = spark.createDataFrame(members, "session_id string, user_id string")
    by_session = defaultdict(set)
    for sess, user in members:
        by_session[sess].add(user)
    want = Counter()
    for users in by_session.values():
        for a, b in itertools.combinations(sorted(users), 2):
            want[(a, b)] += 1
    # A small block size splits the large session over many block pairs.
    for block in (3, 512):
        got = {(r.user_a, r.user_b): r.sessions for r in graph.players_together(df, block_size=block).collect()}
        assert got == dict(want)


def test_connected_groups_match_union_find(spark, members):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_session = defaultdict(list)
    for sess, user in members:
        by_session[sess].append(user)
        find(user)
    for users in by_session.values():
        for other in users[1:]:
            parent[find(other)] = find(users[0])
    groups = defaultdict(list)
    for user in parent:
        groups[find(user)].append(user)
    want = {user: (min(g), len(g)) for g in groups.values() for user in g}
    df = spark.createDataFrame(members, "session_id string, user_id string")
    got = {r.user_id: (r.group_id, r.size) for r in graph.connected_groups(df).collect()}
    assert got == want


def test_camera_cooccurrence_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for sess in range(300):
        cams = {255, 0} if sess % 50 == 0 else set(rng.sample(range(256), rng.randint(1, 5)))
        if sess % 2:
            cams.add(7)  # camera 7 is used in half of all sessions
        for cam in cams:
            rows.extend([("2026-12-01", uid(sess, 1), cam)] * rng.randint(1, 3))
    df = spark.createDataFrame(rows, "log_date string, session_id string, camera_id int").select(
        F.to_date("log_date").alias("log_date"), "session_id", F.col("camera_id").cast("smallint").alias("camera_id")
    )
    sets = defaultdict(set)
    for d, sess, cam in rows:
        sets[(d, sess)].add(cam)
    want = Counter()
    for cams in sets.values():
        for a, b in itertools.combinations(sorted(cams), 2):
            want[(a, b)] += 1
    got = {(r.camera_a, r.camera_b): r.sessions for r in graph.camera_cooccurrence(df).collect()}
    assert got == dict(want)


def test_balanced_full_ranking_equals_row_number(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        cam = 5 if i % 3 else rng.randint(0, 255)  # camera 5 holds two thirds of the entries
        rows.append((cam, f"2026-12-0{rng.randint(1, 7)}", uid(i, 1), float(rng.randint(0, 12)) / 4))
    df = spark.createDataFrame(rows, "camera_id int, d string, session_id string, avg_pics double").select(
        F.col("camera_id").cast("smallint").alias("camera_id"),
        F.to_date("d").alias("log_date"),
        "session_id",
        F.col("avg_pics").cast("float").alias("avg_pics"),
    )
    as_of = df.agg(F.max("log_date")).first()[0]
    want = {(r.camera_id, r.log_date, r.session_id): r.rank for r in topk.camera_window_rank(df, as_of).collect()}
    got_df = topk.rank_all_few_keys(df, ["camera_id"], topk.camera_window_order(as_of), partitions=13)
    got = {(r.camera_id, r.log_date, r.session_id): r.rank for r in got_df.collect()}
    assert got == want


def test_distinct_estimates_within_bounds(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 3), uid(rng.randint(0, 20_000))) for _ in range(40_000)]
    rows += [(4, uid(i)) for i in range(50)]  # a small group must come out exact
    df = spark.createDataFrame(rows, "g int, user_id string")
    got = {r.g: r.est for r in df.groupBy("g").agg(activity.distinct_estimate("user_id").alias("est")).collect()}
    exact = defaultdict(set)
    for g, user in rows:
        exact[g].add(user)
    for g, users in exact.items():
        assert abs(got[g] - len(users)) <= 0.05 * len(users)
    assert got[4] == 50


def test_quantiles_within_rank_bound(spark):
    rng = random.Random(9)
    values = [rng.randint(0, 4000) / 7 for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(F.col("v").cast("float").alias("v"))
    q = df.agg(F.percentile_approx("v", [0.5, 0.9, 0.99], activity.QUANTILE_ACCURACY)).first()[0]
    ordered = sorted(df.toPandas()["v"].tolist())
    n = len(ordered)
    for frac, value in zip((0.5, 0.9, 0.99), q):
        target = math.ceil(frac * n)
        lo = ordered.index(value) + 1
        hi = n - ordered[::-1].index(value)
        slack = max(1, math.floor(0.01 * n))
        assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("few", [0, components.FEW_EDGES])
def test_components_of_a_long_chain_and_of_a_hub(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_EDGES", few)
    chain = [(i, i + 1) for i in range(1000)]
    hub = [(5000 + i, 5000) for i in range(1, 300)]
    edges = spark.createDataFrame([*chain, *hub, (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1001)} | {5000 + i: 5000 for i in range(300)}
