"""Communities, cores, look-alike names and copied passages against plain Python versions."""

from __future__ import annotations

import collections
import itertools
import random

import pytest

from tagstream.functions.text import clean_text, tokenize
from tagstream.operators import communities
from tagstream.plans import batch
from tagstream.plans.feed import Feed

BOTH = pytest.mark.parametrize("which", ["sf001", "odd_dir"])


def plain_modularity(edges, community):
    total = sum(w for _, _, w in edges)
    degree, inner = collections.Counter(), collections.Counter()
    for a, b, w in edges:
        degree[community[a]] += w
        degree[community[b]] += w
        if community[a] == community[b]:
            inner[community[a]] += w
    return sum(inner[c] / total - (degree[c] / (2 * total)) ** 2 for c in degree)


def test_communities_find_planted_groups(spark):
    draw = random.Random(5)
    edges = [(a, b, 1.0) for a in range(60) for b in range(a + 1, 60)
             if draw.random() < (0.5 if a % 3 == b % 3 else 0.02)]
    frame = spark.createDataFrame(edges, "a long, b long, weight double")
    rows = communities.communities(frame).collect()
    found = {r.node: r.community for r in rows}
    assert found == {i: i % 3 for i in range(60)} and {r.size for r in rows} == {20}
    labels = spark.createDataFrame(list(found.items()), "node long, community long")
    assert communities.modularity(communities.both_ways(frame), labels) == pytest.approx(plain_modularity(edges, found))
    assert communities.communities(frame.limit(0)).count() == 0


def test_repost_communities_on_posts(spark, sf001):
    ties = [tuple(r) for r in communities.repost_ties(Feed(spark, sf001).raw).collect()]
    rows = batch.repost_communities(spark, sf001).collect()
    found = {r.user_id: r.community for r in rows}
    assert found.keys() == {x for a, b, _ in ties for x in (a, b)} and len(rows) == len(found)
    assert plain_modularity(ties, found) >= 0.1
    sizes = collections.Counter(found.values())
    assert all(r.size == sizes[r.community] and r.community <= r.user_id for r in rows)


def peeled(ties):
    near = collections.defaultdict(set)
    for a, b in ties:
        near[a].add(b)
        near[b].add(a)
    ties_of, core, level = {x: len(n) for x, n in near.items()}, {}, 0
    while near:
        node = min(near, key=lambda x: len(near[x]))
        level = max(level, len(near[node]))
        core[node] = level
        for other in near.pop(node):
            near[other].discard(node)
    return {(x, ties_of[x], core[x]) for x in core}


def test_core_numbers_equal_peeling(spark, sf001):
    draw = random.Random(2)
    made_up = {tuple(sorted(draw.sample(range(80), 2))) for _ in range(400)} | {(0, i) for i in range(100, 300)}
    found = communities.core_numbers(spark.createDataFrame(sorted(made_up), "a long, b long"))
    assert {tuple(r) for r in found.collect()} == peeled(made_up)
    ties = {(r.a, r.b) for r in communities.repost_ties(Feed(spark, sf001).raw).collect()}
    assert {tuple(r) for r in batch.repost_rings(spark, sf001).collect()} == peeled(ties)


def test_cores_are_not_sent_through_the_driver(spark):
    links = spark.createDataFrame([(1, 2), (2, 1)], "a long, b long")
    after = communities.supported_cores(links, links.selectExpr("a AS node", "1L AS ties", "1L AS core"))
    assert {tuple(r) for r in after.collect()} == {(1, 1, 1, 1), (2, 1, 1, 1)}
    assert "Broadcast" not in after._jdf.queryExecution().executedPlan().toString()


def edit_distance_within_one(a, b):
    if a == b:
        return 0
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
    short, long = sorted((a, b), key=len)
    return 1 if any(long[:i] + long[i + 1:] == short for i in range(len(long))) else None


def lookalikes(names):
    return {(u, a, v, b, edit_distance_within_one(a, b)) for (u, a), (v, b) in itertools.product(names, names)
            if u < v and edit_distance_within_one(a, b) is not None}


def copied(posts, n):
    first, found = {}, set()
    for post_id, words in sorted(posts.items()):
        grams = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        marked = {j for i, g in enumerate(grams) if first.get(g, post_id) < post_id for j in range(i, i + n)}
        for start in sorted(j for j in marked if j - 1 not in marked):
            end = next(j for j in itertools.count(start) if j not in marked)
            found.add((post_id, start, end - start, " ".join(words[start:end]), first[grams[start]]))
        for g in grams:
            first.setdefault(g, post_id)
    return found


def phrases_of_many(posts, least):
    """Every run of three words or more with its authors and posts, without those that a longer one explains."""
    authors, ids = collections.defaultdict(set), collections.defaultdict(set)
    for post_id, name, words in posts:
        for i, j in itertools.combinations(range(len(words) + 1), 2):
            if name is not None and j - i >= 3:
                authors[tuple(words[i:j])].add(name)
                ids[tuple(words[i:j])].add(post_id)
    often = {p: len(a) for p, a in authors.items() if len(a) >= least}
    explained = {part for p, a in often.items() for part in (p[1:], p[:-1]) if often.get(part) == a}
    return {(" ".join(p), a, len(ids[p])) for p, a in often.items() if p not in explained}


def test_lookalikes_are_not_broadcast(spark, sf001, capsys):
    batch.lookalike_accounts(spark, sf001).explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
