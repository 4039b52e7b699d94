import itertools
import random

import numpy as np
import pytest

from feedmart.jobs import graphs
from feedmart.plans import headlines
from tests.oracle import assert_matches_sql, duck, rows_of

EDGES_SQL = """
SELECT DISTINCT author, subreddit FROM raw_posts
WHERE author IS NOT NULL AND author <> '[deleted]'
"""


def _community_members(root):
    members = {}
    for author, sub in duck(root).execute(EDGES_SQL).fetchall():
        members.setdefault(sub, set()).add(author)
    return members


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_components_match_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    members = _community_members(root)
    parent = {s: s for s in members}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_author = {}
    for sub, authors in members.items():
        for a in authors:
            by_author.setdefault(a, []).append(sub)
    for subs in by_author.values():
        for s in subs[1:]:
            ra, rb = find(subs[0]), find(s)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for s in members:
        groups.setdefault(find(s), []).append(s)
    want = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {s: (c, n) for s, c, n in rows_of(graphs.community_author_components(spark, root))}
    assert got == want


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_pagerank_matches_linear_solve(spark, request, which):
    root = request.getfixturevalue(which)
    members = _community_members(root)
    subs = sorted(members)
    weight = {}
    for u, v in itertools.permutations(subs, 2):
        w = len(members[u] & members[v])
        if w:
            weight[(u, v)] = w
    nodes = sorted({u for u, _ in weight})
    index = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    total = {u: sum(w for (a, _), w in weight.items() if a == u) for u in nodes}
    for (u, v), w in weight.items():
        m[index[v], index[u]] = w / total[u]
    want = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = dict(rows_of(graphs.community_pagerank(spark, root)))
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for s in nodes:
        assert got[s] == pytest.approx(want[index[s]], rel=1e-8, abs=1e-12)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_near_duplicate_headlines_match_all_pairs(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(
        graphs.near_duplicate_headlines(spark, root), headlines.NEAR_DUPLICATE_HEADLINES_SQL, root
    )


def test_titles_of_a_small_vocabulary_seldom_meet_and_none_similar_is_missed(spark):
    draw = random.Random(5)
    # Made-up titles: words are numbers, and every tenth title differs from the one before in a word or two.
    sets: list[set[str]] = []
    for i in range(300):
        size = draw.choice([1, 2, 3, 5, 8, 13, 21, 49, 52, 61])
        words = set(sets[-1]) if i % 10 == 9 else {str(draw.randrange(400)) for _ in range(size)}
        if i % 10 == 9:
            words ^= {str(draw.randrange(400)) for _ in range(draw.choice([1, 2]))}
        sets.append(words or {"0"})
    distinct = sorted({tuple(sorted(words)) for words in sets})
    titles = spark.createDataFrame(list(enumerate(map(list, distinct))), "title long, words array<string>")
    for threshold in (0.6, 0.8):
        expected = {
            (a, b)
            for (a, x), (b, y) in itertools.combinations(enumerate(map(set, distinct)), 2)
            if len(x & y) / len(x | y) >= threshold
        }
        assert expected
        assert {(r.a, r.b) for r in headlines.similar_titles(titles, threshold).collect()} == expected
    short = titles.where("size(words) <= 25")
    met = headlines._signatures(short, 0.8)
    pairs = met.alias("a").join(met.alias("b"), "signature").where("a.title < b.title").count()
    assert pairs < short.count() ** 2 / 200
