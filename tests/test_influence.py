"""Influence in a reply network against a direct solution of its equations."""

import random

import duckdb
import numpy as np
import pytest

from postlens import config
from postlens.operators.influence import influence
from postlens.plans import analytics


def solved(members: list[str], links: list[tuple]) -> dict[str, float]:
    n, place = len(members), {m: i for i, m in enumerate(members)}
    share = np.zeros((n, n))
    for a, b, w in links:
        share[place[b], place[a]] += w
    out = share.sum(axis=0)
    share = np.where(out > 0, share / np.where(out > 0, out, 1), 1 / n)  # members without links spread theirs evenly
    return dict(zip(members, np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n)), strict=True))


def check(got: dict[str, float], want: dict[str, float]) -> None:
    assert got.keys() == want.keys()
    assert sum(got.values()) == pytest.approx(1)
    assert all(got[m] == pytest.approx(want[m], rel=1e-3) for m in want)


@pytest.mark.parametrize("n_links", [0, 1, 200])
def test_made_up_network(spark, n_links):
    rng = random.Random(n_links)
    members = [f"m{i}" for i in range(40)]
    # Half of all links lead to one member, and some members have none.
    links = [(rng.choice(members[:30]), rng.choice([members[0], rng.choice(members)]), rng.randint(1, 5)) for _ in range(n_links)]
    links = list({(a, b): (a, b, w) for a, b, w in links if a != b}.values())
    got = influence(
        spark.createDataFrame([(m,) for m in members], "member string"), spark.createDataFrame(links, "member string, to string, weight long"))
    check(dict(map(tuple, got.collect())), solved(members, links))


def test_passes_do_not_depend_on_the_number_of_members(spark, monkeypatch):
    passes = []

    def stored(df, job):
        passes[-1].append(df._jdf.queryExecution().executedPlan().toString())
        return config.stored(df, job)

    monkeypatch.setattr("postlens.operators.influence.stored", stored)
    for copies in (1, 400):
        # Made-up circles of three members and one outside who links into each.
        links = [(f"{c}-{a}", f"{c}-{b}", 1) for c in range(copies) for a, b in ((0, 1), (1, 2), (2, 0), (3, 0))]
        passes.append([])
        got = influence(
            spark.createDataFrame([(f"{c}-{i}",) for c in range(copies) for i in range(4)], "member string"),
            spark.createDataFrame(links, "member string, to string, weight long"))
        want = solved([f"0-{i}" for i in range(4)], links[:4])
        check(dict(map(tuple, got.collect())), {f"{c}-{m[2:]}": v / copies for c in range(copies) for m, v in want.items()})
    assert len(passes[0]) == len(passes[1])
    assert not any("Broadcast" in plan for plan in passes[1][1:-1])


def test_authors_of_stored_posts(spark, sf001):
    con = duckdb.connect()
    con.execute(f"""CREATE VIEW posts AS
        WITH rows AS (SELECT * FROM '{sf001}/crawled_posts.parquet' WHERE url <> '')
        SELECT url, arg_max_null(author, (crawled_at, record_id)) AS author,
          arg_max(parent_url, (crawled_at, record_id)) FILTER (parent_url <> '') AS parent FROM rows GROUP BY url""")
    members = [m for (m,) in con.sql("SELECT DISTINCT author FROM posts WHERE author <> ''").fetchall()]
    links = con.sql("""SELECT a.author, b.author, count(*) FROM posts a JOIN posts b ON a.parent = b.url
        WHERE a.author <> '' AND b.author <> '' AND a.author <> b.author GROUP BY ALL""").fetchall()
    rows = analytics.author_influence(spark, sf001).collect()
    check({r.author: r.influence for r in rows}, solved(members, links))
    assert sum(r.replies for r in rows) == sum(w for _, _, w in links) > 0
