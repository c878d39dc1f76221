"""The source audit against its SQL statement and, for its parts, against brute force."""

import random

import duckdb
import numpy as np
import pytest

from postlens.llm.jobs import SOURCE_DIVERGENCE_SQL
from postlens.llm.source_audit import audit_sources, shares, skyband

SCHEMA = "doc_id long, text string, lang string, source string, term string, counts int"


def expected(rows: list[tuple]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
    if rows:
        con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", [r[:4] for r in rows])
    return sorted(con.sql(SOURCE_DIVERGENCE_SQL).fetchall())


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcXYZéß日", k=rng.randint(1, 3))) for _ in range(90)]
    rows = [
        (i, rng.choice([" ", ", ", "7"]).join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "en", "de", None]),
         rng.choice(["web", "web", "web", "news", None, ""]), "x", 1)
        for i in range(300)
    ]
    return rows + rows[:40] + [(900, None, "en", "only empty", "x", 1), (901, "rare", "xx", "alone", "x", 1), (902, "", "xx", "b", "x", 1)]


def test_equals_sql_with_odd_rows(spark):
    rows = made_up(3)
    got = sorted(map(tuple, audit_sources(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert {r[2] for r in got} == {"pair", "term"}
    assert got == expected(rows)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_equals_sql_on_stored_documents(spark, sf001):
    got = sorted(map(tuple, audit_sources(spark.read.parquet(f"{sf001}/documents.parquet")).collect()))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    assert got == sorted(con.sql(SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("k", [1, 3, 50])
def test_skyband_keeps_terms_with_fewer_dominators(k):
    rng = np.random.default_rng(k)
    count, total, place = rng.integers(1, 9, 1500), rng.integers(1, 40, 1500), rng.permutation(1500)
    beaten = [((count >= c) & (total <= t) & (place < p)).sum() for c, t, p in zip(count, total, place, strict=True)]
    assert skyband(count, total, place, k).tolist() == [i for i, n in enumerate(beaten) if n < k]


def test_shares_are_exact_for_huge_counts():
    count, size = [10**15 + 7, 5, 3 * 10**14, 10**15], [9 * 10**15, 9 * 10**15, 3 * 10**14, 10**15 + 1]
    assert shares(np.array(count), np.array(size)).tolist() == [1 + 10**9 * c // s for c, s in zip(count, size, strict=True)]
