"""Publishing with failing clusters; the clusters and their failures are made up for the tests."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.operators.posts import drop_paths
from postlens.plans import messages as plans
from postlens.sources import delivery as dl
from postlens.sources.tables import read_table

SCHEMA = "record_id long, brokers array<string>, topic string, key binary, value binary, partition int, error string"


def made_up(n: int = 60) -> list[tuple]:
    return [(i, [None, ["a:1"], ["b:1", "b:2"]][i % 3], "posts", None, str(i).encode(), i % 4 if i % 2 else None, None) for i in range(n)]


def failing(refuse=(), once=(), down=()):
    """Clusters that always refuse some values, refuse others the first time, or can't be reached."""

    def connect(brokers):
        if brokers in down:
            raise ConnectionError("no route")
        accept, tried = dl.stored_topics()(brokers), set()

        def send(messages):
            fate = []
            for m, place in zip(messages, accept(messages), strict=True):
                first = m["value"] not in tried
                tried.add(m["value"])
                fate.append(ValueError("too large") if m["value"] in refuse or first and m["value"] in once else place)
            return fate

        return send

    return connect


def test_one_retry_brings_all_messages(spark, tmp_path):
    rows = made_up()
    sent = dl.deliver(spark.createDataFrame(rows, SCHEMA).repartition(4), failing(once={r[4] for r in rows}), str(tmp_path))
    assert {r.record_id for r in dl.arrived(sent).collect()} == set(range(60))
    lines = dl.log_lines(sent).collect()
    assert Counter((r.attempt, r.error is None) for r in lines) == {(1, False): 60, (2, True): 60}
    places = [(r.partition, r.offset) for r in lines if r.error is None]
    assert None not in {x for p in places for x in p}
    assert len({r.attempt_id for r in lines}) == 120


def test_a_refused_message_is_logged_and_holds_back_no_other(spark, tmp_path):
    rows = [*made_up(), (99, None, "posts", None, None, None, "not encodable")]
    sent = dl.deliver(spark.createDataFrame(rows, SCHEMA).coalesce(1), failing(refuse={b"7"}, down={"b:1,b:2"}), str(tmp_path))
    lost = {r.record_id: r for r in sent.join(dl.arrived(sent), "record_id", "left_anti").collect()}
    assert set(lost) == {7, 99, *range(2, 60, 3)}
    assert [a.error for a in lost[7].attempts] == ["ValueError: too large"] * 2
    assert [a.error for a in lost[2].attempts] == ["ConnectionError: no route"] * 2
    assert [(a.sent_at is None, a.offset, a.error) for a in lost[99].attempts] == [(False, None, "not encodable")]


@pytest.mark.parametrize("name", ["odd", "sf001"])
def test_posts_go_to_the_clusters_they_name(spark, request, tmp_path, name):
    tables = request.getfixturevalue(name)
    got = {r.record_id: r for r in plans.publish_to_clusters(spark, tables, log=str(tmp_path / "log")).collect()}
    whole = {r.record_id: r for r in plans.publish_crawled_posts(spark, tables).collect()}
    routes = {r.record_id: r for r in plans.route_records(spark, tables).collect()}
    metas = drop_paths(read_table(spark, tables, "crawled_posts"), ["meta.kafka.brokers"]).select("record_id", "meta").collect()
    assert len(got) == len(metas) == len(whole)
    for record, meta in metas:
        want = json.loads(whole[record].value) | {"meta": meta}
        want.pop("mentions", None)
        row = got[record]
        assert json.loads(row.value) == want
        assert list(json.loads(row.value)) == list(want)
        assert (row.brokers, row.topic, row.key, row.partition) == tuple(routes[record])[-1:] + tuple(routes[record])[1:4]
    assert any(r.brokers for r in got.values())


def test_a_second_run_sends_only_what_failed_again(spark, odd, tmp_path):
    log = str(tmp_path / "log")
    records = {r.record_id for r in read_table(spark, odd, "crawled_posts").select("record_id").collect()}
    outcomes = {r.record_id: r.outcome for r in plans.send_retry_outcomes(spark, odd).collect()}
    lost = {i: "failed" if i in outcomes else "unsent" for i in records if outcomes.get(i, "failed") == "failed"}
    assert set(lost.values()) == {"failed", "unsent"}
    default = {r.record_id: (r.topic, r.key, r.partition, r.value) for r in plans.publish_crawled_posts(spark, odd).collect()}
    refused = sorted(lost)[:5]
    first = plans.republish_lost_posts(spark, odd, failing(refuse={default[i][3] for i in refused}), log).collect()
    assert {r.record_id: r.reason for r in first} == lost
    assert all((r.topic, r.key, r.partition, r.value) == default[r.record_id] for r in first)
    again = plans.republish_lost_posts(spark, odd, log=log)
    same = {i for i in lost if default[i][3] in {default[j][3] for j in refused}}
    assert {r.record_id: r.reason for r in again.collect()} == dict.fromkeys(same, "failed")
    assert plans.republish_lost_posts(spark, odd, log=log).count() == 0
    lines = dl.log_lines(spark.read.parquet(log)).where(F.col("acked_at").isNotNull())
    assert lines.count() == lines.select("partition", "offset").distinct().count() == len(lost)
    assert os.listdir(log)


def test_messages_are_copied_with_nulls(spark, odd):
    def bag(df):
        return Counter((r.key and bytes(r.key), r.value and bytes(r.value)) for r in df.select("key", "value").collect())

    assert bag(plans.publish_messages(spark, odd)) == bag(read_table(spark, odd, "topic_messages"))
