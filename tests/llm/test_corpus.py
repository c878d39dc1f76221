"""Corpus operators against brute-force versions on small rows; all texts are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from postlens.llm import (
    decontamination,
    jobs,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    repeated_bytes,
    repeated_phrases,
    sharding,
    toxicity,
    warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string, key string, _kept int"


def corpus(seed: int = 5, n: int = 60) -> list[tuple]:
    """Random texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts: list = [None, "", " \t\n", "one", passage]
    for i in range(n):
        body = rng.choices(words, k=rng.randint(5, 260))
        if i % 4 == 0:
            body[3:3] = passage.split()[: rng.randint(30, 60)]
        texts.append("".join(w + rng.choice("   \n") for w in body))
    near = texts[-1].split(" ")
    near[len(near) // 2] = "other"
    texts += [texts[7], texts[7], texts[9], " ".join(near), "la " * 3000]
    return [(i, t, rng.choice(["a", "a", "a", "b", None]), "x", "y", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in corpus()}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    path = jobs.tokenizer_path()
    for result in (
        quality.quality_report(none), quality.clean_documents(none), sharding.interleave(none, 4), packing.pack(none, path),
        decontamination.find_benchmark(none, bench), line_dedup.drop_repeated_lines(none), near_duplicates.near_duplicate_classes(none),
        repeated_bytes.remove_repeats(none), repeated_phrases.remove_recurring(none),
        toxicity.score_texts(none, toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))),
        warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0


def test_quality_counts(docs, texts):
    for row in quality.quality_report(docs).collect():
        words = WORD.findall(texts[row.doc_id])
        seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        hit = {k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(hit))
        assert row.base_failed == (len(words) < 10 or 100 * len(hit) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_bad_lines_go_and_good_documents_stay(spark):
    good = "A first sentence with enough words to be kept here.\nAnother sentence follows it, and it is fine."
    rows = [(1, good + "\nAll rights reserved."), (2, "Home | News | Sport | Contact | About\n" * 4 + "Read on here, please.")]
    kept = quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(1, good)]


def test_shards_are_even_and_match_the_mixture(spark):
    rows = [(i, "x" * (i % 7), "hot" if i % 3 else f"s{i % 5}") for i in range(1000)]
    got = sharding.interleave(spark.createDataFrame(rows, "doc_id long, text string, source string"), 24).toPandas()
    sizes = got.groupby("shard").size()
    assert len(sizes) == 24 and sizes.max() - sizes.min() <= 1 and sorted(got.doc_id) == list(range(1000))
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    hot = got[got.source == "hot"].groupby("shard").size()
    # Each shard's share of a source is off by less than a row at either end of its run.
    assert (abs(hot - (got.source == "hot").sum() / 24) < 2).all()


def test_packing_places_every_token(docs, texts):
    got = packing.pack(docs, jobs.tokenizer_path()).toPandas().sort_values(["sequence_id", "offset"])
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    for doc_id, pieces in got.groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [0]
        for p in pieces.itertuples():
            part = np.array(ids[p.start:p.start + p.length], dtype="<u4")
            assert zlib.crc32(part.tobytes()) == p.ids_crc32
        assert pieces.length.sum() == len(ids)
    assert set(got.doc_id) == set(texts)
    filled = got.groupby("sequence_id").length
    assert (filled.cumsum() - got.length == got.offset).all() and filled.sum().max() <= 2048


def test_remembered_words_give_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 20)
    monkeypatch.setattr(packing, "NEW_WORDS", 3)
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    # Made-up texts with marks, clitics, composed letters, rare white space and spelt-out special tokens.
    odd = [
        "End. end, END;end .end a.b.c '.s it's IT'S. 'tis we'll... x1.2y 12:30!", "", None, "?", " \t\n", "ÄÖ. e\u0301a E\u0301. \u0301b",
        "a\u00a0b\u2003c.\x85d \u00a0 \x1c", "ΟΔΟΣ. İI ǅ 中文。字. 🙂.x", "a <|endoftext|>b. c", "<|ENDOFTEXT|> <|startoftext|", "#a.#?b!!c", ".", "end"]
    encode = packing.encoder.__wrapped__(jobs.tokenizer_path())
    for texts in (odd, odd[::-1], ["one. two"], [None], odd[5:9]):
        want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
        assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in encode(texts)] == want


def test_new_words_cost_little_more_than_the_tokenizer():
    rng = random.Random(3)
    words = ["".join(rng.choices("aeinorst", k=9)) for _ in range(60_000)]
    texts = [" ".join(w + mark for w in words[i:i + 300]) for mark in (" ", ".", ",") for i in range(0, len(words), 300)]
    tokenizer, encode = Tokenizer.from_file(jobs.tokenizer_path()), packing.encoder.__wrapped__(jobs.tokenizer_path())

    def seconds(work):
        started = time.process_time()
        work()
        return time.process_time() - started

    once = seconds(lambda: tokenizer.encode(" ".join(words), add_special_tokens=False))
    assert seconds(lambda: encode(texts)) < 2 * once


def test_bins_reach_the_bound_where_pieces_are_small():
    rng = np.random.default_rng(2)
    counts = Counter(rng.integers(1, 900, 5000).tolist())
    runs = packing.plan_bins(counts)
    assert max(s + n for _, _, n, s, *_ in runs) == -(-sum(k * v for k, v in counts.items()) // 2048)


def test_thousands_of_empty_texts_fill_whole_sequences(spark):
    rows = [(i, None if i % 2 else "") for i in range(5000)] + [(5000, "some words")]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), jobs.tokenizer_path()).toPandas()
    got = got.sort_values(["sequence_id", "offset"])
    filled = got.groupby("sequence_id").length
    assert sorted(got.doc_id) == list(range(5001)) and (filled.cumsum() - got.length == got.offset).all()
    assert sorted(filled.sum())[1:] == [2048, 2048]


def test_no_filling_wastes_less():
    rng = random.Random(4)
    for _ in range(200):
        left = Counter(rng.choices(range(3, 40), k=8))
        room = rng.randrange(90)
        sums = {0}
        for n in left.elements():
            sums |= {s + n for s in sums if s + n <= room}
        filling = packing.complete(room, left, sorted(left))
        assert Counter(filling) <= left and sum(n * k for n, k in filling.items()) == max(sums)


def test_benchmark_passages_are_located(spark):
    item = "What is the Name of the 3rd river that runs through Brno?"
    benchmark = spark.createDataFrame([(1, item), (2, "short item"), (3, None)], "item_id long, text string")
    rows = [(1, f"Intro. {item.upper()} End."), (2, "a Short, ITEM!"), (3, None), (4, "what is the name of the river")]
    got = decontamination.find_benchmark(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got] == [(1, 14, 12, ["1"]), (2, 3, 2, ["2"]), (3, 0, 0, []), (4, 7, 0, [])]
    span = got[0].spans[0]
    assert rows[0][1].encode()[span.start:span.end].decode() == item.upper()[:-1]


def test_archives_read_back(spark):
    rows = [(3, "u", "<p>é</p>"), (1, "u\r\nx", "<p>é</p>"), (2, None, None), (5, "v", ""), (7, "w", "x" * 3_000_000 + "\r\n\r\n"), (7, "w", "y")]
    got = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        first = min(p for p, _, h in rows if (h or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((str(page), len(data), digest, "response" if first == page else "revisit", None if first == page else str(first)))
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or "") for r in got) == sorted(
        (*w[:4], w[4] or "") for w in want)


def test_cut_off_archive_is_an_error():
    whole = zlib.compress(b"WARC/1.1\r\nContent-Length: 2\r\n\r\nab\r\n\r\n", wbits=31)
    assert len(list(warc.read_records(warc.inflate(whole)))) == 1
    with pytest.raises(ValueError):
        list(warc.read_records(warc.inflate(whole[:-12])))


def test_signatures_agree_as_often_as_bags_overlap():
    rng = np.random.default_rng(1)
    error = []
    for _ in range(40):
        items = rng.integers(0, 2**63, 300).astype(np.uint64)
        count = rng.integers(1, 20, 300)
        other = np.where(rng.random(300) < 0.3, rng.integers(0, 20, 300), count)
        a, b = np.repeat(items, count), np.repeat(items, other)
        error.append((near_duplicates.bag_signature(a) == near_duplicates.bag_signature(b)).mean() - near_duplicates.bag_similarity(a, b))
    assert abs(np.mean(error)) < 0.02


def classes_by_all_pairs(texts: dict) -> dict:
    bags = {}
    for k, t in texts.items():
        words = t.lower().split()
        bags[k] = Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()
    root = {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and (bags[a] & bags[b]).total() >= 0.8 * max(1, (bags[a] | bags[b]).total()):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_near_duplicates_match_all_pairs(docs, texts):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == classes_by_all_pairs(texts)


def test_near_duplicates_of_one_family_over_many_blocks(spark, monkeypatch):
    """Copies with more and more words changed: some are linked with the first text, some with each other, some with none."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(11)
    first = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    family = {0: " ".join(first)}
    for i in range(1, 90):
        words = list(first)
        for at in rng.sample(range(150), 1 + i % 9):
            words[at] = f"x{rng.randrange(10**6)}"
        family[i] = " ".join(words)
    rows = spark.createDataFrame(list(family.items()), "doc_id long, text string")
    want = classes_by_all_pairs(family)
    assert 1 < len(set(want.values())) < 60
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(rows).collect()} == want


def test_lines_one_edit_apart_go(spark):
    rng = random.Random(3)
    base = [f"the quick brown fox jumps over number {i}" for i in range(5)]

    def edited(s: str) -> str:
        i = rng.randrange(len(s))
        return rng.choice([s, s[:i] + s[i + 1:], s[:i] + "x" + s[i:], s[:i] + "y" + s[i + 1:]])

    rows = [(i, "\n".join(rng.choice([edited(rng.choice(base)), "short"]) for _ in range(4))) for i in range(60)] + [(90, None)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen: list[str] = []
    for i, text in rows[:-1]:
        left = []
        for line in text.split("\n"):
            cuts = {line[:k] + line[k + 1:] for k in range(len(line))}
            repeat = line in seen or len(line) >= 30 and any(
                s in cuts or any(s[:k] + s[k + 1:] == line for k in range(len(s)))
                or len(s) == len(line) and sum(x != y for x, y in zip(s, line, strict=True)) == 1 for s in seen if len(s) >= 30)
            seen.append(line)
            if not repeat:
                left.append(line)
        assert got[i] == "\n".join(left)
    assert got[90] is None


def test_short_lines_go_when_they_are_equal(spark):
    rows = [(1, "All rights reserved.\n\nPage 1"), (2, "Page 2\n\nAll rights reserved.\n \nYes."), (3, "Yes.\nPage 1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.repeats.n_removed) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("Page 2\n\n \nYes.", 1), 3: ("", 2)}


def test_indexed_record_is_read_alone():
    archive = b"".join(warc._member(b"WARC/1.1\r\n%s\r\n\r\n%s" % (
        b"WARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nWARC-Target-URI: u" % i, b"HTTP/1.1 200 OK\r\n\r\nab%d\r\n\r\n" % i), 6) for i in (1, 2))
    bounds = []
    for found, chunks in warc.members(archive):
        assert b"".join(chunks)
        bounds.append(tuple(found))
    assert bounds[0][1] == bounds[1][0]
    assert warc.read_member(archive, bounds[1][0], bounds[1][1] - bounds[1][0])["page_id"] == "2"


def test_repeated_byte_strings(docs, texts):
    got = {r.doc_id: r for r in repeated_bytes.remove_repeats(docs).collect()}
    seen = set()
    for k in sorted(texts):
        data = texts[k].encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            gone[i:i + 100] |= data[i:i + 100] in seen
            seen.add(data[i:i + 100])
        assert (got[k].n_bytes, got[k].n_removed) == (len(data), gone.sum())
        assert bytes(got[k].kept) == np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()


def test_runs_of_a_crowded_anchor_are_compared_across_tasks(docs, texts, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "CROWD", 1)
    test_repeated_byte_strings(docs, texts)


def test_many_runs_of_one_anchor_are_sorted_quickly():
    rng = random.Random(4)
    left, right = ["".join(rng.choices("ab", k=76)) for _ in range(40)], ["".join(rng.choices("ab", k=76)) for _ in range(40)]
    # Made-up contents that share an anchor of 24 bytes and branch off at all distances from it.
    made = [
        rng.choice(left)[:i] + rng.choice(left)[i:] + "c" * 24 + rng.choice(right)[:j] + rng.choice(right)[j:]
        for i, j in ((rng.randint(0, 76), rng.randint(0, 76)) for _ in range(4000))]
    length = np.full(len(made), 176)
    begin = np.cumsum(length) - length
    data = np.frombuffer("".join(made).encode(), dtype=np.uint8)
    started = time.process_time()
    got = repeated_bytes.first_windows(data, begin, length, np.full(len(made), 76), 100)
    assert time.process_time() - started < 2
    seen, want = set(), np.zeros(len(data), dtype=bool)
    for b, text in zip(begin, made, strict=True):
        for i in range(77):
            want[b + i] = (i, text[i:i + 100]) not in seen
            seen.add((i, text[i:i + 100]))
    assert (got == want).all()


def test_recurring_phrases(docs, texts):
    got = {r.doc_id: r for r in repeated_phrases.remove_recurring(docs).collect()}
    split = {k: WORD.findall(t) for k, t in texts.items()}
    seen = Counter(tuple(w[i:i + 35]) for w in split.values() for i in range(len(w) - 34))
    for k, words in split.items():
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (got[k].n_words, got[k].n_removed) == (len(words), len(gone))
        assert got[k].kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture
def one_row_batches(spark):
    """Hand every text to Python on its own, as happens to a text alone in its partition."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    yield
    spark.conf.set(name, before)


def test_texts_of_any_length_may_come_alone(spark, one_row_batches):
    letters = "".join(random.Random(8).choices("abcdefgh", k=102))
    found = repeated_bytes.remove_repeats(spark.createDataFrame([(n, letters[:n]) for n in range(103)], "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in found.collect()} == {n: n - 1 if n == 102 else 100 * (n == 101) for n in range(103)}
    words = [f"w{i}" for i in range(37)]
    found = repeated_phrases.remove_recurring(
        spark.createDataFrame([(n, " ".join(words[:n])) for n in range(38)], "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in found.collect()} == {n: {35: 35, 36: 36, 37: 36}.get(n, 0) for n in range(38)}


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = jobs.toxicity_scores(spark, folder).where("held_out")
    both = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    hit, said, true = both.agg(
        F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")).first()
    assert hit / said > 0.9 and hit / true > 0.85
