"""Operators on documents against plain versions of the same rules, with odd rows and empty tables."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.mixing import apportion, mix_sources, targets
from tidemark.llm.near_duplicates import group_near_duplicates
from tidemark.llm.quality_rules import at_most, certified_cutoffs, judge_quality, measure_texts
from tidemark.llm.repeated_spans import remove_repeated_spans
from tidemark.llm.sharding import shard_documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size, pattern=WORDS):
    words = pattern.findall((text or "").translate(LOWER))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_near_duplicates(rows, docs, no_docs):
    sets = {r[0]: shingles(r[1], 3) for r in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    got = {r["doc_id"]: r for r in group_near_duplicates(docs, 3, 85).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets
    }
    assert any(root[i] != i for i in root)
    assert group_near_duplicates(no_docs).count() == 0


def without_repeated_spans(rows):
    """What is left of each document, by comparing all strings of 50 bytes."""
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = [False] * len(data)
        for i, s in enumerate(strings):
            if s in seen:
                gone[i : i + 50] = [True] * 50
        seen.update(strings)
        expected[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return expected


def test_repeated_spans(rows, docs, no_docs):
    expected = without_repeated_spans(rows)
    got = {r["doc_id"]: r for r in remove_repeated_spans(docs).collect()}
    assert {i: bytes(r["kept"]) for i, r in got.items()} == expected
    for doc_id, text, *_ in rows:
        data, end = (text or "").encode(), 0
        left = b""
        for span in got[doc_id]["removed"]:
            left, end = left + data[end : span["start"]], span["end"]
        assert left + data[end:] == expected[doc_id]
    assert remove_repeated_spans(no_docs).count() == 0


def test_repeated_spans_around_phrases_that_recur_within_documents(spark):
    """Each document is read on its own, so none sees which of its phrases others have too."""
    rng = random.Random(16)
    invent = lambda least, most: "".join(rng.choice("abcdefghij ") for _ in range(rng.randint(least, most)))
    phrases, between = [invent(20, 45) for _ in range(3)], [invent(5, 40) for _ in range(6)]
    rows = [(i, "".join(rng.choice(between) + rng.choice(phrases) for _ in range(rng.randint(1, 12)))) for i in range(40)]
    docs = spark.sparkContext.parallelize(rows, len(rows)).toDF("doc_id long, text string")
    assert {r["doc_id"]: bytes(r["kept"]) for r in remove_repeated_spans(docs).collect()} == without_repeated_spans(rows)


def test_leaks(spark, rows, docs, no_docs):
    items = [(0, rows[3][1]), (1, rows[0][1].upper() + "!"), (2, None), (3, ""), (4, "x"), (5, " ".join(rows[4][1].split()[:12]))]
    table = spark.createDataFrame(items, "item_id int, text string")
    letters = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
    sets = {r[0]: shingles(r[1], 5, letters) for r in rows}
    expected = {(d, i) for i, t in items for d in sets if (s := shingles(t, 5, letters)) and len(s & sets[d]) >= 0.8 * len(s)}
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, table).collect()} == expected
    assert {i for _, i in expected} == {0, 1, 4, 5}
    assert find_leaks(no_docs, table).count() == 0 and find_leaks(docs, table.limit(0)).count() == 0


def test_leaks_between_other_punctuation_and_of_few_words(spark):
    docs = [
        (1, "He asked: \u201cWhich river flows through the old town of Bern?\u201d \u2014 and left."),
        (2, "the longer text goes on until red green blue follows and then ends"),
        (3, "the longer text goes on until red blue green follows and then ends"), (4, "Yes!"), (5, "yes it is so and not otherwise"),
    ]
    items = [(1, "which river flows through the old town of Bern"), (2, "Red, green, blue"), (3, "yes")]
    leaks = find_leaks(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} == {(1, 1), (2, 2), (4, 3)}


def test_shares_and_seats():
    assert targets([10, 100, 0], [5, 1, 1], 3) == [30, 80, 0]
    assert apportion([53, 24, 23], 7) == [3, 2, 2] and apportion([0, 0], 3) == [0, 0]


def test_mix(rows, docs, no_docs):
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    assert {r["doc_id"]: r["size"] for r in got} == {r[0]: len(WORDS.findall(r[1] or "")) for r in rows}
    taken, target = Counter(), {}
    for r in got:
        taken[rows[r["doc_id"]][3]] += r["taken"]
        target[rows[r["doc_id"]][3]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 32 for s in target)
    assert sorted(got) == sorted(mix_sources(docs.repartition(2)).collect())
    assert mix_sources(no_docs).count() == 0


def test_shards(rows, docs, no_docs):
    got = shard_documents(docs.unionAll(docs.where("doc_id = 5")), 4).collect()
    assert Counter(r["doc_id"] for r in got) == Counter([*range(len(rows)), 5])
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 16
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(4))
    largest = max(len((r[1] or "").encode()) + 16 for r in rows)
    assert max(sizes.values()) <= sum(sizes.values()) / 4 + largest
    assert shard_documents(no_docs, 4).count() == 0


def test_copies_stay_together_beside_a_very_common_text(spark):
    texts = ["common"] * 3000 + [f"text {i % 100}" for i in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards = {}
    for r in shard_documents(docs, 8).where("text != 'common'").collect():
        shards.setdefault(r["text"], set()).add(r["shard"])
    # No boundary parts the copies of a text that takes little of a shard.
    assert len(shards) == 100 and all(len(s) == 1 for s in shards.values())


def test_quality(spark, rows, docs, no_docs):
    measured = measure_texts(docs.withColumn("stratum", F.col("lang")))
    for r in judge_quality(measured, {}).collect():
        text = rows[r["doc_id"]][1] or ""
        words = WORDS.findall(text)
        times = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if times[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
        )
        assert r["kept"] == (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))
    assert certified_cutoffs(measured, spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")) == {}
    assert measure_texts(no_docs.withColumn("stratum", F.col("lang"))).count() == 0


def test_a_cutoff_needs_enough_good_documents():
    assert at_most(0, 300, 0.01, 0.05) and not at_most(0, 298, 0.01, 0.05) and not at_most(0, 0, 0.01, 0.05)


def test_a_few_hundred_good_documents_give_a_cutoff_for_all_rules(spark):
    prose = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(250)]
    # Made-up junk: every third character a symbol, or all in capitals.
    junk = [" ".join(f"a#{j}" for j in range(30)), " ".join(f"ABC{j}" for j in range(30))]
    docs = spark.createDataFrame([(i, t, "xa") for i, t in enumerate(prose + junk)], "doc_id long, text string, stratum string")
    measured = measure_texts(docs)
    cutoffs = certified_cutoffs(measured, spark.createDataFrame([(i, 1) for i in range(250)], "doc_id long, quality int"))
    got = {r["doc_id"]: r["broken_rules"] for r in judge_quality(measured, cutoffs).where("NOT kept").collect()}
    assert got == {250: ["symbols"], 251: ["capitals"]}
    assert certified_cutoffs(measured, spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int")) == {}
