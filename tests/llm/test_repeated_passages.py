"""Removal of repeated passages against a plain search for equal runs of 20 words."""

import random
import re

from tidemark.llm.repeated_passages import remove_repeated_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows):
    """For (doc_id, text) in the order of removal: the words left of each text and its removed runs."""
    seen, out = set(), {}
    for doc_id, text in rows:
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        runs, i = [], 0
        while i < len(words):
            j = i
            while j < len(words) and gone[j]:
                j += 1
            if j > i:
                runs.append((i, j))
            i = max(j, i + 1)
        out[doc_id] = (len(words), " ".join(w for w, g in zip(words, gone) if not g), runs)
    return out


def found(docs):
    return {r["doc_id"]: (r["n_words"], r["kept"], [tuple(s) for s in r["removed"]]) for r in remove_repeated_passages(docs).collect()}


def test_whole_corpus(rows, docs, no_docs):
    got = found(docs)
    assert got == expected([r[:2] for r in rows])
    assert sum(len(runs) for _, _, runs in got.values()) > 20
    assert remove_repeated_passages(no_docs).count() == 0


def test_few_words_and_repetition_within_texts(spark):
    """Texts of very few different words, where passages overlap themselves and runs of words tie."""
    rng = random.Random(3)
    period = [f"w{i}" for i in range(7)]
    texts = ["a " * 90, "\t".join(["a"] * 25), " ".join(period * 12), " ".join(period[3:] + period * 5), "a b " * 40]
    texts += [" ".join(rng.choice("ab") for _ in range(300)) for _ in range(20)]
    shared = " ".join(rng.choice("abcdefgh") for _ in range(8))
    texts += [" ".join(rng.choice("abcdefgh") for _ in range(30)) + f" {shared} " + " ".join(rng.choice("xyz") for _ in range(30)) for _ in range(60)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(docs.repartition(7)) == found(docs.coalesce(1)) == expected(rows)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, text), (None, text + " end")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r["doc_id"] or 9, r["kept"]) for r in got) == [(1, text), (1, text), (2, ""), (9, "end")]
