"""Every stage of the corpus pipeline, and all of them together, with odd rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from conftest import SCHEMA

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def prose(rng, n=60):
    return " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with repeated and missing ids; item 1 of the benchmark stands in one of them."""
    root, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(1)
    item = prose(rng, 20)
    texts = [prose(rng) for _ in range(80)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(1, texts[0], "en", "s0", 1), (1, texts[0], "en", "s0", 1), (None, texts[5] + " more", "en", "s0", 1)]  # copies of others
    rows += [(2, prose(rng), "en", "s1", 1), (None, prose(rng), "en", None, 1), (None, prose(rng), "en", None, 1)]  # texts of their own
    rows += [(90, f"{prose(rng)} {item} {prose(rng)}", "en", "s1", 1), (3, f"{item} {prose(rng)}", "en", "s1", 1), (91, None, None, None, None), (92, "", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts, rows, item


def rows_of(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_near_copies_go_and_other_texts_of_an_id_stay(spark, folder):
    root, texts, rows, _ = folder
    kept = rows_of(corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{root}/documents.parquet"), root))
    assert kept == Counter({(r[0], r[1]) for r in rows} - {(1, texts[0]), (None, texts[5] + " more")})


def test_only_the_leaking_text_of_an_id_goes(spark, folder):
    root, _, rows, item = folder
    kept = rows_of(corpus_pipeline.drop_leaked_items(spark, spark.read.parquet(f"{root}/documents.parquet"), root))
    assert kept == Counter((r[0], r[1]) for r in rows if not r[1] or item not in r[1])


def test_mix_takes_rows_without_id_and_no_row_too_often(spark, folder):
    root, _, rows, _ = folder
    taken = rows_of(corpus_pipeline.balance_sources(spark, spark.read.parquet(f"{root}/documents.parquet"), root))
    given = Counter((r[0], r[1]) for r in rows)
    assert all(n <= 3 * given[row] for row, n in taken.items())
    assert any(doc_id is None for doc_id, _ in taken)
    words = sum(len((t or "").split()) * n for (_, t), n in taken.items())
    assert abs(words - sum(len((r[1] or "").split()) for r in rows)) < 400


def test_empty_table(spark, folder):
    root = folder[0]
    none = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, root).count() == 0, name


def test_all_stages(spark, folder):
    root, _, rows, item = folder
    done = corpus_pipeline.run(spark, root)
    assert done.columns == [*COLUMNS, "shard", "slot"]
    found = done.collect()
    assert {r["text"] for r in found} <= {r[1] for r in rows if r[1] and item not in r[1]}
    assert len(found) > 60
    for shard in {r["shard"] for r in found}:
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
