"""State over days against plain Python, where one policy holds most changes; all rows are made up for the test."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tidemark.operators.timeline import daily_portfolio, policies_at_loss, portfolio_restatements, state_delta

DAY_MS = 86_400_000
START = date(2025, 3, 1)
POLICY = "id long, gwcbi___operation int, gwcbi___seqval_hex string, gwcbi___payload_ts_ms long, gwcbi___connector_ts_ms long, product_code string, currency string, term_premium decimal(18,2)"
CLAIM = "id long, gwcbi___operation int, gwcbi___seqval_hex string, claim_number string, policy_id long, loss_date date"


def ms(day, rest=0):
    return (date(2025, 3, 1) - date(1970, 1, 1)).days * DAY_MS + day * DAY_MS + rest


@pytest.fixture(scope="module")
def changes():
    """Sequences disagree with times, some changes arrive days late, and policy 7 has two thirds of all rows."""
    rng = random.Random(1)
    sequences = rng.sample(range(16, 1 << 20), 900)
    rows = []
    for s in sequences:
        happened = rng.randrange(12)
        rows.append((
            rng.choice([7, 7, 7, 7, None, 1, 2, 3, 4, 5]), rng.choice([1, 2, 4, 4, None]), f"{s:X}", ms(happened, rng.randrange(DAY_MS)),
            ms(happened + rng.choice([0, 0, 0, 1, 5]), DAY_MS - 1), rng.choice([" pa_auto", "PA_AUTO ", "HOME", None]), rng.choice(["EUR", None]), rng.choice([None, Decimal(10), Decimal(25)]),
        ))
    return rows + rows[:30]


def newest(rows):
    best = {}
    for r in rows:
        if r[0] is not None and (r[0] not in best or r[2].zfill(32) > best[r[0]][2].zfill(32)):
            best[r[0]] = r
    return best


def day_of(t):
    return (t - ms(0)) // DAY_MS


def total(premiums):
    known = [p for p in premiums if p is not None]
    return sum(known) if known else None


def test_daily_portfolio(spark, changes):
    want = set()
    for d in range(max(day_of(r[3]) for r in changes) + 1):
        groups = defaultdict(list)
        for r in newest(r for r in changes if day_of(r[3]) <= d).values():
            if r[1] != 1:
                groups[r[5] and r[5].strip().upper(), r[6]].append(r[7])
        want |= {(START + timedelta(d), *k, len(v), total(v)) for k, v in groups.items()}
    assert {tuple(r) for r in daily_portfolio(spark.createDataFrame(changes, POLICY).repartition(6)).collect()} == want


def test_restatements(spark, changes):
    want = set()
    for d in range(max(day_of(r[3]) for r in changes) + 1):
        books = [
            {i: r[7] for i, r in newest(r for r in changes if day_of(r[3]) <= d and (late or day_of(r[4]) <= d)).items() if r[1] != 1}
            for late in (False, True)
        ]
        restated = sum(books[0].get(i, "none") != books[1].get(i, "none") for i in {*books[0], *books[1]})
        want.add((START + timedelta(d), len(books[0]), len(books[1]), total(books[0].values()), total(books[1].values()), restated))
    assert {tuple(r) for r in portfolio_restatements(spark.createDataFrame(changes, POLICY).repartition(6)).collect()} == want
    assert sum(w[-1] for w in want)


def test_policies_at_loss(spark, changes):
    rng = random.Random(2)
    claims = [(i, rng.choice([2, 2, 1]), f"{i + 20:x}", f"c{i}", rng.choice([7, 7, 7, 1, 2, 99, None]), rng.choice([None, *[START + timedelta(d) for d in range(-2, 15)]])) for i in range(300)]
    want = {}
    for i, op, _, _, policy, lost in claims:
        if op != 1:
            r = newest(r for r in changes if lost and r[0] == policy and START + timedelta(day_of(r[3])) <= lost).get(policy)
            want[i] = (r[5], r[7], "Y" if r[1] == 1 else "N") if r else (None, None, None)
    got = policies_at_loss(spark.createDataFrame(claims, CLAIM), spark.createDataFrame(changes, POLICY), ("product_code", "term_premium")).collect()
    assert {r["claim_id"]: (r["product_code"], r["term_premium"], r["policy_deleted"]) for r in got} == want and len(got) == len(want)


def test_delta_turns_one_state_into_the_other(spark):
    schema = "id long, gwcbi___operation int, name string, n int, etl_del_fl string"
    rng = random.Random(3)
    states = [{i: (rng.choice([2, 4]), rng.choice(["a", "A", None]), rng.choice([1, None]), rng.choice("YNN")) for i in range(200) if rng.random() < 0.8} for _ in range(2)]
    frames = [spark.createDataFrame([(i, *v) for i, v in s.items()] + [(None, 2, "no id", 1, "N")], schema) for s in states]
    old, new = ({i: v[1:3] for i, v in s.items() if v[3] == "N"} for s in states)
    for r in state_delta(*frames).collect():
        if r["change"] == "DELETE":
            del old[r["id"]]
            continue
        assert (r["id"] in old) == (r["change"] == "UPDATE")
        if r["change"] == "UPDATE":
            assert r["changed_columns"] == [c for c, a, b in zip(("n", "name"), old[r["id"]][::-1], (r["n"], r["name"])) if a != b] != []
        old[r["id"]] = (r["name"], r["n"])
    assert old == new
    assert state_delta(frames[0], frames[0]).count() == 0
