"""State over calendar days: what was the newest change of every entity at the end of each day.

"Newest" is by sequence, as in the current state, among all changes up to a day; so it is a running maximum over days, not
the nearest change in time.  The changes are first cut to the newest of each entity and day, which spreads an entity
with very many changes over tasks and leaves at most one row for each of its days.  Totals for every day come from what
changes on a day, summed up over days: no entity takes a row for a day on which it didn't change.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import OPERATION, SEQUENCE_HEX, delete_flag, epoch_ms_to_utc, sequence_key
from tidemark.operators.claims import live
from tidemark.operators.merge import DELETE_FLAG, KEY, TIE_BREAKERS, current_state, latest_change_per_key

DAY = "day"


def source_day() -> Column:
    """The UTC day on which a change happened."""
    return F.to_date(epoch_ms_to_utc("gwcbi___payload_ts_ms"))


def arrival_day() -> Column:
    """The first UTC day at whose end a change had both happened and arrived."""
    return F.to_date(epoch_ms_to_utc(F.greatest("gwcbi___payload_ts_ms", "gwcbi___connector_ts_ms")))


def newest_per_day(changes: DataFrame, day: Column, columns: Sequence[str], name: str) -> DataFrame:
    """One row for each entity and day with changes: ``id``, ``day`` and the newest change as a struct ``name``.

    The struct begins with what ranks changes, so the greatest struct is the newest change.
    """
    ranks = [c for c in TIE_BREAKERS if c in changes.columns]
    kept = dict.fromkeys([OPERATION, *columns])
    daily = latest_change_per_key(changes.where(F.col(KEY).isNotNull()).select(KEY, day.alias(DAY), SEQUENCE_HEX, *ranks, *[c for c in kept if c not in ranks]), (KEY, DAY))
    rank = [F.col(SEQUENCE_HEX).isNull().alias("unsequenced"), sequence_key().alias("sequence"), *[F.col(c).alias(f"rank_{c}") for c in ranks]]
    return daily.select(KEY, DAY, F.struct(*rank, *kept).alias(name))


def policies_at_loss(claims: DataFrame, policies: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each live claim with ``columns`` of its policy as it stood at the end of the day of loss.

    ``claims`` and ``policies`` are changelogs.  ``policy_deleted`` tells whether that change was a delete.  Without a policy
    id, a day of loss or a change up to it, the policy's columns are null.
    """
    spread = F.when(F.col("policy_id").isNull() | F.col("loss_date").isNull(), F.pmod(F.xxhash64(KEY), F.lit(1024))).otherwise(-1)
    wanted = live(current_state(claims)).select(
        F.col(KEY).alias("claim_id"), "claim_number", "loss_date", "policy_id", spread.alias("spread"),
        F.coalesce("policy_id", F.lit(0)).alias(KEY), F.coalesce("loss_date", F.lit("1970-01-01").cast("date")).alias(DAY),
    )
    asked = wanted.where("spread < 0").select(KEY, DAY).distinct()
    daily = newest_per_day(policies, source_day(), columns, "policy")
    # Changes of the day itself count, and rows of one day see each other.
    so_far = Window.partitionBy(KEY).orderBy(DAY).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = daily.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    answers = timeline.withColumn("policy", F.max("policy").over(so_far)).where("asked").select(KEY, DAY, F.lit(-1).alias("spread"), "policy")
    joined = wanted.join(answers, [KEY, DAY, "spread"], "left")
    deleted = F.when(F.col("policy").isNotNull(), delete_flag(F.col(f"policy.{OPERATION}")))
    return joined.select("claim_id", "claim_number", "loss_date", "policy_id", *[F.col(f"policy.{c}").alias(c) for c in columns], deleted.alias("policy_deleted"))


def daily_totals(changed: DataFrame, totals: Mapping[str, str], last_day: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Running sums of ``totals`` (column: type) for every day from the first row of each key to the one in ``last_day``.

    ``changed`` holds by how much a total changes on a ``day``; both inputs of the window below have at most one row for each
    key and day.
    """
    per_day = changed.groupBy(*keys, DAY).agg(*[F.sum(c).alias(c) for c in totals])
    order = Window.partitionBy(*keys).orderBy(DAY)
    running = per_day.select(
        *keys, DAY, F.date_sub(F.lead(DAY).over(order), 1).alias("until"),
        *[F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(kind).alias(c) for c, kind in totals.items()],
    )
    days = F.sequence(DAY, F.coalesce("until", "last_day"))
    return running.join(F.broadcast(last_day.select(F.col(DAY).alias("last_day"))), F.lit(True)).select(*keys, F.explode(days).alias(DAY), *totals)


def _until_next(states: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Each state's numbers, added on its day and taken away on the day of the entity's next one."""
    following = F.lead(DAY).over(Window.partitionBy(KEY).orderBy(DAY))
    turns = F.explode(F.array(F.struct(F.col(DAY), F.lit(1).alias("sign")), F.struct(F.col("following").alias(DAY), F.lit(-1).alias("sign"))))
    stated = states.withColumn("following", following).select("*", turns.alias("turn")).drop(DAY).select("*", "turn.*").where(F.col(DAY).isNotNull())
    return stated.select(DAY, *[c for c in stated.columns if c in ("product", "currency")], *[(F.col("sign") * value).alias(name) for name, value in columns.items()])


def _is_live(change: str) -> Column:
    return F.col(change).isNotNull() & (delete_flag(F.col(f"{change}.{OPERATION}")) == "N")


def daily_portfolio(policies: DataFrame) -> DataFrame:
    """Live policies and their premium at the end of every day, by product (without outer spaces, in upper case) and currency."""
    daily = newest_per_day(policies, source_day(), ("product_code", "currency", "term_premium"), "policy")
    so_far = Window.partitionBy(KEY).orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = daily.withColumn("policy", F.max("policy").over(so_far))
    states = states.withColumn("product", F.upper(F.trim("policy.product_code"))).withColumn("currency", F.col("policy.currency"))
    alive = _is_live("policy").cast("long")
    premium = F.when(_is_live("policy"), F.col("policy.term_premium"))
    changed = _until_next(states, {"policies": alive, "premium": premium, "priced": premium.isNotNull().cast("long")})
    last_day = policies.agg(F.max(source_day()).alias(DAY))
    book = daily_totals(changed, {"policies": "long", "premium": "decimal(28,2)", "priced": "long"}, last_day, ("product", "currency"))
    return book.where("policies > 0").select(DAY, "product", "currency", "policies", F.when(F.col("priced") > 0, F.col("premium")).alias("premium"))


def portfolio_restatements(policies: DataFrame) -> DataFrame:
    """The book at the end of every day as it was known then, and as all changes that arrived later have corrected it."""
    premium = ("term_premium",)
    both = newest_per_day(policies, source_day(), premium, "corrected").unionByName(
        newest_per_day(policies, arrival_day(), premium, "reported"), allowMissingColumns=True
    )
    both = both.groupBy(KEY, DAY).agg(F.max("corrected").alias("corrected"), F.max("reported").alias("reported"))
    so_far = Window.partitionBy(KEY).orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = both.select(KEY, DAY, *[F.max(c).over(so_far).alias(c) for c in ("corrected", "reported")])
    numbers, kinds = {}, {}
    for book in ("reported", "corrected"):
        paid = F.when(_is_live(book), F.col(f"{book}.term_premium"))
        numbers |= {f"{book}_policies": _is_live(book).cast("long"), f"{book}_premium": paid, f"{book}_priced": paid.isNotNull().cast("long")}
        kinds |= {f"{book}_policies": "long", f"{book}_premium": "decimal(28,2)", f"{book}_priced": "long"}
    differ = _is_live("reported") != _is_live("corrected")
    repriced = _is_live("reported") & _is_live("corrected") & ~F.col("reported.term_premium").eqNullSafe(F.col("corrected.term_premium"))
    numbers["restated_policies"], kinds["restated_policies"] = (differ | repriced).cast("long"), "long"
    bounds = policies.agg(F.min(source_day()).alias("first"), F.max(source_day()).alias(DAY))
    changed = _until_next(states, numbers).unionByName(bounds.select(F.col("first").alias(DAY), *[F.lit(0).alias(c) for c in kinds]))
    last_day = bounds.select(DAY)
    changed = changed.join(F.broadcast(last_day.withColumnRenamed(DAY, "last")), F.col(DAY) <= F.col("last")).drop("last")
    days = daily_totals(changed, kinds, last_day)
    premiums = [F.when(F.col(f"{b}_priced") > 0, F.col(f"{b}_premium")).alias(f"{b}_premium") for b in ("reported", "corrected")]
    return days.select(DAY, "reported_policies", "corrected_policies", *premiums, "restated_policies")


def state_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the live rows of one current state into those of another, as one row for each entity that differs.

    ``change`` is ``INSERT``, ``UPDATE`` or ``DELETE``; ``changed_columns`` names the columns an update changes, ascending;
    the payload is that of ``after``.  Nulls are equal to each other; the operation is not compared.
    """
    payload = [c for c in after.columns if c not in (KEY, OPERATION, DELETE_FLAG)]
    old = live(before).select(KEY, F.struct(*payload).alias("old"))
    new = live(after).select(KEY, F.struct(*payload).alias("new"))
    different = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(payload)]
    change = F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE").otherwise("UPDATE")
    joined = old.join(new, KEY, "full_outer").select(KEY, change.alias("change"), F.array_compact(F.array(*different)).alias("names"), "new")
    joined = joined.where((F.col("change") != "UPDATE") | (F.size("names") > 0))
    return joined.select(KEY, "change", F.when(F.col("change") == "UPDATE", F.col("names")).alias("changed_columns"), *[F.col(f"new.{c}").alias(c) for c in payload])
