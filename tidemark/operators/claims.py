"""Claims against policies, both in their current state.

Claims reference policies by ``policy_id``.  The join is an equi-join of two
current-state tables, which Spark plans as a sort-merge join (or a broadcast
when statistics show one side under the broadcast threshold).  Claims without
a ``policy_id`` are spread over many join keys that match nothing, so NULL
keys never pile up in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.merge import DELETE_FLAG, KEY

# Number of distinct join keys claims without a policy id are spread over.
NULL_KEY_SPREAD = 1024


def live(state: DataFrame) -> DataFrame:
    """Current-state rows with a key that are not deleted."""
    return state.where(F.col(KEY).isNotNull() & (F.col(DELETE_FLAG) == "N"))


def _attach_policy(claims: DataFrame, policies: DataFrame, policy_cols: list[str]) -> DataFrame:
    """Left-join each claim to its policy in one join, NULL policy ids spread out.

    The join key is (policy id or a salt, whether the id is NULL).  Claims
    without a policy id get a salt from their own key and the flag true, which
    no policy carries, so they match nothing yet never pile up in the one
    shuffle partition that NULL keys would share.
    """
    pol = policies.select(
        F.col(KEY).alias("__pid"), F.lit(False).alias("__pid_null"), F.lit(True).alias("__found"), *policy_cols
    )
    missing = F.col("policy_id").isNull()
    salt = -F.pmod(F.xxhash64(F.col("claim_id")), F.lit(NULL_KEY_SPREAD)) - 1
    keyed = claims.withColumn("__jk", F.when(missing, salt).otherwise(F.col("policy_id"))).withColumn("__jk_null", missing)
    joined = keyed.join(
        pol, (keyed["__jk"] == pol["__pid"]) & (keyed["__jk_null"] == pol["__pid_null"]), "left"
    )
    return joined.drop("__jk", "__jk_null", "__pid", "__pid_null")


def claims_with_current_policy(claim_state: DataFrame, policy_state: DataFrame) -> DataFrame:
    """Each live claim with its policy's number, product and delete flag."""
    policies = policy_state.select(
        KEY, "policy_number", "product_code", F.col(DELETE_FLAG).alias("policy_deleted")
    )
    joined = _attach_policy(
        live(claim_state).select(
            F.col(KEY).alias("claim_id"), "claim_number", "claim_state", "reserve_amount", "policy_id"
        ),
        policies,
        ["policy_number", "product_code", "policy_deleted"],
    )
    return joined.select(
        "claim_id", "claim_number", "claim_state", "reserve_amount", "policy_id",
        "policy_number", "product_code", "policy_deleted",
    )


def orphan_claims(claim_state: DataFrame, policy_state: DataFrame) -> DataFrame:
    """Live claims pointing to no policy, an unknown policy or a deleted one."""
    joined = _attach_policy(
        live(claim_state).select(F.col(KEY).alias("claim_id"), "policy_id"),
        policy_state.select(KEY, F.col(DELETE_FLAG).alias("policy_deleted")),
        ["policy_deleted"],
    )
    reason = (
        F.when(F.col("policy_id").isNull(), F.lit("NO_POLICY_ID"))
        .when(F.col("__found").isNull(), F.lit("UNKNOWN_POLICY"))
        .when(F.col("policy_deleted") == "Y", F.lit("POLICY_DELETED"))
    )
    return joined.select("claim_id", "policy_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def live_reserves_by_cause(claim_state: DataFrame) -> DataFrame:
    """Open reserves per cause of loss over live claims (NULL cause is a group)."""
    return live(claim_state).groupBy("loss_cause").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count("reserve_amount").alias("claims_with_reserve"),
        F.sum("reserve_amount").cast("decimal(28,2)").alias("total_reserve"),
    )
