"""Every query with reference SQL returns the same rows as that SQL."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same, data_dir, duck_connection, duck_rows, spark_rows, without_ties
from tidemark.functions import OPERATION, delete_flag
from tidemark.operators import merge
from tidemark.plans import feed
from tidemark.plans.sql import reference_names, reference_sql

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request, tmp_path_factory):
    sf_dir = os.path.join(data_dir(), request.param)
    if request.param == "odd":
        sf_dir = without_ties(sf_dir, str(tmp_path_factory.mktemp("odd")))
    return sf_dir, duck_connection(sf_dir)


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, scale, name):
    sf_dir, con = scale
    got = getattr(feed, name)(spark, sf_dir)
    assert_same(spark_rows(got), duck_rows(con, reference_sql(name)), f"{name} at {os.path.basename(sf_dir)}")


@pytest.fixture(scope="module")
def sf001():
    sf_dir = os.path.join(data_dir(), "sf0.01")
    return sf_dir, duck_connection(sf_dir)


@pytest.mark.parametrize("name", reference_names())
def test_session_time_zone_does_not_matter(spark, sf001, name):
    """Times are UTC wall clocks or instants; a session zone with daylight saving changes nothing."""
    sf_dir, con = sf001
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark_rows(getattr(feed, name)(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(got, duck_rows(con, reference_sql(name)), f"{name} under America/Los_Angeles")


@pytest.mark.parametrize("table,query", [("pa_policy", "current_policy_state"), ("pa_policy", "latest_change_per_key"), ("cl_claim", "current_claim_state")])
def test_any_tied_change_is_taken_whole(spark, table, query):
    """Where different changes tie for an entity's state, exactly one of them comes out, unchanged."""
    sf_dir = os.path.join(data_dir(), "odd")
    changes = spark.read.parquet(f"{sf_dir}/{table}.parquet")
    place = F.rank().over(Window.partitionBy("id").orderBy(F.lpad("gwcbi___seqval_hex", 32, "0").desc_nulls_first()))
    allowed = changes.withColumn("place", place).where("place = 1").drop("place")
    if query != "latest_change_per_key":
        allowed = merge.strip_cdc_columns(allowed).withColumn(merge.DELETE_FLAG, delete_flag(OPERATION))
    found = getattr(feed, query)(spark, sf_dir)
    assert found.subtract(allowed.select(found.columns)).isEmpty()
    assert_same(spark_rows(found.select("id")), spark_rows(changes.select("id").distinct()), query)
