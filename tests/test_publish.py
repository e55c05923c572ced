"""The published view text ranks changes exactly like the DataFrame query."""

import pytest

from compare import assert_same, data_dir, spark_rows
from tidemark.operators import merge
from tidemark.plans.publish import ViewNotBuildable, current_state_view_sql


@pytest.mark.parametrize("table", ["pa_policy", "cl_claim", "heartbeat"])
def test_view_sql_equals_current_state(spark, table):
    df = spark.read.parquet(f"{data_dir()}/odd/{table}.parquet")
    df.createOrReplaceTempView("raw_under_test")
    view = spark.sql(current_state_view_sql("raw_under_test", df.columns))
    want = merge.current_state(df)
    assert view.columns == want.columns
    assert_same(spark_rows(view), spark_rows(want), table)


def test_table_without_id_cannot_be_published():
    with pytest.raises(ViewNotBuildable, match="id"):
        current_state_view_sql("t", ["gwcbi___seqval_hex", "gwcbi___operation", "x"])
