"""Exported reports and the SQL of tenants."""

import pytest

from ticketlens.plans import reports
from ticketlens.sources.tenant_sql import run_tenant_sql
from tests.compare import spark_rows


def test_exported_reports_equal_single_ones(spark, small):
    found = {r.report: r for r in reports.report_export(spark, small).collect()}
    assert set(found) == {name for names in reports.REPORT_SETS.values() for name in names}
    for name in ("summary_with_event", "nationality_top_k", "age_group_matrix", "coupon_usage", "sales_growth"):
        stored, single = spark.read.parquet(found[name].path), getattr(reports, name)(spark, small)
        assert sorted(spark_rows(stored)[1], key=str) == sorted(spark_rows(single)[1], key=str), name
        assert found[name].rows == stored.count()


def test_exported_reports_do_not_read_the_feed_again(spark, small):
    shared = reports.shared_inputs(spark, small)
    for name in [name for names in reports.REPORT_SETS.values() for name in names]:
        assert not [f for f in getattr(reports, name)(spark, shared).inputFiles() if "ticket_feed" in f], name


def test_tenant_sql_sees_one_tenant_and_binds_parameters(spark):
    # the parameter is made up to look like an attempt to change the statement
    tickets = spark.createDataFrame([("hk", "a", 1), ("hk", "b", 2), ("sg", "a", 4)], "region_schema string, status string, n int")
    text = "SELECT sum(n) AS n FROM {tickets} WHERE status = :status"
    assert run_tenant_sql(spark, {"tickets": tickets}, "hk", text, {"status": "a"}).first().n == 1
    assert run_tenant_sql(spark, {"tickets": tickets}, "hk", text, {"status": "a' OR 'a' = 'a"}).first().n is None
    with pytest.raises(Exception, match="status"):
        run_tenant_sql(spark, {"tickets": tickets}, "hk", text).collect()
