"""Caller-written SQL over one tenant's clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_tenant_sql(spark: SparkSession, tables: dict[str, DataFrame], tenant: str, text: str,
                   params: dict | None = None) -> DataFrame:
    """Run ``text`` with named parameters (``:name``) over ``tables`` limited to one tenant.

    Tables are referenced as ``{name}`` in the text and bound as DataFrames, so
    no session-wide view is created and two tenants' queries cannot see each
    other's rows.  The tenant filter is on the partition column, so a
    partitioned table is pruned to that tenant.
    """
    bound = {name: df.where(F.col("region_schema") == tenant) for name, df in tables.items()}
    return spark.sql(text, args=params or {}, **bound)
