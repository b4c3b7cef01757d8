"""The same report over Parquet files, catalog tables and an embedded database over JDBC."""

import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.plans.sales import load_sales_tables, sales_detail
from ledgerlark.tables import SALES_TABLES, read_jdbc_table, read_table
from tests.oracle import rows_of


def _fits_derby(df):
    # The embedded database holds at most 31 decimal digits; keep every scale.
    return df.select(*[F.col(f"`{f.name}`").cast(T.DecimalType(31, f.dataType.scale)).alias(f.name)
                       if isinstance(f.dataType, T.DecimalType) and f.dataType.precision > 31
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def test_report_reads_the_same_from_catalog_and_jdbc(spark, tiny_root):
    expected = rows_of(sales_detail(load_sales_tables(spark, tiny_root)).collect())

    database = f"sales_{uuid.uuid4().hex[:8]}"
    for name in SALES_TABLES:
        read_table(spark, tiny_root, name).createOrReplaceTempView(name)
    assert rows_of(sales_detail(load_sales_tables(spark, "catalog:")).collect()) == expected

    # An in-memory embedded database: it lives inside this JVM and opens no port.
    url = f"jdbc:derby:memory:{database};create=true"
    for name in SALES_TABLES:
        _fits_derby(read_table(spark, tiny_root, name)).write.jdbc(url, f'"{name}"', mode="errorifexists")
    lines = read_jdbc_table(spark, url, "order_lines", "sales_order_detail_id", num_partitions=4)
    assert lines.rdd.getNumPartitions() == 4
    assert lines.count() == read_table(spark, tiny_root, "order_lines").count()
    assert rows_of(sales_detail(load_sales_tables(spark, url)).collect()) == expected
