"""Reading the input tables by name from a root.

A root is one of:

* a folder or Hadoop URI holding one Parquet dataset per table (`<root>/<name>.parquet`);
* `catalog:<database>`, for tables registered in the session's catalog;
* a `jdbc:` URL, for tables in a database, read in parallel range queries when a numeric
  partition column is known for the table.

Every job takes a root, so the same reports run over files, a metastore or a database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

APPRENTICE_TABLE = "apprentice_snapshot"
OBJECTS_TABLE = "bucket_objects"

SALES_TABLES = (
    "order_lines", "order_headers", "products", "product_subcategories", "product_categories",
    "sales_people", "employees", "persons", "territories", "country_regions",
)

CATALOG_PREFIX = "catalog:"
JDBC_PREFIX = "jdbc:"

# Numeric columns that split the large tables into range queries when read over JDBC.
JDBC_PARTITION_COLUMNS = {
    "order_lines": "sales_order_detail_id",
    "order_headers": "sales_order_id",
}


def is_file_root(root: str) -> bool:
    return not (root.startswith(CATALOG_PREFIX) or root.startswith(JDBC_PREFIX))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def quote_sql_name(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    num_partitions: int | None = None,
                    options: Mapping[str, str] | None = None) -> DataFrame:
    """Read one database table over JDBC.

    With a numeric `partition_column`, the column's bounds are fetched in one single-row query
    and the table is read as `num_partitions` range queries (default: the session's parallelism)
    in parallel tasks; rows outside the bounds still land in the first or last range. Without
    one, a single task reads the table.
    """
    def reader():
        r = spark.read.format("jdbc").option("url", url)
        for key, value in (options or {}).items():
            r = r.option(key, value)
        return r

    n = num_partitions or spark.sparkContext.defaultParallelism
    base = reader().option("dbtable", quote_sql_name(table))
    if not partition_column or n <= 1:
        return base.load()
    column = quote_sql_name(partition_column)
    bounds = (reader()
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {quote_sql_name(table)}")
              .load().select(F.col("lo").cast("long").alias("lo"), F.col("hi").cast("long").alias("hi"))
              .first())
    if bounds is None or bounds["lo"] is None or bounds["lo"] == bounds["hi"]:
        return base.load()
    return (base.option("partitionColumn", column)
            .option("lowerBound", str(bounds["lo"])).option("upperBound", str(bounds["hi"]))
            .option("numPartitions", str(n)).load())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan (into the
    Parquet reader, or into the database query for JDBC)."""
    if root.startswith(CATALOG_PREFIX):
        database = root[len(CATALOG_PREFIX):]
        return spark.table(f"{database}.{name}" if database else name)
    if root.startswith(JDBC_PREFIX):
        return read_jdbc_table(spark, root, name, JDBC_PARTITION_COLUMNS.get(name))
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
