"""The sales-line report maintained while order lines arrive.

order_lines is the stream; the other nine tables are read whole. Each micro-batch joins its
lines to the order and product chain (dropping what the report drops) and appends the enriched
lines, together with each touched order's partial total for the batch. The report is the
enriched lines joined to the sum of their order's partials, so every order a batch touches shows
its new total, however late a line arrived. Nothing is discarded for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlark.operators.joins import HOT_KEY_ROWS, hot_key_rows, join_keyed
from ledgerlark.plans.sales import (
    SALES_DETAIL_COLUMNS, SalesTables, lines_with_product, orders_with_salesperson,
)
from ledgerlark.streaming.batches import read_batches, table_arrivals, write_batch_once

LINE_COLUMNS = [c for c in SALES_DETAIL_COLUMNS if c != "sales_order_total"]


def start_sales_detail_stream(spark: SparkSession, tables: dict[str, DataFrame], source: str,
                              out: str, checkpoint: str, glob: str | None = None,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    schema = tables["order_lines"].schema
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(source)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        t = SalesTables({**tables, "order_lines": batch})
        kept = lines_with_product(t).join(orders_with_salesperson(t), "sales_order_id", "inner") \
            .select(*LINE_COLUMNS).persist()
        try:
            write_batch_once(kept, f"{out}/lines", batch_id)
            partials = kept.groupBy("sales_order_id").agg(F.sum("line_total").alias("partial_total"),
                                                          F.count("*").alias("partial_lines"))
            write_batch_once(partials, f"{out}/partials", batch_id)
        finally:
            kept.unpersist()

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


PARTIAL_SCHEMA = T.StructType([T.StructField("sales_order_id", T.LongType()),
                               T.StructField("partial_total", T.DecimalType(38, 6)),
                               T.StructField("partial_lines", T.LongType())])


def _sum_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("sales_order_id").agg(
        F.sum("partial_total").cast("decimal(38,6)").alias("partial_total"),
        F.sum("partial_lines").alias("partial_lines"))


def current_sales_detail(spark: SparkSession, out: str, line_schema: T.StructType,
                         hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The maintained report: enriched lines with their order's current total (orders with more
    than `hot_rows` lines join through a broadcast, as in the batch report)."""
    lines = read_batches(spark, f"{out}/lines", line_schema).drop("batch_id")
    totals = _sum_partials(read_batches(spark, f"{out}/partials", PARTIAL_SCHEMA)).select(
        "sales_order_id", F.col("partial_total").alias("sales_order_total"), F.col("partial_lines").alias("_n_lines"))
    hot = hot_key_rows(totals, "_n_lines", hot_rows)
    return join_keyed(lines, totals, "sales_order_id", hot, hot).select(*SALES_DETAIL_COLUMNS)


def enriched_line_schema(tables: dict[str, DataFrame]) -> T.StructType:
    t = SalesTables(tables)
    return lines_with_product(t).join(orders_with_salesperson(t), "sales_order_id", "inner") \
        .select(*LINE_COLUMNS).schema


def run_sales_detail_stream(spark: SparkSession, root: str) -> DataFrame:
    """Drain order_lines of `root` through the report stream in a fresh work folder."""
    from ledgerlark.session import shared_work_dir
    from ledgerlark.tables import SALES_TABLES, read_tables
    work = shared_work_dir(spark, "sales_detail_stream")
    tables = read_tables(spark, root, SALES_TABLES)
    source, glob = table_arrivals(spark, root, "order_lines")
    query = start_sales_detail_stream(spark, tables, source, f"{work}/out", f"{work}/checkpoint",
                                      glob=glob)
    query.awaitTermination()
    return current_sales_detail(spark, f"{work}/out", enriched_line_schema(tables))
