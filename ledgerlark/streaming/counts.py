"""Running counts and totals kept current while rows arrive.

Both jobs are streaming aggregations in update mode: Spark keeps the running values in its
state store (inside the checkpoint), and each micro-batch emits only the keys it changed, which
are appended as that batch's folder. Reading the latest row per key gives the current table.
No watermark is set, so late rows always count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlark.streaming.batches import current_values, table_arrivals, write_batch_once


def _start(spark: SparkSession, schema: T.StructType, source: str, aggregated, out: str,
           checkpoint: str, glob: str | None, max_files_per_trigger: int | None,
           available_now: bool) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    result = aggregated(reader.parquet(source))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not write_batch_once(batch, out, batch_id):
            # A batch replayed after a stop is written already, but the running values still need its rows.
            batch.write.format("noop").mode("overwrite").save()

    writer = (result.writeStream.outputMode("update")
              .foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def fiscal_year_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("fiscal_year").agg(F.count("*").alias("n"))


def start_trend_counts_stream(spark: SparkSession, schema: T.StructType, source: str, out: str,
                              checkpoint: str, glob: str | None = None,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Row count per fiscal-year date (NULL included) over snapshot rows as they arrive."""
    return _start(spark, schema, source, fiscal_year_counts, out, checkpoint, glob,
                  max_files_per_trigger, available_now)


TREND_SCHEMA = T.StructType([T.StructField("fiscal_year", T.DateType()), T.StructField("n", T.LongType())])


def current_trend_counts(spark: SparkSession, out: str) -> DataFrame:
    return current_values(spark, out, TREND_SCHEMA, ["fiscal_year"], ["n"])


def order_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("sales_order_id").agg(F.count("*").alias("n_lines"),
                                               F.sum("line_total").alias("order_total"))


def start_order_totals_stream(spark: SparkSession, schema: T.StructType, source: str, out: str,
                              checkpoint: str, glob: str | None = None,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Line count and exact total per order over order lines as they arrive, late ones included."""
    return _start(spark, schema, source, order_totals, out, checkpoint, glob,
                  max_files_per_trigger, available_now)


ORDER_TOTALS_SCHEMA = T.StructType([
    T.StructField("sales_order_id", T.LongType()), T.StructField("n_lines", T.LongType()),
    T.StructField("order_total", T.DecimalType(38, 6)),
])


def current_order_totals(spark: SparkSession, out: str) -> DataFrame:
    return current_values(spark, out, ORDER_TOTALS_SCHEMA, ["sales_order_id"], ["n_lines", "order_total"])


def run_trend_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Drain the apprentice snapshot of `root` through the count stream in a fresh work folder."""
    from ledgerlark.session import shared_work_dir
    from ledgerlark.tables import read_table
    work = shared_work_dir(spark, "trend_counts_stream")
    schema = read_table(spark, root, "apprentice_snapshot").schema
    source, glob = table_arrivals(spark, root, "apprentice_snapshot")
    query = start_trend_counts_stream(spark, schema, source, f"{work}/out", f"{work}/checkpoint",
                                      glob=glob)
    query.awaitTermination()
    return current_trend_counts(spark, f"{work}/out")


def run_order_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    from ledgerlark.session import shared_work_dir
    from ledgerlark.tables import read_table
    work = shared_work_dir(spark, "order_totals_stream")
    schema = read_table(spark, root, "order_lines").schema
    source, glob = table_arrivals(spark, root, "order_lines")
    query = start_order_totals_stream(spark, schema, source, f"{work}/out", f"{work}/checkpoint",
                                      glob=glob)
    query.awaitTermination()
    return current_order_totals(spark, f"{work}/out")
