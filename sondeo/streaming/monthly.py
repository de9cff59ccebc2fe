"""Monthly revenue totals maintained from the revenue log read as a stream.

The aggregation state is one row per calendar month (it grows with the time
span, not with the data volume), so no watermark is set: a line that
arrives months late still updates its month, and nothing is dropped.  The
state lives in the checkpoint folder; a stopped job restarts from its last
committed micro-batch.  Each micro-batch writes the complete month table to
its own epoch folder, so a replayed batch rewrites the same folder
(idempotent), and readers take the newest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import month_label
from ..functions.numbers import clean_double


def monthly_totals(lines: DataFrame, date_col: str = "fecha", metric: str = "ingresos") -> DataFrame:
    """periodo ('YYYY-MM'), metric sum and line count of the rows with a date
    and a non-null, non-NaN metric (works on a stream or a table)."""
    v = clean_double(F.col(metric))
    valid = lines.where(F.col(date_col).isNotNull() & v.isNotNull())
    return valid.groupBy(month_label(F.col(date_col)).alias("periodo")).agg(
        F.sum(v).alias(metric), F.count(F.lit(1)).alias("lines"))


def run_monthly_stream(spark: SparkSession, source_dir: str, schema: T.StructType, checkpoint: str, output: str,
                       files_per_batch: int = 1) -> None:
    """Process every file now in ``source_dir`` (oldest first) and stop.

    Calling it again with the same ``checkpoint`` continues where the last
    run stopped; files already committed are not read again.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/epoch={epoch:012d}")

    query = (
        monthly_totals(stream).writeStream.outputMode("complete").foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """The month table of the newest committed epoch."""
    all_epochs = spark.read.parquet(output)
    newest = all_epochs.agg(F.max("epoch").alias("epoch"))
    return all_epochs.join(newest, "epoch").drop("epoch").orderBy("periodo")
