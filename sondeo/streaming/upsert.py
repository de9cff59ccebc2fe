"""Current-state table of revenue lines, merged by record_id.

Without a transactional table format, versions are folders: merging reads
the newest complete version, unions the incoming rows, keeps one row per
record_id and writes the next version.  A version counts only once Spark has
written its ``_SUCCESS`` marker, so a merge stopped half-way leaves the
previous version current and simply runs again.  Merging the same rows
again gives the same table (idempotent).

The winner per record_id is the latest ``cargado_en``; then the greater
``ingresos`` (nulls lowest); then a hash of the whole row, so the choice
does not depend on input order.  Rows are shuffled and sorted once, with only
the columns that are read later; record ids repeat only a few times, so no key
is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import clean_double

NAN_COLUMNS = ("ingresos", "margen_bruto", "riesgo_churn")


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name[2:]))
    return sorted(done)


def current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version, or None before the first merge."""
    v = _versions(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/v={v[-1]:06d}") if v else None


def latest_per_key(rows: DataFrame, key: str = "record_id", time_col: str = "cargado_en", tie: str = "ingresos") -> DataFrame:
    """One row per key: latest ``time_col``, then greatest ``tie`` (nulls
    lowest), then the greatest row hash."""
    newest = Window.partitionBy(key).orderBy(F.desc(time_col), F.desc(tie), F.desc("_hash"))
    marked = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    return marked.withColumn("_newer", F.lag(F.lit(True)).over(newest)).where("_newer IS NULL").drop("_hash", "_newer")


def clean_nan(rows: DataFrame) -> DataFrame:
    return rows.select(*[clean_double(F.col(c)).alias(c) if c in NAN_COLUMNS else F.col(c) for c in rows.columns])


def merge(spark: SparkSession, incoming: DataFrame, table_dir: str) -> DataFrame:
    """Merge ``incoming`` into the current-state table at ``table_dir`` and
    return the new current version."""
    versions = _versions(spark, table_dir)
    rows = clean_nan(incoming)
    base = current(spark, table_dir)
    if base is not None:
        rows = base.select(*rows.columns).unionByName(rows)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{table_dir}/v={nxt:06d}"
    latest_per_key(rows).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
