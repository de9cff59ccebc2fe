"""Column and table profiles, semantic types, top values and warnings.

Plan shape: distinct values are counted by unpivoting the table to one row
per column and value and aggregating (partial aggregation on the map side),
instead of one ``count_distinct`` per column (which would expand every row
once per column).  Numbers and dates, most of whose values may differ, are
unpivoted apart from text, as a column number and eight bytes a value.
Counts, numeric and date statistics come from a single-pass aggregate.  The
long ``(name, value, count)`` frame also yields the top values, where the
``row_number() <= k`` filter is planned with a partial per-partition group
limit before the shuffle, so a high-cardinality column never lands whole in
one task.  Column names come from the schema; no data row reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import clean_double, format_amount, pct
from ..functions.text import normal_name
from .stats import exact_median

ID_NAMES = ("id", "uid", "uuid", "record id", "row id", "user id", "customer id", "client id", "account id")

READABLE_TYPE = {
    "numerica": "numérica", "fecha": "fecha", "categorica": "categórica", "texto": "texto",
    "boolean": "booleano", "vacia": "vacía", "id": "id",
}


def is_id_like(name: str) -> bool:
    """An id-like column name: one of the usual id names, or ending in
    ' id' / '_id', or starting with 'id '."""
    n = normal_name(name)
    return n in ID_NAMES or n.endswith(" id") or n.endswith("_id") or n.startswith("id ")


def _kind(dt: T.DataType) -> str:
    if isinstance(dt, T.BooleanType):
        return "bool"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "date"
    if isinstance(dt, T.NumericType):
        return "num"
    return "text"


def _as_text(df: DataFrame, name: str) -> Column:
    """Value of a column as exact text, NaN as null."""
    c = F.col(name)
    dt = df.schema[name].dataType
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c.cast("string"))
    if isinstance(dt, T.DecimalType):
        return c.cast("double").cast("string")
    return c.cast("string")


def value_counts_long(df: DataFrame) -> DataFrame:
    """``(name, value, count)`` for every column and distinct non-null value."""
    cols = df.columns
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), _as_text(df, c).alias("value")) for c in cols
    ])).alias("p")).select("p.name", "p.value").where(F.col("value").isNotNull())
    return long.groupBy("name", "value").agg(F.count(F.lit(1)).alias("count"))


def distinct_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(name, n_unique)`` of number and date columns that have a value.

    Values are told apart by their 64-bit hash, which is a different one for
    every different value of up to eight bytes, so the counts are exact and a
    task keeps no text of the values that it has seen.
    """
    def key(c: str) -> Column:
        v = clean_double(F.col(c)) if isinstance(df.schema[c].dataType, T.FractionalType) else F.col(c)
        return F.when(v.isNotNull(), F.xxhash64(v))

    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), key(c).alias("key")) for i, c in enumerate(columns)]))
    seen = df.select(keys.alias("p")).select("p.*").where("key IS NOT NULL").distinct()
    names = F.array(*map(F.lit, columns))
    return seen.groupBy("column").agg(F.count("*").alias("n_unique")).select(F.get(names, F.col("column")).alias("name"), "n_unique")


def distinct_values(df: DataFrame, numbers: bool = True) -> DataFrame:
    """``(name, n_unique, avg_len)`` of the columns that have a value; those of
    numbers and dates only if asked for, and without a length."""
    worded = [f.name for f in df.schema.fields if _kind(f.dataType) in ("text", "bool")]
    counted = [f.name for f in df.schema.fields if f.name not in worded]
    per = df.sparkSession.createDataFrame([], "name string, n_unique long, avg_len double")
    if worded:
        per = value_counts_long(df.select(*worded)).groupBy("name").agg(
            F.count(F.lit(1)).alias("n_unique"), (F.sum(F.char_length("value") * F.col("count")) / F.sum("count")).alias("avg_len"))
    if counted and numbers:
        per = per.unionByName(distinct_numbers(df, counted), allowMissingColumns=True)
    return per


def column_types(df: DataFrame, numbers: bool = False) -> DataFrame:
    """The columns of ``column_profile`` without its statistics, for all that
    needs only types and missing values.

    The type of a number or date column follows from the schema, so its
    different values are counted only with ``numbers``; else its n_unique is null.
    """
    fields = df.schema.fields
    filled = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.count(clean_double(F.col(f.name)) if _kind(f.dataType) == "num" else F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    st = filled.select("rows", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("name"), F.lit(_kind(f.dataType)).alias("kind"),
                 F.lit(is_id_like(f.name)).alias("id_like"), F.col(f"_nn{i}").alias("nonnull")) for i, f in enumerate(fields)])).alias("c"))
    st = st.select("rows", "c.*").join(distinct_values(df, numbers), "name", "left")
    known = F.lit(numbers) | F.col("kind").isin("text", "bool")
    return _with_types(st.withColumn("n_unique", F.when(known, F.coalesce("n_unique", F.lit(0))))).select(
        "ordinal", "name", "semantic_type", "role", "missing", "missing_pct", "n_unique", "nonnull", "rows", "avg_len")


def column_stats(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, kind, rows, nonnull, n_unique,
    avg_len (of text) and the numeric/date statistics over non-null values."""
    spark = df.sparkSession
    fields = df.schema.fields
    meta = spark.createDataFrame(
        [(i + 1, f.name, _kind(f.dataType), is_id_like(f.name)) for i, f in enumerate(fields)],
        "ordinal int, name string, kind string, id_like boolean",
    )
    per = distinct_values(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        k = _kind(f.dataType)
        c = F.col(f.name)
        v = clean_double(c) if k == "num" else c
        aggs.append(F.count(v).alias(f"_nn{i}"))
        if k == "num":
            aggs += [F.min(v).alias(f"_mn{i}"), F.max(v).alias(f"_mx{i}"), F.avg(v).alias(f"_av{i}"),
                     F.sum(v).alias(f"_sm{i}")]
        elif k == "date":
            v = c.cast("timestamp_ntz")
            aggs += [F.min(v).alias(f"_dn{i}"), F.max(v).alias(f"_dx{i}")]
    wide = df.agg(*aggs)
    null_d, null_t = F.lit(None).cast("double"), F.lit(None).cast("timestamp_ntz")
    structs = []
    for i, f in enumerate(fields):
        k = _kind(f.dataType)
        num = k == "num"
        dat = k == "date"
        structs.append(F.struct(
            F.lit(f.name).alias("name"), F.col(f"_nn{i}").alias("nonnull"),
            F.col(f"_mn{i}").alias("min_value") if num else null_d.alias("min_value"),
            F.col(f"_mx{i}").alias("max_value") if num else null_d.alias("max_value"),
            F.col(f"_av{i}").alias("mean") if num else null_d.alias("mean"),
            F.col(f"_sm{i}").alias("sum") if num else null_d.alias("sum"),
            F.col(f"_dn{i}").alias("min_date") if dat else null_t.alias("min_date"),
            F.col(f"_dx{i}").alias("max_date") if dat else null_t.alias("max_date"),
        ))
    stats = wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*structs)).alias("s")).select("rows", "s.*")
    numeric = [f.name for f in fields if _kind(f.dataType) == "num"]
    if numeric:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("name"), F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias("v"))
            for c in numeric])).alias("p")).select("p.*")
        medians = exact_median(long, "v", groups=["name"])
    else:
        medians = spark.createDataFrame([], "name string, median double")
    return (
        meta.join(F.broadcast(stats), "name")
        .join(per, "name", "left")
        .join(medians, "name", "left")
        .select(
            "ordinal", "name", "kind", "id_like", "rows",
            "nonnull", F.coalesce("n_unique", F.lit(0)).alias("n_unique"), "avg_len",
            "min_value", "max_value", "mean", "median", "sum", "min_date", "max_date",
        )
    )


def numeric_role_columns(df: DataFrame) -> list[str]:
    """Columns with the numeric role, in column order.  For a numeric column
    the semantic type depends only on its name (id-like or not), so the
    schema answers this without reading data."""
    return [f.name for f in df.schema.fields if _kind(f.dataType) == "num" and not is_id_like(f.name)]


def semantic_type_expr(kind: Column, id_like: Column, nonnull: Column, distinct: Column, avg_len: Column) -> Column:
    """The semantic type rules, first match wins."""
    return (
        F.when(kind == "bool", F.lit("boolean"))
        .when(kind == "date", F.lit("fecha"))
        .when(kind == "num", F.when(id_like, F.lit("id")).otherwise(F.lit("numerica")))
        .when(nonnull == 0, F.lit("vacia"))
        .when(distinct <= 2, F.lit("boolean"))
        .when((distinct / nonnull <= 0.25) | (distinct <= 30), F.lit("categorica"))
        .when(avg_len > 55, F.lit("texto"))
        .when(distinct <= 100, F.lit("categorica"))
        .otherwise(F.lit("texto"))
    )


def role_expr(semantic: Column) -> Column:
    return (
        F.when(semantic == "numerica", F.lit("numeric")).when(semantic == "fecha", F.lit("date"))
        .when(semantic.isin("categorica", "boolean"), F.lit("categorical")).when(semantic == "texto", F.lit("text"))
    )


def _with_types(st: DataFrame) -> DataFrame:
    """Add semantic type, role and missing values."""
    sem = semantic_type_expr(F.col("kind"), F.col("id_like"), F.col("nonnull"), F.col("n_unique"), F.col("avg_len"))
    missing = F.col("rows") - F.col("nonnull")
    return st.withColumn("semantic_type", sem).withColumn("role", role_expr(F.col("semantic_type"))).withColumn(
        "missing", missing).withColumn("missing_pct", pct(missing, F.col("rows")))


def column_profile(df: DataFrame) -> DataFrame:
    """Full column profile with semantic type and role (see module doc)."""
    st = _with_types(column_stats(df))
    is_num = F.col("semantic_type") == "numerica"
    is_date = F.col("semantic_type") == "fecha"
    return st.select(
        "ordinal", "name", "semantic_type", "role", "missing", "missing_pct", "n_unique", "nonnull", "rows", "avg_len",
        *[F.when(is_num, F.col(c)).alias(c) for c in ("min_value", "max_value", "mean", "median", "sum")],
        *[F.when(is_date, F.col(c)).alias(c) for c in ("min_date", "max_date")],
    )


def semantic_types(profile: DataFrame) -> DataFrame:
    return profile.select("ordinal", "name", "semantic_type", "role")


def _names_with_role(role: str) -> Column:
    picked = F.filter(F.col("_cols"), lambda s: s["role"] == role)
    return F.transform(picked, lambda s: s["name"])


def table_profile(profile: DataFrame) -> DataFrame:
    """One row: rows, columns, missing cells and percentage, and the names of
    the columns of each role in column order."""
    agg = profile.agg(
        F.max("rows").alias("rows"), F.count(F.lit(1)).cast("int").alias("columns_count"),
        F.sum("missing").alias("missing_cells"),
        F.array_sort(F.collect_list(F.struct("ordinal", "name", "role"))).alias("_cols"),
    )
    return agg.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "columns_count",
        F.coalesce(F.col("missing_cells"), F.lit(0)).cast("long").alias("missing_cells"),
        pct(F.col("missing_cells"), F.col("rows") * F.col("columns_count")).alias("missing_pct"),
        _names_with_role("numeric").alias("numeric_columns"), _names_with_role("date").alias("date_columns"),
        _names_with_role("categorical").alias("categorical_columns"), _names_with_role("text").alias("text_columns"),
    )


def top_values(df: DataFrame, profile: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` most frequent values (ties by value, binary order) of every
    categorica, boolean, texto or id column with their share of all rows."""
    wanted = profile.where(F.col("semantic_type").isin("categorica", "boolean", "texto", "id")).select("name", "rows")
    listed = [f.name for f in df.schema.fields if _kind(f.dataType) in ("text", "bool") or _kind(f.dataType) == "num" and is_id_like(f.name)]
    vc = value_counts_long(df.select(*(listed or df.columns))).join(F.broadcast(wanted), "name")
    w = Window.partitionBy("name").orderBy(F.col("count").desc(), F.col("value"))
    ranked = vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("name", F.col("rank").cast("int").alias("rank"), "value", "count", pct(F.col("count"), F.col("rows")).alias("share"))


def missing_report(profile: DataFrame) -> DataFrame:
    """Columns with missing cells, worst first (ties by column order)."""
    m = profile.where(F.col("missing") > 0)
    w = Window.orderBy(F.col("missing").desc(), F.col("ordinal"))
    return m.select(F.row_number().over(w).cast("int").alias("position"), "name", "missing", "missing_pct")


def quality_warnings(table: DataFrame, large_rows: int = 10000) -> DataFrame:
    """Data-quality warnings of a table profile as (code, value, pct) rows."""
    t = table
    items = F.array(
        F.when(F.col("missing_cells") > 0, F.struct(F.lit("missing_cells").alias("code"), F.col("missing_cells").cast("long").alias("value"), F.col("missing_pct").alias("pct"))),
        F.when(F.size("numeric_columns") == 0, F.struct(F.lit("no_numeric").alias("code"), F.lit(None).cast("long").alias("value"), F.lit(None).cast("double").alias("pct"))),
        F.when(F.size("date_columns") == 0, F.struct(F.lit("no_date").alias("code"), F.lit(None).cast("long").alias("value"), F.lit(None).cast("double").alias("pct"))),
        F.when(F.col("rows") > large_rows, F.struct(F.lit("large_table").alias("code"), F.col("rows").cast("long").alias("value"), F.lit(None).cast("double").alias("pct"))),
    )
    return t.select(F.explode(F.filter(items, lambda x: x.isNotNull())).alias("w")).select("w.code", "w.value", "w.pct")


def readable_type(semantic_type: Column) -> Column:
    """A semantic type in the words shown to users."""
    words = F.create_map(*[F.lit(x) for kv in READABLE_TYPE.items() for x in kv])
    return F.coalesce(F.element_at(words, semantic_type), semantic_type)


def column_map(profile: DataFrame) -> DataFrame:
    """The column map answer: readable type, distinct values, missing share and,
    for numeric columns, readable sum and mean."""
    tipo = readable_type(F.col("semantic_type"))
    is_num = F.col("semantic_type") == "numerica"
    return profile.select(
        F.col("name").alias("columna"), tipo.alias("tipo"), F.col("n_unique").alias("unicos"), F.col("missing_pct").alias("vacios_pct"),
        F.when(is_num, format_amount(F.col("sum"))).otherwise(F.lit("")).alias("suma"),
        F.when(is_num, format_amount(F.col("mean"))).otherwise(F.lit("")).alias("promedio"),
    )


def approx_column_profile(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact missing counts and HyperLogLog distinct estimates of every
    column in one pass without a shuffle of values.

    The sketches (2^lg_k buckets, about 0.8 % relative standard error at
    lg_k = 14, exact-ish while small) are merged across partitions, so the
    cost is one scan plus one tiny merge whatever the table size."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        v = _as_text(df, c)
        aggs += [F.count(v).alias(f"_nn{i}"), F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), (F.col("_rows") - F.col(f"_nn{i}")).cast("long").alias("missing"),
                 F.col(f"_d{i}").cast("long").alias("n_unique_approx"))
        for i, c in enumerate(df.columns)
    ])).alias("s")).select("s.*")
