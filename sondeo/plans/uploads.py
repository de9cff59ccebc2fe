"""Jobs over uploaded files: decoding, CSV splitting and typing, document
profiles and questions about documents, and the per-file upload analysis.

All files are processed together in long form (one row per CSV cell or per
document line); a file is never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.phrases import counted, slug
from ..functions.text import WS_RUN, clip_text
from ..operators import cells as cellops
from ..operators.many_tables import answer_questions
from ..operators.profile import readable_type
from ..sources import uploads as up
from ..sources.tables import materialize, new_output_dir, read_table

DOCUMENT_KINDS = ["txt", "md", "json"]


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "uploads")


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return up.decode_uploads(uploads(spark, tables_dir))


def decode_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload decoded to text with the encoding fallback."""
    return decoded(spark, tables_dir).select("file_id", "encoding", "utf_8_bom", "text")


def csv_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decoded(spark, tables_dir).where(F.lower(F.col("file_name")).endswith(".csv"))
    return d.join(up.delimiter_per_file(d.select("file_id", "text")), "file_id")


def csv_delimiter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field delimiter of every CSV upload."""
    return csv_texts(spark, tables_dir).select("file_id", "delimiter")


def csv_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return up.csv_fields(csv_texts(spark, tables_dir).select("file_id", "text", "delimiter"))


def csv_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names and data cells of every CSV upload in long form."""
    return up.csv_cells(csv_fields(spark, tables_dir))


def json_uploads_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON uploads re-emitted with 2-space indentation (raw text when invalid)."""
    d = decoded(spark, tables_dir).where(F.lower(F.col("file_name")).endswith(".json"))
    r = d.select("file_id", up.reindent_json_udf(F.col("text")).alias("r"))
    return r.select("file_id", F.col("r.valid").alias("valid"), F.col("r.text").alias("text"))


# ------------------------------------------------------------------ CSV tables

def column_names(cells: DataFrame) -> DataFrame:
    """Printable unique names of the columns that hold any value.

    Kept columns are numbered 1.. in order; a blank or 'Unnamed: n' header
    becomes 'Columna i'; the k-th repeat of a name gets ' k'."""
    has_value = cells.groupBy("file_id", "col_no").agg(F.max("header").alias("raw_name"), F.count("value").alias("_vals"))
    kept = has_value.where(F.col("_vals") > 0)
    kept = kept.withColumn("i", F.row_number().over(Window.partitionBy("file_id").orderBy("col_no")))
    trimmed = F.trim(F.regexp_replace(F.coalesce(F.col("raw_name"), F.lit("")), "^" + WS_RUN + "|" + WS_RUN + "$", ""))
    base = F.when((trimmed == "") | F.lower(trimmed).startswith("unnamed:"), F.concat(F.lit("Columna "), F.col("i").cast("string"))).otherwise(trimmed)
    kept = kept.withColumn("_base", base)
    k = F.row_number().over(Window.partitionBy("file_id", "_base").orderBy("i"))
    named = kept.withColumn("_k", k).withColumn(
        "name", F.when(F.col("_k") == 1, F.col("_base")).otherwise(F.concat(F.col("_base"), F.lit(" "), F.col("_k").cast("string"))))
    return named.select("file_id", F.col("i").cast("int").alias("col_no"), F.col("col_no").alias("position"), "raw_name", "name")


def clean_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printable, unique names of every CSV upload's columns."""
    return column_names(csv_cells(spark, tables_dir))


def _splittable(fields: DataFrame) -> DataFrame:
    """Per CSV file: data rows, and whether it splits into a table (a header
    and no record wider than the header)."""
    widths = fields.groupBy("file_id", "record").agg(F.max("col_no").alias("_w"))
    per = widths.groupBy("file_id").agg(
        F.max(F.when(F.col("record") == 0, F.col("_w"))).alias("_hw"), F.max("_w").alias("_mw"),
        F.count_if(F.col("record") > 0).alias("rows"),
    )
    return per.select("file_id", "rows", ((F.col("_hw").isNotNull()) & (F.col("_mw") <= F.col("_hw")) & (F.col("rows") > 0)).alias("splits"))


def mode_gate(t: DataFrame) -> DataFrame:
    """Dataset or document, with the reason, from a table profile."""
    usable = F.col("numeric") + F.col("dates") + F.col("categorical") + F.col("text")
    reason = (
        F.when((F.col("rows") < 2) | (F.col("columns_count") < 2), F.lit("few_rows_or_columns"))
        .when(usable < 2, F.lit("few_usable_columns"))
        .when((F.col("numeric") == 0) & (F.col("dates") == 0) & (F.col("categorical") <= 1), F.lit("no_metric_date_dimension"))
        .otherwise(F.lit("ok"))
    )
    return t.withColumn("reason", reason).withColumn("mode", F.when(F.col("reason") == "ok", F.lit("dataset")).otherwise(F.lit("document")))


def csv_table_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table profile of every CSV upload (rows 0 when it does not split)."""
    return analyse_uploads_parts(spark, tables_dir)["tables"]


def file_mode_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset or document for every CSV upload."""
    return csv_table_profiles(spark, tables_dir).select("file_id", "mode", "reason")


def structure_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business table or document-like, for every CSV upload that splits."""
    t = csv_table_profiles(spark, tables_dir).where(F.col("splits"))
    tabular = (F.col("rows") >= 5) & (F.col("columns_count") >= 3) & (F.col("numeric") + F.col("dates") + F.col("categorical") >= 2)
    return t.select("file_id", "numeric", "dates", "categorical", "text", tabular.alias("tabular"),
                    F.when(tabular, F.lit("dataset tabular de negocio")).otherwise(F.lit("archivo documental o mixto")).alias("classification"))


# ------------------------------------------------------------------ documents

def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded(spark, tables_dir).where(F.col("kind").isin(*DOCUMENT_KINDS))


def nonblank_lines(text: F.Column) -> F.Column:
    return F.size(F.filter(up.split_lines(text), lambda line: F.regexp_replace(line, WS_RUN, "") != ""))


def document_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a preview of every text document."""
    d = documents(spark, tables_dir).withColumn("_lines", up.split_lines(F.col("text")))
    nonblank = F.filter(F.col("_lines"), lambda line: F.regexp_replace(line, WS_RUN, "") != "")
    preview = F.transform(F.slice(nonblank, 1, 12), lambda line: F.substring(up.strip_ws(line), 1, 300))
    return d.select(
        "file_id", F.size(nonblank).cast("long").alias("lines"), F.size(F.array_distinct("_lines")).cast("long").alias("distinct_lines"),
        F.char_length("text").cast("long").alias("chars"), preview.alias("preview"),
    )


def context_clip(spark: SparkSession, tables_dir: str, n: int = 28000) -> DataFrame:
    """Each text document cut to the context size document answers read."""
    d = documents(spark, tables_dir)
    cleaned = F.trim(F.regexp_replace(F.col("text"), WS_RUN, " "))
    ctx = clip_text(F.col("text"), n)
    return d.select(
        "file_id", ctx.alias("context"), F.char_length(ctx).cast("long").alias("chars"),
        (F.char_length(cleaned) > n).alias("clipped"), (cleaned == "").alias("empty"),
    )


def document_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching lines of the asked document for every document question."""
    asked = read_table(spark, tables_dir, "questions").where(F.col("file_id").isNotNull())
    return line_snippets(asked.select("question_id", "file_id", "text"), documents(spark, tables_dir))


def line_snippets(questions: DataFrame, docs: DataFrame, most: int = 5) -> DataFrame:
    """The first ``most`` lines of a document that hold a word of the question.

    Each document is read once, for all the words that any question asks of
    it, and gives an index from these words to the first lines that hold them;
    questions meet only the index.  Without a match, the document's first
    three longer lines answer.
    """
    words = F.transform(F.filter(F.split(up.strip_ws(F.col("text")), WS_RUN), lambda w: F.char_length(w) > 3), F.lower)
    asked = questions.select("question_id", "file_id", F.array_distinct(words).alias("words"))
    terms = asked.select("question_id", "file_id", F.explode("words").alias("word"))
    wanted = asked.select("file_id", F.explode_outer("words").alias("word")).groupBy("file_id").agg(F.collect_set("word").alias("wanted"))
    read = docs.join(wanted, "file_id").select("file_id", "wanted", F.transform(up.split_lines(F.col("text")), up.strip_ws).alias("lines"))

    lines = read.select("file_id", "wanted", F.posexplode("lines").alias("at", "line")).where(F.char_length("line") >= 20)
    lowered = lines.withColumn("lowered", F.lower("line"))
    held = lowered.select("file_id", "at", "line", F.explode(F.filter("wanted", lambda w: F.contains("lowered", w))).alias("word"))
    order = F.row_number().over(Window.partitionBy("file_id", "word").orderBy("at"))
    index = held.withColumn("place", order).where(F.col("place") <= most).select("file_id", "word", F.struct("at", clip_text(F.col("line"), 260).alias("text")).alias("line"))
    found = terms.join(index, ["file_id", "word"]).groupBy("question_id").agg(F.sort_array(F.collect_set("line")).alias("found"))

    spare = read.select("file_id", F.slice(F.filter("lines", lambda line: F.char_length(line) > 30), 1, 3).alias("spare")).select(
        "file_id", F.transform("spare", lambda line: clip_text(line, 260)).alias("spare"))
    answers = asked.select("question_id", "file_id").join(found, "question_id", "left").join(spare, "file_id")
    matched = F.col("found").isNotNull()
    shown = F.when(matched, F.slice("found.text", 1, most)).otherwise(F.col("spare"))
    return answers.select("question_id", "file_id", F.posexplode(shown).alias("at", "snippet"), matched.alias("matched")).select(
        "question_id", "file_id", (F.col("at") + 1).cast("int").alias("snippet_no"), "snippet", "matched")


# ------------------------------------------------------------------ per-file analysis

def analyse_uploads(spark: SparkSession, tables_dir: str, source: DataFrame | None = None) -> DataFrame:
    """What every upload became: kind, encoding, delimiter, mode and shape.

    ``source`` replaces the uploads table (e.g. one micro-batch of a stream).
    """
    return analyse_uploads_full(spark, tables_dir, source)[0]


def analyse_uploads_full(spark: SparkSession, tables_dir: str, source: DataFrame | None = None
                         ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(report, typed cells, column profiles) of every upload."""
    parts = analyse_uploads_parts(spark, tables_dir, source)
    return parts["report"], parts["typed"], parts["profiled"]


def analyse_uploads_parts(spark: SparkSession, tables_dir: str, source: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every stage of the upload analysis: report, typed cells, column
    profiles and per-CSV table profiles with the dataset/document gate."""
    raw = source if source is not None else uploads(spark, tables_dir)
    dec = materialize(up.decode_uploads(raw))
    csv = dec.where(F.col("kind") == "csv")
    csv = csv.join(materialize(up.delimiter_per_file(csv.select("file_id", "text"))), "file_id")
    fields = materialize(up.csv_fields(csv.select("file_id", "text", "delimiter")))
    shape = csv.select("file_id").join(_splittable(fields), "file_id", "left").na.fill({"rows": 0, "splits": False})
    cells = up.csv_cells(fields).join(shape.where("splits").select("file_id"), "file_id", "left_semi")
    names = column_names(cells)
    named = cells.join(names.select("file_id", F.col("position").alias("col_no"), F.col("col_no").alias("_i"), "name"), ["file_id", "col_no"])
    named = named.select("file_id", F.col("_i").alias("col_no"), "name", "row_no", "value")
    cols, typed = cellops.type_columns(named, ["file_id"])
    typed = materialize(typed)
    profiled = materialize(cellops.profile_columns(cols, typed, ["file_id"]))
    tp = mode_gate(cellops.table_profiles(profiled, shape.select("file_id", F.when(F.col("splits"), F.col("rows")).otherwise(F.lit(0)).alias("rows")), ["file_id"]))
    tp = materialize(tp.join(shape.select("file_id", "splits"), "file_id"))
    tables = csv.select("file_id", "delimiter").join(shape, "file_id").join(tp.drop("rows", "text", "splits"), "file_id", "left")
    as_table = F.col("splits") & F.col("mode").isNotNull()
    out = dec.join(tables, "file_id", "left").select(
        "file_id", "kind", "encoding", "text", as_table.alias("_t"), "delimiter", "mode", "rows", "columns_count", "numeric", "dates",
    )
    report = out.select(
        "file_id", "kind", "encoding",
        F.when(F.col("_t"), F.col("delimiter")).alias("delimiter"),
        F.when(F.col("_t"), F.col("mode")).otherwise(F.lit("document")).alias("mode"),
        F.when(F.col("_t"), F.col("rows")).otherwise(nonblank_lines(F.col("text"))).cast("long").alias("rows"),
        F.when(F.col("_t"), F.col("columns_count")).otherwise(F.lit(1)).cast("int").alias("columns_count"),
        F.when(F.col("_t"), F.col("numeric")).otherwise(F.lit(0)).cast("int").alias("numeric_columns"),
        F.when(F.col("_t"), F.col("dates")).otherwise(F.lit(0)).cast("int").alias("date_columns"),
    )
    return {"report": report, "typed": typed, "profiled": profiled, "tables": tp}


def upload_question_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every question about an uploaded CSV dataset, answered from that file's own columns."""
    return answer_upload_questions(read_table(spark, tables_dir, "upload_questions"), analyse_uploads_parts(spark, tables_dir))


def answer_upload_questions(questions: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """Answers from the stages of :func:`analyse_uploads_parts`; files read as documents have none."""
    tables = parts["tables"].where("mode = 'dataset'").select("file_id", "rows")
    return answer_questions(questions, parts["typed"], parts["profiled"].join(tables, "file_id"), "file_id")


def field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that recur across the uploaded datasets, under which names and types."""
    return catalogue_fields(analyse_uploads_parts(spark, tables_dir))


def catalogue_fields(parts: dict[str, DataFrame]) -> DataFrame:
    """One row for each field, from the stages of :func:`analyse_uploads_parts`.

    Columns whose names differ only in case, accents or punctuation are one
    field.  Cells are counted by column first, so a field that every file has
    meets one row for each column, not each cell.
    """
    filled = parts["typed"].groupBy("file_id", "col_no").agg(F.count("value").alias("filled"))
    datasets = parts["tables"].where("mode = 'dataset'").select("file_id")
    columns = parts["profiled"].join(datasets, "file_id", "left_semi").join(filled, ["file_id", "col_no"]).select(
        slug(F.col("name")).alias("campo"), "file_id", "name", "filled", readable_type(F.col("semantic_type")).alias("tipo"))
    by_type = columns.groupBy("campo", "tipo").agg(
        F.count("*").alias("n"), F.sum("filled").alias("filled"), F.collect_set("name").alias("names"))
    files = columns.groupBy("campo").agg(F.count_distinct("file_id").alias("archivos"))
    told = F.struct((-F.col("n")).alias("order"), "tipo", F.concat("tipo", F.lit(": "), counted(F.col("n"), "columna", "columnas")).alias("text"))
    fields = by_type.groupBy("campo").agg(
        F.sum("n").alias("columnas"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("nombres"),
        F.sum("filled").alias("valores"), F.array_sort(F.collect_list(told)).alias("told"))
    return fields.join(files, "campo").select(
        "campo", "archivos", "columnas", "nombres", "valores", F.col("told.text").alias("tipos"), (F.size("told") > 1).alias("conflicto"))


def upload_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every upload became.

    Also writes, to a folder of its own under the shared folder, this report,
    each dataset file's typed cells with their column names (partitioned by
    file), and the column and table profiles.
    """
    base = new_output_dir(spark, "upload_analysis")
    parts = analyse_uploads_parts(spark, tables_dir)
    parts["report"].write.parquet(f"{base}/report")
    saved = spark.read.parquet(f"{base}/report")
    names = parts["profiled"].join(saved.where("mode = 'dataset'"), "file_id", "left_semi").select("file_id", "col_no", "name")
    # The hint gives each file few output files, yet splits one that holds much of all cells.
    parts["typed"].join(names, ["file_id", "col_no"]).hint("rebalance", "file_id").write.partitionBy("file_id").parquet(f"{base}/typed")
    parts["profiled"].write.parquet(f"{base}/column_profiles")
    parts["tables"].write.parquet(f"{base}/table_profiles")
    return saved
