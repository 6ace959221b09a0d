"""Raw monthly CSV delivery files, one row per physical line, into typed flight rows.

Each file's line 0 is its header; fields bind by header name, so files with
different column orders or extra columns load into one typed table. Lines
are split by standard CSV rules (double quotes; a doubled quote inside a
quoted field) with one JVM regular expression, so parsing stays inside
whole-stage code generation. Every non-skipped line ends either as a typed
row or as a quarantined line with a reason:

* ``field_count``: the CSV field count differs from the header's (or the
  file has no header line);
* ``bad_date``: ``FL_DATE`` is not a ``yyyy-MM-dd`` date;
* ``bad_number``: a non-empty numeric field does not parse (e.g. ``NA``).

Skipped: line 0, blank lines and lines equal to their file's header.

Lines are matched to their file's header by a join on ``FILE_NAME``. The
header table has one row per file; it is broadcast when a bounded count
proves it small, and otherwise joined with the header rows replicated over a
salt, so one very large file is spread over many tasks instead of one.

``load_delivery_files`` is the resumable job: it skips files already
committed in its manifest, writes the new typed rows and quarantined lines
under a fresh load id, and commits by appending the loaded file names to
the manifest last. Readers only see committed loads, so a stop at any point
neither loses a file nor loads one twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.joins import fits_broadcast

# Quote-aware CSV field: a closed quoted field, an unterminated quoted field
# running to the end of the line, or an unquoted run without commas. The
# look-behind anchors every field at the line start or just after a comma. The
# possessive repeats never backtrack, so a field of any length needs no stack.
CSV_FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|"[^"]*+(?:""[^"]*+)*+$|[^,]*)'

# Numbers as the feed writes them; a cast alone would also take 1d or 0x1p3.
NUMBER_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"

# Typed output of a delivery line: (column, type).
DELIVERY_FIELDS = (
    ("FL_DATE", "date"),
    ("AIRLINE", "string"),
    ("AIRLINE_CODE", "string"),
    ("FL_NUMBER", "int"),
    ("ORIGIN", "string"),
    ("DEST", "string"),
    ("CRS_DEP_TIME", "int"),
    ("CRS_ARR_TIME", "int"),
    ("CRS_ELAPSED_TIME", "double"),
    ("DISTANCE", "double"),
    ("CANCELLED", "double"),
    ("DIVERTED", "double"),
    ("ARR_DELAY", "double"),
)

DELIVERY_SCHEMA = T.StructType(
    [T.StructField("FILE_NAME", T.StringType()), T.StructField("LINE_NO", T.LongType())]
    + [
        T.StructField(n, {"date": T.DateType(), "string": T.StringType(), "int": T.IntegerType(),
                          "double": T.DoubleType()}[t])
        for n, t in DELIVERY_FIELDS
    ]
)

QUARANTINE_COLUMNS = ("FILE_NAME", "LINE_NO", "LINE", "reason")


def split_csv_line(line: Column) -> Column:
    """Array of a CSV line's fields, outer quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(line, F.lit(CSV_FIELD_PATTERN), F.lit(1))
    return F.transform(raw, _unquote)


def _unquote(x: Column) -> Column:
    n = F.length(x)
    closed = x.startswith('"') & x.endswith('"') & (n >= 2)
    return (
        F.when(closed, F.replace(x.substr(F.lit(2), n - 2), F.lit('""'), F.lit('"')))
        .when(x.startswith('"'), F.replace(x.substr(F.lit(2), n - 1), F.lit('""'), F.lit('"')))
        .otherwise(x)
    )


def _typed(value: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    if dtype == "string":
        return value
    return F.when(value.rlike(NUMBER_PATTERN), value.try_cast(dtype))


def _header_table(lines: DataFrame) -> DataFrame:
    """One row per file: its header line, field count and the 1-based position of each output field.

    The header is split once per file here, so each body line only has to
    split itself and pick fields by position.
    """
    names = split_csv_line(F.col("LINE"))
    return lines.filter(F.col("LINE_NO") == 0).select(
        "FILE_NAME",
        F.col("LINE").alias("_header"),
        F.size(names).alias("_ncols"),
        *[F.array_position(names, F.lit(n)).cast("int").alias(f"_pos_{n}") for n, _ in DELIVERY_FIELDS],
    )


def _with_headers(lines: DataFrame, max_broadcast_files: int, salt_buckets: int) -> DataFrame:
    """Body lines joined to their file's header row.

    The header table is broadcast when a bounded count proves it small;
    otherwise it is replicated over ``salt_buckets`` salts and joined on
    (file, salt), so a file holding most of the lines still spreads over many
    tasks.
    """
    headers = _header_table(lines)
    body = lines.filter(F.col("LINE_NO") != 0)
    if fits_broadcast(headers, max_broadcast_files):
        return body.join(F.broadcast(headers), on="FILE_NAME", how="left")
    salted = headers.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    body = body.withColumn("_salt", F.pmod(F.xxhash64("LINE_NO"), F.lit(salt_buckets)).cast("int"))
    return body.join(salted, on=["FILE_NAME", "_salt"], how="left").drop("_salt")


def parse_delivery_lines(lines: DataFrame, max_broadcast_files: int = 50_000,
                         salt_buckets: int = 64) -> DataFrame:
    """Classify and parse every line that is not skipped.

    Returns FILE_NAME, LINE_NO, LINE, the typed delivery fields and
    ``reason`` (null for a valid line).
    """
    joined = _with_headers(lines, max_broadcast_files, salt_buckets)
    same_as_header = F.coalesce(F.col("LINE") == F.col("_header"), F.lit(False))
    kept = joined.filter(~F.col("LINE").rlike(r"^\s*$") & ~same_as_header)
    # The split array is produced by a one-row generator: the optimizer does
    # not inline a generator's output into the expressions above it, so each
    # line is split once rather than once per field that reads the array.
    with_fields = kept.select(
        "*", F.inline(F.array(F.struct(split_csv_line(F.col("LINE")).alias("_fields"))))
    )

    def raw(name: str) -> Column:
        pos = F.col(f"_pos_{name}")
        return F.nullif(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos)), F.lit(""))

    text = {n: raw(n) for n, _ in DELIVERY_FIELDS}
    typed = {n: _typed(text[n], t) for n, t in DELIVERY_FIELDS}
    date_ok = text["FL_DATE"].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & typed["FL_DATE"].isNotNull()
    numbers_ok = F.lit(True)
    for n, t in DELIVERY_FIELDS:
        if t in ("int", "double"):
            numbers_ok = numbers_ok & (text[n].isNull() | typed[n].isNotNull())
    reason = (
        F.when(F.col("_ncols").isNull() | (F.size("_fields") != F.col("_ncols")), F.lit("field_count"))
        .when(~F.coalesce(date_ok, F.lit(False)), F.lit("bad_date"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    return with_fields.select(
        "FILE_NAME", "LINE_NO", "LINE",
        *[typed[n].alias(n) for n, _ in DELIVERY_FIELDS],
        reason.alias("reason"),
    )


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Valid lines as typed flight rows, keyed by (FILE_NAME, LINE_NO)."""
    return parsed.filter(F.col("reason").isNull()).select(
        "FILE_NAME", "LINE_NO", *[n for n, _ in DELIVERY_FIELDS]
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their reason, for the data provider."""
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_flight_files(lines: DataFrame) -> DataFrame:
    return typed_rows(parse_delivery_lines(lines))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    return quarantined_lines(parse_delivery_lines(lines))


# ------------------------------------------------------------ resumable job
def _manifest_path(out_dir: str) -> str:
    return os.path.join(out_dir, "_manifest")


def committed_files(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Manifest of committed loads (FILE_NAME, load_id, rows, quarantined), or None before the first."""
    path = _manifest_path(out_dir)
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def load_delivery_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> str | None:
    """Load the delivery files not yet committed; return the new load id (None if nothing new).

    Steps: skip committed files, parse the rest once (persisted), write the
    typed rows and quarantined lines under ``load_id=<id>``, then commit by
    appending the files to the manifest. A load that stops before its
    commit is invisible to readers and is redone under a new id next time.
    """
    done = committed_files(spark, out_dir)
    pending = lines
    if done is not None:
        names = done.select("FILE_NAME").distinct()
        if fits_broadcast(names, 100_000):
            names = F.broadcast(names)
        pending = lines.join(names, on="FILE_NAME", how="left_anti")
    parsed = parse_delivery_lines(pending).persist()
    try:
        summary = parsed.groupBy("FILE_NAME").agg(
            F.count_if(F.col("reason").isNull()).alias("rows"),
            F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
        )
        files = pending.select("FILE_NAME").distinct().join(summary, "FILE_NAME", "left")
        if files.limit(1).count() == 0:
            return None
        load_id = uuid.uuid4().hex
        typed_rows(parsed).write.mode("errorifexists").parquet(
            os.path.join(out_dir, "flights", f"load_id={load_id}"))
        quarantined_lines(parsed).write.mode("errorifexists").parquet(
            os.path.join(out_dir, "quarantine", f"load_id={load_id}"))
        (files.select("FILE_NAME",
                      F.coalesce("rows", F.lit(0)).alias("rows"),
                      F.coalesce("quarantined", F.lit(0)).alias("quarantined"))
         .withColumn("load_id", F.lit(load_id))
         .withColumn("committed_at", F.current_timestamp())
         .write.mode("append").parquet(_manifest_path(out_dir)))
        return load_id
    finally:
        parsed.unpersist()


def _committed(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    done = committed_files(spark, out_dir)
    data = spark.read.parquet(os.path.join(out_dir, part))
    if done is None:
        return data.limit(0).drop("load_id")
    ids = done.select("load_id").distinct()
    if fits_broadcast(ids, 100_000):
        ids = F.broadcast(ids)
    return data.join(ids, on="load_id", how="left_semi").drop("load_id")


def read_loaded_flights(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed rows of every committed load."""
    return _committed(spark, out_dir, "flights")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines of every committed load."""
    return _committed(spark, out_dir, "quarantine")
