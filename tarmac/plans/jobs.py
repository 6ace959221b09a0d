"""Batch jobs that write tables or time workloads.

* ``analyze``: the analysis job. Strict cleaning once (cached), the six
  delay reports and the categorical encoding.
* ``scale_sweep``: times four workloads on cached by-flight samples of the
  operated flights.
* ``write_clean_table``: validates raw flights with one profile, writes the
  clean table and returns the row counts before and after validation.
* ``merge_corrections``: merges corrections into the latest flight records,
  writes the corrected table and the corrections naming unknown flights.
  The result depends only on the delivered rows and the corrections, so a
  rerun with the same corrections writes the same table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators import cleaning, features, records, reports, sampling
from tarmac.sources import tables
from tarmac.sources.io import materialized
from tarmac.sources.workspace import checkpoint_root

REPORTS = ("delay_by_weekday", "worst_routes", "delay_by_distance_fine", "worst_origins",
           "delay_by_airline", "delay_by_hour")


def summarize(clean: DataFrame) -> dict:
    """The six delay reports and the index of every category, each a small checkpointed table."""
    checkpoint_root(clean.sparkSession)
    out = {
        "delay_by_weekday": reports.delay_by_weekday(clean),
        "worst_routes": reports.worst_routes(clean),
        "delay_by_distance_fine": reports.delay_by_distance(clean, "fine"),
        "worst_origins": reports.worst_origins(clean),
        "delay_by_airline": reports.delay_by_airline(clean),
        "delay_by_hour": reports.delay_by_hour(clean),
        "category_index": features.category_index_table(clean),
    }
    return {k: v.checkpoint(eager=True) for k, v in out.items()}


def analyze(raw: DataFrame) -> dict:
    """Strict cleaning, the summaries and every flight's encoded categories.

    The clean table is cached while the summaries run and the encoder is
    fitted, then released. The encoded rows are returned lazily (they are as
    large as the clean table), for the caller to write or consume.
    """
    with materialized(cleaning.clean_strict(raw)) as clean:
        out = summarize(clean)
        out["encode_categories"] = features.encode_categories(clean)
    return out


def reports_long(results: dict) -> DataFrame:
    """The summaries as one long table: report, key, Total_Flights, Delay_Rate, Category_Index, Hot_Position, Vector_Size.

    The reports have no encoding; the categories (key: column and value) have no rate. The last
    category of a column has no hot position: its one-hot vector is all zeros.
    """
    keys = {
        "delay_by_weekday": F.concat_ws(" ", F.col("Day_Num").cast("string"), F.col("Day_Of_Week")),
        "worst_routes": F.col("Route"),
        "delay_by_distance_fine": F.col("Distance_Bin"),
        "worst_origins": F.col("ORIGIN"),
        "delay_by_airline": F.col("AIRLINE"),
        "delay_by_hour": F.col("DepHour").cast("string"),
    }
    parts = []
    for name in REPORTS:
        df = results[name]
        total = F.col("Total_Flights") if "Total_Flights" in df.columns else F.lit(None).cast("bigint")
        parts.append(df.select(
            F.lit(name).alias("report"), keys[name].alias("key"), total.alias("Total_Flights"),
            F.col("Delay_Rate"), F.lit(None).cast("double").alias("Category_Index"),
            F.lit(None).cast("int").alias("Hot_Position"), F.lit(None).cast("int").alias("Vector_Size"),
        ))
    size = (F.count(F.lit(1)).over(Window.partitionBy("column_name")) - 1).cast("int")
    parts.append(results["category_index"].select(
        F.lit("category_index").alias("report"), F.concat_ws(" ", "column_name", "category").alias("key"),
        F.col("count").alias("Total_Flights"), F.lit(None).cast("double").alias("Delay_Rate"),
        F.col("idx").alias("Category_Index"), F.when(F.col("idx") < size, F.col("idx").cast("int")).alias("Hot_Position"),
        size.alias("Vector_Size")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _force(df: DataFrame) -> None:
    df.write.format("noop").mode("overwrite").save()


SWEEP_TASKS = (
    ("Count per origin", lambda df: reports.flights_per_origin(df)),
    ("Count, mean and max distance per airline", lambda df: reports.airline_distance_stats(df)),
    ("Same-day, same-origin pair count", lambda df: reports.same_day_origin_pair_count(df)),
    ("Index and one-hot encode airline, origin, destination",
     lambda df: features.encode_categories(df.filter(F.col("AIRLINE").isNotNull()))),
)


def scale_sweep(raw: DataFrame, fractions=(0.1, 0.5, 1.0), seed: int = 42) -> DataFrame:
    """Seconds per workload on a cached by-flight sample of operated flights at each fraction.

    Every workload's full output is produced (a no-op write), so column
    pruning cannot skip the work being timed. The same-day self-join is timed
    as its pair count (sum of squared group sizes), which never materialises
    the quadratic pair list.
    """
    spark = raw.sparkSession
    operated = cleaning.operated_flights(raw)
    rows = []
    for fraction in fractions:
        with materialized(sampling.sample(operated, fraction, seed)) as part:
            for task, make in SWEEP_TASKS:
                started = time.perf_counter()
                _force(make(part))
                rows.append(("Spark", task, float(fraction * 100), time.perf_counter() - started))
    return spark.createDataFrame(rows, "Framework string, Task string, Data_Size_Percent double, Time_sec double")


def write_clean_table(raw: DataFrame, path: str, profile: str = "strict") -> dict:
    """Validate, write the clean table as Parquet, and return the operated and clean row counts."""
    audit = cleaning.cleaning_audit(raw, (profile,)).first()
    cleaning.clean(raw, profile).write.mode("errorifexists").parquet(path)
    return {"rows_operated": audit["rows_operated"], "rows_clean": audit["rows_clean"]}


def merge_corrections(latest: DataFrame, corrections: DataFrame, out_dir: str) -> dict:
    """Write the corrected latest-flight table and the orphan corrections under ``out_dir``."""
    merged = records.apply_corrections(latest, corrections)
    orphans = records.orphan_corrections(latest, corrections)
    merged.write.mode("errorifexists").parquet(f"{out_dir}/flights")
    orphans.write.mode("errorifexists").parquet(f"{out_dir}/orphan_corrections")
    return {"flights": f"{out_dir}/flights", "orphan_corrections": f"{out_dir}/orphan_corrections"}


# ---------------------------------------------------------------- registered entry points
def exploratory_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six delay reports and the encoding of carriers and airports, in one long table."""
    with materialized(cleaning.clean_strict(tables.read_flights(spark, data_dir))) as clean:
        return reports_long(summarize(clean))


def scale_sweep_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workload timings on 10%, 50% and 100% samples of operated flights."""
    return scale_sweep(tables.read_flights(spark, data_dir))


def _exploratory_reports_sql() -> str:
    from tarmac.operators import reports as R

    parts = [
        ("delay_by_weekday", "CAST(Day_Num AS VARCHAR) || ' ' || Day_Of_Week", "CAST(NULL AS BIGINT)",
         R.DELAY_BY_WEEKDAY_SQL),
        ("worst_routes", "Route", "Total_Flights", R.WORST_ROUTES_SQL),
        ("delay_by_distance_fine", "Distance_Bin", "Total_Flights", R.DELAY_BY_DISTANCE_FINE_SQL),
        ("worst_origins", "ORIGIN", "Total_Flights", R.WORST_ORIGINS_SQL),
        ("delay_by_airline", "AIRLINE", "Total_Flights", R.DELAY_BY_AIRLINE_SQL),
        ("delay_by_hour", "CAST(DepHour AS VARCHAR)", "Total_Flights", R.DELAY_BY_HOUR_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, {key} AS key, {total} AS Total_Flights, Delay_Rate, "
        "CAST(NULL AS DOUBLE) AS Category_Index, CAST(NULL AS INTEGER) AS Hot_Position, "
        f"CAST(NULL AS INTEGER) AS Vector_Size FROM ({sql}) r{i}"
        for i, (name, key, total, sql) in enumerate(parts)
    ) + ("\nUNION ALL\nSELECT 'category_index', i.column_name || ' ' || i.category, i.count, NULL, i.idx, h.hot, h.size "
         f"FROM ({features.INDEX_CATEGORIES_SQL}) i JOIN ({features.ONE_HOT_ENCODE_SQL}) h "
         "ON h.column_name = i.column_name AND h.category = i.category")


# Reference SQL (DuckDB): the analysis job's summaries as one long table.
EXPLORATORY_REPORTS_SQL = _exploratory_reports_sql()
