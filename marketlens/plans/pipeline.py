"""The load-and-publish chain: typed raw tables, cohort and segment tables,
the top-50 list, the flat CSV export with its validation, the nested summary
document, and ``refresh_all_outputs`` which runs them in order.

Every output is written through ``sources.outputs.publish``: a run's files go
to a fresh folder and become current only when its commit row is written, so
a chain stopped at any point and rerun ends with the same current outputs as
one clean run.  Writing an output also cuts the lineage: later steps read the
committed files instead of re-running the plan that produced them.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, MapType, StringType, StructField, StructType, TimestampNTZType

from marketlens.functions.money import cents, pct_half_up
from marketlens.functions.times import parse_time
from marketlens.operators.joins import attach_row
from marketlens.operators.stored import stored
from marketlens.plans.cohorts import active_months, avg_retention_rounded, customer_cohorts
from marketlens.plans.dashboard import executive_kpis
from marketlens.plans.flat import flat_table, lines_with_facts
from marketlens.plans.rfm import SEGMENT_COLUMNS, rfm_segments
from marketlens.sources.outputs import current, output_root, publish, read_current
from marketlens.sources.schemas import FLAT_COLUMNS, FLAT_EXPORT, PURCHASE_TIME_COLUMNS, RAW_SCHEMAS
from marketlens.sources.tables import Tables, as_tables

# Smallest row counts a complete load of the full marketplace dataset has.
MINIMUM_ROWS = {
    "purchases": 90_000,
    "buyers": 90_000,
    "order_lines": 100_000,
    "products": 30_000,
    "payments": 100_000,
    "reviews": 90_000,
    "sellers": 3_000,
    "geolocation": 900_000,
    "category_names": 60,
}
EXPORT_MINIMUM_ROWS = 100_000

# Output names under the output root.
COHORTS = "customer_cohorts"
SEGMENTS = "rfm_segments"
TOP50 = "top50_high_value_customers"
FLAT_EXPORT_NAME = "flat_export"
SAVED_EXPORT = "flat_export_saved_segments"
SUMMARY = "kpi_summary"
LOAD_REPORT = "load_report"
LOAD_RESULT = "load_result"

# The export is CSV with a header; times are written in the raw tables' layout.
# Spaces, line breaks and empty texts are kept as they are, and a quote inside a field is doubled.
# A null is written as \\N, and a text that starts with a backslash gets a second one (see ``escaped``).
# A file with line breaks inside fields is read by one task, so files are kept short.
CSV_OPTIONS = {
    "multiLine": "true",
    "escape": '"',
    "lineSep": "\n",
    "maxRecordsPerFile": "500000",
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def escaped(rows: DataFrame) -> DataFrame:
    """``rows`` with texts as the export holds them: none of them looks like a null."""
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({c: F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in texts})


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current run of an exported reporting table, each cell as it was before the export."""
    rows = read_current(spark, root, name, schema=FLAT_EXPORT, options=CSV_OPTIONS)
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({c: F.when(F.startswith(c, F.lit("\\\\")), F.substr(c, F.lit(2))).otherwise(F.col(c)) for c in texts})


def publish_export(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Write reporting rows as CSV with a header and return them as read back."""
    publish(escaped(rows), root, name, fmt="csv", options=CSV_OPTIONS)
    return read_export(rows.sparkSession, root, name)


def outputs_of(spark: SparkSession, source: str | Tables, root: str | None = None) -> str:
    """Folder of the outputs built from ``source``: ``root`` when given, else
    a per-dataset folder under the warehouse's output area."""
    base = source.base if isinstance(source, Tables) else str(source)
    return output_root(spark, root, dataset=base)


class ExportValidationError(ValueError):
    """The written export does not have the promised shape."""


def typed_table(t: Tables, name: str) -> DataFrame:
    """A raw table as read, with the time texts of purchases parsed (unreadable -> null)."""
    df = t.raw(name)
    if name == "purchases":
        df = df.withColumns({c: parse_time(c) for c in PURCHASE_TIME_COLUMNS})
    return df


def load_raw_tables(
    spark: SparkSession,
    source: str | Tables,
    root: str | None = None,
    minimum_rows: dict[str, int] | None = None,
) -> DataFrame:
    """Read the nine raw tables with their declared schemas, write typed copies,
    and report each table's row count (repeats included) against its minimum.

    A missing table raises ``MissingTableError`` naming it before anything is
    written.  The report is itself published (``load_report``), and so is whether
    the load as a whole passes (``load_result``): it does if every row has ``passed``.
    """
    t = as_tables(spark, source)
    mins = {**MINIMUM_ROWS, **(minimum_rows or {})}
    frames = {name: t.raw(name) for name in RAW_SCHEMAS}  # fails on the first missing table
    base = outputs_of(spark, source, root)
    rows = []
    for name in frames:
        publish(typed_table(t, name), base, f"typed/{name}")
        rows.append((name, int(current(spark, base, f"typed/{name}")["row_count"]), int(mins[name])))
    report = spark.createDataFrame(rows, "table_name string, row_count bigint, minimum_rows bigint").withColumn(
        "passed", F.col("row_count") >= F.col("minimum_rows")
    )
    publish(report, base, LOAD_REPORT, fmt="json", partitions=1)
    publish(load_passed(report), base, LOAD_RESULT, fmt="json", partitions=1)
    return read_current(spark, base, LOAD_REPORT, schema=report.schema)


def column_profile(df: DataFrame) -> DataFrame:
    """``column_name``, ``row_count``, ``filled`` and ``distinct_values`` of each column.

    Values are counted per column and value first, so no task gets a whole column.
    """
    names = df.sparkSession.createDataFrame([[c] for c in df.columns], "column_name string")
    cells = df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns))))
    counts = cells.groupBy("column_name", "value").agg(F.count("*").alias("n")).groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"), F.count("value").alias("distinct_values")
    )
    return names.join(counts, "column_name", "left").na.fill(0)


def load_csv_files(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Load the nine raw tables from the ``<table>.csv`` files in ``source``, write them typed and profile every column.

    A missing file raises ``MissingTableError`` naming it before anything is written.
    """
    t = Tables(spark, source, "csv")
    base = outputs_of(spark, source, root)
    for name in RAW_SCHEMAS:
        t.raw(name)
    profiles = []
    for name in RAW_SCHEMAS:
        publish(typed_table(t, name), base, f"typed/{name}")
        profile = column_profile(read_current(spark, base, f"typed/{name}"))
        profiles.append(profile.select(F.lit(name).alias("table_name"), *profile.columns))
    return reduce(DataFrame.union, profiles)


def load_passed(report: DataFrame) -> DataFrame:
    """One row: whether every table of a load report reached its minimum."""
    return report.agg(F.bool_and("passed").alias("passed"))


def build_customer_cohorts(
    spark: SparkSession, source: str | Tables, root: str | None = None, active: DataFrame | None = None
) -> DataFrame:
    """Write the customer -> cohort month table and return it as written.

    ``active`` gives the ``active_months`` when the caller has them."""
    base = outputs_of(spark, source, root)
    df = customer_cohorts(as_tables(spark, source), active)
    publish(df, base, COHORTS)
    return read_current(spark, base, COHORTS)


def build_rfm_segments(spark: SparkSession, source: str | Tables, root: str | None = None) -> DataFrame:
    """Write the RFM segment table, record its segment counts in the summary and return it as written."""
    base = outputs_of(spark, source, root)
    t = as_tables(spark, source)
    publish(rfm_segments(spark, t), base, SEGMENTS)
    segments = read_current(spark, base, SEGMENTS)
    record_segment_counts(spark, t, base, segments)
    return segments


def segment_counts(segments: DataFrame) -> DataFrame:
    """One row with the map ``segment_counts`` from segment to customers."""
    per = segments.groupBy("rfm_segment").count()
    return per.agg(F.map_from_entries(F.collect_list(F.struct("rfm_segment", "count"))).alias("segment_counts"))


def record_segment_counts(spark: SparkSession, t: Tables, base: str, segments: DataFrame) -> None:
    """Put the counts into the current summary document, or begin one."""
    schema = summary_schema(spark, t)
    try:
        summary = read_current(spark, base, SUMMARY, schema=schema)
    except FileNotFoundError:
        summary = spark.createDataFrame([[None] * len(schema)], schema)
    summary = attach_row(summary.drop("segment_counts"), segment_counts(segments))
    summary = summary.withColumn("generated_at", F.localtimestamp())
    publish(summary.select(schema.names), base, SUMMARY, fmt="json", partitions=1)


def top_high_value_from(segments: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` high-value rows of a segment table with the largest monetary value."""
    return (
        segments.where(F.col("is_high_value") == 1)
        .orderBy(F.col("monetary").desc(), F.col("customer_unique_id").asc())
        .limit(k)
        .select("customer_unique_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_segment")
    )


def build_top50_high_value(spark: SparkSession, source: str | Tables, root: str | None = None) -> DataFrame:
    """Write the 50 high-value customers with the largest monetary value."""
    base = outputs_of(spark, source, root)
    segments = rfm_segments(spark, as_tables(spark, source))
    publish(top_high_value_from(segments), base, TOP50, partitions=1)
    return read_current(spark, base, TOP50)


def validate_export(export: DataFrame, header: list[str], min_rows: int = EXPORT_MINIMUM_ROWS) -> DataFrame:
    """Checks of a read-back export, one row per check (check, passed, detail).

    The written header against the promised column list and order, presence
    of scored and cohort-known rows, and the row count against ``min_rows``;
    the rows are counted in one aggregate.
    """
    columns_ok = list(header) == FLAT_COLUMNS
    one = export.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rfm_segment") != "Unscored").alias("scored"),
        F.count_if(F.col("customer_cohort_month") != "Unknown").alias("cohort_known"),
    )
    checks = F.array(
        F.struct(
            F.lit("row_count_minimum").alias("check"),
            (F.col("rows") >= min_rows).alias("passed"),
            F.format_string("%d rows, minimum %d", F.col("rows"), F.lit(min_rows)).alias("detail"),
        ),
        F.struct(
            F.lit("scored_rows").alias("check"),
            (F.col("scored") > 0).alias("passed"),
            F.format_string("%d rows with a segment", F.col("scored")).alias("detail"),
        ),
        F.struct(
            F.lit("cohort_rows").alias("check"),
            (F.col("cohort_known") > 0).alias("passed"),
            F.format_string("%d rows with a cohort", F.col("cohort_known")).alias("detail"),
        ),
        F.struct(
            F.lit("column_list").alias("check"),
            F.lit(columns_ok).alias("passed"),
            F.lit(f"{len(header)} columns in the header").alias("detail"),
        ),
    )
    return one.select(F.inline(checks))


def read_typed_export(spark: SparkSession, source: str | Tables, root: str | None = None) -> DataFrame:
    """The current flat export of ``source`` read back with its declared column
    types, as a dashboard loads it; built first when none is committed yet."""
    base = outputs_of(spark, source, root)
    try:
        return read_export(spark, base, FLAT_EXPORT_NAME)
    except FileNotFoundError:
        return build_flat_export(spark, source, root)


def build_flat_export(
    spark: SparkSession,
    source: str | Tables,
    root: str | None = None,
    min_rows: int = EXPORT_MINIMUM_ROWS,
    strict: bool = False,
    flat: DataFrame | None = None,
) -> DataFrame:
    """Write the 28-column flat table as CSV with a header, read it back typed
    and validate it.

    The validation is published next to the export (``flat_export_checks``).
    Structural failures (column list, no scored or no cohort-known rows)
    always raise; a row count under ``min_rows`` raises only with ``strict``,
    since small samples of the data legitimately fall under it.  ``flat`` gives
    the rows when the caller has them, else they are built from ``source``.
    """
    base = outputs_of(spark, source, root)
    export = publish_export(flat_table(spark, source) if flat is None else flat, base, FLAT_EXPORT_NAME)
    # Only the header line is read: no schema inference over the data.
    header = spark.read.options(**CSV_OPTIONS).csv(current(spark, base, FLAT_EXPORT_NAME)["path"]).columns
    checks = validate_export(export, header, min_rows)
    written = publish(checks, base, "flat_export_checks", fmt="json", partitions=1)
    failed = [r for r in spark.read.schema(checks.schema).json(written).collect() if not r["passed"]]  # four rows
    hard = [r for r in failed if r["check"] != "row_count_minimum" or strict]
    if hard:
        raise ExportValidationError("; ".join(f"{r['check']}: {r['detail']}" for r in hard))
    return export


def read_saved(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The current run of output ``name``, or no rows, with a warning, if there is none."""
    try:
        return read_current(spark, root, name)
    except FileNotFoundError as missing:
        warnings.warn(f"{missing}; its columns get their defaults", stacklevel=3)
        return spark.createDataFrame([], schema)


def export_with_saved_segments(spark: SparkSession, source: str | Tables, saved: str, root: str | None = None) -> DataFrame:
    """Export the flat table with the segments and cohorts that an earlier run saved under ``saved``.

    Nothing is scored anew: customers that the saved tables don't know, and all if a table is
    missing, get the defaults ``Unscored``, 0 and ``Unknown``.
    """
    segments = read_saved(spark, saved, SEGMENTS, "customer_unique_id string, rfm_segment string, is_high_value int")
    cohorts = read_saved(spark, saved, COHORTS, "customer_unique_id string, cohort_month string")
    base = outputs_of(spark, source, root)
    return publish_export(lines_with_facts(as_tables(spark, source), segments, cohorts), base, SAVED_EXPORT)


def summary_schema(spark: SparkSession, t: Tables) -> StructType:
    """Schema of the summary document."""
    return (
        StructType()
        .add("row_counts", StructType([StructField(name, LongType()) for name in RAW_SCHEMAS]))
        .add("retention", avg_retention_rounded(spark, t).schema)
        .add("segment_counts", MapType(StringType(), LongType()))
        .add("high_value_revenue_pct", DoubleType())
        .add("executive_kpis", executive_kpis(spark, t).schema)
        .add("generated_at", TimestampNTZType())
    )


def summary_document(
    spark: SparkSession,
    source: str | Tables,
    segments: DataFrame | None = None,
    flat: DataFrame | None = None,
    active: DataFrame | None = None,
) -> DataFrame:
    """One nested row: raw row counts, rounded retention averages, segment counts,
    high-value revenue share and the executive KPIs of the flat table.

    ``segments`` and ``flat`` are the written tables and ``active`` the ``active_months`` when the caller has them."""
    t = as_tables(spark, source)
    segments = rfm_segments(spark, t) if segments is None else segments
    counts = None
    for name in RAW_SCHEMAS:
        one = t.raw(name).agg(F.count(F.lit(1)).alias(name))
        counts = one if counts is None else counts.unionByName(one, allowMissingColumns=True)
    retention = avg_retention_rounded(spark, t, active=active)
    total, high = F.sum(cents("monetary")), F.sum(F.when(F.col("is_high_value") == 1, cents("monetary")))
    hv = segments.agg(pct_half_up(F.coalesce(high, F.lit(0)), total, 1).alias("hv_pct"))
    kpis = executive_kpis(spark, t if flat is None else flat)
    # Each part is one row; stacking them and taking each column's only
    # non-null value merges them without a join.
    parts = [
        counts.agg(*[F.max(n).alias(n) for n in RAW_SCHEMAS]).select(F.struct(*RAW_SCHEMAS).alias("row_counts")),
        retention.select(F.struct(*retention.columns).alias("retention")),
        segment_counts(segments),
        hv.select(F.col("hv_pct").alias("high_value_revenue_pct")),
        kpis.select(F.struct(*kpis.columns).alias("executive_kpis")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    names = ["row_counts", "retention", "segment_counts", "high_value_revenue_pct", "executive_kpis"]
    doc = stacked.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    return doc.withColumn("generated_at", F.localtimestamp())


def kpi_summary_document(
    spark: SparkSession,
    source: str | Tables,
    root: str | None = None,
    segments: DataFrame | None = None,
    flat: DataFrame | None = None,
    active: DataFrame | None = None,
) -> DataFrame:
    """Write the nested summary document as JSON and return it as written."""
    base = outputs_of(spark, source, root)
    doc = summary_document(spark, source, segments, flat, active)
    publish(doc, base, SUMMARY, fmt="json", partitions=1)
    return read_current(spark, base, SUMMARY, schema=doc.schema)


def refresh_all_outputs(spark: SparkSession, source: str | Tables, root: str | None = None) -> DataFrame:
    """Rebuild cohorts, segments, top-50 list, flat export and summary, in order.

    Each step commits a new run of its output; an interrupted refresh leaves
    the previous runs current, and rerunning it commits complete new ones.
    Customers' active months, cohorts, segments and flat rows are computed once; later steps read what was written.
    """
    t = as_tables(spark, source)
    base = outputs_of(spark, source, root)
    active = stored(active_months(t))
    cohorts = build_customer_cohorts(spark, t, base, active)
    segments = build_rfm_segments(spark, t, base)
    publish(top_high_value_from(segments), base, TOP50, partitions=1)
    export = build_flat_export(spark, t, base, flat=lines_with_facts(t, segments, cohorts))
    kpi_summary_document(spark, t, base, segments, export, active)
    rows = []
    for name in (COHORTS, SEGMENTS, TOP50, FLAT_EXPORT_NAME):
        rows.append((name, int(current(spark, base, name)["row_count"])))
    return spark.createDataFrame(rows, "output_name string, row_count bigint")


__all__ = [
    "MINIMUM_ROWS",
    "SEGMENT_COLUMNS",
    "build_customer_cohorts",
    "build_flat_export",
    "build_rfm_segments",
    "build_top50_high_value",
    "export_with_saved_segments",
    "kpi_summary_document",
    "load_csv_files",
    "load_passed",
    "load_raw_tables",
    "read_typed_export",
    "refresh_all_outputs",
    "validate_export",
]
