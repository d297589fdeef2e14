"""Analyse a CSV file directly, without a prior import, refresh or report run."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.catalogue import discover_jobs
from skyledger.operators.grouped_repairs import sum_imputed_by_group
from skyledger.operators.summaries import summarise
from skyledger.plans import (
    delay_effects,
    delay_prediction,
    delay_screening,
    fleet,
    labelling,
    network,
    overview,
    prepared,
    quality,
    quick_clusters,
    report_tables,
    revenue_models,
    routes,
    segments,
)
from skyledger.plans.dashboard import analysis_on_request
from skyledger.plans.ingest import EXPORT_LAYOUT
from skyledger.schema import LONG_TAILED_MEASURES, ROW_KEY
from skyledger.settings import require_choice
from skyledger.sources.csv_lines import read_export_lines, with_row_numbers
from skyledger.sources.tables import read_table, table_path
from skyledger.storage.filesystem import path_exists
from skyledger.storage.workspace import checkpoint, new_temp_path

ANALYSES = {
    **discover_jobs(
        delay_effects,
        delay_prediction,
        delay_screening,
        fleet,
        labelling,
        network,
        overview,
        prepared,
    ),
    **discover_jobs(
        quality, quick_clusters, report_tables, revenue_models, routes, segments
    ),
    "analysis_on_request": analysis_on_request,
}
# This job requires the feed, which is not available from a flights CSV file.
del ANALYSES["prepare_new_flights"]

_LOOKUP_TABLES = ("city_coords", "city_roles", "format_rules")
_KPI_MEASURES = ("revenue_usd", "passengers", "customer_rating", "delay_minutes")


def analysis_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    analysis: str | None = None,
    **settings: Any,
) -> DataFrame:
    """Run an analysis directly on CSV input, or return per-file KPIs if no analysis is specified.

    ``csv_path`` is any file, directory or glob pattern, and defaults to the export in ``data_dir``.
    ``analysis`` names any flight analysis job, and ``settings`` are forwarded to it. The job reads the records,
    numbered in source order, and the lookup tables from ``data_dir``.
    """
    if analysis is None:
        if settings:
            raise ValueError(
                f"Name the analysis that {', '.join(settings)} should apply to."
            )
        return _compute_kpis_per_file(read_export_lines(spark, data_dir, csv_path))
    require_choice("analysis", [analysis], ANALYSES)
    lines_df = read_export_lines(spark, data_dir, csv_path)
    staging_dir = new_temp_path(spark)
    records_df = EXPORT_LAYOUT.records(with_row_numbers(lines_df), keep=[ROW_KEY])
    records_df.withColumn(
        "flight_date", F.col("flight_date").cast("string")
    ).write.parquet(table_path(staging_dir, "flights"))
    for table_name in _LOOKUP_TABLES:
        if path_exists(spark, table_path(data_dir, table_name)):
            read_table(spark, data_dir, table_name).write.parquet(
                table_path(staging_dir, table_name)
            )
    return ANALYSES[analysis](spark, staging_dir, **settings)


def _compute_kpis_per_file(lines_df: DataFrame) -> DataFrame:
    """Compute KPIs per file, imputing and clipping with each file's own medians and IQR fences.

    Files with no valid records still get a row.
    """
    records_df = checkpoint(
        EXPORT_LAYOUT.records(lines_df, keep=["file_id"]).select(
            "file_id", *_KPI_MEASURES
        )
    )
    line_counts_df = summarise(
        lines_df, ["file_id"], body_lines="count_if(line_no <> 1)"
    )
    return (
        line_counts_df.join(
            summarise(records_df, ["file_id"], flights="count(*)"), "file_id", "left"
        )
        .join(
            sum_imputed_by_group(
                records_df, "file_id", _KPI_MEASURES, LONG_TAILED_MEASURES
            ),
            "file_id",
            "left",
        )
        .selectExpr(
            "file_id",
            "coalesce(flights, 0) AS total_flights",
            "body_lines - coalesce(flights, 0) AS skipped_lines",
            "revenue_usd AS total_revenue",
            "passengers AS total_passengers",
            "customer_rating / flights AS avg_rating",
            "delay_minutes / flights AS avg_delay",
        )
    )
