"""Keep the dashboard's KPI table and the violation report in step with the loaded NPS table.

Both are stored by month beside the table. A load recomputes the months it has changed, from the facts of those
months only, and its log row commits table, KPIs and report together: until then readers see what was there before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.operators import ingest, measures, quality
from cxlens.sources import layout
from cxlens.sources.tables import Star

KPI_PARTS = ["surveys", "promoters", "detractors", "csat_answers", "csat_score_sum", "contacts", "resolved_first"]
KPI_SCHEMA = "date_id long, channel_id long, segment string, region string, " + ", ".join(f"{c} long" for c in KPI_PARTS)
CHECK_SCHEMA = "check_name string, violations long"
REPORT_SCHEMA = "table_name string, check_name string, violations long"


class MonthlyTable:
    """Rows by ``year_month``, each month as written by the last committed version that changed it."""

    def __init__(self, target: ingest.NpsTable, name: str, schema: str):
        self._target, self._path, self._schema = target, f"{target.folder}/{name}", schema

    def write(self, version: int, rows: DataFrame) -> None:
        """Store the months a version changed, in place of what an earlier run of it left."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year_month").parquet(f"{self._path}/version={version}")

    def read(self, version: int) -> DataFrame:
        """All months as of a version; others' folders are not opened."""
        changed = {e.year_month: e.version for e in self._target.manifest_entries(version)}
        month, holder = F.col("year_month"), F.lit(0)
        for changed_month, by in changed.items():
            holder = F.when(month.eqNullSafe(F.lit(changed_month)), by).otherwise(holder)
        rows = self._target.spark.read.schema(f"{self._schema}, version int, year_month int").parquet(self._path)
        return rows.where(F.col("version") == holder).drop("version", "year_month")


def kpi_table(target: ingest.NpsTable) -> MonthlyTable:
    """The additive KPI table behind the dashboard's slicers (see ``measures.kpi_slicer_aggregate``)."""
    return MonthlyTable(target, "kpi_slicer_aggregate", KPI_SCHEMA)


def violation_report(target: ingest.NpsTable, version: int | None = None) -> DataFrame:
    """The stored integrity report of the star with the loaded NPS table."""
    version = target.current_version() if version is None else version
    return target.spark.read.schema(REPORT_SCHEMA).parquet(f"{target.folder}/integrity/version={version}")


def load_and_refresh(star: Star, target: ingest.NpsTable, start, end) -> ingest.LoadResult:
    """Load one window of new surveys and bring KPI table and violation report up to date.

    Returns the load's result; read the KPIs with ``kpi_table(target).read(result.version)``. The first load of a
    folder computes both over the whole star; from then on all of its loads must come through here. If the load
    refuses its rows, table, KPIs, report and log stay as they were and the error is raised.

    Customers, CSAT answers and contacts are taken as unchanged outside the load's months. Surveys with a repeated
    key are counted over the whole table, but only if the stored table had any: the load adds none.
    """
    kpis, checks = kpi_table(target), MonthlyTable(target, "survey_violations", CHECK_SCHEMA)

    def write_months(version: int, star: Star) -> None:
        kpis.write(version, layout.with_year_month(measures.kpi_slicer_aggregate(star)))
        checks.write(version, quality.violations_by_month(star, "nps_responses"))

    def write_report(version: int, report: DataFrame) -> None:
        report.coalesce(1).write.mode("overwrite").parquet(f"{target.folder}/integrity/version={version}")

    before = target.current_version()
    if before == 0:
        write_months(0, star)
        write_report(0, quality.star_integrity_report(star))

    def refresh() -> None:
        version = before + 1
        months = [e.year_month for e in target.manifest_entries(version) if e.version == version]
        facts = {name: getattr(star, name).where(layout.in_months(F.col("date_id"), months)) for name in ("csat", "contacts")}
        write_months(version, star.replace(nps=target.read(version, months), **facts))
        report = violation_report(target, before)
        is_key = F.col("check_name") == "primary_key"
        of_surveys = F.col("table_name") == "nps_responses"
        counted = checks.read(version).groupBy("check_name").agg(F.sum("violations").alias("violations"))
        if report.where(of_surveys & is_key & (F.col("violations") > 0)).isEmpty():
            counted = counted.unionByName(report.where(of_surveys & is_key).select("check_name", "violations"))
        else:
            keys = quality.repeated_keys(star.replace(nps=target.read(version)), "nps_responses")
            counted = counted.unionByName(keys.select(F.lit("primary_key").alias("check_name"), "violations"))
        surveys = report.where(of_surveys).drop("violations").join(counted, "check_name", "left").select(
            "table_name", "check_name", F.coalesce("violations", F.lit(0)).alias("violations"))
        write_report(version, report.where(~of_surveys).unionByName(surveys))

    return ingest.load_nps(star, target, start, end, before_commit=refresh)
