"""Import a whole star from CSV files that carry the source system's own names."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cxlens.functions import kpi
from cxlens.sources.tables import Star, read_table_csv

# The source system's file name for each table and its name for each column.
SOURCE_TABLES: dict[str, tuple[str, dict[str, str]]] = {
    "customers": ("dim_cliente", {
        "cliente_id": "customer_id", "segmento": "segment", "antiguedad_anos": "tenure_years",
        "canal_principal": "main_channel", "region": "region", "activo": "active"}),
    "channels": ("dim_canal", {"canal_id": "channel_id", "canal_nome": "channel", "tipo": "channel_type"}),
    "calendar": ("dim_tiempo", {
        "fecha_id": "date_id", "fecha": "date", "anio": "year", "mes": "month", "trimestre": "quarter",
        "semana_iso": "iso_week", "dia_semana": "weekday"}),
    "nps": ("fact_nps", {
        "encuesta_id": "survey_id", "cliente_id": "customer_id", "canal_id": "channel_id", "fecha_id": "date_id",
        "score_nps": "nps_score", "comentario": "comment", "producto": "product", "fecha_envio": "sent_at"}),
    "csat": ("fact_csat", {
        "csat_id": "csat_id", "cliente_id": "customer_id", "canal_id": "channel_id", "fecha_id": "date_id",
        "score_csat": "csat_score", "motivo": "reason", "resuelto": "resolved", "tiempo_min": "resolution_min"}),
    "contacts": ("fact_interaccion", {
        "interaccion_id": "interaction_id", "cliente_id": "customer_id", "canal_id": "channel_id", "fecha_id": "date_id",
        "motivo": "reason", "resuelto_1ra": "resolved_first", "duracion_seg": "duration_sec", "agente_id": "agent_id",
        "escalado": "escalated"}),
}


def import_star_csv(spark: SparkSession, csv_folder: str, table_folder: str) -> Star:
    """Read the six CSV files of ``csv_folder``, write them as tables to ``table_folder`` and return that star.

    The files' ``category`` column, if there is one, is ignored: it follows from the score.
    """
    tables = {}
    for name, (file, columns) in SOURCE_TABLES.items():
        rows = read_table_csv(spark, f"{csv_folder}/{file}.csv", name, columns)
        if name == "nps":
            rows = rows.withColumn("category", kpi.classify_nps(F.col("nps_score")))
        rows.write.parquet(f"{table_folder}/{name}")
        tables[name] = spark.read.schema(rows.schema).parquet(f"{table_folder}/{name}")
    return Star(spark, None, **tables)
