"""Fixed schemas of the star and its loaders.

The star has three dimensions (customers, channels, calendar days), three facts (NPS answers,
CSAT answers, service contacts) and the raw NPS staging feed. Every table is read with an
explicit schema, never inferred, so a drifting file fails at the scan instead of deep in a report.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("segment", T.StringType()),
    T.StructField("tenure_years", T.DecimalType(5, 2)),
    T.StructField("main_channel", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

CHANNELS = T.StructType([
    T.StructField("channel_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("channel_type", T.StringType()),
])

CALENDAR = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("iso_week", T.IntegerType()),
    T.StructField("weekday", T.StringType()),
])

NPS = T.StructType([
    T.StructField("survey_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("nps_score", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
])

CSAT = T.StructType([
    T.StructField("csat_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("csat_score", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("resolved", T.BooleanType()),
    T.StructField("resolution_min", T.IntegerType()),
])

CONTACTS = T.StructType([
    T.StructField("interaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("resolved_first", T.BooleanType()),
    T.StructField("duration_sec", T.IntegerType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("escalated", T.BooleanType()),
])

NPS_STAGING = T.StructType([
    T.StructField("survey_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("responded_at", T.TimestampNTZType()),
    T.StructField("nps_score", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

LOAD_LOG = T.StructType([
    T.StructField("process", T.StringType()),
    T.StructField("run_at", T.TimestampNTZType()),
    T.StructField("rows_inserted", T.LongType()),
])

# Stored file name of each table inside a star folder, and its schema.
TABLES: dict[str, tuple[str, T.StructType]] = {
    "customers": ("bank_customers", CUSTOMERS),
    "channels": ("channels", CHANNELS),
    "calendar": ("calendar_days", CALENDAR),
    "nps": ("nps_responses", NPS),
    "csat": ("csat_responses", CSAT),
    "contacts": ("contacts", CONTACTS),
    "nps_staging": ("nps_staging", NPS_STAGING),
}

# Primary key of each stored table (the first column).
PRIMARY_KEYS = {
    "bank_customers": "customer_id",
    "channels": "channel_id",
    "calendar_days": "date_id",
    "nps_responses": "survey_id",
    "csat_responses": "csat_id",
    "contacts": "interaction_id",
}

# Declared text limits of the star, in characters.
TEXT_LIMITS = {
    "bank_customers": {"segment": 30, "main_channel": 20, "region": 30},
    "channels": {"channel": 30, "channel_type": 20},
    "calendar_days": {"weekday": 12},
    "nps_responses": {"comment": 500, "product": 50},
    "csat_responses": {"reason": 60},
    "contacts": {"reason": 80},
}


def table_path(root: str, stored_name: str) -> str:
    """Path of one stored table inside a star folder."""
    return os.path.join(root, f"{stored_name}.parquet")


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one star table (by API name, e.g. ``"nps"``) with its fixed schema."""
    stored, schema = TABLES[table]
    return spark.read.schema(schema).parquet(table_path(root, stored))


class Star:
    """The six star tables plus the staging feed, as lazy DataFrames.

    Tables are opened on first use, so a job scans only the tables it touches. ``small(name)``
    returns a dimension to join. No broadcast hint is forced: Spark's planner broadcasts a side
    whose size estimate (Parquet file size scaled by the columns read) is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise, and adaptive execution
    re-checks with the real size at run time. The calendar and channel list are bounded by
    construction (days of the calendar, channels of the bank); customers grow with the
    business and are left to the size check like any fact.
    """

    def __init__(self, spark: SparkSession | None = None, root: str | None = None, **tables: DataFrame | None):
        unknown = set(tables) - set(TABLES)
        if unknown:
            raise TypeError(f"unknown star tables: {sorted(unknown)}")
        self._spark = spark
        self._root = root
        self._tables = dict(tables)

    def __getattr__(self, name: str):
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._tables:
            if self._root is None:
                self._tables[name] = None
            elif name == "nps_staging":
                try:
                    self._tables[name] = read_table(self._spark, self._root, name)
                except AnalysisException as error:
                    if error.getCondition() != "PATH_NOT_FOUND":
                        raise
                    self._tables[name] = None
            else:
                self._tables[name] = read_table(self._spark, self._root, name)
        return self._tables[name]

    def small(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Star":
        """A star with some tables swapped, e.g. a freshly loaded NPS fact."""
        return Star(self._spark, self._root, **{**self._tables, **tables})


def load_star(spark: SparkSession, root: str) -> Star:
    """The stored star of one folder, each table scanned with its fixed schema when first used."""
    return Star(spark, root)


def read_table_csv(spark: SparkSession, path: str, table: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Typed import of a star table from header CSV files, as a dashboard import does.

    Files are UTF-8 with a header row; line ends may be CRLF. Columns are found by their name in the
    header, which ``columns`` can map to the star's names; others are ignored. Flags are written as 1 and
    0, so boolean columns are read as integers and cast: a CSV ``1`` read straight as a boolean would
    turn into NULL. An empty field is NULL and ``""`` an empty text. A column with a declared default
    (``active`` true, ``escalated`` false) may be missing, and so may ``category``, which is NULL then; any
    other missing column is an error. A line that does not parse fails the read (FAILFAST), never a
    silent NULL row.
    """
    _, schema = TABLES[table]
    header = spark.read.option("header", True).csv(path).columns
    named = {name: (columns or {}).get(name, name) for name in header}
    missing = set(schema.fieldNames()) - set(named.values()) - set(COLUMN_DEFAULTS.get(table, {})) - {"category"}
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)} of {table}")
    types = {f.name: T.IntegerType() if isinstance(f.dataType, T.BooleanType) else f.dataType for f in schema.fields}
    raw = (
        spark.read.schema(T.StructType([T.StructField(name, types.get(ours, T.StringType())) for name, ours in named.items()]))
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("multiLine", True)
        # What stands for an empty field while parsing; by default it can't be told from "".
        .option("nullValue", "\0")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
    typed = raw.select([F.col(name).cast(schema[ours].dataType).alias(ours) for name, ours in named.items() if ours in types])
    return apply_defaults(typed, table).select(schema.fieldNames())


# Column defaults the star declares for rows that do not supply the column.
COLUMN_DEFAULTS = {"customers": {"active": True}, "contacts": {"escalated": False}}


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add declared defaults for columns the input lacks; an explicit NULL stays NULL."""
    _, schema = TABLES[table]
    types = {f.name: f.dataType for f in schema.fields}
    for name, value in COLUMN_DEFAULTS.get(table, {}).items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(value).cast(types[name]))
    for f in schema.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df
