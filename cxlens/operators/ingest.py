"""Incremental load of raw NPS answers into the NPS fact, with dedup, validation and audit.

One window load, for dates [start, end], does:

1. ``dedup_surveys``: among stored rows sent inside the window, keep the latest answer per
   (customer, day, channel); ties go to the highest survey id. Other rows are untouched.
2. ``conform_staging``: staged rows answered inside the window with a 0-10 score, a known
   customer and a known channel name (compared ignoring case and trailing spaces) become
   fact-shaped rows.
3. ``new_surveys``: drop rows whose id is already loaded (after step 1). A replay with changed
   values is ignored: the load is insert-only.
4. Validate the rows to append (no repeated id, every day in the calendar) before any write,
   append, optionally rerun step 1 (``dedup_after``), and log one audit row.

"Inside" means start 00:00 <= t <= end 00:00, so later times on the end day are outside.

Storage: the loaded table lives in a table folder. Each run writes, as the next version, only
the months its window can change (laid out by month), plus a manifest naming the version that
holds each month; the load log doubles as the commit record: a version counts once its log
row exists. A run reads the latest committed version, writes the next one, then appends its
log row. A run that stops anywhere before the log row leaves the table as it was, and rerunning
it rewrites the same version; a finished run followed by a rerun appends nothing new.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from cxlens.functions import kpi
from cxlens.operators.loaded_ids import LoadedIds, changed_ids
from cxlens.operators.quality import assert_clean
from cxlens.sources import layout
from cxlens.sources.tables import LOAD_LOG, NPS, Star

PROCESS = "ETL_NPS"
NPS_COLUMNS = NPS.fieldNames()
DEDUP_KEYS = ["customer_id", "date_id", "channel_id"]


def window_bounds(start, end) -> tuple[Column, Column]:
    """Inclusive timestamp bounds of a load window: start 00:00 and end 00:00."""
    lo, hi = kpi.parse_day(start), kpi.parse_day(end)
    return kpi.ts_literal(datetime(lo.year, lo.month, lo.day)), kpi.ts_literal(datetime(hi.year, hi.month, hi.day))


def in_window(ts: Column, start, end) -> Column:
    lo, hi = window_bounds(start, end)
    return ts.between(lo, hi)


def dedup_surveys(nps: DataFrame, start, end, columns: list[str] = NPS_COLUMNS) -> DataFrame:
    """Keep the latest answer per (customer, day, channel) among rows sent inside the window.

    NULL keys group together. Rows sent outside the window, or with no send time, stay as
    they are. Running it twice equals running it once. Only ``columns`` are read and returned; they
    must hold the keys, ``sent_at`` and ``survey_id``.
    """
    sent = F.col("sent_at")
    lo, hi = window_bounds(start, end)
    kept = kpi.pick_per_group(nps.where(sent.between(lo, hi)).select(*columns), DEDUP_KEYS, ["sent_at", "survey_id"])
    outside = sent.isNull() | (sent < lo) | (sent > hi)
    return nps.where(outside).select(*columns).unionByName(kept)


def channel_key(c: Column) -> Column:
    """Channel name as the lookup compares it: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(c))


def _fact_shape(df: DataFrame) -> DataFrame:
    return df.select(
        "survey_id", "customer_id", "channel_id",
        kpi.date_key_of(F.col("responded_at")).alias("date_id"),
        "nps_score", kpi.classify_nps(F.col("nps_score")).alias("category"),
        F.trim(F.col("comment")).alias("comment"), "product",
        F.col("responded_at").alias("sent_at"),
    )


def conform_staging(staging: DataFrame, customers: DataFrame, channels: DataFrame, start, end) -> DataFrame:
    """Fact-shaped rows from staged answers of the window that pass every check.

    Checks: answered inside the window, score 0-10, customer known, channel name known. The
    day key is the answer's yyyyMMdd, the comment loses leading and trailing spaces only (tabs
    and line breaks stay), the answer time becomes the send time. Repeated staged rows stay
    repeated and a NULL id passes through; ``new_surveys`` drops both kinds later.
    """
    ch = channels.select("channel_id", channel_key(F.col("channel")).alias("_ck"))
    rows = (
        staging.where(in_window(F.col("responded_at"), start, end) & F.col("nps_score").between(0, 10))
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .withColumn("_ck", channel_key(F.col("channel")))
        .join(ch, "_ck")
    )
    return _fact_shape(rows)


def not_seen(batch: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose ``survey_id`` is not among ``seen_ids`` (NULL ids stay).

    The ids already loaded grow with the table while a batch (a load window, a micro-batch)
    stays small, so the loaded ids are first narrowed to those of the batch (a semi-join whose
    small side is the batch's distinct ids, which the planner can broadcast: the loaded ids are
    then scanned, never shuffled), and the batch is anti-joined with that short list.
    """
    batch_ids = batch.select("survey_id").where(F.col("survey_id").isNotNull()).distinct()
    met = seen_ids.select("survey_id").join(batch_ids, "survey_id", "left_semi")
    return batch.join(met, "survey_id", "left_anti")


def new_surveys(conformed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Conformed rows whose id is not NULL and not yet in ``loaded`` (insert-only)."""
    return not_seen(conformed.where(F.col("survey_id").isNotNull()), loaded).select(*NPS_COLUMNS)


def staging_quarantine(staging: DataFrame, customers: DataFrame, channels: DataFrame, loaded: DataFrame, start, end) -> DataFrame:
    """Staged rows of the window the load rejects, each with the first rule it breaks.

    Rules in order: bad_score, unknown_customer, unknown_channel, null_id, already_loaded
    (present in the table the load appends to). Every staged row of the window is either
    loadable or listed here, never both.
    """
    inside = staging.where(in_window(F.col("responded_at"), start, end))
    known_customer = customers.select("customer_id", F.lit(True).alias("_known_customer")).dropDuplicates(["customer_id"])
    ch = channels.select(channel_key(F.col("channel")).alias("_ck"), F.lit(True).alias("_known_channel")).dropDuplicates(["_ck"])
    ids = loaded.select("survey_id", F.lit(True).alias("_loaded")).dropDuplicates(["survey_id"])
    marked = (
        inside.join(known_customer, "customer_id", "left")
        .withColumn("_ck", channel_key(F.col("channel")))
        .join(ch, "_ck", "left")
        .join(ids, "survey_id", "left")
    )
    reason = (
        F.when(~F.coalesce(F.col("nps_score").between(0, 10), F.lit(False)), F.lit("bad_score"))
        .when(F.col("_known_customer").isNull(), F.lit("unknown_customer"))
        .when(F.col("_known_channel").isNull(), F.lit("unknown_channel"))
        .when(F.col("survey_id").isNull(), F.lit("null_id"))
        .when(F.col("_loaded").isNotNull(), F.lit("already_loaded"))
    )
    cols = staging.columns
    return marked.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull()).select(*cols, "reject_reason")


class LoadValidationError(RuntimeError):
    """The rows to append break a key or a calendar link; nothing was written."""


def validate_append(rows: DataFrame, calendar: DataFrame) -> None:
    """Fail if an id to append repeats or its day is missing from the calendar.

    The error counts the values found per problem and names the smallest and the largest.
    """
    repeated = rows.groupBy("survey_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    unknown_day = rows.join(calendar.select("date_id"), "date_id", "left_anti")
    found = (
        repeated.select(F.lit("repeated survey_id").alias("problem"), F.col("survey_id").cast("string").alias("value"))
        .unionByName(unknown_day.select(F.lit("date_id outside calendar").alias("problem"), F.col("date_id").cast("string").alias("value")))
        .groupBy("problem").agg(F.count(F.lit(1)).alias("rows"), F.min("value").alias("first"), F.max("value").alias("last")).collect()
    )
    if found:
        listed = ", ".join(f"{r.rows} x {r.problem} (from {r.first} to {r.last})" for r in found)
        raise LoadValidationError(f"load rejected before writing: {listed}")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that may not have been written yet; any other trouble in reading it is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running load has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


LOG_SCHEMA = T.StructType(list(LOAD_LOG.fields) + [T.StructField("table_version", T.IntegerType())])


MANIFEST_SCHEMA = T.StructType([
    T.StructField("year_month", T.IntegerType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("has_rows", T.BooleanType()),
])
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class NpsTable:
    """A loaded NPS fact in a table folder: month folders written per version, plus the load log.

    ``folder/versions/v=N/year_month=M`` holds month M as written by version N, and
    ``folder/manifests/v=N`` lists, for every month written by versions 1 to N, the version
    holding its current rows (``has_rows`` false when the month was emptied). Months no version
    wrote are read from the source table. ``folder/load_log`` holds one row per completed run,
    naming the version it committed; a version counts only once that row exists. Version 0 is
    the source table the folder starts from.
    """

    spark: SparkSession
    folder: str
    source: DataFrame
    _entries: dict = field(default_factory=dict, init=False, repr=False)

    @property
    def log_path(self) -> str:
        return f"{self.folder}/load_log"

    def version_path(self, version: int) -> str:
        return f"{self.folder}/versions/v={version:06d}"

    def manifest_path(self, version: int) -> str:
        return f"{self.folder}/manifests/v={version:06d}"

    def log(self) -> DataFrame:
        return read_or_empty(self.spark, self.log_path, LOG_SCHEMA)

    def current_version(self) -> int:
        latest = self.log().agg(F.max("table_version").alias("v")).first()["v"]
        return int(latest) if latest is not None else 0

    def manifest(self, version: int) -> DataFrame:
        if version == 0:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path(version))

    def manifest_entries(self, version: int) -> list:
        """The manifest rows of a version; kept once read, since a written manifest only
        changes when this object rewrites it."""
        if version not in self._entries:
            self._entries[version] = self.manifest(version).collect()
        return self._entries[version]

    def _month_path(self, version: int, month) -> str:
        return f"{self.version_path(version)}/year_month={NULL_PARTITION if month is None else month}"

    def read(self, version: int | None = None, months: list | None = None) -> DataFrame:
        """Rows of a version, optionally only those of some months (``None`` in ``months``
        selects rows with no day key).

        The manifest is one row per month, so it is read to the Spark driver to list the month
        folders; the facts themselves are only scanned by the executors.
        """
        v = self.current_version() if version is None else version
        entries = self.manifest_entries(v)
        if months is not None:
            entries = [e for e in entries if e.year_month in months]
        written = {e.year_month for e in entries}
        ym = layout.year_month(F.col("date_id"))
        from_source = ~F.coalesce(ym.isin([m for m in written if m is not None]), F.lit(False))
        if None in written:
            from_source = from_source & ym.isNotNull()
        if months is not None:
            from_source = from_source & layout.in_months(F.col("date_id"), months)
        parts = [self.source.select(*NPS_COLUMNS).where(from_source)]
        paths = [self._month_path(e.version, e.year_month) for e in entries if e.has_rows]
        if paths:
            schema = T.StructType(list(NPS.fields) + [T.StructField("v", T.IntegerType()),
                                                      T.StructField("year_month", T.IntegerType())])
            laid = self.spark.read.schema(schema).option("basePath", f"{self.folder}/versions").parquet(*paths)
            parts.append(laid.select(*NPS_COLUMNS))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def write_months(self, version: int, previous: int, rows: DataFrame, months: list) -> None:
        """Write ``rows`` (all rows of ``months``) as version ``version`` and its manifest.

        Rerunning the same version overwrites both, so a run that stopped midway is simply
        repeated.
        """
        path = self.version_path(version)
        layout.write_fact_layout(rows, "nps", path)
        full = T.StructType(list(NPS.fields) + [T.StructField("year_month", T.IntegerType())])
        filled = {r.year_month for r in self.spark.read.schema(full).parquet(path).select("year_month").distinct().collect()}
        kept = [e for e in self.manifest_entries(previous) if e.year_month not in months]
        entries = [(e.year_month, e.version, e.has_rows) for e in kept]
        entries += [(m, version, m in filled) for m in months]
        self.spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite") \
            .parquet(self.manifest_path(version))
        self._entries.pop(version, None)


@dataclass
class LoadResult:
    table: DataFrame
    log_row: DataFrame
    rows_inserted: int
    version: int


def touched_months(current: DataFrame, appended: DataFrame, start, end) -> list:
    """Months (yyyyMM of the day key, ``None`` for no key) a window load can change.

    A dedup group shares one day key, so dedup only changes months holding rows sent inside the
    window; appends only change the months they land in. The list is bounded by the number of
    months, so it is collected.
    """
    inside = current.where(in_window(F.col("sent_at"), start, end)).select("date_id")
    keys = inside.unionByName(appended.select("date_id"))
    return [r.ym for r in keys.select(layout.year_month(F.col("date_id")).alias("ym")).distinct().collect()]


def resent_ids(nps: DataFrame, start, end) -> DataFrame:
    """Ids of the surveys that ``dedup_surveys`` removes from the window."""
    inside = nps.where(in_window(F.col("sent_at"), start, end)).select(*DEDUP_KEYS, "sent_at", "survey_id")
    kept = kpi.pick_per_group(inside, DEDUP_KEYS, ["sent_at", "survey_id"])
    return inside.select("survey_id").join(kept.select("survey_id"), "survey_id", "left_anti")


def load_nps(star: Star, target: NpsTable, start, end, run_at: datetime | None = None, dedup_after: bool = False,
             process: str = PROCESS, before_commit=None, integrity: DataFrame | None = None) -> LoadResult:
    """One window load of the staging feed into the NPS table folder; returns the new table.

    Only the months the window can change are rewritten (``touched_months``); the other months
    stay in the folders that hold them, so a run's write cost follows the window, not the table.
    Whether an id is loaded already is looked up in the folder's table of ids (``LoadedIds``), which the first
    load makes from the stored surveys; these must not repeat an id.

    With ``dedup_after``, a survey that an earlier load into the folder removed stays out, so a rerun changes nothing.

    ``before_commit`` (optional callable) runs after the table write and before the log row;
    a failure there, or anywhere before, leaves the committed table and the log unchanged.
    ``integrity`` (optional) is the star's integrity report; the load starts only if it is clean.
    """
    if integrity is not None:
        assert_clean(integrity)
    spark = target.spark
    version = target.current_version()
    current = target.read(version)
    ids = LoadedIds(spark, target.folder)
    if version == 0 or ids.is_empty():
        ids.write(version, current.select("survey_id", F.lit(True).alias("held")))
    conformed = conform_staging(star.nps_staging, star.customers, star.channels, start, end).where("survey_id is not null")
    staged_path, candidates_path = (f"{target.folder}/{name}/v={version + 1:06d}" for name in ("conformed", "candidates"))
    span, inserted = Observation(), Observation()
    conformed.observe(span, F.min("survey_id").alias("lowest"), F.max("survey_id").alias("highest")).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.schema(NPS).parquet(staged_path)
    loaded = ids.among(staged, version, **span.get, removed=dedup_after).join(resent_ids(current, start, end), "survey_id", "left_anti")
    staged.join(loaded, "survey_id", "left_anti").select(*NPS_COLUMNS).observe(inserted, F.count(F.lit(1)).alias("rows")) \
        .write.mode("overwrite").parquet(candidates_path)
    appended = spark.read.schema(NPS).parquet(candidates_path)
    try:
        validate_append(appended, star.calendar)
    except LoadValidationError:
        remove_written(spark, staged_path)
        remove_written(spark, candidates_path)
        raise
    months = touched_months(current, appended, start, end)
    before = target.read(version, months)
    changed = dedup_surveys(before, start, end).unionByName(appended)
    if dedup_after:
        changed = dedup_surveys(changed, start, end)
    target.write_months(version + 1, version, changed, months)
    after = target.read(version + 1, months)
    changes = changed_ids(before, after)
    if dedup_after:
        dropped = appended.join(after, "survey_id", "left_anti").select("survey_id", F.lit(False).alias("held"))
        changes = changes.unionByName(dropped).distinct()
    ids.write(version + 1, changes)
    if before_commit is not None:
        before_commit()
    stamp = run_at or datetime.now()
    row = spark.createDataFrame([(process, stamp, inserted.get["rows"], version + 1)], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(target.log_path)
    log_row = target.log().where(F.col("table_version") == version + 1).select(*LOAD_LOG.fieldNames())
    return LoadResult(target.read(version + 1), log_row, inserted.get["rows"], version + 1)


def monthly_windows(first_month: tuple[int, int], last_month: tuple[int, int]) -> list[tuple[str, str]]:
    """(first day, last day) of every month from ``first_month`` to ``last_month``."""
    from datetime import date, timedelta
    out = []
    y, m = first_month
    while (y, m) <= last_month:
        nxt = date(y + (m == 12), m % 12 + 1, 1)
        out.append((date(y, m, 1).isoformat(), (nxt - timedelta(days=1)).isoformat()))
        y, m = nxt.year, nxt.month
    return out


def backfill_nps(star: Star, target: NpsTable, windows: list[tuple[str, str]], dedup_after: bool = False) -> LoadResult:
    """Run the window load for each window in order, each on the previous run's table.

    Stops at the first failing window; earlier windows stay committed.
    """
    result = None
    for start, end in windows:
        result = load_nps(star, target, start, end, dedup_after=dedup_after)
    return result
