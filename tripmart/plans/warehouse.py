"""A month-partitioned Parquet warehouse under one shared root folder.

Layout (all Parquet):

- ``raw_trips/source_month=YYYY-MM/``: raw trips, each month laid out by
  pickup time so that a one-day filter skips most row groups.
- ``raw_zones/``: the zone table, replaced in full.
- ``raw_weather/source_month=YYYY-MM/``: flattened weather hours.
- ``refused_weather/``: payloads that were not loaded, with the reason.
- ``ingestion_log/``: append-only log, one row per load.
- ``fact_trips/source_month=YYYY-MM/``: the trip fact, clustered by pickup date.
- ``fact_merges/``: which raw files each month of the fact was last merged from.
- ``fact_model/``: the fact's columns, a version for every change.
- ``daily_zone_kpis/<version>/``: the stored daily rollup; readers use the newest
  version whose commit marker exists.
- ``fact_by_date/``, ``fact_by_zone/`` and ``fact_by_date_and_zone/``: clustered copies of the fact.

Month replacement uses dynamic partition overwrite, so a load rewrites exactly
the months it carries and leaves every other month untouched. Loads log after
their data write succeeds; a delivery counts as done only once logged, so a
restarted job re-applies anything a crash left half-written.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tripmart.functions import dealt_by_range, enough_tasks, interleaved_bits
from tripmart.operators.staging import stage_trips
from tripmart.operators.star import build_clustered_fact, clustered, upsert_clustered_fact
from tripmart.plans.schema import FactModel, save_model, stored_model
from tripmart.schemas import FACT_COLUMNS, INGESTION_LOG, INGESTION_LOG_COLUMNS, RAW_TRIP_COLUMNS, RAW_TRIPS, RAW_WEATHER
from tripmart.session import shared_dir
from tripmart.sources.trips import conform_trips
from tripmart.sources.weather import PAYLOAD_SCHEMA, flatten_payloads, payload_lengths, refused_payloads
from tripmart.sources.zones import ZoneLoadRefused, conform_zones, zone_gate_failures

TRIPS, ZONES, WEATHER = "yellow_trips", "taxi_zones", "weather_hourly"


# About 50 to 100 MB of trip rows per stored file.
DEFAULT_ROWS_PER_FILE = 1_000_000

# Trip ids are random digits, which this codec stores in half the room and Parquet's usual one doesn't shorten.
COMPRESSION = "zstd"


class Warehouse:
    """Stored tables under ``root``, a folder every executor can reach."""

    def __init__(self, spark: SparkSession, root: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE):
        self.spark = spark
        self.root = root.rstrip("/")
        # Files are cut from rows already sorted by the layout keys, so each
        # file (and its row groups) covers a narrow range of those keys.
        self.rows_per_file = rows_per_file

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise

    # ------------------------------------------------------------------ log
    def read_log(self) -> DataFrame:
        if self.exists("ingestion_log"):
            return self.spark.read.schema(INGESTION_LOG).parquet(self.path("ingestion_log"))
        return self.spark.createDataFrame([], INGESTION_LOG)

    def append_log(self, entries: DataFrame) -> None:
        """Append log rows given ``dataset, source_month, rows_loaded, delivered_at``."""
        stamped = entries.select(
            F.expr("uuid()").alias("load_id"), F.col("dataset").cast("string"),
            F.col("source_month").cast("string"), F.col("rows_loaded").cast("long"),
            F.current_timestamp().alias("loaded_at"), F.col("delivered_at").cast("timestamp"))
        stamped.coalesce(1).write.mode("append").parquet(self.path("ingestion_log"))

    def ingestion_log(self) -> DataFrame:
        return self.read_log().select(*INGESTION_LOG_COLUMNS)

    # ------------------------------------------------------------ raw trips
    def _write_months(self, df: DataFrame, table: str, order: list, rows: int) -> int:
        """Replace exactly the ``source_month`` partitions present in ``df``.

        Rows are range-partitioned on the month, the ordering columns and a
        row number, so a month splits into several files that each cover a
        narrow slice of the ordering, and even a value shared by a third of
        all rows (exact copies included) spreads over many tasks. The row
        number depends only on the input split and the row's place in it, so
        a retried task computes the same one. ``rows``, how many there are, sets the number
        of tasks. Returns the number of rows written, observed during the write itself.
        """
        spread = df.withColumn("_spread", F.monotonically_increasing_id())
        laid_out = (dealt_by_range(spread, rows, "source_month", *order, "_spread")
                    .sortWithinPartitions("source_month", *order).drop("_spread"))
        observed = Observation(f"{table}_rows")
        with enough_tasks(self.spark, rows):
            self._replace_months(laid_out.observe(observed, F.count(F.lit(1)).alias("rows")), table)
        return int(observed.get["rows"])

    def _replace_months(self, df: DataFrame, table: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", self.rows_per_file).option("compression", COMPRESSION)
         .partitionBy("source_month").parquet(self.path(table)))

    def _replace_table(self, df: DataFrame, table: str) -> None:
        """Replace every month, also those that ``df`` no longer has."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .option("maxRecordsPerFile", self.rows_per_file).option("compression", COMPRESSION)
         .partitionBy("source_month").parquet(self.path(table)))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Store ``df`` in place of all that ``table`` held, and read it back."""
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def materialized(self, df: DataFrame) -> DataFrame:
        """``df`` written to the shared checkpoint folder, lineage cut.

        Used before overwriting partitions that ``df`` was computed from: the
        new rows are safely stored before any old file is replaced, so a lost
        executor or a retried task never re-reads a partition mid-swap. The
        range layout and sort order survive the checkpoint.
        """
        shared_dir(self.spark)
        return df.checkpoint(eager=True)

    def raw_trips(self) -> DataFrame:
        """The raw trip table in its column order; without rows before the first load."""
        if not self.exists("raw_trips"):
            return self.spark.createDataFrame([], RAW_TRIPS)
        return self.spark.read.parquet(self.path("raw_trips")).select(*RAW_TRIP_COLUMNS)

    def replace_trips(self, raw: DataFrame, rows: int | None = None) -> int:
        """Replace the months of these raw trips, counted unless ``rows`` says how many; returns the number of rows written."""
        return self._write_months(raw, "raw_trips", ["pickup_datetime"], raw.count() if rows is None else rows)

    def delivery_plan(self, landed: DataFrame, resume: bool = False) -> tuple[list, list]:
        """Deliveries to log and, per month, the delivery to write.

        Returns ``(to_log, to_write)`` as lists of rows (one per landed
        delivery, so one per landed file at most). Every landed delivery is
        logged again, as a load run again is, unless ``resume`` is set, when
        deliveries already logged are skipped. A month is written only if its
        latest delivery, among the landed ones and those already logged, is
        one being applied now: a later delivery already loaded is never
        overwritten by an earlier one. One aggregation over two columns of the
        landed rows, plus a read of the small log.
        """
        deliveries = (landed.groupBy("source_month", "landed_at")
                      .agg(F.count(F.lit(1)).alias("rows_loaded"), F.lit(True).alias("landed")))
        done = (self.read_log().where(F.col("dataset") == TRIPS)
                .select("source_month", F.col("delivered_at").alias("landed_at"), F.lit(True).alias("done"))
                .distinct())
        # Landing times travel as epoch microseconds: a Python datetime would
        # pass through the driver's local zone and could shift in a repeated hour.
        rows = (deliveries.join(done, ["source_month", "landed_at"], "full")
                .select("source_month", F.unix_micros("landed_at").alias("landed_at"), "rows_loaded",
                        F.coalesce("landed", F.lit(False)).alias("landed"),
                        F.coalesce("done", F.lit(False)).alias("done"))
                .collect())
        applying = [r for r in rows if r["landed"] and not (resume and r["done"])]
        latest = {}
        for r in rows:
            if r["source_month"] not in latest or r["landed_at"] > latest[r["source_month"]]["landed_at"]:
                latest[r["source_month"]] = r
        keys = {(r["source_month"], r["landed_at"]) for r in applying}
        to_write = [r for r in latest.values() if (r["source_month"], r["landed_at"]) in keys]
        to_log = sorted(applying, key=lambda r: (r["landed_at"], r["source_month"]))
        return to_log, to_write

    def apply_trip_deliveries(self, landed: DataFrame, resume: bool = False) -> int:
        """Apply landed trip deliveries so each month holds exactly its latest delivery.

        ``landed`` has the landed columns including ``source_month`` and
        ``landed_at``. Only the latest delivery of each month is written (one
        pass over the input, every touched month replaced whole); every
        applied delivery then gets its log row, in landing order, after the
        data write. With ``resume`` (a restart after a stop) deliveries
        already logged are skipped, so nothing is loaded or logged twice.
        Returns the number of deliveries logged.
        """
        pending, to_write = self.delivery_plan(landed, resume)
        if not pending:
            return 0
        if to_write:
            keys = self.spark.createDataFrame([(r["source_month"], r["landed_at"]) for r in to_write],
                                              "source_month string, landed_us bigint") \
                .select("source_month", F.timestamp_micros("landed_us").alias("landed_at"))
            expected = sum(r["rows_loaded"] for r in to_write)
            written = self.replace_trips(conform_trips(of_deliveries(landed, keys)), expected)
            if written != expected:
                raise RuntimeError(f"raw trip load wrote {written} rows, deliveries hold {expected}; nothing logged")
        entries = self.spark.createDataFrame(
            [(TRIPS, r["source_month"], r["rows_loaded"], r["landed_at"]) for r in pending],
            "dataset string, source_month string, rows_loaded bigint, delivered_us bigint") \
            .select("dataset", "source_month", "rows_loaded", F.timestamp_micros("delivered_us").alias("delivered_at"))
        self.append_log(entries)
        return len(pending)

    def empty_months(self, table: str, months: list[str]) -> None:
        """Replace stored months by nothing, leaving all other months' files as they are.

        Works on a warehouse of any age, and again after a stop half-way. The
        month's folder stays, with an empty file.
        """
        columns = self.spark.read.parquet(self.path(table)).drop("source_month")
        nothing = self.spark.createDataFrame([], columns.schema).coalesce(1)
        for month in months:
            nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.path(table)}/source_month={month}")

    def months(self, table: str) -> list[str]:
        """The file months that ``table`` has rows of, oldest first."""
        if not self.exists(table):
            return []
        found = self.spark.read.parquet(self.path(table)).select(F.col("source_month").cast("string")).distinct()
        return sorted(r[0] for r in found.collect())

    def drop_month(self, month: str) -> None:
        """Remove one month of the raw trip table."""
        self.empty_months("raw_trips", [m for m in self.months("raw_trips") if m == month])

    # ----------------------------------------------------------------- zones
    def load_zones(self, landed_zones: DataFrame, log: bool = True) -> int:
        """Replace the zone table, refusing the whole load on a NULL or repeated id.

        Without ``log`` the caller logs the load.
        """
        raw = conform_zones(landed_zones).cache()
        nulls, repeats = zone_gate_failures(raw)
        if nulls or repeats:
            raw.unpersist()
            raise ZoneLoadRefused(f"zone file refused: {nulls} missing ids, {repeats} repeated ids")
        n = raw.count()
        raw.coalesce(1).write.mode("overwrite").parquet(self.path("raw_zones"))
        raw.unpersist()
        if log:
            self.append_log(self.spark.createDataFrame(
                [(ZONES, None, n, None)],
                "dataset string, source_month string, rows_loaded bigint, delivered_at timestamp"))
        return n

    def raw_zones(self) -> DataFrame:
        return self.spark.read.parquet(self.path("raw_zones"))

    # --------------------------------------------------------------- weather
    def apply_weather_payloads(self, payloads: DataFrame, resume: bool = False) -> int:
        """Load accepted weather payloads, each replacing its month, and set refused ones aside.

        Payloads are applied in fetch order; the month ends up holding its
        latest accepted payload, never an older one over a newer one already
        loaded. Other months' files stay. One log row per accepted payload applied; with ``resume``
        payloads already logged are skipped. Returns how many were applied.
        """
        judged = payload_lengths(payloads).cache()
        refused = refused_payloads(judged).cache()
        if refused.count():
            refused.coalesce(1).write.mode("append").parquet(self.path("refused_weather"))
        accepted = judged.where("accepted").select("month", "fetched_at", "hourly", F.col("n_time").cast("long").alias("rows"))
        done = (self.read_log().where(F.col("dataset") == WEATHER)
                .select(F.col("source_month").alias("month"), F.col("delivered_at").alias("fetched_at"))
                .distinct())
        pending = (accepted.join(done, ["month", "fetched_at"], "left_anti") if resume else accepted).cache()
        n = pending.count()
        if n:
            known = accepted.select("month", "fetched_at").unionByName(done)
            latest_all = known.groupBy("month").agg(F.max("fetched_at").alias("fetched_at"))
            self.replace_weather(pending.join(latest_all, ["month", "fetched_at"], "left_semi"))
            self.append_log(pending.orderBy("fetched_at").select(
                F.lit(WEATHER).alias("dataset"), F.col("month").alias("source_month"),
                F.col("rows").alias("rows_loaded"), F.col("fetched_at").alias("delivered_at")))
        for df in (pending, refused, judged):
            df.unpersist()
        return n

    def replace_weather(self, accepted: DataFrame) -> None:
        """Replace the months of ``accepted``, which has one payload of each, by their hours."""
        # A payload without hours leaves nothing to write, so its month is emptied.
        bare = [r["month"] for r in accepted.where("rows = 0").select("month").collect()]
        self._replace_months(flatten_payloads(accepted).repartition("source_month").sortWithinPartitions("source_month", "obs_time"), "raw_weather")
        if bare:
            self.empty_months("raw_weather", sorted(set(bare) & set(self.months("raw_weather"))))

    def raw_weather(self) -> DataFrame:
        """The weather hours; without rows before an accepted payload was loaded."""
        if not self.exists("raw_weather"):
            return self.spark.createDataFrame([], RAW_WEATHER)
        return self.spark.read.parquet(self.path("raw_weather")).select(*RAW_WEATHER.fieldNames())

    def refused_weather(self) -> DataFrame:
        """Payloads refused so far, once each, with the lengths of their arrays and the reason."""
        if not self.exists("refused_weather"):
            return refused_payloads(payload_lengths(self.spark.createDataFrame([], PAYLOAD_SCHEMA)))
        return self.spark.read.parquet(self.path("refused_weather")).dropDuplicates(["month", "fetched_at"])

    # ------------------------------------------------------------------ fact
    def fact_model(self) -> FactModel:
        """The columns that the fact has now."""
        return stored_model(self.spark, self.path("fact_model"))[0]

    def change_fact_model(self, add: dict[str, str] | None = None, drop: list[str] | None = None) -> None:
        """Add and remove columns of the fact from now on, without rebuilding it.

        ``add`` maps names to SQL expressions over staged trips, such as
        ``{"vendor_id": "vendor_id"}``. Stored rows have NULL there until an upsert replaces them.
        """
        model, version = stored_model(self.spark, self.path("fact_model"))
        staged = stage_trips(self.raw_trips())
        save_model(self.path("fact_model"), staged, model.changed(staged, add or {}, drop or []), version + 1)

    def fact(self) -> DataFrame:
        """The trip fact with the columns of its model; without rows before it is first built."""
        schema = self.fact_model().schema
        if not self.exists("fact_trips"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path("fact_trips")).select(*schema.fieldNames())

    def stored_fact_files(self) -> DataFrame:
        """Month, file name and pickup date of each stored fact row."""
        return self.spark.read.parquet(self.path("fact_trips")).select("source_month", F.col("_metadata.file_name").alias("file"), "pickup_date")

    def build_fact(self) -> None:
        """Rebuild the fact in full from every raw month.

        One range shuffle lays the trips out by month and date and brings each trip's copies together.
        """
        model, raw = self.fact_model(), self.raw_trips()
        with enough_tasks(self.spark, raw.count()):
            self._replace_table(build_clustered_fact(stage_trips(raw), model.schema.fieldNames(), model.added), "fact_trips")
        self._note_merged()

    def replace_fact_months(self, fact: DataFrame) -> None:
        """Replace the months that ``fact`` has rows of; it must not be computed from them."""
        self._replace_months(fact, "fact_trips")

    def fact_high_month(self) -> str | None:
        if not self.exists("fact_trips"):
            return None
        row = self.spark.read.parquet(self.path("fact_trips")).agg(F.max("source_month")).first()
        return row[0]

    def upsert_fact(self, full_refresh: bool = False) -> None:
        """Bring the fact up to date with the raw table.

        A first run or a full refresh rebuilds every month. Otherwise the
        batch is the fact built over raw months at or after the fact's latest
        month; fact rows whose id is in the batch are replaced and the batch
        is added. A valid trip lies in exactly one month (its pickup month),
        so only months at or after that month are read back and rewritten, and
        of these only the ones whose raw trips, fact trips or fact columns changed
        since they were last merged: merging the others would change nothing.
        """
        high = None if full_refresh else self.fact_high_month()
        if high is None:
            self.build_fact()
            return
        bases = self._fact_bases().where(F.col("source_month") >= high)
        if self.exists("fact_merges"):
            bases = bases.join(self.spark.read.parquet(self.path("fact_merges")), ["source_month", "basis"], "left_anti")
        months = [r["source_month"] for r in bases.collect()]
        if not months:
            return
        model = self.fact_model()
        staged = stage_trips(self.raw_trips().where(F.col("source_month").isin(months)))
        stored = self.fact().where(F.col("source_month").isin(months))
        columns = model.schema.fieldNames()
        # Spark swaps the months' folders only after all new files are written, so the old ones can be read until then.
        with enough_tasks(self.spark, staged.count() + stored.count()):
            fact = build_clustered_fact(staged, columns, model.added) if stored.isEmpty() else upsert_clustered_fact(staged, stored, columns, model.added)
            self._replace_months(fact, "fact_trips")
        self._note_merged(months)

    def _fact_bases(self) -> DataFrame:
        """For each raw month a digest of what its fact trips result from: the files of both tables and the fact's model.

        File names are never used twice, so a month whose digest was noted after a merge has not changed since.
        """
        version = stored_model(self.spark, self.path("fact_model"))[1]
        files = [self.spark.read.parquet(self.path(t)).select("source_month", F.col("_metadata.file_name").alias("file"), F.lit(t).alias("table"))
                 for t in ("raw_trips", "fact_trips") if self.exists(t)]
        return (reduce(DataFrame.union, files).distinct().groupBy("source_month")
                .agg(F.md5(F.concat_ws("|", F.lit(version), F.sort_array(F.collect_list("file")))).alias("basis"), F.max("table").alias("last"))
                .where("last = 'raw_trips'").select("source_month", "basis"))

    def _note_merged(self, months: list[str] | None = None) -> None:
        """Note that these months of the fact, or all, are up to date with the raw trips."""
        bases = self._fact_bases()
        (bases.where(F.col("source_month").isin(months)) if months else bases).coalesce(1).write.mode("append").parquet(self.path("fact_merges"))

    def backfill(self, landed: DataFrame) -> None:
        """Apply a series of landed deliveries to the raw table and the fact in one pass each.

        Ends in the same state as applying them one by one with
        :meth:`apply_trip_deliveries` and :meth:`upsert_fact` after each, for
        a warehouse whose fact starts empty; see :mod:`tripmart.plans.replay`.
        """
        from tripmart.plans.replay import replay_fact
        self.apply_trip_deliveries(landed)
        self._replace_months(replay_fact(landed), "fact_trips")

    # -------------------------------------------------------- stored rollup
    def refresh_rollup(self, rollup: DataFrame, table: str, key: list[str]) -> str:
        """Write a new version of a stored rollup and switch readers to it.

        The new version is written beside the old one, its key is checked for
        uniqueness, and only then is its commit marker written; readers take
        the newest committed version, so they see the old or the new rollup,
        never a mix.
        """
        version = _dt.datetime.now(_dt.timezone.utc).strftime("v%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        target = f"{self.path(table)}/{version}"
        rollup.write.mode("errorifexists").parquet(target)
        written = self.spark.read.parquet(target)
        repeats = written.groupBy(*key).count().where(F.col("count") > 1).limit(1).count()
        if repeats:
            raise ValueError(f"{table}: version {version} repeats its key {key}; readers keep the old one")
        self.spark.createDataFrame([(version,)], "version string").coalesce(1) \
            .write.mode("overwrite").json(f"{target}/_committed")
        return version

    def current_version(self, table: str) -> str:
        markers = self.spark.read.json(f"{self.path(table)}/*/_committed")
        row = markers.agg(F.max("version")).first()
        if row is None or row[0] is None:
            raise FileNotFoundError(f"{table} has no committed version")
        return row[0]

    def read_rollup(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(table)}/{self.current_version(table)}")

    # -------------------------------------------------------- clustered copies
    def cluster_by_date(self, fact: DataFrame, table: str = "fact_by_date") -> DataFrame:
        """Store the fact grouped and ordered by pickup date, month-partitioned."""
        self._replace_table(clustered(fact), table)
        return self.spark.read.parquet(self.path(table)).select(*FACT_COLUMNS)

    def cluster_by_zone(self, fact: DataFrame, table: str = "fact_by_zone") -> DataFrame:
        """Store a narrow copy of the fact ordered by pickup zone, then date."""
        cols = ["trip_id", "pickup_zone_id", "pickup_date", "fare_amount", "total_amount", "tip_pct"]
        narrow = fact.select(*cols)
        (narrow.repartitionByRange("pickup_zone_id", "pickup_date", "trip_id")
         .sortWithinPartitions("pickup_zone_id", "pickup_date", "trip_id")
         .write.mode("overwrite").option("maxRecordsPerFile", self.rows_per_file).parquet(self.path(table)))
        return self.spark.read.parquet(self.path(table)).select(*cols)

    def cluster_by_date_and_zone(self, fact: DataFrame, table: str = "fact_by_date_and_zone") -> DataFrame:
        """Store the fact in one copy in which a day's trips and a zone's trips both lie in few files.

        The trip id spreads a busy zone's day over several tasks. Trips without a zone count as zone 0.
        """
        day = F.datediff("pickup_date", F.lit("1970-01-01").cast("date"))
        placed = fact.withColumn("_place", interleaved_bits(day, F.coalesce("pickup_zone_id", F.lit(0))))
        (placed.repartitionByRange("_place", "trip_id").sortWithinPartitions("_place", "trip_id").drop("_place")
         .write.mode("overwrite").option("maxRecordsPerFile", self.rows_per_file).parquet(self.path(table)))
        return self.spark.read.schema(fact.schema).parquet(self.path(table))


def delivery_keys(landed: DataFrame) -> list[tuple[str, int]]:
    """The (source_month, landing time in epoch microseconds) of each delivery, oldest first."""
    rows = (landed.select("source_month", F.unix_micros("landed_at").alias("us")).distinct()
            .orderBy("us", "source_month").collect())
    return [(r["source_month"], r["us"]) for r in rows]


def of_deliveries(landed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The landed rows of ``deliveries`` (source_month, landed_at).

    That list has one row per delivery, so every task gets a copy and picks its rows where
    it reads them. Matched by a shuffle, each delivery would gather in one task.
    """
    return landed.join(F.broadcast(deliveries.select("source_month", "landed_at")), ["source_month", "landed_at"], "left_semi")


def one_delivery(landed: DataFrame, key: tuple[str, int]) -> DataFrame:
    """The landed rows of one delivery."""
    month, us = key
    return landed.where((F.col("source_month") == month) &
                        (F.col("landed_at") == F.timestamp_micros(F.lit(us))))
