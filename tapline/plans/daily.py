"""The lake run day after day over every source it has, with the gold of each day kept.

A *load* is one listing-day's records.  It comes from the first source that has
it: the listing-day's last successful run of requests, its current raw object, or
its typed rows.  A ledger lists the loads by source and identity, so each is taken
once, however often a day is run and however late its input arrives.

All tables are versioned, and each commit is one step.  The ledger commits first;
bronze and the counts per load then take up every ledger version they lack, and
silver and gold say in their tags up to which they go.  A run that stopped anywhere
is finished by the next one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions import json as J
from tapline.operators import aggregates
from tapline.operators.versions import VersionedTable
from tapline.plans.common_sql import OBJECT_ARRAY, RUNS
from tapline.plans.fetch import quarantine_reason
from tapline.session import new_workspace
from tapline.sources import fetchlog, raw, tables
from tapline.sources.fetchlog import DAY_KEYS

RUN, OBJECT, ROWS = 1, 2, 3  # the sources, in order of preference
_COUNTS = ["brewery_type", "country"]


@dataclass(frozen=True)
class Sources:
    """The tables that a lake is fed from; each may grow between runs."""

    meta: DataFrame
    fetches: DataFrame
    objects: DataFrame
    rows: DataFrame

    def where(self, condition) -> Sources:
        return Sources(*(t.where(condition) for t in (self.meta, self.fetches, self.objects, self.rows)))


class DailyLake:
    """Ledger, bronze, silver and gold of one lake; ``stop`` is called before every commit and may raise."""

    def __init__(self, spark: SparkSession, root: str, stop: Callable[[str], None] | None = None):
        self.spark, self.stop = spark, stop or (lambda step: None)
        table = lambda name: VersionedTable(spark, f"{root}/{name}")
        self.ledger, self.rejects, self.bronze = table("ledger"), table("quarantine/inputs"), table("bronze/breweries")
        self.counts, self.silver, self.gold = table("bronze/load-counts"), table("silver/breweries-country"), table("gold/aggregate-breweries")

    def _write(self, table: VersionedTable, rows: DataFrame, mode: str = "append", **options) -> None:
        table.write(rows, mode=mode, stop=lambda: self.stop(table.path.rsplit("/", 1)[-1]), **options)

    def _known(self, table: VersionedTable, schema: str) -> DataFrame:
        return table.read(with_version=True) if table.versions() else self.spark.createDataFrame([], f"{schema}, _version long")

    def loads(self) -> DataFrame:
        """Every listing-day's valid load: listing_id, extracted_on, source, source_id, load (its ledger version)."""
        entries = self._known(self.ledger, "listing_id long, extracted_on date, source int, source_id long")
        last = F.max_by(F.struct("source", "source_id", F.col("_version").alias("load")), "_version")
        return entries.groupBy(*DAY_KEYS).agg(last.alias("l")).select(*DAY_KEYS, "l.*")

    # ---- the steps of a run --------------------------------------------------------
    def run(self, sources: Sources, until: dt.date | None = None) -> None:
        """Bring the lake up to ``until`` (default: all days); a day that was run already changes only by new input."""
        if until is not None:
            sources = sources.where(F.col("extracted_on") <= F.lit(until))
        self._catch_up(sources)
        self._quarantine(sources)
        self._enter_new_loads(sources)
        self._catch_up(sources)
        if self.ledger.versions():
            self._refresh_silver()
            self._publish_gold()

    def _open_requests(self, sources: Sources) -> tuple[DataFrame, DataFrame]:
        """The requests of listing-days whose newest run is not loaded."""
        newest = sources.meta.groupBy(*DAY_KEYS).agg(F.max_by("meta_id", F.struct("requested_at", "meta_id")).alias("source_id"))
        settled = newest.join(self.loads().where(F.col("source") == RUN), [*DAY_KEYS, "source_id"], "left_semi").select(*DAY_KEYS)
        return sources.meta.join(settled, DAY_KEYS, "left_anti"), sources.fetches.join(settled, DAY_KEYS, "left_anti")

    def _new_objects(self, sources: Sources) -> DataFrame:
        """Each listing-day's latest write, with its content, unless it is loaded, rejected or not needed."""
        last = F.max_by("object_version", F.struct("written_at", "object_version")).alias("object_version")
        current = sources.objects.groupBy(*DAY_KEYS).agg(last)
        known = self.loads()
        seen = known.where(F.col("source") == OBJECT).select("source_id").union(self._rejected(OBJECT))
        wanted = current.join(seen, F.col("object_version") == F.col("source_id"), "left_anti").join(
            known.where(F.col("source") < OBJECT), DAY_KEYS, "left_anti"
        )
        return sources.objects.join(wanted.select("object_version"), "object_version", "left_semi")

    def _rejected(self, source: int) -> DataFrame:
        rejected = self._known(self.rejects, "source int, source_id long")
        return rejected.where(F.col("source") == source).select("source_id")

    def _write_new(self, table: VersionedTable, rows: DataFrame) -> None:
        """Append small ``rows`` as a version, unless there are none."""
        rows = rows.cache()
        if not rows.isEmpty():
            self._write(table, rows)
        rows.unpersist()

    def _quarantine(self, sources: Sources) -> None:
        """Enter every page and raw object that cannot be used, once, with the reason."""
        pages = fetchlog.distinct_fetches(self._open_requests(sources)[1]).select(
            F.lit(RUN).alias("source"), F.col("fetch_id").alias("source_id"), *DAY_KEYS, quarantine_reason(F.col("status"), F.col("body")).alias("reason")
        )
        objects = self._new_objects(sources).select(
            F.lit(OBJECT).alias("source"), F.col("object_version").alias("source_id"), *DAY_KEYS, raw.object_problem(F.col("content")).alias("reason")
        )
        new = pages.join(self._rejected(RUN), "source_id", "left_anti").select(*objects.columns).union(objects)
        self._write_new(self.rejects, new.where(F.col("reason").isNotNull()))

    def _enter_new_loads(self, sources: Sources) -> None:
        """Commit the loads that the ledger lacks: of each listing-day the first source that has it."""
        runs = fetchlog.landed_runs(*self._open_requests(sources)).select(*DAY_KEYS, F.lit(RUN).alias("source"), F.col("meta_id").alias("source_id"))
        # What is left of the new objects after the quarantine can be loaded.
        objects = self._new_objects(sources).select(*DAY_KEYS, F.lit(OBJECT).alias("source"), F.col("object_version").alias("source_id"))
        landed = F.max(F.unix_micros(F.col("landed_at").cast("timestamp"))).alias("source_id")
        rows = sources.rows.groupBy(*DAY_KEYS).agg(landed).select(*DAY_KEYS, F.lit(ROWS).alias("source"), "source_id")
        found = runs.union(objects).union(rows).groupBy(*DAY_KEYS).agg(F.min(F.struct("source", "source_id")).alias("f")).select(*DAY_KEYS, "f.*")
        known = self.loads().select(*DAY_KEYS, F.struct("source", "source_id").alias("known"))
        better = F.col("known").isNull() | (F.col("source") < F.col("known.source")) | (
            (F.col("source") == F.col("known.source")) & (F.col("source_id") != F.col("known.source_id"))
        )
        self._write_new(self.ledger, found.join(known, DAY_KEYS, "left").where(better).select(*found.columns))

    def _records(self, entries: DataFrame, sources: Sources) -> DataFrame:
        """The records of the ledger's ``entries``, read from their sources."""
        of = lambda source: entries.where(F.col("source") == source)
        meta, fetches = (t.join(of(RUN), DAY_KEYS, "left_semi") for t in (sources.meta, sources.fetches))
        pages = fetchlog.page_results(meta, fetches).where(F.col("page").between(1, F.col("n_pages")))
        loaded = pages.join(of(RUN).select(F.col("source_id").alias("meta_id")), "meta_id", "left_semi")
        objects = sources.objects.join(of(OBJECT).select(F.col("source_id").alias("object_version")), "object_version", "left_semi")
        columns = [*DAY_KEYS, *J.RECORD_FIELDS]
        return (
            fetchlog.explode_records(loaded, DAY_KEYS).select(*columns)
            .union(fetchlog.explode_records(objects.withColumnRenamed("content", "body"), DAY_KEYS).select(*columns))
            .union(sources.rows.join(of(ROWS), DAY_KEYS, "left_semi").select(*columns))
        )

    def _catch_up(self, sources: Sources) -> None:
        """Append the records and the counts of every ledger version that bronze lacks."""
        for entered in self.ledger.versions():
            load = str(entered.version)
            if load not in {v.tag for v in self.bronze.versions()}:
                records = self._records(self.ledger.read(entered.version, only=True), sources)
                self._write(self.bronze, records.withColumn("load", F.lit(entered.version).cast("long")), tag=load)
            if load not in {v.tag for v in self.counts.versions()}:
                version = next(v.version for v in self.bronze.versions() if v.tag == load)
                records = self.bronze.read(version, only=True).withColumn("country", F.nullif("country", F.lit("")))
                self._write(self.counts, aggregates.grouped_count(records, [*DAY_KEYS, "load", *_COUNTS]), tag=load)

    def _refresh_silver(self) -> None:
        """Replace silver, by country, with every listing's latest load, unless it has them."""
        upto = str(self.ledger.latest_version())
        if upto in {v.tag for v in self.silver.versions()}:
            return
        latest = self.loads().groupBy("listing_id").agg(F.max(F.struct("extracted_on", "load")).alias("l")).select("listing_id", "l.*")
        rows = self.bronze.read().join(latest, [*DAY_KEYS, "load"], "left_semi").drop("load")
        self._write(self.silver, rows, mode="overwrite", partition_by="country", tag=upto)

    def _published(self) -> dict[str, int]:
        """For each day with gold the ledger version that its newest gold goes up to."""
        return {day: int(upto) for day, upto in (v.tag.split("/") for v in self.gold.versions())}

    def _publish_gold(self) -> None:
        """Count silver as of every day that new loads change, from the counts of its loads: one gold version a day."""
        upto = self.ledger.latest_version()
        done = max(self._published().values(), default=-1)
        if done == upto:
            return
        loads = self.loads()
        days = loads.select(F.col("extracted_on").alias("day")).distinct()
        # A load is current from its day until its listing's next one.
        following = Window.partitionBy("listing_id").orderBy("extracted_on")
        last = F.date_add(F.lit(loads.agg(F.max("extracted_on")).first()[0]), 1)
        until = F.date_sub(F.coalesce(F.lead("extracted_on").over(following), last), 1)
        spans = loads.withColumn("until", until)
        current = spans.withColumn("day", F.explode(F.sequence("extracted_on", "until"))).join(days, "day", "left_semi")
        changed = sorted(r.day for r in current.where(F.col("load") > done).select("day").distinct().collect())
        counts = current.where(F.col("day").isin(changed)).join(self.counts.read(), [*DAY_KEYS, "load"])
        gold = counts.groupBy("day", *_COUNTS).agg(F.sum("count_id").alias("count_id")).withColumn("upto", F.lit(upto))
        self.gold.write_many(
            gold, ["day", "upto"], mode="append", drop_keys=["day", "upto"], each_overwrites=True,
            keys=[(d, upto) for d in changed], stop=lambda: self.stop("gold"),
        )

    def gold_by_day(self) -> DataFrame:
        """The newest gold of each day: extracted_on, brewery_type, country, count_id."""
        newest = [f"{day}/{upto}" for day, upto in self._published().items()]
        if not newest:
            return self.spark.createDataFrame([], "extracted_on date, brewery_type string, country string, count_id long")
        rows = self.gold.read_each("tag").where(F.col("tag").isin(newest))
        return rows.select(F.to_date(F.substring_index("tag", "/", 1)).alias("extracted_on"), *_COUNTS, "count_id")


def daily_lake_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold of every day that any source has, from one lake.

    The days before the newest are a backlog that one run takes up; the newest day
    has a run of its own, as every day has from then on.
    """
    sources = Sources(
        tables.listing_meta(spark, tables_dir), tables.page_fetches(spark, tables_dir),
        tables.raw_extracts(spark, tables_dir), tables.snapshots(spark, tables_dir),
    )
    lake = DailyLake(spark, new_workspace(spark, "daily_lake_runs"))
    newest = max((d for t in (sources.meta, sources.objects, sources.rows) if (d := t.agg(F.max("extracted_on")).first()[0])), default=None)
    if newest is not None:
        lake.run(sources, newest - dt.timedelta(days=1))
        lake.run(sources, newest)
    return lake.gold_by_day()


# The job's result in plain SQL over the input tables.
DAILY_LAKE_RUNS_SQL = f"""
WITH {RUNS},
objects AS (
  SELECT listing_id, extracted_on, arg_max(content, (written_at, object_version)) AS content FROM raw_extracts GROUP BY 1, 2),
usable AS (SELECT * FROM objects WHERE {OBJECT_ARRAY.format(b="content")} AND json_array_length(content) > 0),
loads AS (
  SELECT listing_id, extracted_on, min(source) AS source FROM (
    SELECT listing_id, extracted_on, 1 AS source FROM landed UNION ALL SELECT listing_id, extracted_on, 2 FROM usable
    UNION ALL SELECT listing_id, extracted_on, 3 FROM brewery_snapshots) GROUP BY 1, 2),
records AS (
  SELECT 1 AS source, listing_id, extracted_on, id, json_extract_string(e, '$.brewery_type') AS brewery_type, json_extract_string(e, '$.country') AS country
  FROM landed_elements
  UNION ALL SELECT 2, listing_id, extracted_on, json_extract_string(e, '$.id'), json_extract_string(e, '$.brewery_type'), json_extract_string(e, '$.country')
  FROM (SELECT listing_id, extracted_on, unnest(json_extract(content, '$[*]')) AS e FROM usable)
  UNION ALL SELECT 3, listing_id, extracted_on, id, brewery_type, country FROM brewery_snapshots),
silver AS (
  SELECT d.extracted_on AS day, l.listing_id, max(l.extracted_on) AS extracted_on
  FROM (SELECT DISTINCT extracted_on FROM loads) d JOIN loads l ON l.extracted_on <= d.extracted_on GROUP BY 1, 2)
SELECT s.day AS extracted_on, brewery_type, nullif(country, '') AS country, count(id) AS count_id
FROM silver s JOIN loads l USING (listing_id, extracted_on) JOIN records r USING (listing_id, extracted_on, source) GROUP BY 1, 2, 3
"""
