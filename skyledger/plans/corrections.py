"""Putting right what earlier loads did, without losing what came after them.

Four corrections work on a versioned store whose batches have been loaded:

* backfill: a batch that was rejected for a few bad records is loaded without them;
* withdrawal: a faulty batch is taken out again;
* retry: payload records that were skipped for want of their launch are loaded once it has arrived;
* links: payloads get back the links that were cleared when their launch was sent again.

None of them patches the current tables, where it is no longer known which record a row replaced.
They merge the initial tables and all records anew, in their turn, so that no old record wins over
a newer one. The result is committed as one more version. The version says which corrections it
holds: later loads build on them, later corrections repeat them, and a correction that changes
nothing writes nothing.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import flatten, merge
from skyledger.operators.integrity import bad_batches
from skyledger.operators.merge import Feeds, Store
from skyledger.plans import load
from skyledger.schemas import FEED_NAMES, FEED_TABLES, REQUIRED_LAUNCH_FIELDS, REQUIRED_ROCKET_FIELDS
from skyledger.session import fresh_dir
from skyledger.sources.store import (StoreFiles, StoreWriter, Version, committed_versions, late_entries,
                                     latest_version, new_version_dir)
from skyledger.sources.tables import table_path

REQUIRED = {"rocket_feed": REQUIRED_ROCKET_FIELDS, "launch_feed": REQUIRED_LAUNCH_FIELDS, "payload_feed": ()}


#: The tables that a correction of payloads alone leaves as they are.
OTHER_TABLES = tuple(t for t in load.TABLES if t != "payloads")


@dataclass(frozen=True)
class Corrections:
    """What a version holds beyond plain loads: batches withdrawn and backfilled, payloads retried,
    links restored."""
    withdrawn: tuple[int, ...] = ()
    backfilled: tuple[int, ...] = ()
    retried: bool = False
    links_restored: bool = False


def corrections_of(version: Version) -> Corrections:
    return Corrections(**{k: tuple(v) if isinstance(v, list) else v for k, v in version.corrections.items()})


def missing_fields(table: str) -> Column:
    """The required fields that a feed record lacks, as an array of names."""
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED[table]]
    return F.filter(F.array(*names), lambda c: c.isNotNull()) if names else F.array().cast("array<string>")


class LoadedStore:
    """A store with its initial tables and the feed records that its loads have taken in."""

    def __init__(self, spark: SparkSession, feeds_dir: str, store_root: str):
        self.spark, self.files = spark, StoreFiles(spark, store_root)
        current = latest_version(self.files)
        if current is None or current.batch is None:
            raise ValueError(f"no batch has been loaded into {store_root}")
        self.current: Version = current
        self.initial: Store = load.store_at(spark, committed_versions(self.files)[0].tables_dir)
        late = [path for path, _ in late_entries(self.files)]
        self._feeds = {}
        for feed, table in FEED_NAMES.items():
            rows = load.read_table(spark, feeds_dir, table).where(F.col("batch") <= current.batch)
            if late:
                known = spark.read.parquet(*late).where(F.col("feed") == feed).select("seq")
                rows = rows.join(known, "seq", "left_anti")
            self._feeds[table] = rows
        # One number per rejected batch.
        self.rejected = {r.batch for r in bad_batches(self._feeds["rocket_feed"],
                                                      self._feeds["launch_feed"]).collect()}

    def accepted(self, fixes: Corrections) -> Feeds:
        """The records that apply under some corrections."""
        whole = self.rejected - set(fixes.backfilled)
        feeds = []
        for table in FEED_TABLES:
            rows = self._feeds[table].where(~F.col("batch").isin(*whole, *fixes.withdrawn))
            feeds.append(rows.where((F.size(missing_fields(table)) == 0)))
        return Feeds(*feeds)

    def quarantine(self, fixes: Corrections) -> DataFrame:
        """The records that keep their batch from loading whole: feed, batch, seq, missing, record."""
        parts = [self._feeds[table].withColumn("missing", missing_fields(table))
                 .where(F.col("batch").isin(*fixes.backfilled) & (F.size("missing") > 0))
                 .select(F.lit(table).alias("feed"), "batch", "seq", "missing",
                         F.to_json(F.struct(*self._feeds[table].columns)).alias("record"))
                 for table in FEED_TABLES if REQUIRED[table]]
        return parts[0].unionByName(parts[1])

    def launch_sources(self, fixes: Corrections) -> DataFrame:
        """Which record every present launch comes from: id, name, seq (null if stored), batch."""
        alive = merge.survivors(merge.launch_spans(self.initial, self.accepted(fixes)))
        fed = F.col("_seq") != merge.STORED_SEQ
        return alive.select("id", "name", F.when(fed, F.col("_seq")).alias("seq"),
                            F.when(fed, F.col("_batch")).alias("batch"))

    def correct(self, fixes: Corrections) -> Version:
        """Commit the tables as they are under some corrections; the current version if it has them."""
        spark, current = self.spark, self.current
        if current.status == "corrected" and fixes == corrections_of(current):
            return current
        writer = StoreWriter(self.files)
        out = new_version_dir(self.files.root, current.batch)
        work = f"{out}-work"
        read = lambda name: spark.read.parquet(f"{work}/{name}")
        feeds, before = self.accepted(fixes), corrections_of(current)
        marks = {}
        if (fixes.withdrawn, fixes.backfilled) == (before.withdrawn, before.backfilled):
            # The same records apply, so only payloads change; when a launch was there is all they ask.
            load.write_table(merge.launch_spans(self.initial, feeds), f"{work}/launch_history")
            load.write_table(merge.classify_payload_records(read("launch_history"), feeds), f"{work}/classified")
            tables = {name: load.read_table(spark, current.tables_dir, name) for name in OTHER_TABLES}
        else:
            marks = load.merge_launches(spark, self.initial, feeds, current.high_water, work)
            tables = {name: merge.as_of(timeline, current.batch).select(*columns)
                      for name, (timeline, columns) in load.timelines(spark, work, OTHER_TABLES).items()}
        history, classified = read("launch_history"), read("classified")
        rows, retried = retried_payloads(self.initial, history, classified, fixes)
        load.write_table(rows, f"{work}/payload_versions")
        payloads, lost = linked_payloads(read("payload_versions"), history, fixes)
        writes = {name: partial(load.write_counted, rows, table_path(out, name))
                  for name, rows in {**tables, "payloads": payloads}.items()}
        for name, rows in (("payload_rejects", load.skipped_records(classified)),
                           ("quarantine", self.quarantine(fixes)), ("lost_links", lost), ("retried_payloads", retried)):
            writes[name] = partial(load.write_counted, rows, table_path(out, name))
        written = load.in_parallel(writes)
        self.current = replace(
            current, status="corrected", tables_dir=out, high_water=max(current.high_water, *marks.values(), 0),
            rows={t: written[t] for t in load.TABLES}, corrections=asdict(fixes), history=None)
        writer.commit(self.current)
        self.files.remove_own_folder(work)
        return self.current


def retried_payloads(store: Store, history: DataFrame, classified: DataFrame,
                     fixes: Corrections) -> tuple[DataFrame, DataFrame]:
    """Payload rows after the merge, and after a retry if there is one, with ``_written`` for the link
    that they were stored with; and what a retry makes of skipped records (seq, payload_id, launch_id,
    outcome)."""
    rows = merge.payload_versions(store, history, classified)
    present = _present(history)
    waiting = (classified.where(F.col("_reason") == "missing launch")
               .join(present, F.col("launch_id") == F.col("_present"), "left"))
    rivals = (classified.where(F.col("_reason").isNull()).select("id", "_seq")
              .unionByName(waiting.where("_present IS NOT NULL").select("id", "_seq"))
              .where("id IS NOT NULL").groupBy(F.col("id").alias("_rival")).agg(F.max("_seq").alias("_latest")))
    judged = waiting.join(rivals, F.col("id") == F.col("_rival"), "left").withColumn(
        "outcome", F.when(F.col("_present").isNull(), "missing")
        .when(F.col("_latest") > F.col("_seq"), "superseded").otherwise("loaded"))
    retried = judged.select(F.col("_seq").alias("seq"), F.col("id").alias("payload_id"), "launch_id", "outcome")
    columns = [*flatten.PAYLOAD_COLUMNS, "_written"]
    if fixes.retried:
        arrived = judged.where("outcome = 'loaded'").withColumn("_written", F.col("launch_id"))
        ids = arrived.where("id IS NOT NULL").select("id")
        rows = rows.join(ids, "id", "left_anti").select(*columns).unionByName(arrived.select(*columns))
    return rows.select(*columns), retried


def linked_payloads(rows: DataFrame, history: DataFrame, fixes: Corrections) -> tuple[DataFrame, DataFrame]:
    """The payloads table, with links restored if asked for; and the links that the merge cleared
    (payload_id, lost_launch_id, launch_id)."""
    cleared = F.col("launch_id").isNull() & F.col("_written").isNotNull()
    lost = rows.where(cleared).join(_present(history), F.col("_written") == F.col("_present"), "left")
    links = lost.select(F.col("id").alias("payload_id"), F.col("_written").alias("lost_launch_id"),
                        F.col("_present").alias("launch_id"))
    if fixes.links_restored:
        lost = lost.withColumn("launch_id", F.col("_present"))
        rows = rows.where(~cleared).select(*rows.columns).unionByName(lost.select(*rows.columns))
    return rows.select(*flatten.PAYLOAD_COLUMNS), links


def _present(history: DataFrame) -> DataFrame:
    return merge.survivors(history).select(F.col("id").alias("_present"))


def backfill(store: LoadedStore) -> Version:
    """Load the sound records of every rejected batch; the bad ones go to a quarantine."""
    fixes = corrections_of(store.current)
    return store.correct(replace(fixes, backfilled=tuple(sorted(store.rejected))))


def withdraw(store: LoadedStore, batch: int) -> Version:
    """Take a batch out of the tables. Later loads start after the last batch, so it stays out.

    A batch that was never applied is not withdrawn: nothing changes."""
    fixes = corrections_of(store.current)
    applied = {v.batch for v in load.batch_versions(store.files) if v.status == "applied"} | set(fixes.backfilled)
    if batch not in applied or batch in fixes.withdrawn:
        return store.current
    return store.correct(replace(fixes, withdrawn=(*fixes.withdrawn, batch)))


def _loaded(spark: SparkSession, tables_dir: str, store_root: str | None) -> LoadedStore:
    """The store after loading every batch of ``tables_dir`` that it lacks."""
    store_root = store_root or fresh_dir(spark, "corrected-store")
    load.run_load(spark, tables_dir, tables_dir, store_root)
    return LoadedStore(spark, tables_dir, store_root)


def backfill_rejected_batches(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load all batches, then the sound records of rejected ones; every launch then present, with the
    record that it comes from and whether that one was backfilled."""
    store = _loaded(spark, tables_dir, store_root)
    version = backfill(store)
    fixes = corrections_of(version)
    launches = store.launch_sources(fixes).select(
        "id", "name", "seq", F.coalesce(F.col("batch").isin(*fixes.backfilled), F.lit(False)).alias("backfilled"))
    return load.with_child_counts(spark, version.tables_dir, launches)


def withdraw_batch(spark: SparkSession, tables_dir: str, batch: int = 2, store_root: str | None = None) -> DataFrame:
    """Load all batches, then take one out; every launch whose row that removes, restores or reverts."""
    store = _loaded(spark, tables_dir, store_root)
    before = store.launch_sources(corrections_of(store.current))
    version = withdraw(store, batch)
    after = store.launch_sources(corrections_of(version))
    side = lambda rows, name: rows.select("id", F.coalesce("seq", F.lit(merge.STORED_SEQ)).alias(name))
    changed = (side(before, "old").join(side(after, "new"), "id", "full_outer")
               .where(~F.col("old").eqNullSafe(F.col("new")))
               .select("id", F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "restored")
                       .otherwise("reverted").alias("change"),
                       F.when(F.col("new") != merge.STORED_SEQ, F.col("new")).alias("seq")))
    return load.with_child_counts(spark, version.tables_dir, changed).withColumnRenamed("id", "launch_id")


def restore_payload_links(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load all batches, then give payloads back the links to launches that are still there; every
    payload row that had lost its link."""
    store = _loaded(spark, tables_dir, store_root)
    version = store.correct(replace(corrections_of(store.current), links_restored=True))
    return spark.read.parquet(table_path(version.tables_dir, "lost_links"))


def retry_skipped_payloads(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load all batches, then the payload records whose launch came too late for them; what became of
    every record that was skipped for want of its launch."""
    store = _loaded(spark, tables_dir, store_root)
    version = store.correct(replace(corrections_of(store.current), retried=True))
    return spark.read.parquet(table_path(version.tables_dir, "retried_payloads"))
