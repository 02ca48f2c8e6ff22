"""Merge feed records into stored tables, as a set-based job over all loadable batches at once.

Records apply in feed order: stored rows first, then feed records of loadable batches by ``seq``
(``seq`` grows with the batch number). The rules:

* **Two keys** (rockets, launches). A record evicts every earlier row sharing its id *or* its
  name. Hence a row survives exactly when no later candidate shares its id or its name. Both
  windows run over the same candidates and the rows are filtered once; deduplicating by id and
  then by name would be wrong: ``(R1, A), (R2, A), (R2, B)`` must leave only ``(R2, B)``.
* **One key** (launch dates, payloads). The last record per key replaces the whole row.
* **Children** (launch cores). Every surviving launch keeps exactly the cores of its surviving
  version; cores of replaced or evicted launches are gone.
* **Links** (payloads). Replacing or evicting a launch clears the link of every payload written
  before that batch. A payload record is accepted only if its launch is present right after its
  own batch's launch merge; otherwise it is skipped and the stored row stays as it was.

For every candidate the *deleter* is the first later candidate sharing its id or its name; its
batch tells when the row left the table. That single fact yields the survivors, the displaced
stored launches, the name evictions, the replaced-row pairs for the change log, and the batches
during which each launch id was present.

NULL keys never match: rows with a NULL id are spread over their own window partitions (the
partition key is salted with ``seq``) rather than piling into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import canonical_json
from skyledger.operators import flatten
from skyledger.operators.integrity import bad_batches, only_good
from skyledger.schemas import CORE_ELEMENT

STORED_BATCH = 0
STORED_SEQ = -1

JSON_LAUNCH_COLUMNS = ("fairings_ships_json", "failures_json", "crew_json", "ships_json",
                       "capsules_json")


@dataclass(frozen=True)
class Store:
    """The five stored tables as one version of the registry."""
    rockets: DataFrame
    launches: DataFrame
    launch_dates: DataFrame
    launch_cores: DataFrame
    payloads: DataFrame


@dataclass(frozen=True)
class Feeds:
    """Feed records to apply, in stored shape or as they arrived."""
    rocket_feed: DataFrame
    launch_feed: DataFrame
    payload_feed: DataFrame

    def loadable(self) -> "Feeds":
        """Only the records of batches that pass required-field validation."""
        bad = bad_batches(self.rocket_feed, self.launch_feed)
        return Feeds(only_good(self.rocket_feed, bad), only_good(self.launch_feed, bad),
                     only_good(self.payload_feed, bad))


def _stored(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.select(*columns, F.lit(STORED_BATCH).cast("long").alias("_batch"),
                     F.lit(STORED_SEQ).cast("long").alias("_seq"))


def _salted(key: str) -> list[Column]:
    """Partition key that keeps equal non-null keys together and gives every NULL key row a
    partition of its own (NULL keys never match each other)."""
    return [F.col(key), F.when(F.col(key).isNull(), F.col("_seq"))]


def rocket_candidates(store: Store, feeds: Feeds) -> DataFrame:
    """Stored rockets, then flattened rocket records of loadable batches."""
    feed = flatten.flatten_rockets(feeds.rocket_feed, keep=("batch", "seq")) \
        .withColumnRenamed("batch", "_batch").withColumnRenamed("seq", "_seq")
    return _stored(store.rockets, flatten.ROCKET_COLUMNS).unionByName(feed)


def launch_history(store: Store, feeds: Feeds) -> DataFrame:
    """``conflict_history`` of the launch candidates (ids are never null and ``(id, seq)`` is
    unique, so the narrow form applies)."""
    return conflict_history(launch_candidates(store, feeds), unique_rows=True)


def launch_spans(store: Store, feeds: Feeds, *columns: str) -> DataFrame:
    """``launch_history`` without the full rows: id, name and the given columns only, for jobs that
    ask when a launch was present rather than what it held."""
    return conflict_history(launch_candidates(store, feeds).select("id", "name", "_seq", "_batch", *columns))


def launch_candidates(store: Store, feeds: Feeds) -> DataFrame:
    """Stored launches, then flattened launch records of loadable batches, each with its raw
    ``cores`` list (NULL for stored rows, whose cores live in the stored cores table)."""
    stored = _stored(store.launches, flatten.LAUNCH_COLUMNS).withColumn(
        "cores", F.lit(None).cast(f"array<{CORE_ELEMENT}>"))
    feed = (flatten.flatten_launches(feeds.launch_feed, keep=("batch", "seq", "cores"))
            .withColumnRenamed("batch", "_batch").withColumnRenamed("seq", "_seq"))
    return stored.unionByName(feed)


def conflict_history(cands: DataFrame, id_col: str = "id", name_col: str = "name",
                     unique_rows: bool = False) -> DataFrame:
    """Add, per candidate, who deletes it and when.

    ``_del_seq`` / ``_del_batch``: seq and batch of the first later candidate sharing the id or
    the name (NULL for survivors); ``_del_kind``: ``replaced`` when that candidate shares the id,
    ``evicted`` when it shares only the name; ``_del_by``: its id.
    Rows with equal ``_seq`` (stored rows) never delete each other.

    With ``unique_rows`` (non-null ids, and ``(id, _seq)`` unique, as for launches) the windows
    sort only the narrow ``(id, name, _seq, _batch)`` rows and the result is joined back to the
    full rows on ``(id, _seq)``: one shuffle of wide rows instead of two.
    """
    if not unique_rows:
        return _deleters(cands, id_col, name_col)
    narrow = _deleters(cands.select(id_col, name_col, "_seq", "_batch"), id_col, name_col)
    return cands.join(narrow.drop(name_col, "_batch"), [id_col, "_seq"], "inner")


def _deleters(cands: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """The two windows behind ``conflict_history``, over whatever columns ``cands`` has."""
    # Rows with a strictly greater seq, as a running frame over seq descending: Spark grows such
    # a frame incrementally, where a frame ending at "unbounded following" is re-aggregated per row.
    later = (Window.unboundedPreceding, -1)
    w_id = Window.partitionBy(*_salted(id_col)).orderBy(F.col("_seq").desc()).rangeBetween(*later)
    w_name = Window.partitionBy(*_salted(name_col)).orderBy(F.col("_seq").desc()).rangeBetween(*later)
    next_id = F.min(F.struct(F.col("_seq").alias("seq"), F.col("_batch").alias("batch"))).over(w_id)
    next_name = F.min(F.struct(F.col("_seq").alias("seq"), F.col("_batch").alias("batch"),
                               F.col(id_col).alias("id"))).over(w_name)
    h = cands.withColumn("_next_id", next_id).withColumn("_next_name", next_name)
    by_id = F.col("_next_id.seq").isNotNull() & (
        F.col("_next_name.seq").isNull() | (F.col("_next_id.seq") <= F.col("_next_name.seq")))
    return (h.withColumn("_del_kind", F.when(by_id, "replaced")
                         .when(F.col("_next_name.seq").isNotNull(), "evicted"))
            .withColumn("_del_seq", F.when(by_id, F.col("_next_id.seq"))
                        .otherwise(F.col("_next_name.seq")))
            .withColumn("_del_batch", F.when(by_id, F.col("_next_id.batch"))
                        .otherwise(F.col("_next_name.batch")))
            .withColumn("_del_by", F.when(by_id, F.col(id_col)).otherwise(F.col("_next_name.id")))
            .drop("_next_id", "_next_name"))


def survivors(history: DataFrame) -> DataFrame:
    return history.where(F.col("_del_seq").isNull())


def merged_rockets(store: Store, feeds: Feeds) -> DataFrame:
    """Rockets after the merge, stored columns only."""
    return survivors(conflict_history(rocket_candidates(store, feeds))).select(*flatten.ROCKET_COLUMNS)


def merged_launches(history: DataFrame) -> DataFrame:
    """Launches after the merge, stored columns only."""
    return survivors(history).select(*flatten.LAUNCH_COLUMNS)


def last_per_key(df: DataFrame, key: str, order: str = "_seq") -> DataFrame:
    """The last row per non-null key by ``order``; rows with a NULL key are all kept.

    ``row_number() == 1`` plans as a window group limit that keeps one row per key within each
    input partition before the shuffle, so a key with many versions is cut down map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    keyed = (df.where(F.col(key).isNotNull()).withColumn("_rn", F.row_number().over(w))
             .where(F.col("_rn") == 1).drop("_rn"))
    return keyed.unionByName(df.where(F.col(key).isNull()))


def merged_launch_dates(store: Store, feeds: Feeds) -> DataFrame:
    """One date row per launch id: the latest record wins, rows of evicted launches stay."""
    stored = _stored(store.launch_dates, flatten.DATE_COLUMNS)
    feed = (flatten.split_launch_dates(feeds.launch_feed, keep=("batch", "seq"))
            .withColumnRenamed("batch", "_batch").withColumnRenamed("seq", "_seq"))
    return last_per_key(stored.unionByName(feed), "launch_id").select(*flatten.DATE_COLUMNS)


def core_id_base(launch_cores: DataFrame) -> DataFrame:
    """One row: the id high-water mark of a stored cores table (0 when it is empty)."""
    return launch_cores.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("high_water"))


def fresh_core_rows(records: DataFrame, high_water: Column) -> DataFrame:
    """Exploded cores of feed launch records (``seq``, ``id``, ``cores``, ``_from`` = batch) with new
    ids, dense per batch: batch ``b`` owns the range after the ranges of earlier batches,
    ``start_b + (seq - first seq of b) * width_b + core_pos`` with ``width_b`` its longest cores
    list. Ids are unique, above ``high_water`` and increase with ``(seq, core_pos)``. The offsets
    come from a table with one row per batch number, which is broadcast."""
    per_batch = records.groupBy("_from").agg(
        F.min("seq").alias("_first"), F.max("seq").alias("_last"),
        F.coalesce(F.max(F.size("cores")), F.lit(1)).alias("_width"))
    span = (F.col("_last") - F.col("_first") + 1) * F.col("_width")
    before = Window.orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_batch.withColumn(
        "_start", high_water + 1 + F.coalesce(F.sum(span).over(before), F.lit(0)))
    keep = tuple(c for c in records.columns if c not in ("id", "cores"))
    return (flatten.explode_cores(records, keep=keep)
            .join(F.broadcast(offsets), "_from")
            .withColumn("id", F.when(F.col("_start") + span >= F.lit(2 ** 62),
                                     F.raise_error(F.lit("core id range exhausted")))
                        .otherwise(F.col("_start") + (F.col("seq") - F.col("_first")) * F.col("_width")
                                   + F.col("core_pos")).cast("long"))
            .drop("_first", "_last", "_width", "_start"))


def merged_cores(history: DataFrame, store: Store, high_water: DataFrame | None = None) -> DataFrame:
    """Cores after the merge: stored rows of surviving stored launches keep their ids (with
    ``core_pos`` = rank of id within the launch from 0); cores of surviving feed records get new
    ids (see ``fresh_core_rows``), computed per row without a global sort."""
    alive = survivors(history)
    stored_ids = alive.where(F.col("_seq") == STORED_SEQ).select(F.col("id").alias("launch_id"))
    kept = (store.launch_cores.join(stored_ids, "launch_id", "left_semi")
            .withColumn("core_pos", (F.row_number().over(
                Window.partitionBy("launch_id").orderBy("id")) - 1).cast("int")))
    records = alive.where(F.col("_seq") != STORED_SEQ).select(
        F.col("_seq").alias("seq"), "id", "cores", F.col("_batch").alias("_from"))
    base = high_water if high_water is not None else core_id_base(store.launch_cores)
    fresh = fresh_core_rows(records, base.select("high_water").scalar())
    cols = ["id", *flatten.CORE_COLUMNS]
    return kept.select(*cols).unionByName(fresh.select(*cols))


def launch_presence(history: DataFrame) -> DataFrame:
    """Per launch candidate: the id and the batches during which that row was in the table,
    ``[from_batch, to_batch)`` with an open end for survivors."""
    return history.select(F.col("id").alias("_launch"), F.col("_batch").alias("_from"),
                          F.col("_del_batch").alias("_to"))


def last_displacement(history: DataFrame) -> DataFrame:
    """Per launch id: the last batch in which a row with that id was replaced or evicted."""
    return (history.where(F.col("_del_batch").isNotNull()).groupBy("id")
            .agg(F.max("_del_batch").alias("_cleared_in")))


def classify_payload_records(history: DataFrame, feeds: Feeds) -> DataFrame:
    """Flattened payload records of loadable batches with ``_reason``: NULL when accepted,
    ``no launch`` for a NULL or empty launch, ``missing launch`` when the launch is not present
    after the launch merge of the record's own batch."""
    flat = (flatten.flatten_payloads(feeds.payload_feed, keep=("batch", "seq"))
            .withColumnRenamed("batch", "_batch").withColumnRenamed("seq", "_seq"))
    no_launch = F.col("launch_id").isNull() | (F.col("launch_id") == "")
    linked = flat.where(~no_launch)
    presence = launch_presence(history)
    # A launch id has at most one row present at any time, so this join adds no rows.
    cond = ((F.col("launch_id") == F.col("_launch")) & (F.col("_from") <= F.col("_batch"))
            & (F.col("_to").isNull() | (F.col("_to") > F.col("_batch"))))
    checked = (linked.join(presence, cond, "left")
               .withColumn("_reason", F.when(F.col("_launch").isNull(), "missing launch"))
               .drop("_launch", "_from", "_to"))
    return checked.unionByName(flat.where(no_launch).withColumn("_reason", F.lit("no launch")))


def _clear_links(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Set ``launch_id`` to NULL where its launch was replaced or evicted after the row was written
    (``_batch`` is the batch that wrote it, 0 for stored rows). Rows without a link skip the join,
    so the many unlinked rows do not all hash to one task."""
    cleared = last_displacement(history).withColumnRenamed("id", "launch_id")
    linked = (rows.where(F.col("launch_id").isNotNull()).join(cleared, "launch_id", "left")
              .withColumn("launch_id", F.when(F.col("_cleared_in") > F.col("_batch"), F.lit(None))
                          .otherwise(F.col("launch_id")))
              .drop("_cleared_in"))
    return linked.unionByName(rows.where(F.col("launch_id").isNull()))


def payload_versions(store: Store, history: DataFrame, classified: DataFrame) -> DataFrame:
    """Every payload row after the merge with ``_batch`` (0 = stored), ``_old_launch`` (the stored
    link, for stored rows), ``_written`` (the link as it was stored or accepted) and the link already
    cleared where its launch was displaced later."""
    accepted = classified.where(F.col("_reason").isNull()).drop("_reason")
    newest = last_per_key(accepted, "id").withColumn("_old_launch", F.lit(None).cast("string"))
    stored = _stored(store.payloads, flatten.PAYLOAD_COLUMNS).withColumn("_old_launch", F.col("launch_id"))
    replaced_ids = newest.where(F.col("id").isNotNull()).select("id")
    kept = stored.join(replaced_ids, "id", "left_anti")
    return _clear_links(kept.unionByName(newest).withColumn("_written", F.col("launch_id")), history)


def merged_payloads(store: Store, history: DataFrame, classified: DataFrame) -> DataFrame:
    return payload_versions(store, history, classified).select(*flatten.PAYLOAD_COLUMNS)


def unlinked_stored_payloads(store: Store, history: DataFrame, classified: DataFrame) -> DataFrame:
    """Stored payload rows linked before the merge whose row after it has no link.

    A stored row replaced by an accepted record is judged by that record's final link.
    """
    versions = payload_versions(store, history, classified)
    final_new = (versions.where((F.col("_batch") > STORED_BATCH) & F.col("id").isNotNull())
                 .select("id", F.col("launch_id").alias("_new_link")))
    stored_kept = versions.where(F.col("_batch") == STORED_BATCH).select(
        "id", F.col("_old_launch").alias("old_launch_id"), F.col("launch_id").alias("_new_link"))
    stored_replaced = (store.payloads.select("id", F.col("launch_id").alias("old_launch_id"))
                       .where(F.col("id").isNotNull()).join(final_new, "id", "inner"))
    both = stored_kept.unionByName(stored_replaced)
    return both.where(F.col("old_launch_id").isNotNull() & F.col("_new_link").isNull()) \
        .select("id", "old_launch_id")


def displaced_stored_launches(history: DataFrame) -> DataFrame:
    """Stored launch ids that a loadable batch replaced by id or evicted by name."""
    per_id = history.groupBy("id").agg(
        F.max((F.col("_seq") == STORED_SEQ).cast("int")).alias("_stored"),
        F.max((F.col("_seq") != STORED_SEQ).cast("int")).alias("_resent"),
        F.max((F.col("_del_kind") == "evicted").cast("int")).alias("_evicted"))
    return (per_id.where((F.col("_stored") == 1) & ((F.col("_resent") == 1) | (F.col("_evicted") == 1)))
            .select(F.col("id").alias("launch_id"), (F.col("_resent") == 1).alias("replaced"),
                    (F.col("_evicted") == 1).alias("evicted")))


def name_evictions(history: DataFrame) -> DataFrame:
    """One row per launch row that a record with a different id removed by reusing its name."""
    return history.where(F.col("_del_kind") == "evicted").select(
        F.col("_del_seq").alias("seq"), F.col("_del_by").alias("new_id"), "name",
        F.col("id").alias("evicted_id"),
        F.when(F.col("_seq") == STORED_SEQ, "stored").otherwise("feed").alias("evicted_from"))


CHANGE_COLUMNS = tuple(c for c in flatten.LAUNCH_COLUMNS if c not in ("id", "date_key"))


def replacement_changes(history: DataFrame) -> DataFrame:
    """For every record that replaced the present row with its id: one row per differing column.

    NULL versus a value differs, two NULLs do not; JSON text compares as values.
    """
    old = history.where(F.col("_del_kind") == "replaced").select(
        F.col("_del_seq").alias("seq"), F.col("id").alias("launch_id"),
        *[F.col(c).alias(f"o_{c}") for c in CHANGE_COLUMNS])
    new = history.where(F.col("_seq") != STORED_SEQ).select(
        F.col("_seq").alias("seq"), *[F.col(c).alias(f"n_{c}") for c in CHANGE_COLUMNS])
    pairs = old.join(new, "seq", "inner")

    def differs(c: str) -> Column:
        o, n = F.col(f"o_{c}"), F.col(f"n_{c}")
        if c in JSON_LAUNCH_COLUMNS:
            o, n = canonical_json(o), canonical_json(n)
        return ~o.eqNullSafe(n)

    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), differs(c).alias("changed"),
                                 F.col(f"o_{c}").cast("string").alias("old_value"),
                                 F.col(f"n_{c}").cast("string").alias("new_value"))
                        for c in CHANGE_COLUMNS])
    return (pairs.select("seq", "launch_id", F.inline(entries)).where("changed")
            .select("seq", "launch_id", "column_name", "old_value", "new_value"))


def date_slips(store: Store, feeds: Feeds) -> DataFrame:
    """Per launch id with a feed version and at least two versions in all: how far the planned
    date moved from the first version (stored row if any) to the last. Evictions are ignored."""
    versions = (_stored(store.launches.select("id", "date_unix"), ("id", "date_unix"))
                .unionByName(feeds.launch_feed.select(
                    "id", "date_unix", F.col("batch").alias("_batch"), F.col("seq").alias("_seq"))))
    per_id = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max((F.col("_seq") != STORED_SEQ).cast("int")).alias("_in_feed"),
        F.min_by("date_unix", "_seq").alias("first_date_unix"),
        F.max_by("date_unix", "_seq").alias("last_date_unix"))
    return (per_id.where((F.col("_in_feed") == 1) & (F.col("versions") >= 2))
            .select(F.col("id").alias("launch_id"), "versions", "first_date_unix", "last_date_unix",
                    ((F.col("last_date_unix") - F.col("first_date_unix")) / F.lit(86400.0))
                    .alias("slip_days")))


# Tables as of any batch -----------------------------------------------------------------------
#
# Each builder below gives every row version the batches during which it is in the table:
# ``_from`` (the batch that wrote it, 0 for stored rows) up to ``_to`` (the batch that removed or
# replaced it, NULL while it stays). The table as it stands after batch ``b`` is then the rows
# with ``_from <= b < _to``, so one merge pass serves every version a batch-at-a-time load
# publishes.

def _later_by(key: str) -> Window:
    return (Window.partitionBy(*_salted(key)).orderBy(F.col("_seq").desc())
            .rangeBetween(Window.unboundedPreceding, -1))


def as_of(timeline: DataFrame, batch: int) -> DataFrame:
    """Rows of a timeline present right after ``batch`` was applied."""
    return timeline.where((F.col("_from") <= batch) & (F.col("_to").isNull() | (F.col("_to") > batch)))


def two_key_timeline(history: DataFrame) -> DataFrame:
    """Rockets or launches: a row stays until its deleter's batch."""
    return history.withColumn("_from", F.col("_batch")).withColumn("_to", F.col("_del_batch"))


def launch_dates_timeline(store: Store, feeds: Feeds) -> DataFrame:
    """Date rows: a row stays until the next record for the same launch id."""
    stored = _stored(store.launch_dates, flatten.DATE_COLUMNS)
    feed = (flatten.split_launch_dates(feeds.launch_feed, keep=("batch", "seq"))
            .withColumnRenamed("batch", "_batch").withColumnRenamed("seq", "_seq"))
    nxt = F.min(F.struct(F.col("_seq").alias("seq"), F.col("_batch").alias("batch"))).over(_later_by("launch_id"))
    return (stored.unionByName(feed).withColumn("_next", nxt)
            .withColumn("_from", F.col("_batch")).withColumn("_to", F.col("_next.batch")).drop("_next"))


def cores_timeline(history: DataFrame, store: Store, high_water: int) -> DataFrame:
    """Core rows: stored cores stay while their stored launch row does; the cores of every feed
    launch record (not only final survivors) stay while that record's row does. New ids as in
    ``fresh_core_rows``."""
    stored_launches = history.where(F.col("_seq") == STORED_SEQ).select(
        F.col("id").alias("launch_id"), F.col("_del_batch").alias("_to"))
    kept = (store.launch_cores.join(stored_launches, "launch_id", "inner")
            .withColumn("core_pos", (F.row_number().over(
                Window.partitionBy("launch_id").orderBy("id")) - 1).cast("int"))
            .withColumn("_from", F.lit(STORED_BATCH).cast("long")))
    records = history.where(F.col("_seq") != STORED_SEQ).select(
        F.col("_seq").alias("seq"), "id", "cores", F.col("_batch").alias("_from"),
        F.col("_del_batch").alias("_to"))
    fresh = fresh_core_rows(records, F.lit(high_water).cast("long"))
    cols = ["id", *flatten.CORE_COLUMNS, "_from", "_to"]
    return kept.select(*cols).unionByName(fresh.select(*cols))


def payloads_timeline(store: Store, history: DataFrame, classified: DataFrame) -> DataFrame:
    """Payload rows: a stored row or accepted record stays until the next accepted record with the
    same non-null id. ``_clear_from`` is the first batch after the row was written in which its
    launch was replaced or evicted; from then on the row's link reads NULL."""
    accepted = classified.where(F.col("_reason").isNull()).drop("_reason")
    stored = _stored(store.payloads, flatten.PAYLOAD_COLUMNS)
    rows = stored.unionByName(accepted)
    nxt = F.min(F.struct(F.col("_seq").alias("seq"), F.col("_batch").alias("batch"))).over(_later_by("id"))
    rows = (rows.withColumn("_next", nxt).withColumn("_from", F.col("_batch"))
            .withColumn("_to", F.col("_next.batch")).drop("_next"))
    deletions = history.where(F.col("_del_batch").isNotNull()).select(
        F.col("id").alias("_launch"), "_del_batch")
    first_deletion = deletions.groupBy("_launch").agg(F.min("_del_batch").alias("_first_del"))
    # Stored rows were written before every batch: their link clears at the launch's first
    # displacement. Accepted records (unique seq) clear at the first displacement after their batch.
    stored_all = rows.where(F.col("_seq") == STORED_SEQ)
    stored_rows = (stored_all.where(F.col("launch_id").isNotNull())
                   .join(first_deletion, F.col("launch_id") == F.col("_launch"), "left")
                   .withColumn("_clear_from", F.col("_first_del")).drop("_launch", "_first_del")
                   .unionByName(stored_all.where(F.col("launch_id").isNull())
                                .withColumn("_clear_from", F.lit(None).cast("long"))))
    feed_rows = rows.where(F.col("_seq") != STORED_SEQ)
    later_del = (feed_rows.select("_seq", "launch_id", "_batch")
                 .join(deletions, (F.col("launch_id") == F.col("_launch")) & (F.col("_del_batch") > F.col("_batch")))
                 .groupBy("_seq").agg(F.min("_del_batch").alias("_clear_from")))
    feed_rows = feed_rows.join(later_del, "_seq", "left")
    return stored_rows.unionByName(feed_rows)


def payloads_as_of(timeline: DataFrame, batch: int) -> DataFrame:
    rows = as_of(timeline, batch)
    cleared = F.col("_clear_from").isNotNull() & (F.col("_clear_from") <= batch)
    return rows.withColumn("launch_id", F.when(cleared, F.lit(None).cast("string"))
                           .otherwise(F.col("launch_id")))
