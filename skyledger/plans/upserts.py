"""The merge of all loadable feed batches into the stored tables, and the audits it yields.

Every job here reads the stored tables and the feeds from one tables folder and evaluates the
merge as one set-based Spark job (see ``skyledger.operators.merge`` for the rules). The versioned,
batch-at-a-time writer that persists the same result lives in ``skyledger.plans.load``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import flatten, merge
from skyledger.operators.merge import Feeds, Store
from skyledger.plans.ingest import FLATTEN_LAUNCH_FEED_SQL, FLATTEN_PAYLOAD_FEED_SQL
from skyledger.sources import read_table


def read_store(spark: SparkSession, tables_dir: str) -> Store:
    return Store(*[read_table(spark, tables_dir, t)
                   for t in ("rockets", "launches", "launch_dates", "launch_cores", "payloads")])


def read_feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    return Feeds(*[read_table(spark, tables_dir, t)
                   for t in ("rocket_feed", "launch_feed", "payload_feed")])


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[Store, Feeds]:
    return read_store(spark, tables_dir), read_feeds(spark, tables_dir).loadable()


def _launch_history(store: Store, feeds: Feeds) -> DataFrame:
    return merge.launch_history(store, feeds)


def upsert_rockets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rockets after merging every loadable batch; a record evicts rows sharing its id or name."""
    store, feeds = _inputs(spark, tables_dir)
    return merge.merged_rockets(store, feeds)


def upsert_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launches after merging every loadable batch; a record replaces rows sharing id or name."""
    store, feeds = _inputs(spark, tables_dir)
    return merge.merged_launches(_launch_history(store, feeds))


def upsert_launch_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date rows after every loadable batch: last record per launch id wins, evicted rows stay."""
    store, feeds = _inputs(spark, tables_dir)
    return merge.merged_launch_dates(store, feeds)


def replace_launch_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core rows after every loadable batch: each surviving launch keeps the cores of its
    surviving version; new rows get fresh ids above every stored id."""
    store, feeds = _inputs(spark, tables_dir)
    return merge.merged_cores(_launch_history(store, feeds), store)


def upsert_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads after every loadable batch: links to displaced launches cleared, records accepted
    only if their launch is present, last accepted record per id wins."""
    store, feeds = _inputs(spark, tables_dir)
    history = merge.launch_spans(store, feeds)
    return merge.merged_payloads(store, history, merge.classify_payload_records(history, feeds))


def payload_link_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload records of loadable batches skipped because their launch is missing, with why."""
    store, feeds = _inputs(spark, tables_dir)
    classified = merge.classify_payload_records(merge.launch_spans(store, feeds), feeds)
    return classified.where(F.col("_reason").isNotNull()).select(
        F.col("_seq").alias("seq"), F.col("_batch").alias("batch"), F.col("id").alias("payload_id"),
        "launch_id", F.col("_reason").alias("reason"))


def displaced_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored launches replaced by id or evicted by name, whose cores and payload links change."""
    store, feeds = _inputs(spark, tables_dir)
    return merge.displaced_stored_launches(merge.launch_spans(store, feeds))


def unlinked_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored payloads linked before the load and unlinked after it."""
    store, feeds = _inputs(spark, tables_dir)
    history = merge.launch_spans(store, feeds)
    return merge.unlinked_stored_payloads(store, history, merge.classify_payload_records(history, feeds))


def name_eviction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launch records that removed a different launch because they reused its name."""
    store, feeds = _inputs(spark, tables_dir)
    return merge.name_evictions(merge.launch_spans(store, feeds))


def feed_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every resent launch, the stored-shape columns its new record changes."""
    store, feeds = _inputs(spark, tables_dir)
    return merge.replacement_changes(_launch_history(store, feeds))


def launch_date_slips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per resent launch: how far its planned date moved from first to last version."""
    store, feeds = _inputs(spark, tables_dir)
    return merge.date_slips(store, feeds)


# The same rules stated as DuckDB window queries over the raw tables, for checking the jobs.

_GOOD_BATCH = """
bad AS (
  SELECT batch FROM launch_feed
  WHERE id IS NULL OR name IS NULL OR flight_number IS NULL OR upcoming IS NULL
  UNION SELECT batch FROM rocket_feed WHERE name IS NULL
)"""

UPSERT_ROCKETS_SQL = f"""
WITH {_GOOD_BATCH},
cands AS (
  SELECT id, name, type, active, stages, boosters, cost_per_launch, success_rate_pct,
         first_flight, country, company, height_meters, diameter_meters, mass_kg, description,
         -1 AS s
  FROM rockets
  UNION ALL
  SELECT id, name, type, CAST(active AS INTEGER), stages, boosters, cost_per_launch,
         success_rate_pct, first_flight, country, company, struct_extract(height, 'meters'),
         struct_extract(diameter, 'meters'), struct_extract(mass, 'kg'), description, seq
  FROM rocket_feed WHERE batch NOT IN (SELECT batch FROM bad)
)
SELECT id, name, type, active, stages, boosters, cost_per_launch, success_rate_pct, first_flight,
       country, company, height_meters, diameter_meters, mass_kg, description
FROM cands AS c
WHERE NOT EXISTS (SELECT 1 FROM cands AS d
                  WHERE d.s > c.s AND ((c.id IS NOT NULL AND d.id = c.id) OR d.name = c.name))
"""

_LAUNCH_CANDS = f"""
WITH {_GOOD_BATCH},
cands AS (
  SELECT id, name, date_unix, -1 AS s, 0 AS b FROM launches
  UNION ALL
  SELECT id, name, date_unix, seq, batch FROM launch_feed WHERE batch NOT IN (SELECT batch FROM bad)
),
nexts AS (
  SELECT c.*,
    (SELECT min(d.s) FROM cands d WHERE d.s > c.s AND d.id = c.id) AS next_id,
    (SELECT min(d.s) FROM cands d WHERE d.s > c.s AND d.name = c.name) AS next_name
  FROM cands c
)"""

DISPLACED_LAUNCHES_SQL = f"""
{_LAUNCH_CANDS}
SELECT id AS launch_id,
       bool_or(s <> -1) AS replaced,
       bool_or(next_name IS NOT NULL AND (next_id IS NULL OR next_name < next_id)) AS evicted
FROM nexts
GROUP BY id
HAVING bool_or(s = -1)
   AND (bool_or(s <> -1) OR bool_or(next_name IS NOT NULL AND (next_id IS NULL OR next_name < next_id)))
"""

NAME_EVICTION_AUDIT_SQL = f"""
{_LAUNCH_CANDS}
SELECT n.next_name AS seq, d.id AS new_id, n.name, n.id AS evicted_id,
       CASE WHEN n.s = -1 THEN 'stored' ELSE 'feed' END AS evicted_from
FROM nexts AS n JOIN cands AS d ON d.s = n.next_name
WHERE n.next_name IS NOT NULL AND (n.next_id IS NULL OR n.next_name < n.next_id)
"""

LAUNCH_DATE_SLIPS_SQL = f"""
{_LAUNCH_CANDS}
SELECT id AS launch_id, count(*) AS versions, arg_min_null(date_unix, s) AS first_date_unix,
       arg_max_null(date_unix, s) AS last_date_unix,
       (arg_max_null(date_unix, s) - arg_min_null(date_unix, s)) / 86400.0 AS slip_days
FROM cands GROUP BY id HAVING bool_or(s <> -1) AND count(*) >= 2
"""


def launch_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every launch with the span of apply orders in which it was valid, to look up
    any past state. The versions without an end are the launches after the merge."""
    store, feeds = _inputs(spark, tables_dir)
    spans = merge.launch_spans(store, feeds, "date_unix", "upcoming", "success")
    return spans.select(
        F.col("id").alias("launch_id"),
        F.when(F.col("_seq") != merge.STORED_SEQ, F.col("_seq")).alias("from_seq"),
        F.col("_del_seq").alias("to_seq"), F.col("_del_kind").alias("ended_by"),
        "name", "date_unix", "upcoming", "success")


LAUNCH_VERSION_HISTORY_SQL = f"""
WITH {_GOOD_BATCH},
cands AS (
  SELECT id, name, date_unix, upcoming, success, -1 AS s FROM launches
  UNION ALL
  SELECT id, name, date_unix, CAST(upcoming AS INTEGER), CAST(success AS INTEGER), seq
  FROM launch_feed WHERE batch NOT IN (SELECT batch FROM bad)
), ends AS (
  SELECT *, min(s) OVER (PARTITION BY id ORDER BY s RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_id,
         min(s) OVER (PARTITION BY name ORDER BY s RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_name
  FROM cands
)
SELECT id AS launch_id, nullif(s, -1) AS from_seq, least(next_id, next_name) AS to_seq,
       CASE WHEN next_id <= coalesce(next_name, next_id) THEN 'replaced'
            WHEN next_name IS NOT NULL THEN 'evicted' END AS ended_by,
       name, date_unix, upcoming, success
FROM ends
"""


def payload_rejects_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skipped payload records per loadable batch and reason, with how many distinct launch ids
    they named: the feed-quality figure to watch from one load to the next."""
    rejects = payload_link_rejects(spark, tables_dir)
    return (rejects.groupBy("batch", "reason")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("launch_id").alias("launch_ids"))
            .orderBy("batch", "reason"))


PAYLOAD_LINK_REJECTS_SQL = f"""
{_LAUNCH_CANDS},
presence AS (
  SELECT n.id, n.b AS from_b,
         (SELECT d.b FROM cands AS d WHERE d.s = least(n.next_id, n.next_name)) AS to_b
  FROM nexts AS n
)
SELECT p.seq, p.batch, p.id AS payload_id, p.launch AS launch_id,
       CASE WHEN p.launch IS NULL OR p.launch = '' THEN 'no launch' ELSE 'missing launch' END AS reason
FROM payload_feed AS p
WHERE p.batch NOT IN (SELECT batch FROM bad)
  AND (p.launch IS NULL OR p.launch = ''
       OR NOT EXISTS (SELECT 1 FROM presence AS e
                      WHERE e.id = p.launch AND e.from_b <= p.batch
                        AND (e.to_b IS NULL OR e.to_b > p.batch)))
"""

PAYLOAD_REJECTS_BY_BATCH_SQL = f"""
SELECT batch, reason, count(*) AS records, count(DISTINCT launch_id) AS launch_ids
FROM ({PAYLOAD_LINK_REJECTS_SQL}) AS r
GROUP BY batch, reason ORDER BY batch, reason
"""


_LAUNCH_COLUMN_LIST = ", ".join(f'"{c}"' for c in flatten.LAUNCH_COLUMNS)

UPSERT_LAUNCHES_SQL = f"""
WITH {_GOOD_BATCH},
flat AS ({FLATTEN_LAUNCH_FEED_SQL.replace("FROM launch_feed", "FROM launch_feed WHERE batch NOT IN (SELECT batch FROM bad)")}),
cands AS (
  SELECT {_LAUNCH_COLUMN_LIST}, -1 AS s FROM launches
  UNION ALL
  SELECT {_LAUNCH_COLUMN_LIST}, seq FROM flat
)
SELECT {_LAUNCH_COLUMN_LIST} FROM cands AS c
WHERE NOT EXISTS (SELECT 1 FROM cands AS d WHERE d.s > c.s AND (d.id = c.id OR d.name = c.name))
"""

UPSERT_LAUNCH_DATES_SQL = f"""
WITH {_GOOD_BATCH},
cands AS (
  SELECT launch_id, date_utc, date_local, date_precision, static_fire_date_utc,
         static_fire_date_unix, -1 AS s
  FROM launch_dates
  UNION ALL
  SELECT id, date_utc, date_local, date_precision, static_fire_date_utc, static_fire_date_unix, seq
  FROM launch_feed WHERE batch NOT IN (SELECT batch FROM bad)
)
SELECT launch_id, date_utc, date_local, date_precision, static_fire_date_utc, static_fire_date_unix
FROM cands
QUALIFY row_number() OVER (PARTITION BY launch_id ORDER BY s DESC) = 1
"""


_PAYLOAD_COLUMN_LIST = ", ".join(flatten.PAYLOAD_COLUMNS)

_PAYLOAD_VERSIONS = f"""
{_LAUNCH_CANDS},
presence AS (
  SELECT n.id, n.b AS from_b,
         (SELECT d.b FROM cands AS d WHERE d.s = least(n.next_id, n.next_name)) AS to_b
  FROM nexts AS n
),
flat AS ({FLATTEN_PAYLOAD_FEED_SQL.replace("FROM payload_feed", ", batch FROM payload_feed")}),
accepted AS (
  SELECT f.* FROM flat AS f
  WHERE f.batch NOT IN (SELECT batch FROM bad) AND f.launch_id <> ''
    AND EXISTS (SELECT 1 FROM presence AS e WHERE e.id = f.launch_id AND e.from_b <= f.batch
                AND (e.to_b IS NULL OR e.to_b > f.batch))
),
newest AS (
  SELECT * FROM accepted WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
  UNION ALL SELECT * FROM accepted WHERE id IS NULL
),
versions AS (
  SELECT {_PAYLOAD_COLUMN_LIST}, 0 AS w, launch_id AS old_launch_id, true AS is_stored
  FROM payloads AS p
  WHERE p.id IS NULL OR p.id NOT IN (SELECT id FROM newest WHERE id IS NOT NULL)
  UNION ALL
  SELECT {_PAYLOAD_COLUMN_LIST}, batch, NULL, false FROM newest
),
final AS (
  SELECT v.* REPLACE (CASE WHEN EXISTS (SELECT 1 FROM presence AS e
                                        WHERE e.id = v.launch_id AND e.to_b > v.w)
                           THEN NULL ELSE v.launch_id END AS launch_id)
  FROM versions AS v
)"""

UPSERT_PAYLOADS_SQL = f"""
{_PAYLOAD_VERSIONS}
SELECT {_PAYLOAD_COLUMN_LIST} FROM final
"""

UNLINKED_PAYLOADS_SQL = f"""
{_PAYLOAD_VERSIONS}
SELECT id, old_launch_id FROM final
WHERE is_stored AND old_launch_id IS NOT NULL AND launch_id IS NULL
UNION ALL
SELECT p.id, p.launch_id AS old_launch_id
FROM payloads AS p JOIN final AS f ON f.id = p.id AND NOT f.is_stored
WHERE p.launch_id IS NOT NULL AND f.launch_id IS NULL
"""


def _changed_column_sql(column: str) -> str:
    def text(side: str) -> str:
        return f'CAST({side}."{column}" AS VARCHAR)'

    def value(side: str) -> str:
        if column in merge.JSON_LAUNCH_COLUMNS:
            return (f'CASE WHEN json_valid({side}."{column}") THEN CAST(json({side}."{column}") AS VARCHAR) '
                    f'ELSE {side}."{column}" END')
        return text(side)
    return f"""SELECT c.s AS seq, c.id AS launch_id, '{column}' AS column_name,
       {text('e')} AS old_value, {text('c')} AS new_value
FROM pairs WHERE {value('e')} IS DISTINCT FROM {value('c')}"""


FEED_CHANGE_LOG_SQL = f"""
WITH {_GOOD_BATCH},
flat AS ({FLATTEN_LAUNCH_FEED_SQL.replace("FROM launch_feed", "FROM launch_feed WHERE batch NOT IN (SELECT batch FROM bad)")}),
cands AS (
  SELECT {_LAUNCH_COLUMN_LIST}, -1 AS s FROM launches
  UNION ALL
  SELECT {_LAUNCH_COLUMN_LIST}, seq FROM flat
),
nexts AS (
  SELECT c.*,
    (SELECT min(d.s) FROM cands d WHERE d.s > c.s AND d.id = c.id) AS next_id,
    (SELECT min(d.s) FROM cands d WHERE d.s > c.s AND d.name = c.name) AS next_name
  FROM cands c
),
pairs AS (
  SELECT e, c FROM nexts AS e JOIN cands AS c ON c.s = e.next_id
  WHERE e.next_name IS NULL OR e.next_id <= e.next_name
)
""" + "\nUNION ALL\n".join(_changed_column_sql(c) for c in merge.CHANGE_COLUMNS)
