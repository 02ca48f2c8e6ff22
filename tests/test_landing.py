"""Landed-line classification against a line-by-line Python reading of the same rules."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from skyledger.plans import landing
from skyledger.schemas import FEED_NAMES, SCHEMAS, struct_type
from skyledger.sources import read_table
from skyledger.sources.landed import read_json_files
from skyledger.sources.store import latest_tables
from tests.oracle import assert_same_rows

KIND_OK = {
    "BIGINT": lambda v: isinstance(v, int) and not isinstance(v, bool),
    "DOUBLE": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "BOOLEAN": lambda v: isinstance(v, bool),
    "STRING": lambda v: isinstance(v, str),
    "ARRAY": lambda v: isinstance(v, list),
    "STRUCT": lambda v: isinstance(v, dict),
}
REQUIRED = {"launches": ("id", "name", "flight_number", "upcoming"), "rockets": ("name",)}


def _field_kinds(table: str) -> dict[str, str]:
    kinds, depth, cur = {}, 0, ""
    for ch in SCHEMAS[table] + ",":
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            name, typ = cur.strip().split(" ", 1)
            kinds[name.strip("`")] = typ.strip().split("<")[0].split("(")[0].upper()
            cur = ""
        else:
            cur += ch
    return {k: v for k, v in kinds.items() if k not in ("seq", "batch", "fetched_at")}


def classify(feed: str, body: str) -> tuple[str, str | None]:
    text = body.strip(" \t\n")
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    rid = obj.get("id") if isinstance(obj.get("id"), str) else None
    kinds = _field_kinds(FEED_NAMES[feed])
    for k, v in obj.items():
        if k in kinds and v is not None and not KIND_OK[kinds[k]](v):
            return "bad_type", rid
    if any(obj.get(k) is None for k in REQUIRED.get(feed, ())):
        return "missing_required", rid
    return "ok", rid


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_classification_matches_line_by_line_reading(spark, request, which):
    tables = request.getfixturevalue(which)
    lines = pd.read_parquet(os.path.join(tables, "feed_lines.parquet"))
    rows = [(r.line_id, r.feed, r.batch, *classify(r.feed, r.body)) for r in lines.itertuples()]
    want = pd.DataFrame(rows, columns=["line_id", "feed", "batch", "status", "record_id"])
    assert_same_rows(landing.parse_feed_lines(spark, tables), want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_auto_update_defaults(spark, request, which):
    tables = request.getfixturevalue(which)
    lines = pd.read_parquet(os.path.join(tables, "feed_lines.parquet"))
    rows = []
    for r in lines.itertuples():
        if r.feed != "launches":
            continue
        try:
            obj = json.loads(r.body.strip(" \t\n"))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        v = obj.get("auto_update", True) if "auto_update" in obj else True
        rows.append((r.line_id, int(v) if isinstance(v, bool) else None))
    want = pd.DataFrame(rows, columns=["line_id", "auto_update"])
    assert_same_rows(landing.auto_update_defaults(spark, tables), want)


def test_made_up_lines(spark):
    # Made-up landed lines covering each status; none of this is real feed data.
    bodies = [
        ("launches", '{"id": "a", "name": "n", "flight_number": 1, "upcoming": false}'),
        ("launches", '\ufeff{"id": "a"}'),
        ("launches", '{"id": "a", "name": "n", "flight_number": "1", "upcoming": false}'),
        ("launches", '{"id": "a", "name": "n", "upcoming": false, "Auto_update": false}'),
        ("launches", '{"id": "a"} trailing'),
        ("rockets", '{"id": 7, "name": "r"}'),
        ("payloads", '  {"id": "p", "launch": null}\n'),
        ("launches", ''),
    ]
    df = spark.createDataFrame(
        [(i, f, 1, "x", b) for i, (f, b) in enumerate(bodies)],
        "line_id long, feed string, batch long, file string, body string")
    from skyledger.sources.landed import classify_lines
    got = [r.status for r in classify_lines(df).orderBy("line_id").collect()]
    assert got == ["ok", "bad_json", "bad_type", "missing_required", "bad_json", "bad_type", "ok",
                   "bad_json"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (landing.parse_feed_lines, landing.PARSE_FEED_LINES_SQL),
    (landing.auto_update_defaults, landing.AUTO_UPDATE_DEFAULTS_SQL),
], ids=["parse_feed_lines", "auto_update_defaults"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    from tests.oracle import duck
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def test_landed_lines_are_all_accounted_for(spark, small_dir):
    got = landing.load_landed_lines(spark, small_dir).persist()
    status = landing.parse_feed_lines(spark, small_dir).select("line_id", "status")
    both = got.join(status, "line_id")
    assert got.count() == both.count() == status.count()
    assert both.where("(outcome = 'quarantined') <> (status <> 'ok')").count() == 0
    assert both.where("outcome = 'skipped' AND feed <> 'payloads'").count() == 0
    assert both.where("outcome = 'loaded' AND reason IS NOT NULL").count() == 0


def test_json_files_hold_lists_or_lines(spark, tmp_path):
    # Made-up files: a list, lines, and a list with text after its end.
    texts = {1: '[{"name": "a", "n": 5.0},\n {"name": " \u00e4 "}]', 2: '{"name": "b"}\n\n{"name": "c"}\n',
             3: '[{"name": "d"}] tail'}
    for batch, text in texts.items():
        folder = tmp_path / "rockets" / f"batch={batch}"
        folder.mkdir(parents=True)
        (folder / "feed.json").write_text(text, encoding="utf-8")
    rows = read_json_files(spark, str(tmp_path), "rockets").orderBy("batch", "line_id").collect()
    assert [r.batch for r in rows] == [1, 1, 2, 2, 3]
    assert rows[0].body.replace(" ", "") == '{"name":"a","n":5.0}' and " \u00e4 " in rows[1].body
    assert [r.body for r in rows[2:]] == ['{"name": "b"}', '{"name": "c"}', texts[3]]


def _line(record):
    return json.dumps({"flight_number": 1, "upcoming": False, **record})


def test_landed_lines_merge_batch_by_batch(spark, tmp_path):
    # Made-up lines: the later batch has the lower line ids, and one payload is early.
    lines = [(1, "launches", 2, _line({"id": "a", "name": "new"})), (2, "launches", 1, _line({"id": "a", "name": "old"})),
             (3, "payloads", 1, '{"id": "p", "launch": "b"}'), (4, "launches", 2, _line({"id": "b", "name": "b"})),
             (5, "payloads", 2, '{"id": "q", "launch": "b"}'), (6, "payloads", 2, '{"id": "r", "launch": ""}'),
             (7, "ships", 1, "{}"), (8, "rockets", 1, '{"id": "r"}')]
    tables = str(tmp_path)
    spark.createDataFrame([(i, feed, batch, "f", None, body) for i, feed, batch, body in lines],
                          struct_type("feed_lines")).write.parquet(f"{tables}/feed_lines.parquet")
    root = f"{tables}/store"
    got = {r.line_id: (r.outcome, r.reason) for r in landing.load_landed_lines(spark, tables, root).collect()}
    assert got == {1: ("loaded", None), 2: ("loaded", None), 3: ("skipped", "missing launch"), 4: ("loaded", None),
                   5: ("loaded", None), 6: ("skipped", "no launch"), 7: ("quarantined", "unknown_feed"),
                   8: ("quarantined", "missing_required")}
    names = {r.id: r.name for r in read_table(spark, latest_tables(spark, root), "launches").collect()}
    assert names == {"a": "new", "b": "b"}


def test_first_load_with_absent_and_empty_feeds(spark, tmp_path):
    # Made-up files: no rocket feed at all, and a payload folder without a file.
    (tmp_path / "files" / "payloads").mkdir(parents=True)
    assert landing.first_load(spark, str(tmp_path / "files"), str(tmp_path / "none")).count() == 0
    folder = tmp_path / "files" / "launches" / "batch=1"
    folder.mkdir(parents=True)
    (folder / "a.jsonl").write_text(_line({"id": "a", "name": " \u00e4 ", "cores": [None, {"core": "c"}]}) + "\n\n"
                                    + _line({"id": "b", "name": "b", "auto_update": None}) + "\n")
    (folder / "b.json").write_text("[" + _line({"id": "b", "name": "b", "auto_update": False}) + "]")
    got = landing.first_load(spark, str(tmp_path / "files"), str(tmp_path / "store")).collect()
    assert sorted((r.id, r.name, r.auto_update, r.cores, r.payloads) for r in got) == \
        [("a", " \u00e4 ", 1, 2, 0), ("b", "b", 0, 0, 0)]


def test_a_large_file_keeps_its_order_in_pieces(spark, tmp_path):
    path = tmp_path / "dump.jsonl"
    path.write_text("".join(_line({"id": str(k), "name": "\u00e4" * (k % 50), "cores": [None] * (k % 3)}) + "\n"
                            for k in range(5000)), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "20000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = landing.read_launch_dump(spark, str(path)).orderBy("position").collect()
            assert [(r.position, r.id, r.cores) for r in rows] == [(k + 1, str(k), k % 3) for k in range(5000)]
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
