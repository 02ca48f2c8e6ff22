"""The payload manifest stream: whole input at once, and a stop and restart between batches."""

from __future__ import annotations

import pytest

from skyledger.sources import read_table
from skyledger.streaming import manifest
from tests.oracle import assert_same_rows, duck
from tests.test_streaming import run_in_two_parts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_input(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same_rows(manifest.stream_payload_manifest(spark, tables),
                     duck(tables, manifest.STREAM_PAYLOAD_MANIFEST_SQL))


def test_restart_loses_and_repeats_nothing(spark, small_dir, tmp_path):
    stored = read_table(spark, small_dir, "launches")
    root = run_in_two_parts(
        spark, small_dir, tmp_path, ["launch_feed", "payload_feed"],
        lambda session, launches, payloads, state: manifest.start_payload_manifest(
            session, stored, launches, payloads, state))
    got = manifest.payload_manifest(spark, root)
    assert got.where("waited").count() > 0
    assert_same_rows(got, duck(small_dir, manifest.STREAM_PAYLOAD_MANIFEST_SQL))


def test_tables_named_by_a_uri(spark, small_dir):
    got = manifest.stream_payload_manifest(spark, f"file://{small_dir}")
    assert_same_rows(got, duck(small_dir, manifest.STREAM_PAYLOAD_MANIFEST_SQL))
