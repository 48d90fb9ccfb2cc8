"""A second scan reads new texts only and finds what a full scan finds."""

from __future__ import annotations

import os

import duckdb
import pytest

from marquee.llm import file_rescan
from marquee.session import fresh_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_credentials_equal_a_full_scan(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW file_versions AS SELECT * FROM read_parquet('{folder}/file_versions.parquet')")
    want = con.execute(file_rescan.CHANGED_FILE_CREDENTIALS_SQL).fetchall()
    got = file_rescan.changed_file_credentials(spark, folder)
    assert got.columns == ["file_id", "secret_sha256", "n", "known_blob"]
    assert sorted(map(tuple, got.collect())) == sorted(want) and want


def test_each_scan_reads_new_texts_only(spark):
    # Made-up credentials.
    one, two = 'api_TOKEN" : "abcdefgh_12345678"', 'password="AbCdEfGh-1234567" SECRET = "short" token="AbCdEfGh-1234567"'
    rows = [(1, 1, one), (2, 1, one), (3, 1, None), (4, 1, ""), (1, 2, one), (2, 2, two), (5, 2, two), (6, 2, ""), (7, 2, None), (8, 3, "new")]
    root = fresh_dir(spark, "test-rescan")
    files = spark.createDataFrame(rows, "file_id long, version long, text string")
    found = {(r.file_id, r.n, r.known_blob) for r in file_rescan.scan_versions(files, root).collect()}
    assert found == {(1, 1, True), (2, 2, False), (5, 2, False)}
    assert {tuple(r) for r in spark.read.parquet(f"{root}/searched").collect()} == {(1, 2), (2, 1)}
    assert file_rescan.scan_versions(files.limit(0), fresh_dir(spark, "test-rescan")).isEmpty()
