"""Tests for text formats, saved models, versioned tables and scratch storage."""

import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import assert_true, col

from factorloom.sources import rating_text, storage
from factorloom.sources.printed_model import parse_printed_model
from factorloom.sources.rating_text import MalformedLineError
from factorloom.sources.storage import ScratchSpace, create_small_df
from factorloom.sources.versions import DailyLog, KeyedTable, VersionedStore
from tests.helpers import make_ratings_df
from tests.odd_tables import (
    MALFORMED_LINES,
    VALID_LINES,
    LARGEST,
    PRINTED_LINES,
    SMALLEST,
)


def write_text(directory, **files: str) -> str:
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_valid_lines_parse_and_malformed_lines_report_reason(spark):
    lines = create_small_df(
        spark, [(line,) for line in [*VALID_LINES, *MALFORMED_LINES]], "line string"
    )
    parsed = {row.line: row[1:] for row in rating_text.parse_lines(lines).collect()}
    assert [parsed[line] for line in MALFORMED_LINES] == [
        (None,) * 3 + (p,) for p in MALFORMED_LINES.values()
    ]
    assert [parsed[line][:3] for line in VALID_LINES[:6]] == [
        (1, 10, 4.5),
        (1, 10, 4.5),
        (2, 10, 4.0),
        (-1, 10, 4.0),
        (7, 20, 0.5),
        (SMALLEST, LARGEST, 5.0),
    ]
    assert [str(parsed[line][2]) for line in VALID_LINES[6:]] == [
        "nan",
        "nan",
        "inf",
        "-inf",
    ]


def test_reads_only_requested_folds_and_fails_on_missing_fold(spark, tmp_path):
    input_dir = write_text(
        tmp_path, fold0="1,10,5\r\n1,10,5\r\n", fold1="2,10,4", fold3="broken"
    )
    rows = rating_text.read_folds(spark, input_dir, 2).collect()
    assert sorted(rows) == [(0, 1, 10, 5.0), (0, 1, 10, 5.0), (1, 2, 10, 4.0)]
    with pytest.raises(AnalysisException, match="fold2"):
        rating_text.read_folds(spark, input_dir, 3)


def test_malformed_line_raises_or_is_quarantined(spark, tmp_path):
    path = write_text(tmp_path, ratings="1,10,5\n1,10,4d\n2,10,nan\n") + "/ratings"
    rejects_path = str(tmp_path / "rejects")
    for options in ({}, {"strict": True, "rejects_path": rejects_path}):
        with pytest.raises(MalformedLineError, match="1,10,4d"):
            rating_text.read_ratings(spark, path, **options)
    valid_df = rating_text.read_ratings(
        spark, path, rejects_path=rejects_path, finite_only=True
    )
    assert valid_df.count() == 1
    rejected = dict(
        spark.read.parquet(rejects_path).select("line", "problem").collect()
    )
    assert rejected == {"1,10,4d": "bad_rating", "2,10,nan": "non_finite_rating"}


def test_folds_round_trip_exactly_including_empty_fold(spark, tmp_path):
    rows = [(SMALLEST, LARGEST, 0.1 + 0.2, 0), (1, 2, 5e-324, 2), (1, 2, -1.7e308, 2)]
    rating_text.write_folds(make_ratings_df(spark, rows), f"{tmp_path}/folds", 3)
    result = rating_text.read_folds(spark, f"{tmp_path}/folds", 3)
    assert sorted(
        result.select(*rating_text.RATING_COLUMNS, "fold").collect()
    ) == sorted(rows)


def test_multiline_model_records_are_reassembled_and_validated(spark):
    long_record = ["(20, array([", *["1.5,"] * 20_000, "2.]))"]
    rows = [
        ("model_V", 0, n, line) for n, line in enumerate(PRINTED_LINES + long_record, 1)
    ]
    lines = create_small_df(
        spark, rows, "folder string, file_no long, line_no long, line string"
    )
    records = parse_printed_model(lines).orderBy("line_no").collect()
    assert [r.entity_id for r in records] == [
        12,
        12,
        -4,
        5,
        6,
        None,
        None,
        8,
        10,
        None,
        13,
        14,
        20,
    ]
    assert [r.factors for r in records if r.factors] == [
        [0.5, -1.25, 0.03],
        [1.0],
        [1.5, 2.5],
        [1.5] * 20_000 + [2.0],
    ]


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    VersionedStore(spark, str(tmp_path)).append({"rows": spark.range(3)}, note="first")
    failing_df = spark.range(3).filter(assert_true(col("id") < 2).isNull())
    with pytest.raises(PySparkException):
        VersionedStore(spark, str(tmp_path)).append(
            {"other": spark.range(1), "rows": failing_df}
        )
    store = VersionedStore(spark, str(tmp_path))
    assert (store.latest(), store.facts(0), store.read("rows").count()) == (
        0,
        {"note": "first"},
        3,
    )
    assert store.append({"rows": spark.range(5)}) == 1


def test_upserts_are_idempotent_across_replays_and_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_pending=1)
    expected = {}
    for batch_id in range(5):
        changes = {0: None if batch_id % 2 else batch_id, batch_id + 1: batch_id}
        table.upsert(
            create_small_df(spark, changes.items(), "key int, value int"), batch_id
        )
        table.upsert(create_small_df(spark, [(0, -1)], "key int, value int"), batch_id)
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert table.versions.facts(4)["snapshot"]


def test_writer_expires_only_its_own_superseded_versions(spark, tmp_path):
    def upsert(table, batch_id):
        table.upsert(
            create_small_df(spark, [(batch_id % 4, batch_id)], "key int, value int"),
            batch_id,
        )

    upsert(KeyedTable(spark, str(tmp_path), ["key"]), 0)
    table = KeyedTable(spark, str(tmp_path), ["key"], max_pending=1)
    for batch_id in [*range(1, 7), 1]:
        upsert(table, batch_id)
    assert VersionedStore(spark, str(tmp_path)).numbers() == [0, 4, 5, 6]
    assert sorted(table.read().collect()) == [(0, 4), (1, 5), (2, 6), (3, 3)]


def test_daily_log_reads_only_batches_containing_requested_days(spark, tmp_path):
    log = DailyLog(spark, str(tmp_path))
    for batch_id, days in enumerate([[1, 1, 2], [3], []]):
        log.append(
            create_small_df(spark, [(day,) for day in days], "day int").coalesce(1),
            batch_id,
        )
    assert log.rows_per_day() == {1: 2, 2: 1, 3: 1}
    assert log.read([1]).count() == 2 and len(log.read([1]).inputFiles()) == 1
    assert log.read([]).isEmpty() and log.read([9]).isEmpty()


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(
    spark, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": write_text(tmp_path, other="kept")})
    with ScratchSpace(spark) as scratch:
        assert str(tmp_path) in scratch.save(spark.range(3)).inputFiles()[0]
    assert [entry.name for entry in tmp_path.iterdir()] == ["other"]


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
