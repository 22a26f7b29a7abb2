"""Tests that streaming jobs match batch results regardless of batching, order and restarts."""

from datetime import datetime
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from factorloom.plans import streams, streams_sql
from factorloom.sources import storage
from factorloom.sources.storage import create_small_df
from factorloom.sources.tables import SCHEMAS, TableCatalog
from factorloom.sources.versions import KeyedTable, VersionedStore
from factorloom.streaming import ingest, monitoring
from tests import odd_tables
from tests.brute_force import (
    ReferenceDescent,
    load,
    fit_ridge,
    filter_scorable,
    load_stored_vectors,
)
from tests.helpers import (
    assert_same_rows,
    assert_same_vectors,
    make_model,
    run_sql,
    stopping,
    collect_vectors,
)

N_DELIVERIES = 3


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between writing and committing the last batch, so that it is replayed."""
    commits_dir = output_dir / "progress" / "commits"
    last_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for entry in [
        commits_dir / str(last_id),
        *commits_dir.glob(f".{last_id}.*"),
        *commits_dir.glob(f"{last_id}.*"),
    ]:
        entry.unlink()


def run_incrementally(spark, job, data_dir: Path):
    """Write the edge-case tables in out-of-order batches, restarting the job after each batch."""
    tables = odd_tables.build_tables()
    streaming_tables = ("rating_feed", "score_requests")
    for name, table in tables.items():
        if name in streaming_tables:
            (data_dir / f"{name}.parquet").mkdir()
        else:
            pq.write_table(table, data_dir / f"{name}.parquet")
    for batch_index in range(N_DELIVERIES):
        for name in streaming_tables:
            batch = tables[name].take(
                np.arange(batch_index, len(tables[name]), N_DELIVERIES)
            )
            pq.write_table(
                batch, data_dir / f"{name}.parquet" / f"{batch_index}.parquet"
            )
        if batch_index == 2:
            delete_last_commit(data_dir / "out")
        result = job(spark, str(data_dir), str(data_dir / "out"))
    return result


@pytest.fixture(params=["at_once", "in_pieces"])
def run(request, spark, sample_dir, tmp_path):
    """Return a function that runs a job and returns its result and input directory."""
    if request.param == "at_once":
        return lambda job: (job(spark, sample_dir), sample_dir)
    return lambda job: (run_incrementally(spark, job, tmp_path), str(tmp_path))


CASES = {
    streams.stream_latest_ratings: streams_sql.CURRENT_RATINGS,
    streams.stream_residuals: streams_sql.EVENT_RESIDUALS,
    streams.stream_daily_rmse: streams_sql.DAILY_ERRORS,
    streams.stream_cold_entities: streams_sql.COLD_START_ENTITIES,
    streams.stream_request_outcomes: streams_sql.REQUEST_OUTCOMES,
}


@pytest.mark.parametrize("job", CASES)
def test_output_is_exactly_once_across_restarts(spark, tmp_path, job):
    assert_same_rows(
        run_incrementally(spark, job, tmp_path), run_sql(str(tmp_path), CASES[job])
    )


@pytest.mark.parametrize(
    "provider, suffix", [(None, "changelog"), ("HDFSBacked", "delta")]
)
def test_rocksdb_is_the_default_state_store(
    spark, configure, tmp_path, provider, suffix
):
    key = "spark.sql.streaming.stateStore.providerClass"
    if provider:
        package = "org.apache.spark.sql.execution.streaming.state"
        configure({key: f"{package}.{provider}StateStoreProvider"})
    result = run_incrementally(spark, streams.stream_cold_entities, tmp_path)
    assert_same_rows(result, run_sql(str(tmp_path), streams_sql.COLD_START_ENTITIES))
    assert list(tmp_path.glob(f"out/progress/state/**/*.{suffix}"))
    assert (spark.conf.get(key, None) is None) == (provider is None)


def append_events(spark, data_dir: Path, *events):
    """Add ``(event_id, user, item, rating, day)`` events to a feed, and return it as a stream."""
    rows = [
        (*event[:4], datetime(2025, 1, event[4]), datetime(2025, 2, 1))
        for event in events
    ]
    feed = create_small_df(spark, rows, SCHEMAS["rating_feed"])
    feed.coalesce(1).write.mode("append").parquet(f"{data_dir}/rating_feed.parquet")
    return TableCatalog(spark, str(data_dir)).stream("rating_feed")


def test_deleted_rating_is_not_restored_by_late_event(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "factorloom.streaming.job.KeyedTable", partial(KeyedTable, max_pending=1)
    )
    delete_event = (3, 1, 1, None, 5)
    late_event = (4, 1, 1, 5.0, 4)
    batches = [(1, 1, 1, 3.0, 1), (2, 1, 2, 4.0, 1)], [delete_event], [late_event]
    for events, expected_items in zip(batches, [[1, 2], [2], [2]]):
        ingest.upsert_current_ratings(
            append_events(spark, tmp_path, *events), f"{tmp_path}/out"
        ).catch_up()
        table = KeyedTable(spark, f"{tmp_path}/out/table", ["user_id", "item_id"])
        assert sorted(row.item_id for row in table.read().collect()) == expected_items
    assert (
        table.versions.facts(2)["snapshot"]
        and table.versions.read("rows", 2).count() == 1
    )


def test_stores_only_cold_start_ids_and_removes_ids_with_new_vectors(spark, tmp_path):
    def get_cold_start_ids(model, *events):
        feed = append_events(spark, tmp_path, *events)
        result = monitoring.track_cold_start_entities(
            feed, model, f"{tmp_path}/out"
        ).catch_up()
        stored_df = KeyedTable(
            spark, f"{tmp_path}/out/table", ["side", "entity_id"]
        ).read()
        assert sorted(stored_df.collect()) == sorted(result.collect())
        return sorted(row[:3] for row in result.collect())

    old_model, new_model = (
        make_model(spark, dict.fromkeys(x, [1.0]), {7: [1.0]}) for x in ([1], [1, 2])
    )
    events = (1, 1, 7, 3.0, 1), (2, 2, 8, 3.0, 1)
    assert get_cold_start_ids(old_model, *events) == [("item", 8, 1), ("user", 2, 1)]
    assert get_cold_start_ids(new_model, *events, (3, 1, 8, 2.0, 2)) == [("item", 8, 2)]


@pytest.mark.parametrize("n_renames", [0, 2, 5])
def test_crash_during_input_staging_loses_no_folds(spark, odd_dir, tmp_path, n_renames):
    with stopping(storage, "rename", after=n_renames):
        streams.stream_read_folds(spark, odd_dir, str(tmp_path))
    result = streams.stream_read_folds(spark, odd_dir, str(tmp_path))
    assert_same_rows(result, run_sql(odd_dir, streams_sql.FOLD_TOTALS))


def test_micro_batches_clean_up_shared_storage(spark, configure, odd_dir, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": f"{tmp_path}/shared"})
    streams.stream_request_outcomes(spark, odd_dir, f"{tmp_path}/out")
    assert not list((tmp_path / "shared").iterdir())


def test_user_vectors_match_batch_ridge_fit(run):
    result, data_dir = run(streams.stream_user_vectors)
    groups = load(data_dir, "rating_events JOIN items USING (item_id)").groupby(
        "user_id"
    )
    rows = result.collect()
    assert {row.user_id: row.n_events for row in rows} == groups.size().to_dict()
    expected = {
        user: fit_ridge(events.v, events.rating, 0.5) for user, events in groups
    }
    assert_same_vectors({row.user_id: row.u for row in rows}, expected)


def test_daily_training_matches_reference_descent(run):
    result, data_dir = run(streams.stream_daily_training)
    vectors, n_days = load_stored_vectors(data_dir), {}
    events = filter_scorable(load(data_dir, "rating_events"), vectors)
    for iteration, (_, daily_events) in enumerate(
        events.groupby(events.logged_at.dt.date), 1
    ):
        descent = ReferenceDescent(daily_events, vectors)
        descent.step(iteration)
        vectors |= descent.vectors
        n_days |= {key: n_days.get(key, 0) + 1 for key in descent.keys}
    assert collect_vectors(result, "n_days") == n_days
    assert_same_vectors(collect_vectors(result), {key: vectors[key] for key in n_days})


def test_empty_input_produces_no_fold_totals(spark, tmp_path):
    lines = ingest.read_fold_line_stream(spark, str(tmp_path), 5)
    assert ingest.ingest_folds(lines, f"{tmp_path}/out").catch_up().isEmpty()


def test_new_text_files_are_ingested_exactly_once(spark, tmp_path):
    batches = [
        {"fold0": "1,2,3\n1,2,3\nuser,item,rating\n", "fold10": "9,9,9\n"},
        {"fold0": "1,2,nan\n4,5,1.5\n", "fold1": "\n"},
        {"fold2": "6,7,2\n"},
    ]
    for batch_index, files in enumerate(batches):
        for fold, text in files.items():
            (tmp_path / fold).mkdir(exist_ok=True)
            (tmp_path / fold / f"{batch_index}.txt").write_text(text)
        if batch_index == 2:
            delete_last_commit(tmp_path / "out")
        lines = ingest.read_fold_line_stream(spark, str(tmp_path), 5)
        totals = ingest.ingest_folds(lines, f"{tmp_path}/out").catch_up()
    assert sorted(totals.collect()) == [(0, 3, 2, 7.5), (1, 0, 1, 0.0), (2, 1, 0, 2.0)]
    store = VersionedStore(spark, f"{tmp_path}/out/table")
    assert (store.read("ratings").count(), store.read("rejected").count()) == (4, 3)
