"""Test helpers for building small DataFrames and comparing results."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from factorloom.model import Model
from factorloom.sources.storage import create_small_df
from factorloom.sources.tables import SCHEMAS


def make_ratings_df(spark, rows) -> DataFrame:
    """Rows of ``(user, item, rating)`` or ``(user, item, rating, fold)``."""
    rows = [(*row, 0)[:4] for row in rows]
    return create_small_df(
        spark, rows, "user_id long, item_id long, rating double, fold int"
    )


def make_vectors_df(
    spark, vectors: dict, schema: str = "id long, vector array<double>"
) -> DataFrame:
    return create_small_df(spark, vectors.items(), schema)


def make_model(spark, users: dict, items: dict) -> Model:
    return Model(
        make_vectors_df(spark, users, "user_id long, u array<double>"),
        make_vectors_df(spark, items, "item_id long, v array<double>"),
        rank=len(next(iter(users.values()))),
    )


def collect_vectors(
    vectors_df: DataFrame, column: str = "factors"
) -> dict[tuple[str, int], np.ndarray]:
    rows = vectors_df.collect()
    vectors = {(row.side, row.entity_id): np.array(row[column]) for row in rows}
    assert len(vectors) == len(rows)
    return vectors


def assert_same_vectors(actual: dict, expected: dict, atol: float = 1e-9) -> None:
    assert actual.keys() == expected.keys()
    actual_values, expected_values = (
        [vectors[key] for key in expected] for vectors in (actual, expected)
    )
    np.testing.assert_allclose(actual_values, expected_values, rtol=1e-9, atol=atol)


@contextmanager
def stopping(owner, name: str, after: int):
    """Patch ``owner.<name>`` to fail after ``after`` calls and expect an ``InterruptedError``."""
    original = getattr(owner, name)
    call_counter = count()

    def call_or_raise(*args, **kwargs):
        if next(call_counter) >= after:
            raise InterruptedError
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, call_or_raise), pytest.raises(InterruptedError):
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point error."""
    actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for field in actual.schema:
        if pa.types.is_integer(field.type) or pa.types.is_floating(field.type):
            assert field.type == expected.schema.field(field.name).type, field.name
    actual_columns, expected_columns = (
        zip(*_sorted_rows(table)) for table in (actual, expected)
    )
    for field, left, right in zip(actual.schema, actual_columns, expected_columns):
        assert [_null_mask(x) for x in left] == [
            _null_mask(x) for x in right
        ], field.name
        if pa.types.is_floating(field.type) or pa.types.is_list(field.type):
            left, right = (
                np.hstack([[], *(x for x in c if x is not None)]) for c in (left, right)
            )
            np.testing.assert_allclose(
                left.astype(float),
                right.astype(float),
                rtol=1e-9,
                atol=1e-11,
                err_msg=field.name,
            )
        else:
            assert left == right, field.name


def _null_mask(value):
    return [x is None for x in value] if isinstance(value, list) else value is None


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_sort_key(value) -> str:
        if isinstance(value, list):
            return ",".join(map(to_sort_key, value))
        return f"{value + 0.0:.5e}" if isinstance(value, float) else str(value)

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [to_sort_key(value) for value in row])
