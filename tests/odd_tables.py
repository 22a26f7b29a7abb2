"""Small synthetic test tables with nulls, duplicates, ties and malformed records.

Values are sampled from short lists, so duplicate ids, timestamps and scores are common. Vector
components are multiples of 0.25, so inner products are exact and ties are unaffected by rounding.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
USERS = [7] * 12 + [*range(-3, 18), 6_000_000_000, LARGEST, SMALLEST, None]
ITEMS = [7] * 6 + [*range(-2, 28), 6_000_000_000, LARGEST, None]
RATINGS = [0.5, 1.0, 2.5, 3.0, 3.25, 4.0, 4.5, 5.0] * 4
RATINGS += [0.0, -1.0, 10.0, None, None, nan, inf, -inf]
TIMES = [datetime(2025, 1, 1) + timedelta(hours=12 * k) for k in range(8)]
HISTORICAL_TIMES = [
    datetime(2023, 6, 1),
    datetime(2024, 1, 1),
    datetime(2024, 9, 30, 23, 59, 59),
    None,
]

VALID_LINES = [
    "1,10,4.5",
    " 1 ,\t10 , 4.5 ",
    "2,10,4,978300760,é ネ",
    "-1,+10,4e0",
    "007,00000000000000000000020,.5",
    f"{SMALLEST},{LARGEST},5.",
    "1,10,nan",
    "1,10,-NaN",
    "1,10,+Infinity",
    "1,10,-inf",
]
MALFORMED_LINES = {
    "": "too_few_fields",
    "1,10": "too_few_fields",
    "1;10;4": "too_few_fields",
    "user,item,rating": "bad_user",
    "1.0,10,4": "bad_user",
    '"1",10,4': "bad_user",
    "1_0,10,4": "bad_user",
    "١,10,4": "bad_user",
    f"{LARGEST + 1},1,1": "bad_user",
    "1,,4": "bad_item",
    "1,1 0,4": "bad_item",
    "1,10,": "bad_rating",
    "1,10,4d": "bad_rating",
    "1,10,0x1p2": "bad_rating",
    "1,10,4e": "bad_rating",
    "1,10,.": "bad_rating",
}
PRINTED_LINES = [
    "   0.25, 0.5]))",
    "(12, array([ 0.5 , -1.25,",
    "        3.e-02]))",
    "(12, array([1.]))",
    "(-4, array([ 0.5 , ...,  1.0]))",
    "(5, array([nan, 1.]))",
    "(6, array([]))",
    "(x, array([1.]))",
    f"({LARGEST + 1}, array([1.]))",
    "(8, array([1., 2.]))",
    " (9, array([1., 2.]))",
    "(10, array([1.,]))",
    "(11",
    "(13, array([ 1.5,",
    "",
    "  2.5]))",
    "(14, array([ 1.5,",
]

LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us")
TEXT = pa.string()
VECTOR_TYPE = pa.list_(DOUBLE)


def build_tables(seed: int = 5) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_vector() -> list[float]:
        return [rng.randint(-2, 6) / 4 for _ in range(10)]

    def make_factor_rows(ids: list) -> list[tuple]:
        base_vector, ids = random_vector(), [
            key for key in dict.fromkeys(ids) if key not in (None, 1, 2, 7)
        ]
        edge_cases = [
            None,
            [],
            base_vector[:3],
            base_vector * 2,
            [None, *base_vector[1:]],
            [nan] * 10,
            [inf, *base_vector[1:]],
        ]
        edge_cases += [[0.0] * 10, base_vector, base_vector, base_vector]
        return [
            (7, random_vector()),
            (99, random_vector()),
            *zip(ids, edge_cases + [random_vector() for _ in ids]),
        ]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 5)

    def make_table(rows: list[tuple], **column_types: pa.DataType) -> pa.Table:
        return pa.table(list(map(list, zip(*rows))), schema=pa.schema(column_types))

    def random_user_item() -> tuple:
        return choice(USERS), choice(ITEMS)

    folds = [0, 1, 2, 3, 4] * 4 + [5, None]
    ratings = add_duplicates(
        [
            (
                *random_user_item(),
                choice(RATINGS),
                choice(folds),
                choice(HISTORICAL_TIMES),
            )
            for _ in range(900)
        ]
    )
    ratings += [(50, 60, 3.0, 0, None), (51, 7, 4.0, 2, None), (51, 7, 4.0, 2, None)]
    ratings += [(7, 61, 5.0, 3, None), (1, 1, 2.0, -1, None), (None, 1, 2.0, 9, None)]
    feed = [
        (
            k,
            *random_user_item(),
            choice(RATINGS),
            choice(TIMES + HISTORICAL_TIMES),
            choice(TIMES),
        )
        for k in range(500)
    ]
    requests = [
        (rng.randrange(12), *random_user_item(), choice(TIMES)) for _ in range(400)
    ]
    updates = [
        (
            k,
            choice(USERS[:-8]),
            choice([random_vector(), random_vector(), None, [nan] * 10, [1.0]]),
            choice(TIMES),
        )
        for k in range(70)
    ]
    folders = [f"fold{k}" for k in range(5)] + ["fold5", "fold10", "Fold2", "fold1_old"]
    rating_lines = [
        (folder, line)
        for folder in folders
        for line in [*VALID_LINES, *MALFORMED_LINES]
    ]
    model_lines = [
        (folder, file_no, 3 * line_no, line)
        for folder, file_no in (
            ("model_U", 0),
            ("model_U", 1),
            ("model_V", 0),
            ("model_u", 0),
        )
        for line_no, line in enumerate(PRINTED_LINES, 1)
    ]
    rng.shuffle(model_lines)
    id_columns = {"user_id": LONG, "item_id": LONG}
    return {
        "ratings": make_table(
            ratings, **id_columns, rating=DOUBLE, fold=pa.int32(), rated_at=TIME
        ),
        "rating_lines": make_table(
            [(k, *row) for k, row in enumerate(add_duplicates(rating_lines))],
            line_id=LONG,
            folder=TEXT,
            line=TEXT,
        ),
        "rating_feed": make_table(
            add_duplicates(feed),
            event_id=LONG,
            **id_columns,
            rating=DOUBLE,
            rated_at=TIME,
            logged_at=TIME,
        ),
        "score_requests": make_table(
            add_duplicates(requests), request_id=LONG, **id_columns, requested_at=TIME
        ),
        "user_factors": make_table(
            make_factor_rows(USERS), user_id=LONG, u=VECTOR_TYPE
        ),
        "item_factors": make_table(
            make_factor_rows(ITEMS), item_id=LONG, v=VECTOR_TYPE
        ),
        "user_factor_updates": make_table(
            add_duplicates(updates),
            update_id=LONG,
            user_id=LONG,
            u=VECTOR_TYPE,
            saved_at=TIME,
        ),
        "model_lines": make_table(
            model_lines, folder=TEXT, file_no=LONG, line_no=LONG, line=TEXT
        ),
    }


def write_tables(output_dir: Path) -> None:
    for name, table in build_tables().items():
        pq.write_table(table, output_dir / f"{name}.parquet")
