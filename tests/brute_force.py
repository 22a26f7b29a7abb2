"""Single-machine reference implementations used to verify the distributed iterative jobs."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from factorloom.plans.shared_sql import WITH_SHARED_CTES
from tests.helpers import run_sql


def load(data_dir: str, name: str) -> pd.DataFrame:
    """Load a table or a shared CTE, such as ``usable`` or ``scored``, into pandas."""
    return run_sql(data_dir, f"{WITH_SHARED_CTES} FROM {name}").to_pandas()


def load_stored_vectors(data_dir: str) -> dict:
    return {
        (r.side, r.entity_id): np.array(r.factors)
        for r in load(data_dir, "sound").itertuples()
    }


def entities(df: pd.DataFrame) -> set:
    return {(side, key) for side in ("user", "item") for key in df[f"{side}_id"]}


def filter_scorable(df: pd.DataFrame, known_keys) -> pd.DataFrame:
    pairs = zip(df.user_id, df.item_id)
    return df.loc[
        [
            ("user", user) in known_keys and ("item", item) in known_keys
            for user, item in pairs
        ]
    ]


def predict_ratings(df: pd.DataFrame, vectors: dict) -> np.ndarray:
    pairs = zip(df.user_id, df.item_id)
    return np.array(
        [vectors["user", user] @ vectors["item", item] for user, item in pairs]
    )


def squared_error(df: pd.DataFrame, vectors: dict) -> float:
    df = filter_scorable(df, vectors)
    return float(((predict_ratings(df, vectors) - df.rating) ** 2).sum())


def rmse(predictions, ratings) -> float:
    return float(np.sqrt(np.mean((predictions - np.asarray(ratings)) ** 2)))


def fit_ridge(features, ratings, reg_param: float) -> np.ndarray:
    features = np.stack(features)
    design = np.vstack([features, np.sqrt(reg_param) * np.eye(features.shape[1])])
    return np.linalg.lstsq(design, np.append(ratings, np.zeros(features.shape[1])))[0]


@dataclass
class ReferenceDescent:
    """Reference gradient descent that stores all trained vectors as rows of the matrix ``x``."""

    rows: pd.DataFrame
    start: dict
    user_reg: float = 0.0
    item_reg: float = 0.0

    def __post_init__(self):
        self.rows = filter_scorable(self.rows, self.start)
        self.keys = sorted(entities(self.rows))
        index_by_key = {key: i for i, key in enumerate(self.keys)}
        self.users = np.array([index_by_key["user", key] for key in self.rows.user_id])
        self.items = np.array([index_by_key["item", key] for key in self.rows.item_id])
        self.x = np.array([self.start[key] for key in self.keys])
        self.weights = np.array(
            [[getattr(self, f"{side}_reg")] for side, _ in self.keys]
        )
        self.counts = np.bincount(np.append(self.users, self.items))[:, None]

    @property
    def vectors(self) -> dict:
        return dict(zip(self.keys, self.x))

    def capped(self, learning_rate: float = 0.001) -> float:
        return min(learning_rate, 0.1 / self.counts.max())

    def deltas(self, x: np.ndarray) -> np.ndarray:
        return (x[self.users] * x[self.items]).sum(1) - self.rows.rating.to_numpy()

    def objective(self, x: np.ndarray | None = None) -> float:
        x = self.x if x is None else x
        return float((self.deltas(x) ** 2).sum() + (self.weights * x * x).sum())

    def gradient(self) -> np.ndarray:
        grad = 2.0 * self.weights * self.x
        residuals = self.deltas(self.x)[:, None]
        np.add.at(grad, self.users, 2 * residuals * self.x[self.items])
        np.add.at(grad, self.items, 2 * residuals * self.x[self.users])
        return grad

    def step(self, iteration: int, learning_rate=None) -> None:
        learning_rate = self.capped() if learning_rate is None else learning_rate
        self.x = self.x - learning_rate / iteration**0.2 * self.gradient()

    def run(self, n_iterations: int, learning_rate=None) -> dict:
        for iteration in range(1, n_iterations + 1):
            self.step(iteration, learning_rate)
        return self.vectors
