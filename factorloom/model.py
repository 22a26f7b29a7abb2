"""The matrix factorization model and its user and item sides."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from factorloom.functions.vectors import is_valid_vector

DEFAULT_RANK = 10
DEFAULT_SEED = 1234567


@dataclass(frozen=True)
class Side:
    """An entity type (user or item), with its name, ID column and factor vector column."""

    name: str
    key: str
    vector: str

    @property
    def other(self) -> Side:
        return ITEM if self.name == USER.name else USER


USER = Side("user", "user_id", "u")
ITEM = Side("item", "item_id", "v")
SIDES = (USER, ITEM)

PAIR_KEYS = ["user_id", "item_id"]
ENTITY_KEYS = ["side", "entity_id"]


@dataclass(frozen=True)
class Penalty:
    """L2 regularization weights for the user and item factors in the training objective."""

    user: float = 0.0
    item: float = 0.0

    def of(self, side: str) -> float:
        return self.user if side == "user" else self.item


@dataclass(frozen=True)
class Model:
    """User factors ``(user_id, u)`` and item factors ``(item_id, v)``; u·v predicts a rating."""

    users: DataFrame
    items: DataFrame
    rank: int = DEFAULT_RANK

    @classmethod
    def from_stacked(cls, vectors: DataFrame, rank: int) -> Model:
        """Build a model from ``(side, entity_id, factors)`` rows."""
        users, items = (
            vectors.filter(f"side = '{side.name}'").selectExpr(
                f"entity_id AS {side.key}", f"factors AS {side.vector}"
            )
            for side in SIDES
        )
        return cls(users, items, rank)

    def table(self, side: Side) -> DataFrame:
        return self.users if side == USER else self.items

    def stacked(self) -> DataFrame:
        """Union the user and item tables into ``(side, entity_id, factors)`` rows."""
        users, items = (
            self.table(side).selectExpr(
                f"'{side.name}' AS side",
                f"{side.key} AS entity_id",
                f"{side.vector} AS factors",
            )
            for side in SIDES
        )
        return users.unionByName(items)

    def sound(self) -> Model:
        """Return the model filtered to vectors with exactly ``rank`` components, all finite."""
        users, items = (
            self.table(side).filter(is_valid_vector(side.vector, self.rank))
            for side in SIDES
        )
        return Model(users, items, self.rank)


def explode_by_side(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Explode each row into a user row and an item row, as ``(side, entity_id, *columns)``."""
    exploded = df.selectExpr("*", "explode(array('user', 'item')) AS side")
    return exploded.select(
        "side", choose_by_side("user_id", "item_id").alias("entity_id"), *columns
    )


def choose_by_side(user_value: str | float, item_value: str | float) -> Column:
    """Select between two columns or numeric literals based on the row's ``side``."""
    user_expr, item_expr = (
        f"{x}D" if isinstance(x, float) else x for x in (user_value, item_value)
    )
    return expr(f"if(side = 'user', {user_expr}, {item_expr})")
