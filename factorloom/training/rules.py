"""The interface that a training method implements for one sweep over the ratings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple, Protocol

import numpy as np

from factorloom.model import SIDES, Side
from factorloom.operators.ratings import Split

Metrics = dict[str, float | np.ndarray]


class PaddedBatch(NamedTuple):
    """A batch of users or items, with their rating lists padded to the same length.

    ``train`` and ``test`` hold each cell's weight in that set, and are 0 for padding. A held-out
    rating counts only in its user's list, and only if both its user and item are trained.
    """

    side: str
    ids: np.ndarray  # entities
    own: np.ndarray  # entities x width
    partners: np.ndarray  # entities x length x width
    ratings: np.ndarray  # entities x length, like the three below
    train: np.ndarray
    test: np.ndarray
    partner_ids: np.ndarray
    shared: dict  # cache of values derived from these ratings, reused across models

    def deltas(self) -> np.ndarray:
        return compute_dot_products(self.partners, self.own) - self.ratings


class UpdateRule(Protocol):
    """Defines how a sweep updates one model's vectors, each of length ``width``.

    Two methods are optional. ``learn(batch)`` is a fast path for ``gather`` followed by ``update``
    when all of an entity's ratings are in one batch. ``at_rest(side, vectors)`` returns metrics for
    the trained vectors of a side that the sweep skips. Striped training also requires
    ``condense(sums)``, which returns the columns ``update`` needs per entity and metrics for the rest.
    """

    split: Split
    width: int

    def gather(self, batch: PaddedBatch) -> np.ndarray:
        """Return one row of sums per entity. Sums must be additive over subsets of its ratings."""

    def update(
        self, side: str, vectors: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, Metrics]:
        """Return the new vectors of trained entities, and metrics to be summed over all of them."""


def learn(rule: UpdateRule, batch: PaddedBatch) -> tuple[np.ndarray, Metrics]:
    """Return the new vectors and metrics for a batch that holds all ratings of its entities."""
    if hasattr(rule, "learn"):
        return rule.learn(batch)
    return rule.update(batch.side, batch.own, rule.gather(batch))


class NoOpRule(NamedTuple):
    """Placeholder for a finished model, whose vectors pass through without any computation."""

    width: int


class Sweep(NamedTuple):
    """One pass that applies each model's rule to ``sides`` and records metrics under ``label``.

    The output contains the vectors of the sides in ``moved``, whether or not they changed.
    """

    rules: Sequence[UpdateRule | NoOpRule]
    sides: Sequence[Side] = SIDES
    label: int = 0
    moved: Sequence[Side] = SIDES

    def without_idle_side(self) -> Sweep:
        """Return this sweep with the idle side omitted from its output, unless a rule needs it."""
        needs_idle_metrics = any(hasattr(rule, "at_rest") for rule in self.rules)
        return self if needs_idle_metrics else self._replace(moved=self.sides)

    def active(self) -> list[int]:
        """Return the indices of the rules that are not no-ops."""
        return [
            index
            for index, rule in enumerate(self.rules)
            if not isinstance(rule, NoOpRule)
        ]

    def by_split(self) -> dict[Split, list[int]]:
        """Group the indices of the active rules by split."""
        indices_by_split = {}
        for index in self.active():
            indices_by_split.setdefault(self.rules[index].split, []).append(index)
        return indices_by_split

    def per_rule(self, factors: np.ndarray) -> list[np.ndarray]:
        """Split concatenated vectors column-wise into one matrix per model."""
        return np.hsplit(factors, np.cumsum([rule.width for rule in self.rules])[:-1])


def compute_dot_products(
    partner_vectors: np.ndarray, entity_vectors: np.ndarray
) -> np.ndarray:
    """Return the dot product of each entity's vector with each of its partners' vectors."""
    return (partner_vectors @ entity_vectors[:, :, None])[:, :, 0]


def compute_weighted_sum(
    partner_vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of each entity's partner vectors."""
    return (weights[:, None, :] @ partner_vectors)[:, 0]
