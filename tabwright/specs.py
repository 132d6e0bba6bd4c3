"""Declarative dataset specs used by the operators: validation rules, feature encoding and models."""

from dataclasses import dataclass, field
from typing import Literal, NamedTuple


class Classes(NamedTuple):
    """Class names for binary classification. Scores are the probability of the positive class."""

    negative: str
    positive: str


@dataclass(frozen=True)
class ColumnSpec:
    """A column's type and constraints. ``at_least`` and ``at_most`` are inclusive bounds; ``above`` is exclusive."""

    name: str
    dtype: Literal["bigint", "double", "string"]
    nullable: bool = False
    at_least: float | None = None
    above: float | None = None
    at_most: float | None = None


@dataclass(frozen=True)
class TableSpec:
    """The schema of a table's feature columns, in source order."""

    columns: tuple[ColumnSpec, ...]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def numeric(self) -> list[str]:
        return [column.name for column in self.columns if column.dtype != "string"]

    @property
    def text(self) -> list[str]:
        return [column.name for column in self.columns if column.dtype == "string"]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column.name}` {column.dtype}" for column in self.columns)


@dataclass(frozen=True)
class EncodingSpec:
    """The numeric encoding to apply to each feature. Unlisted features are dropped."""

    scaled: tuple[str, ...] = ()
    logged: tuple[str, ...] = ()
    ordinal: tuple[str, ...] = ()
    target_encoded: tuple[str, ...] = ()

    @property
    def numeric(self) -> list[str]:
        return [*self.scaled, *self.logged]

    @property
    def text(self) -> list[str]:
        return [*self.ordinal, *self.target_encoded]

    @property
    def features(self) -> list[str]:
        """All encoded features, in the column order of the processed tables."""
        return self.numeric + self.text


@dataclass(frozen=True)
class BoostingSpec:
    """Hyperparameters for a gradient-boosted ensemble."""

    n_trees: int = 100
    max_depth: int = 3
    step_size: float = 0.1


@dataclass(frozen=True)
class ModelSpec:
    """A model to train: its name, algorithm and encoded input features."""

    name: str
    kind: Literal["boosted_trees", "logistic", "ridge"]
    features: tuple[str, ...]
    boosting: BoostingSpec = field(default_factory=BoostingSpec)


@dataclass(frozen=True)
class Route:
    """A rule that routes encoded rows matching a SQL ``condition`` to a model."""

    reason: str
    model_name: str
    condition: str = "true"
