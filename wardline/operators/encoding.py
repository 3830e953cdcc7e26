"""Feature encoding: imputation, standardisation and one-hot encoding.

The fitted encoding is a small, plain object that can be serialised and applied to new data.
MLlib's ``Imputer`` and ``StandardScaler`` are avoided because they use an approximate median and
the sample standard deviation.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import to_column, literal
from wardline.operators.quantiles import ColumnProfile, known_value, profile_columns
from wardline.runtime import run_concurrently

# Each category adds a coefficient, and the model must fit in memory in every scoring task.
MAX_CATEGORIES = 100_000


def impute_numeric(feature: str, fill_value: Column | float | None) -> Column:
    """Cast a numeric feature to double, replacing null and NaN with ``fill_value``."""
    return F.coalesce(known_value(feature), F.lit(fill_value))


def impute_categorical(feature: str, fill_value: Column | str | None) -> Column:
    """Cast a categorical feature to string, replacing null with ``fill_value``."""
    return F.coalesce(to_column(feature).cast("string"), F.lit(fill_value))


@dataclass(frozen=True)
class NumericInput:
    """Imputation, centring and scaling parameters for a numeric feature."""

    feature: str
    fill: float
    center: float
    spread: float

    def scaled(self) -> Column:
        return (impute_numeric(self.feature, self.fill) - self.center) / self.spread


@dataclass(frozen=True)
class CategoricalInput:
    """Fill value and known categories for a categorical feature."""

    feature: str
    fill: str | None
    categories: tuple[str, ...]

    def filled(self) -> Column:
        return impute_categorical(self.feature, self.fill)

    def look_up(self, values: Sequence, value_type: str) -> Column:
        """Map each row's category to its entry in ``values``, or to null if it is unseen."""
        mapping = dict(zip(self.categories, values, strict=True))
        return F.try_element_at(
            literal(mapping, f"map<string, {value_type}>"), self.filled()
        )


@dataclass(frozen=True)
class Encoding:
    """Design matrix layout: scaled numeric features first, then one indicator per category."""

    numeric: tuple[NumericInput, ...] = ()
    categorical: tuple[CategoricalInput, ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str] = (),
        categorical: Sequence[str] = (),
        max_categories: int = MAX_CATEGORIES,
    ) -> "Encoding":
        """Fit the encoding on ``df``, skipping features whose values are all missing.

        Raises if the total category count exceeds ``max_categories``, which suggests free text.
        """
        return cls(
            *run_concurrently(
                lambda: _fit_numeric(df, numeric),
                lambda: _fit_categorical(df, categorical, max_categories),
            )
        )

    @classmethod
    def from_dict(cls, data: dict) -> "Encoding":
        return cls(
            tuple(NumericInput(**entry) for entry in data["numeric"]),
            tuple(
                CategoricalInput(
                    entry["feature"], entry["fill"], tuple(entry["categories"])
                )
                for entry in data["categorical"]
            ),
        )

    def to_dict(self) -> dict:
        return asdict(self)

    @property
    def features(self) -> list[str]:
        return [entry.feature for entry in (*self.categorical, *self.numeric)]

    @property
    def terms(self) -> list[str]:
        """The name of each vector slot: a numeric feature name or 'feature=category'."""
        indicators = [
            f"{e.feature}={value}" for e in self.categorical for value in e.categories
        ]
        return [entry.feature for entry in self.numeric] + indicators

    def category_slots(self) -> list[tuple[CategoricalInput, range]]:
        """Return each categorical feature paired with its range of slot indices."""
        sizes = [len(entry.categories) for entry in self.categorical]
        starts = accumulate(sizes, initial=len(self.numeric))
        return [
            (e, range(start, start + len(e.categories)))
            for e, start in zip(self.categorical, starts)
        ]

    def hot_slots(self) -> Column:
        """Return the indices of each row's active one-hot slots in ascending order."""
        active_slots = [
            entry.look_up(slots, "int") for entry, slots in self.category_slots()
        ]
        return F.array_compact(F.array(*active_slots).cast("array<int>"))

    def entries(self) -> Column:
        """Encode each row as (slot, term, term_value) structs, omitting zero indicators."""

        def build_entry(slot: Column, term: Column, value: Column) -> Column:
            return F.struct(
                slot.alias("slot"), term.alias("term"), value.alias("term_value")
            )

        numerics = [
            build_entry(F.lit(slot), F.lit(e.feature), e.scaled())
            for slot, e in enumerate(self.numeric)
        ]
        indicators = [
            build_entry(
                e.look_up(slots, "int"),
                F.concat(F.lit(f"{e.feature}="), e.filled()),
                F.lit(1.0),
            )
            for e, slots in self.category_slots()
        ]
        return F.filter(
            F.array(*numerics, *indicators), lambda entry: entry["slot"].isNotNull()
        )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each column's mode (the smallest value on ties), or None if it is entirely null."""
    mode = F.min_by("category", F.struct(-F.col("count"), "category"))
    modes = count_categories(df, columns).groupBy("feature").agg(mode)
    return dict.fromkeys(columns) | dict(modes.collect())


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row ``count`` per ``feature`` and non-null ``category``."""
    return (
        df.select(*(to_column(name).cast("string") for name in columns))
        .unpivot([], list(columns), "feature", "category")
        .filter(F.col("category").isNotNull())
        .groupBy("feature", "category")
        .count()
    )


def _fit_numeric(df: DataFrame, columns: Sequence[str]) -> tuple[NumericInput, ...]:
    profiles = profile_columns(df, columns)
    return tuple(
        _build_numeric_input(name, profile)
        for name, profile in profiles.items()
        if profile.known
    )


def _build_numeric_input(name: str, profile: ColumnProfile) -> NumericInput:
    """Derive the imputed column's mean and standard deviation from the observed statistics."""
    if profile.least == profile.most:
        return NumericInput(name, profile.least, profile.least, 1.0)
    observed_fraction = profile.known / (profile.known + profile.missing)
    median_offset = profile.median - profile.mean
    mean = profile.mean + (1 - observed_fraction) * median_offset
    variance = observed_fraction * (
        profile.variance + (1 - observed_fraction) * median_offset**2
    )
    return NumericInput(name, profile.median, mean, math.sqrt(variance))


def _fit_categorical(
    df: DataFrame, columns: Sequence[str], limit: int
) -> tuple[CategoricalInput, ...]:
    if not columns:
        return ()
    sorted_counts = count_categories(df, columns).orderBy(F.desc("count"), "category")
    rows = sorted_counts.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"{', '.join(columns)} hold over {limit} categories; raise max_categories"
        )
    vocabularies = {
        name: [row.category for row in rows if row.feature == name] for name in columns
    }
    return tuple(
        CategoricalInput(name, categories[0], tuple(sorted(categories)))
        for name, categories in vocabularies.items()
        if categories
    )
