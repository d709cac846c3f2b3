"""Training and test sets.

The features are small counts and two-decimal rates, so their cardinality stays comparatively low even across billions
of learner-days. Identical rows are aggregated into one weighted row before training. Every row is still accounted
for, and iterative fits scan a table that grows far more slowly than the log.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, raise_error, when
from pyspark.sql.types import NumericType

from lapsewatch.functions.numbers import sum_if
from lapsewatch.functions.rules import FEATURES, TARGET
from lapsewatch.operators.diagnostics import feature_values
from lapsewatch.operators.ordering import add_running_totals
from lapsewatch.sources.scratch import materialize


class SplitError(ValueError):
    """A training or test set is empty, or holds only one class."""


class LabelCounts(NamedTuple):
    """The number of source rows that a set of examples represents, and how many of them are labelled 1."""

    n_rows: int
    n_churned: int

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.n_churned < self.n_rows


@dataclass(frozen=True)
class Examples:
    """Distinct combinations of feature values and `label`, with the source row count as `weight`."""

    rows: DataFrame
    feature_names: tuple[str, ...]
    known_census: LabelCounts | None = None

    @classmethod
    def of(
        cls,
        features: DataFrame,
        feature_names: Sequence[str] = FEATURES,
        target: str = TARGET,
        by: Sequence[Column | str] = (),
    ) -> Self:
        """Aggregate a feature table into weighted rows and materialize them.

        `by` adds grouping keys that `where` can filter on. Each row keeps the latest `day` in its group.
        """
        require_columns(features, feature_names, target)
        names = tuple(dict.fromkeys(feature_names))
        label = when(col(target).isin(0, 1), col(target)).otherwise(
            raise_error(f"{target} must be 0 or 1")
        )
        grouped = features.groupBy(*by, *names, label.cast("int").alias("label")).agg(
            count("*").alias("weight"), F.max("day").alias("day")
        )
        return cls(materialize(grouped), names)

    @classmethod
    def around(
        cls,
        features: DataFrame,
        checkpoints: Iterable[date],
        feature_names: Sequence[str] = FEATURES,
        target: str = TARGET,
    ) -> Self:
        """Build examples that can be `split` at any of the checkpoints, in one pass over the feature table."""
        checkpoints, day = sorted(checkpoints), col("day")
        period = sum(
            (day >= checkpoint).cast("int") + (day > checkpoint).cast("int")
            for checkpoint in checkpoints
        )
        return cls.of(
            features.where(day <= checkpoints[-1]),
            feature_names,
            target,
            [period.alias("period")],
        )

    @classmethod
    def for_scoring(
        cls,
        features: DataFrame,
        checkpoint: date,
        feature_names: Sequence[str] = FEATURES,
        target: str = TARGET,
    ) -> "Split":
        """Build a train/test split in one pass. Test rows keep their `user_id` instead of being aggregated."""
        test_user_id = when(col("day") == checkpoint, col("user_id")).alias("user_id")
        history = features.where(col("day") <= checkpoint)
        return cls.of(history, feature_names, target, [test_user_id]).split(checkpoint)

    def where(self, condition: Column, label_counts: LabelCounts | None = None) -> Self:
        """Filter the examples by a condition on their grouping keys."""
        return type(self)(self.rows.where(condition), self.feature_names, label_counts)

    def using(self, feature_names: Iterable[str]) -> Self:
        """Return the same examples with a subset of their features."""
        return type(self)(
            self.rows, tuple(dict.fromkeys(feature_names)), self.known_census
        )

    def split(self, checkpoint: date) -> "Split":
        """Train on the days before the checkpoint and test on the checkpoint itself."""
        day = col("day")
        counts = self.where(day <= checkpoint).censuses(day == checkpoint)
        return Split(
            self.where(day < checkpoint, counts[False]),
            self.where(day == checkpoint, counts[True]),
        )

    @cached_property
    def census(self) -> LabelCounts:
        return self.known_census or self.censuses(lit(True))[True]

    def censuses(self, group_key: Column) -> Mapping[object, LabelCounts]:
        """Return the label counts for each value of a low-cardinality `group_key`, using one aggregation."""
        counts = self.rows.groupBy(group_key.alias("part")).agg(
            F.sum("weight"), sum_if(col("label") == 1, "weight")
        )
        return defaultdict(
            lambda: LabelCounts(0, 0),
            {key: LabelCounts(*sizes) for key, *sizes in counts.collect()},
        )

    def quantiles(self, n_bins: int) -> dict[str, list[float]]:
        """Return each feature's exact cut points for `n_bins` equal-frequency bins, sorted and deduplicated."""
        names = self.feature_names
        value_counts = (
            feature_values(self.rows, ["weight"], names)
            .groupBy("feature", "value")
            .agg(F.sum("weight").alias("n"))
        )
        cut_points = (
            add_running_totals(value_counts, ["feature"], ["value"], ["n"])
            .where(
                f"least(n_through * {n_bins:d} div n_total, {n_bins:d} - 1) > (n_through - n) * {n_bins:d} div n_total"
            )
            .collect()
        )
        return {
            name: sorted(row.value for row in cut_points if row.feature == name)
            for name in names
        }

    def require_rows(self, set_name: str) -> Self:
        """Raise `SplitError` if there are no examples. `set_name` is used in the error message."""
        if not self.census.n_rows:
            raise SplitError(
                f"The {set_name} set is empty; the checkpoint must be an observed day, and not the first"
            )
        return self

    def require_both_labels(self, set_name: str) -> Self:
        """Raise `SplitError` unless both churned and retained examples are present."""
        if not self.require_rows(set_name).census.has_both_labels:
            raise SplitError(f"The {set_name} set has only one class")
        return self


class Split(NamedTuple):
    """A train/test split."""

    train: Examples
    test: Examples

    @property
    def is_usable(self) -> bool:
        return self.train.census.has_both_labels and self.test.census.has_both_labels

    @property
    def sizes(self) -> tuple[int, int, int]:
        """The counts of training rows, test rows and test rows labelled 1."""
        return (
            self.train.census.n_rows,
            self.test.census.n_rows,
            self.test.census.n_churned,
        )

    def checked(self) -> Self:
        """Raise `SplitError` unless the training and test sets each contain both classes."""
        self.train.require_both_labels("training")
        self.test.require_both_labels("test")
        return self


def require_columns(
    features: DataFrame, feature_names: Sequence[str], target: str
) -> None:
    """Raise `ValueError` if no features are given, or if a feature or the target is not a numeric column."""
    numeric_cols = [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
    ]
    if not feature_names:
        raise ValueError("At least one feature is needed")
    if unknown_cols := [
        name for name in (*feature_names, target) if name not in numeric_cols
    ]:
        raise ValueError(f"Unknown columns {unknown_cols}; choose from {numeric_cols}")


def model_inputs(
    features: DataFrame, feature_names: Sequence[str] = FEATURES, target: str = TARGET
) -> DataFrame:
    """Select the key columns, the given features as an ordered array of doubles, and the label."""
    require_columns(features, feature_names, target)
    values = array([col(name).cast("double") for name in feature_names])
    return features.select(
        "user_id",
        "day",
        values.alias("feature_values"),
        col(target).cast("int").alias("label"),
    )


def split_at_checkpoint(
    features: DataFrame,
    checkpoint: date,
    feature_names: Sequence[str] = FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """Return `model_inputs` through the checkpoint, with `subset` set to "train" before it and "test" on that day.

    Labels are computed from the full log, so those of the last training days reflect activity after the checkpoint.
    """
    df = model_inputs(features, feature_names, target).where(col("day") <= checkpoint)
    first_day, last_day = df.agg(F.min("day"), F.max("day")).first()
    if last_day != checkpoint:
        raise SplitError(f"The test set is empty: nobody has a row on {checkpoint}")
    if first_day == checkpoint:
        raise SplitError(
            f"The training set is empty: nobody has a row before {checkpoint}"
        )
    subset = when(col("day") < checkpoint, "train").otherwise("test")
    return df.select(
        "user_id", "day", subset.alias("subset"), "feature_values", "label"
    )
