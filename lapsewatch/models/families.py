"""The three model families, and the mapping from conventional hyperparameter names to MLlib params.

Values may be strings, as they are in a configuration table. A value is either used as given or rejected, never altered.
None means no `penalty`, all features for `max_features`, and no limit for `max_depth`, which MLlib does not support.
For any other hyperparameter it selects the default.

Trees are fitted on deduplicated, weighted rows, and sampling includes or excludes such a row as a whole. Rows with
large weights are therefore split until none exceeds 1 / `bootstrap_pieces` of the training set. When `bootstrap_pieces`
is at least the number of training rows, individual rows are sampled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import yaml
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.param import Param

from lapsewatch.models.examples import LabelCounts

SEED = 2023

# Parameters of single-node libraries that do not affect the fitted model.
IGNORED_PARAMS = frozenset(
    {
        "verbose",
        "silent",
        "logging_level",
        "eval_metric",
        "oob_score",
        "allow_writing_files",
        "train_dir",
    }
    | {"n_jobs", "thread_count", "task_type", "solver"}
)

# Common estimator names, accepted as aliases for the model families.
ESTIMATOR_NAMES = {
    "CatBoost": "boosted_trees",
    "LogisticRegression": "logistic_regression",
    "RandomForest": "random_forest",
}

BOOTSTRAP_PIECES = 10_000

_MAX_TREE_DEPTH = 30
_NONE_EQUIVALENTS = {"penalty": "none", "max_features": "all", "max_depth": math.inf}


class HyperparameterError(ValueError):
    """Raised when the hyperparameter `param` is unknown to the model family or has an invalid value."""

    def __init__(self, param: str, message: str):
        super().__init__(message)
        self.param = param


def _int_parser(min_value: float = -math.inf) -> Callable[[Any], int]:
    def parse(value: Any) -> int:
        number = float(value)
        if not number.is_integer() or not min_value <= number or abs(number) >= 2**53:
            raise ValueError(f"expected a whole number of at least {min_value}")
        return int(number)

    return parse


def _positive_float_parser(max_value: float = math.inf) -> Callable[[Any], float]:
    def parse(value: Any) -> float:
        if not 0 < float(value) <= max_value:
            raise ValueError(f"expected a number above 0 and at most {max_value}")
        return float(value)

    return parse


def _choice_parser(**choices: Any) -> Callable[[Any], Any]:
    def parse(value: Any) -> Any:
        if str(value).lower() not in choices:
            raise ValueError(f"expected one of {', '.join(choices)}")
        return choices[str(value).lower()]

    return parse


def _parse_depth(value: Any) -> int:
    if float(value) > _MAX_TREE_DEPTH:
        raise ValueError(f"MLlib grows no tree deeper than {_MAX_TREE_DEPTH}")
    return _int_parser(1)(value)


def _parse_feature_fraction(value: Any) -> str:
    return str(_positive_float_parser(1)(value))


def _parse_features_per_split(value: Any) -> str:
    """Parse a strategy name, a feature count, or a fraction of the features (written with a decimal point)."""
    if str(value) in ("all", "sqrt", "log2"):
        return str(value)
    return (
        str(_int_parser(1)(value))
        if str(value).isdigit()
        else _parse_feature_fraction(value)
    )


def _fixed_value_parser(supported_value: float) -> Callable[[Any], float]:
    """Return a parser for a hyperparameter that MLlib lacks, accepting only the value that matches its behaviour."""

    def parse(value: Any) -> float:
        if float(value) != supported_value:
            raise ValueError(
                f"MLlib has no such setting, so only {supported_value} can be honoured"
            )
        return supported_value

    return parse


def _parse_class_weights(value: Any) -> str | tuple[float, float]:
    if isinstance(value, str):
        return _choice_parser(balanced="balanced")(value)
    if isinstance(value, Mapping):
        weights_by_label = {0: 1.0, 1: 1.0} | {
            int(label): weight for label, weight in value.items()
        }
        value = weights_by_label.values()
    retained_weight, churned_weight = map(_positive_float_parser(), value)
    return retained_weight, churned_weight


_parse_bool = _choice_parser(true=True, false=False)

# Each entry holds a hyperparameter's aliases, the setting it maps to, and the parser that validates its value.
_ParamSpecs = Sequence[tuple[tuple[str, ...], str, Callable[[Any], Any]]]

_COMMON_PARAM_SPECS: _ParamSpecs = (
    (("random_state", "random_seed"), "seed", _int_parser()),
    (
        ("class_weight", "class_weights", "auto_class_weights"),
        "class_weights",
        _parse_class_weights,
    ),
)
_TREE_PARAM_SPECS: _ParamSpecs = (
    (("max_depth", "depth", "maxDepth"), "maxDepth", _parse_depth),
    (("max_features",), "featureSubsetStrategy", _parse_features_per_split),
    (("rsm", "colsample_bylevel"), "featureSubsetStrategy", _parse_feature_fraction),
    (("min_samples_split",), "rows_per_split", _fixed_value_parser(2)),
    (("bootstrap_pieces",), "bootstrap_pieces", _int_parser(1)),
    (("min_samples_leaf", "min_data_in_leaf"), "rows_per_leaf", _int_parser(1)),
)


@dataclass(frozen=True)
class _ModelFamily:
    estimator: type[Estimator]
    defaults: Mapping[str, Any]
    spellings: _ParamSpecs


_MODEL_FAMILIES = {
    "boosted_trees": _ModelFamily(
        GBTClassifier,
        {"seed": SEED, "maxIter": 10, "maxDepth": 5, "stepSize": 0.3},
        (
            *_TREE_PARAM_SPECS,
            (("iterations", "n_estimators", "num_trees"), "maxIter", _int_parser(1)),
            (("learning_rate", "eta"), "stepSize", _positive_float_parser(1)),
            (("subsample",), "subsamplingRate", _positive_float_parser(1)),
            (("border_count", "max_bin"), "maxBins", _int_parser(2)),
            (("l2_leaf_reg", "reg_lambda"), "leaf_penalty", _fixed_value_parser(0)),
            (("loss_function",), "lossType", _choice_parser(logloss="logistic")),
            (
                ("scale_pos_weight",),
                "class_weights",
                lambda weight: _parse_class_weights([1, weight]),
            ),
        ),
    ),
    "logistic_regression": _ModelFamily(
        LogisticRegression,
        {"C": 1.0, "penalty": "l2", "standardization": False, "family": "binomial"},
        (
            (("C",), "C", _positive_float_parser()),
            (
                ("penalty",),
                "penalty",
                _choice_parser(l2="l2", l1="l1", elasticnet="elasticnet", none="none"),
            ),
            (("l1_ratio",), "l1_ratio", float),
            (("max_iter",), "maxIter", _int_parser(1)),
            (("tol",), "tol", _positive_float_parser()),
            (("fit_intercept",), "fitIntercept", _parse_bool),
        ),
    ),
    "random_forest": _ModelFamily(
        RandomForestClassifier,
        {
            "seed": SEED,
            "numTrees": 100,
            "maxDepth": 10,
            "featureSubsetStrategy": "sqrt",
        },
        (
            *_TREE_PARAM_SPECS,
            (("n_estimators",), "numTrees", _int_parser(1)),
            (
                ("criterion",),
                "impurity",
                _choice_parser(gini="gini", entropy="entropy", log_loss="entropy"),
            ),
            (("bootstrap",), "bootstrap", _parse_bool),
            (("max_samples",), "subsamplingRate", _positive_float_parser(1)),
        ),
    ),
}


class ModelSpec:
    """A model family with validated hyperparameters. Needs no SparkSession, so it fails before any data is read."""

    def __init__(self, model_name: str, params: Mapping[str, Any] | None = None):
        self.model_name = ESTIMATOR_NAMES.get(model_name, model_name)
        if self.model_name not in _MODEL_FAMILIES:
            raise ValueError(
                f"Unknown model {model_name!r}; choose from {', '.join(_MODEL_FAMILIES)}"
            )
        self.params = dict(params or {})
        self._family = _MODEL_FAMILIES[self.model_name]
        self.chosen, self._given_as = {}, {}
        for name, value in self.params.items():
            if name not in IGNORED_PARAMS and (
                value is not None or name in _NONE_EQUIVALENTS
            ):
                setting, parsed_value = self._translate(name, value)
                if self.chosen.setdefault(setting, parsed_value) != parsed_value:
                    raise HyperparameterError(
                        name, f"{name} contradicts {self._given_as[setting]}"
                    )
                self._given_as[setting] = name
        self._settings = {**self._family.defaults, **self.chosen}

    @property
    def bootstrap_pieces(self) -> int:
        return self._settings.get("bootstrap_pieces", BOOTSTRAP_PIECES)

    @property
    def resamples_rows(self) -> bool:
        """Whether each tree is trained on a random sample of the rows."""
        uses_bootstrap = self.model_name == "random_forest" and self._settings.get(
            "bootstrap", True
        )
        return uses_bootstrap or self._settings.get("subsamplingRate", 1.0) < 1.0

    @property
    def trees_per_pass(self) -> int:
        """The number of trees trained in one pass over the data."""
        return self._settings.get("numTrees", 1)

    def class_weights(self, label_counts: LabelCounts) -> tuple[float, float]:
        """Return the class weights for labels 0 and 1."""
        weights = self._settings.get("class_weights", (1.0, 1.0))
        if weights == "balanced":
            return (
                label_counts.n_rows
                / 2
                / (label_counts.n_rows - label_counts.n_churned),
                label_counts.n_rows / 2 / label_counts.n_churned,
            )
        return weights

    def estimator(self, label_counts: LabelCounts) -> Estimator:
        """Build the MLlib estimator for a training set of this size. It reads `features`, `label` and `weight`."""
        settings = {
            name: value
            for name, value in self._settings.items()
            if hasattr(self._family.estimator, name)
        }
        retained_weight, churned_weight = self.class_weights(label_counts)
        total_weight = (
            retained_weight * (label_counts.n_rows - label_counts.n_churned)
            + churned_weight * label_counts.n_churned
        )
        if penalty := self._settings.get("penalty"):
            # C scales the summed loss, whereas MLlib's regParam is relative to the mean loss.
            settings.setdefault(
                "regParam",
                0.0 if penalty == "none" else 1 / (self._settings["C"] * total_weight),
            )
            l1_ratio = {
                "l1": 1.0,
                "elasticnet": self._settings.get("l1_ratio", 0.5),
            }.get(penalty, 0.0)
            settings.setdefault("elasticNetParam", l1_ratio)
        if rows_per_leaf := self._settings.get("rows_per_leaf"):
            settings["minWeightFractionPerNode"] = (rows_per_leaf - 0.5) / total_weight
            if settings["minWeightFractionPerNode"] >= 0.5:
                name = self._given_as["rows_per_leaf"]
                raise HyperparameterError(
                    name,
                    f"Cannot use {name}={rows_per_leaf}: that is over half of all rows",
                )
        return self._family.estimator(**settings, weightCol="weight")

    def _translate(self, name: str, value: Any) -> tuple[str, Any]:
        try:
            for aliases, setting, parse in (
                *_COMMON_PARAM_SPECS,
                *self._family.spellings,
            ):
                if name in aliases:
                    return setting, parse(
                        _NONE_EQUIVALENTS[name] if value is None else value
                    )
            mllib_param = getattr(self._family.estimator, name, None)
            if isinstance(mllib_param, Param) and not name.endswith("Col"):
                return name, mllib_param.typeConverter(
                    yaml.safe_load(value) if isinstance(value, str) else value
                )
        except (TypeError, ValueError, yaml.YAMLError) as error:
            raise HyperparameterError(
                name, f"Cannot use {name}={value!r} for {self.model_name}: {error}"
            ) from error
        raise HyperparameterError(
            name, f"{self.model_name} has no hyperparameter {name!r}"
        )
