"""Load and validate the YAML job configuration."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

import yaml
from pyspark.sql import SparkSession

from lapsewatch.functions.rules import FEATURES, TARGET
from lapsewatch.models.families import ESTIMATOR_NAMES, SEED, ModelSpec
from lapsewatch.sources.files import Location

# Accept `use_mlflow` as an alias, since MLflow is the usual experiment tracking service.
KEY_ALIASES = {"use_mlflow": "use_tracking"}


class ConfigError(ValueError):
    """Raised when a configuration has missing or invalid settings. The message lists every validation error."""


@dataclass(frozen=True)
class JobConfig:
    """Settings for a training or scoring run. All ten are required in a configuration file."""

    submissions_path: str
    course_structure_path: str
    first_course_day: date
    admin_ids: Sequence[int]
    checkpoint: date
    features: Sequence[str] = FEATURES
    target: str = TARGET
    model_name: str = "boosted_trees"
    model_params: Mapping[str, Any] = field(
        default_factory=lambda: {"random_state": SEED}
    )
    use_tracking: bool = False

    @property
    def recipe(self) -> ModelSpec:
        return ModelSpec(self.model_name, self.model_params)


def read_config(spark: SparkSession, path: str) -> JobConfig:
    """Read and validate a YAML or JSON file from any file system that Spark can access."""
    try:
        raw_config = yaml.safe_load(Location(spark, path).text())
    except (yaml.YAMLError, ValueError) as error:
        raise ConfigError(f"{path} cannot be read: {error}") from error
    return parse_config(raw_config)


def parse_config(raw_config: Any) -> JobConfig:
    """Build a `JobConfig`, rejecting missing or unknown keys, wrong types and invalid model specs."""
    if not isinstance(raw_config, Mapping):
        raise ConfigError("A configuration is a mapping of settings")
    settings = {
        KEY_ALIASES.get(name, name): value for name, value in raw_config.items()
    }
    errors = [
        f"{name} is not a setting" for name in settings if name not in _CONFIG_SCHEMA
    ]
    values = {}
    for name, (expected, convert) in _CONFIG_SCHEMA.items():
        try:
            values[name] = convert(settings.get(name))
        except (TypeError, ValueError):
            errors.append(
                f"{name} is missing"
                if settings.get(name) is None
                else f"{name} must be {expected}"
            )
    if errors:
        raise ConfigError("; ".join(errors))
    values["model_name"] = ESTIMATOR_NAMES.get(
        values["model_name"], values["model_name"]
    )
    try:
        ModelSpec(values["model_name"], values["model_params"])
    except ValueError as error:
        raise ConfigError(str(error)) from error
    return JobConfig(**values)


def _exact_type_validator(expected_type: type) -> Callable[[Any], Any]:
    def validate(value: Any) -> Any:
        if type(value) is not expected_type:
            raise TypeError(expected_type)
        return value

    return validate


def _list_validator(element_type: type) -> Callable[[Any], tuple]:
    return lambda values: tuple(
        map(_exact_type_validator(element_type), _exact_type_validator(list)(values))
    )


def _parse_date(value: Any) -> date:
    return (
        date.fromisoformat(value)
        if isinstance(value, str)
        else _exact_type_validator(date)(value)
    )


_CONFIG_SCHEMA = {
    "submissions_path": ("text", _exact_type_validator(str)),
    "course_structure_path": ("text", _exact_type_validator(str)),
    "first_course_day": ("a date", _parse_date),
    "admin_ids": ("a list of whole numbers", _list_validator(int)),
    "checkpoint": ("a date", _parse_date),
    "features": ("a list of column names", _list_validator(str)),
    "target": ("a column name", _exact_type_validator(str)),
    "model_name": ("text", _exact_type_validator(str)),
    "model_params": ("a mapping", _exact_type_validator(dict)),
    "use_tracking": ("true or false", _exact_type_validator(bool)),
}
