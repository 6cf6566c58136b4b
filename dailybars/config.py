"""Report job configuration, loaded from a JSON, TOML or YAML file."""

import json
import tomllib
from collections.abc import Callable
from dataclasses import astuple, dataclass, fields, is_dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from dailybars.errors import ConfigError
from dailybars.schema import (
    BAR_FIELDS,
    REQUIRED_COLUMNS,
    ColumnMapping,
    Field,
    MeasureNames,
)
from dailybars.sources.storage import Storage

_CSV_NAMES = {field.name: field.csv_name for field in BAR_FIELDS}


@dataclass(frozen=True)
class SourceConfig:
    """Source settings: the feed folder, first report date and required CSV columns."""

    folder: str
    first_date: str
    columns: tuple[str, ...] = tuple(_CSV_NAMES[name] for name in REQUIRED_COLUMNS)
    roles: ColumnMapping = ColumnMapping(
        *(_CSV_NAMES[name] for name in astuple(ColumnMapping()))
    )

    def __post_init__(self) -> None:
        if len(set(self.columns)) < len(self.columns):
            raise ConfigError("source.columns names a column twice")
        missing_columns = sorted(set(astuple(self.roles)) - set(self.columns))
        if missing_columns:
            raise ConfigError(
                f"source.roles uses {', '.join(missing_columns)}, not in source.columns"
            )

    def feed_fields(self) -> list[Field]:
        """Return the standard exchange fields and the configured fields, using their CSV names.

        A non-standard column gets its type from its role and defaults to string.
        """
        roles = self.roles
        types = dict.fromkeys(self.columns, "string")
        types |= dict.fromkeys(
            (roles.start_price, roles.min_price, roles.max_price), "double"
        )
        types[roles.traded_volume] = "bigint"
        configured_names = {name.lower() for name in types}
        for field in BAR_FIELDS:
            if (
                field.csv_name in types
                or field.csv_name.lower() not in configured_names
            ):
                types[field.csv_name] = field.data_type
        return [Field(name, name, data_type) for name, data_type in types.items()]


@dataclass(frozen=True)
class TargetConfig:
    """Output location and naming for the reports and the ledger."""

    folder: str
    ledger_name: str = "meta_file.csv"
    report_prefix: str = "report1/daily_report1_"
    stamp_format: str = "%Y%m%d_%H%M%S"
    report_format: str = "parquet"
    names: MeasureNames = MeasureNames(change="change_prev_closing_%")

    @property
    def ledger_path(self) -> str:
        return f"{self.folder}/{self.ledger_name}"

    def report_key(self, run_time: datetime) -> str:
        """Return the path of a run's report, relative to the target folder."""
        return f"{self.report_prefix}{run_time.strftime(self.stamp_format)}.{self.report_format}"


@dataclass(frozen=True)
class JobConfig:
    """Complete report job configuration. The run time is passed separately."""

    source: SourceConfig
    target: TargetConfig

    def __post_init__(self) -> None:
        names = (
            self.source.roles.isin,
            self.source.roles.trade_date,
            *astuple(self.target.names),
        )
        if len({name.lower() for name in names}) < len(names):
            raise ConfigError("two columns of the report would have the same name")


def load_config(spark: SparkSession, path: str) -> JobConfig:
    """Load a configuration file. All fields are required and unknown fields are rejected."""
    parse, syntax_error = _get_config_parser(path.rpartition(".")[2].lower())
    storage = Storage(spark, path)
    if not storage.is_file(path):
        raise ConfigError(f"there is no configuration file at {path}")
    try:
        return _parse_value(JobConfig, parse(storage.read_text(path)), "configuration")
    except syntax_error as error:
        raise ConfigError(f"{path} cannot be read: {error}") from error


def _get_config_parser(extension: str) -> tuple[Callable[[str], Any], type[Exception]]:
    if extension == "json":
        return json.loads, json.JSONDecodeError
    if extension == "toml":
        return tomllib.loads, tomllib.TOMLDecodeError
    if extension not in ("yaml", "yml"):
        raise ConfigError(
            "a configuration file must end in .json, .toml, .yaml or .yml"
        )
    try:
        import yaml
    except ImportError as error:
        raise ConfigError("reading a YAML configuration needs PyYAML") from error
    return yaml.safe_load, yaml.YAMLError


def _parse_value(expected_type: Any, value: Any, key_path: str) -> Any:
    if is_dataclass(expected_type):
        return _parse_section(expected_type, value, key_path)
    if expected_type is str:
        # TOML and YAML parse an unquoted 2022-04-01 as a date.
        if not isinstance(value, str | date):
            raise ConfigError(f"{key_path} must be text")
        return str(value)
    if not (isinstance(value, list) and all(isinstance(item, str) for item in value)):
        raise ConfigError(f"{key_path} must be a list of names")
    return tuple(value)


def _parse_section(cls: type, values: Any, key_path: str) -> Any:
    if not isinstance(values, dict):
        raise ConfigError(f"{key_path} must be a section of fields")
    types = {field.name: field.type for field in fields(cls)}
    errors = [f"missing field {name}" for name in types if name not in values]
    errors += [f"unknown field {name}" for name in values if name not in types]
    if errors:
        raise ConfigError(f"{key_path}: {', '.join(errors)}")
    return cls(
        **{
            name: _parse_value(types[name], values[name], f"{key_path}.{name}")
            for name in types
        }
    )
