import json
from dataclasses import asdict
from pathlib import Path

import pytest

from dailybars.config import JobConfig, SourceConfig, TargetConfig, load_config
from dailybars.errors import ConfigError

DEFAULT_CONFIG = JobConfig(
    SourceConfig("s3a://example-feed", "2022-04-01"),
    TargetConfig("s3a://example-reports"),
)


def test_example_config_matches_defaults(spark):
    pytest.importorskip("yaml")
    example_path = Path(__file__).parents[1] / "examples" / "daily_report.yaml"
    assert load_config(spark, str(example_path)) == DEFAULT_CONFIG


def test_loads_toml_with_unquoted_date(spark, tmp_path):
    def to_toml_lines(prefix, section):
        for name, value in section.items():
            if isinstance(value, dict):
                yield from to_toml_lines(f"{prefix}{name}.", value)
            else:
                yield f"{prefix}{name} = {json.dumps(value)}"

    path = tmp_path / "job.toml"
    path.write_text(
        "\n".join(to_toml_lines("", asdict(DEFAULT_CONFIG))).replace(
            '"2022-04-01"', "2022-04-01"
        )
    )
    assert load_config(spark, str(path)) == DEFAULT_CONFIG


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda config: config.pop("target"), "missing field target"),
        (
            lambda config: config["target"]["names"].pop("low"),
            "target.names: missing field low",
        ),
        (
            lambda config: config["source"].update(colour="red"),
            "source: unknown field colour",
        ),
        (lambda config: config["source"].update(columns="ISIN"), "must be a list"),
        (lambda config: config["source"].update(roles=[]), "must be a section"),
        (lambda config: config["target"].update(folder=None), "must be text"),
        (
            lambda config: config["source"]["roles"].update(isin="Ticker"),
            "Ticker, not in source.columns",
        ),
        (
            lambda config: config["source"].update(
                columns=[*DEFAULT_CONFIG.source.columns, "Date"]
            ),
            "twice",
        ),
        (lambda config: config["target"]["names"].update(low="date"), "same name"),
    ],
)
def test_rejects_invalid_config(spark, tmp_path, spoil, message):
    config = asdict(DEFAULT_CONFIG)
    spoil(config)
    (tmp_path / "job.json").write_text(json.dumps(config))
    with pytest.raises(ConfigError, match=message):
        load_config(spark, str(tmp_path / "job.json"))


@pytest.mark.parametrize(
    "name", ["job.ini", "job.json", "job.toml", "job.yaml", "absent.json"]
)
def test_rejects_unreadable_config_file(spark, tmp_path, name):
    if name.startswith("job"):
        (tmp_path / name).write_text("{ [")
    with pytest.raises(ConfigError):
        load_config(spark, str(tmp_path / name))
