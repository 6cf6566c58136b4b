"""CLI entry point: ``python -m dailybars CONFIG`` runs the report job once."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from dailybars.config import load_config
from dailybars.errors import DailyBarsError
from dailybars.jobs.report_job import run_report_job
from dailybars.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="dailybars", description="Publish the daily report for all pending dates."
    )
    parser.add_argument(
        "config", help="path or URI of a JSON, TOML or YAML configuration"
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="run as of this time, such as 2022-04-22T19:00:00 (default: now)",
    )
    parser.add_argument(
        "--redo-from",
        metavar="DATE",
        help="report the days from this one again, even if recorded",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dailybars").setLevel(logging.INFO)

    spark = build_session()
    try:
        config = load_config(spark, args.config)
        result = run_report_job(spark, config, args.run_time, redo_from=args.redo_from)
    except DailyBarsError as error:
        parser.exit(1, f"dailybars: {error}\n")
    print(json.dumps(asdict(result)))


if __name__ == "__main__":
    main()
