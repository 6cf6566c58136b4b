import pyarrow.parquet as pq
import pytest

from dailybars.plans import sql
from dailybars.plans.__main__ import main
from dailybars.plans.catalog import QUERIES
from tests.compare import assert_same_rows, run_sql


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in QUERIES)


def test_cli_prints_or_writes_query_results(spark, data_root, tmp_path, capsys):
    data_dir = str(data_root / "sf0.001")
    main(["missing_dates", data_dir])
    assert "2022-04-07" in capsys.readouterr().out

    main(["top_movers", data_dir, "--output", str(tmp_path / "movers")])
    expected = run_sql(sql.build_statement("top_movers"), data_dir)
    assert_same_rows(pq.read_table(tmp_path / "movers"), expected)
