"""End-to-end CLI tests, from synthetic input files to forecasts."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from abasto import cli
from abasto.plans import incremental
from abasto.sources.outputs import resolve_input_path
from abasto.sources.tables import get_table_path
from abasto.streaming.sales import DAILY_SALES
from tests.odd_rows import CSV_HEADER

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: object, options: str = "") -> None:
    assert cli.main([*map(str, args), *options.split()]) == 0


@pytest.fixture
def export(tmp_path) -> Path:
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(60)]
    lines = [
        f'0,{name},{1 + day.weekday()},UND,"2,5",{day:%m/%d/%Y}'
        for day in days
        for name in ("SAL X 2 KG", "TE")
    ]
    path = tmp_path / "export.csv"
    path.write_text("\n".join([CSV_HEADER, *lines]))
    return path


def test_cleaned_sales_load_into_incremental_tables(spark, export, tmp_path):
    run("clean", export, tmp_path / "clean", options="--single-line")
    run("merge-sales", tmp_path / "clean", tmp_path / "daily", options="--id 1")
    run(
        "refresh-panel",
        tmp_path / "clean",
        tmp_path / "panel",
        options="--id 1 --more-than 50",
    )
    assert incremental.read_daily_sales(spark, f"{tmp_path}/daily").count() == 120
    assert incremental.read_panel(spark, f"{tmp_path}/panel").count() == 120


def test_forecast_latest_accepts_tree_table_as_model(spark, data_dir, tmp_path):
    run("forecast-latest", data_dir, get_table_path(data_dir, "model_trees"), tmp_path)
    assert not spark.read.json(
        resolve_input_path(spark, str(tmp_path), "predictions")
    ).isEmpty()


def test_invalid_input_prints_error_and_exits_nonzero(data_dir, tmp_path, capsys):
    assert (
        cli.main(["forecast-latest", data_dir, f"{tmp_path}/model", str(tmp_path)]) == 1
    )
    assert capsys.readouterr().err.startswith("abasto: The model is missing")


@pytest.mark.parametrize(
    "command", [handler.__name__.replace("_", "-") for handler in cli.COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: abasto {command}" in capsys.readouterr().out
