import inspect
import json
import re
import shlex
from dataclasses import asdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from shelfpulse import cli
from shelfpulse.operators.features import LAST_ORDER_OF_PRODUCT
from shelfpulse.operators.model import Settings
from shelfpulse.operators.pricing import DECISION_COLUMNS
from shelfpulse.plans import demand_sql, pricing_sql
from shelfpulse.plans.catalog import discover_queries
from shelfpulse.sources.database import Connection, DatabaseTable
from shelfpulse.sources.locations import read_table
from shelfpulse.streaming.running import Pace
from tests.support import assert_matches_sql, data_dir

README = (Path(__file__).parents[1] / "README.md").read_text()


def parse_command_args(command: str) -> dict:
    parsed = cli.build_parser().parse_args(shlex.split(command))
    job_args = cli.get_job_arguments(parsed)
    inspect.signature(parsed.job).bind("session", **job_args)
    return job_args


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    return lambda command: cli.main(shlex.split(command))


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "materialize-features --source a --online b --start 2025-03-01"
            " --view last_order_of_product",
            {"start": datetime(2025, 3, 1), "view": LAST_ORDER_OF_PRODUCT},
        ),
        (
            "train-model --stats a --store b --max-depth 5 --test-size 0.5",
            {"settings": Settings(max_depth=5), "test_size": 0.5},
        ),
        ("tune-model --stats a --store b --depths 1 4", {"depths": [1, 4]}),
        (
            "emit-wall-clock-windows --topic a --output b --rejects c --state d --size 60"
            " --every '2 seconds'",
            {"size": timedelta(minutes=1), "pace": Pace("2 seconds")},
        ),
    ],
)
def test_options_are_converted_to_job_parameter_types(command, expected):
    job_args = parse_command_args(command)
    assert {name: job_args[name] for name in expected} == expected


def test_feature_view_is_loaded_from_json_file(tmp_path):
    view_path = tmp_path / "view.json"
    view_config = asdict(LAST_ORDER_OF_PRODUCT) | {"ttl": 86_400}
    command = f"push-feature-rows --source a --online b --state c --view {view_path}"
    view_path.write_text(json.dumps(view_config))
    assert parse_command_args(command)["view"] == LAST_ORDER_OF_PRODUCT
    view_path.write_text(json.dumps({"name": "incomplete"}))
    with pytest.raises(ValueError, match="declared by name, entity"):
        parse_command_args(command)


def test_database_connection_is_loaded_from_json_file(tmp_path, capsys):
    # The host is a dummy value.
    config = {"url": "jdbc:postgresql://db.invalid/shop", "max_connections": 3}
    (tmp_path / "shop.json").write_text(json.dumps(config))
    command = "snapshot-orders --source db:public.orders:order_id --lake lake"
    source = parse_command_args(f"{command} --connection {tmp_path}/shop.json")[
        "source"
    ]
    assert source == DatabaseTable(Connection(**config), "public.orders", ["order_id"])
    scan_args = parse_command_args(
        f"scan-query --query 'VALUES 1' --connection {tmp_path}/shop.json"
    )
    assert scan_args == {"connection": Connection(**config), "query": "VALUES 1"}
    with pytest.raises(SystemExit):
        cli.main(command.split())
    assert "needs --connection" in capsys.readouterr().err


def test_pricing_pipeline_end_to_end(spark, run, tmp_path):
    shop_dir = data_dir("sf0.001")
    stats_path, store_path, prices_path = (
        f"{tmp_path}/{name}" for name in ("stats", "store", "prices")
    )
    run(
        f"keep-product-stats --topic {shop_dir}/order_messages.parquet --target {stats_path}"
        f" --rejects {tmp_path}/rejects --state {tmp_path}/state"
    )
    run(f"train-model --stats {stats_path} --store {store_path}")
    run(
        f"serve-prices --requests {shop_dir}/price_requests.parquet --store {store_path} --save-to {prices_path}"
    )
    assert_matches_sql(
        read_table(spark, stats_path), demand_sql.STREAMED_STATS, shop_dir
    )
    assert_matches_sql(
        read_table(spark, prices_path).drop(*DECISION_COLUMNS),
        pricing_sql.DISTINCT_REQUESTS,
        shop_dir,
    )


def test_runs_catalog_query_by_name(run, capsys):
    run(f"run-query --name count_change_messages --data-dir {data_dir('sf0.001')}")
    assert "tombstone" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="choose from"):
        run("run-query --name unheard_of --data-dir nowhere")


def test_readme_lists_every_command_and_query():
    commands = [job.__name__.replace("_", "-") for job in cli.COMMANDS]
    assert [
        name for name in (*commands, *discover_queries()) if f"`{name}`" not in README
    ] == []


def test_readme_example_commands_parse():
    examples = re.findall(
        r"^python -m shelfpulse ([a-z].*)", README.replace("\\\n", ""), re.MULTILINE
    )
    assert examples
    for example in examples:
        cli.build_parser().parse_args(shlex.split(example))
