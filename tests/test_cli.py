from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from costloom import DateRange, cli, plans
from costloom.catalog import QUERIES
from tests.support.compare import assert_rows_equal
from tests.support.tables import parse_date, usage, warehouse


@pytest.fixture
def run(spark):
    parser = cli.build_parser()
    return lambda *argv: cli.run(spark, parser.parse_args(argv))


def test_parses_options_into_typed_parameters(spark, run, awkward, target):
    options = [
        "--dates",
        "2025-01-01..",
        "--grain",
        "Month",
        "--warehouse-ids",
        "w1",
        "w2",
    ]
    run("warehouse_cost", awkward, *options, "--output", target)
    expected = plans.warehouse_cost(
        spark,
        awkward,
        dates=DateRange(parse_date("2025-01-01")),
        grain="Month",
        warehouse_ids=["w1", "w2"],
    )
    assert_rows_equal(spark.read.parquet(target), expected)


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_strings_round_trip_through_output_formats(
    spark, run, source_of, target, file_format
):
    tag = ' say "hi", Zoë '
    source = source_of(billing_usage=[usage(tenant=tag)])
    run(
        "tenant_cost_by_tag",
        source,
        "--top-n",
        "3",
        "--output",
        target,
        "--format",
        file_format,
    )
    saved = spark.read.load(target, file_format, header=True, escape='"')
    assert_rows_equal(saved.select("tenant"), [(tag,)])


def test_rejects_existing_output_path(run, source_of):
    source = source_of()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("active_tenant_mapping", source, "--output", source)


def test_order_by_option_sorts_output(run, source_of, target, capsys):
    source = source_of(warehouses=[warehouse("w1", "Alpha"), warehouse("w2", "Omega")])
    options = [
        "--target",
        target,
        "--files-per-batch",
        "1",
        "--order-by",
        "warehouse_name:desc",
    ]
    run("stream_warehouse_snapshot", source, *options)
    stdout = capsys.readouterr().out
    assert stdout.index("Omega") < stdout.index("Alpha")


def test_reports_sort_by_cost_descending_and_accept_table_overrides(
    run, source_of, capsys
):
    other_source = source_of(
        billing_usage=[usage(1, tenant="modest"), usage(9, tenant="spendthrift")]
    )
    options = ["--table", "billing_usage", f"{other_source}/billing_usage.parquet"]
    run("tenant_cost_by_tag", source_of(), *options)
    stdout = capsys.readouterr().out
    assert stdout.index("spendthrift") < stdout.index("modest")


def test_help_and_readme_list_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    help_text = cli.build_parser().format_help()
    assert [
        name for name in QUERIES if f"`{name}`" not in readme or name not in help_text
    ] == []
