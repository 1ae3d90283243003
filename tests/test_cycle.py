"""End-to-end pipeline and CLI tests."""

import pytest
from tests.samples import day, values
from tillcast import cli
from tillcast.plans import inputs
from tillcast.plans.streams_sql import INGESTED_SALES
from tillcast.schemas import DAY_KEY
from tillcast.sources.table import Table


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_cli_runs_pipeline_end_to_end(spark, awkward_dir, tmp_path, capsys):
    commands = [
        f"ingest-transactions --source {awkward_dir}/pos_messages.parquet --checkpoint {tmp_path}/progress"
        f" --transactions-table {tmp_path}/sales --rejects-table {tmp_path}/rejects",
        f"refresh-daily --sales {tmp_path}/sales --daily-table {tmp_path}/daily --run-date 2015-08-03",
        f"--show 3 export-reorder-plan --daily {tmp_path}/daily --folder {tmp_path}/plan"
        " --lead-time 4 --safety-factor 1 --store-id 1",
    ]
    for command in commands:
        cli.main(command.split())
    assert "reorder_point" in capsys.readouterr().out
    plan_rows = spark.read.csv(f"{tmp_path}/plan/*", header=True).collect()
    assert {(row.store_id, row.sale_date) for row in plan_rows} == {("1", "2015-08-03")}
    assert all(
        float(row.reorder_point) == 5 * float(row.current_demand) for row in plan_rows
    )


def test_cli_runs_predefined_query_by_name(spark, awkward_dir, tmp_path):
    cli.main(
        f"run-query --name severity_counts --data-dir {awkward_dir} --output {tmp_path}/counts".split()
    )
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 4
    with pytest.raises(ValueError, match="Choose from: actuals_between"):
        cli.main(f"run-query --name unknown --data-dir {awkward_dir}".split())
