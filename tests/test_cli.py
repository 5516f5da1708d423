import pytest

from gaugeline.cli import main
from gaugeline.plans.catalog import QUERIES
from gaugeline.plans.common import load_gold, load_silver
from gaugeline.sources.dataset import read_table
from gaugeline.streaming.layers import quarantine_table
from gaugeline.streaming.live import machine_state_table
from gaugeline.streaming.tickets import breakdown_context_table
from tests.builders import bronze, reading


def test_end_to_end_from_setup_to_monitor(workspace, capsys):
    root = workspace.root.path
    main(["setup", root])
    main(
        [
            "cycle",
            root,
            "--generate",
            "--machines",
            "3",
            "--seconds",
            "400",
            "--quarantine",
            "--humidity",
            "0",
            "50",
        ]
    )
    main(["monitor", root, "machine-state"])
    main(["gold", root])

    [run] = workspace.runs.read().collect()
    assert (run.status, run.bronze_rows_total) == ("success", 1200)
    assert 35 < run.quality_rate_pct < 60
    assert quarantine_table(workspace).read().count() == run.rejected_rows_total
    assert machine_state_table(workspace).read().count() == 3
    assert (
        run.gold_windows_total > 0
        and f"gold_rows: {run.gold_windows_total}" in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "command",
    [
        *("explore", "bronze", "silver", "run", "audit", "dashboard", "compact"),
        *(
            "backfill",
            "repair",
            "repack",
            "rollup",
            "restart-gold",
            "expire 2026-07-07",
        ),
    ],
)
def test_commands_succeed_on_empty_workspace(workspace, command):
    name, *args = command.split()
    main([name, workspace.root.path, *args])


def test_run_prints_spot_checks_and_queries_filter_layers_by_date(
    spark, workspace, tmp_path, capsys
):
    root = workspace.root.path
    seconds = [day * 86_400 + 60 * minute for day in (0, 1) for minute in range(40)]
    workspace.landing.land(
        bronze(spark, *(reading(second, temperature=90.0) for second in seconds))
    )
    main(["run", root])
    stdout = capsys.readouterr().out
    assert all(
        f"{section}:" in stdout
        for section in ("raw_readings", "valid_readings", "error_minutes")
    )
    assert stdout.split("overheating_minutes:")[1].count("true") == 5

    def run_query(name, *options):
        main(["query", name, root, *options, "--output", str(tmp_path / name)])
        return spark.read.parquet(str(tmp_path / name)).collect()

    assert len(run_query("health_alerts", "--first-date", "2026-07-08")) == 37
    assert run_query("layer_health", "--last-date", "2026-07-07")[0][:3] == (40, 40, 40)
    assert len(run_query("silver_clean", "--last-date", "2026-07-07")) == 40
    assert len(run_query("temperature_forecast", "--cut", "2026-07-08T15:30:00")) == 10
    with pytest.raises(SystemExit, match="takes no cut"):
        run_query("hot_flag", "--cut", "2026-07-08")


def test_matches_tickets_then_trains_and_scores_risk_model(
    spark, workspace, awkward_dir, tmp_path
):
    root = workspace.root.path
    tickets_path = str(tmp_path / "tickets")
    scores_path = str(tmp_path / "scores")
    workspace.silver.append(load_silver(spark, awkward_dir))
    read_table(spark, awkward_dir, "breakdowns").write.parquet(tickets_path)
    main(["match-tickets", root, tickets_path])
    main(["train-risk", root, tickets_path])
    main(["score-risk", root, "--output", scores_path])
    assert breakdown_context_table(workspace).read().count() > 0
    assert (
        spark.read.parquet(scores_path).count() == load_gold(spark, awkward_dir).count()
    )


def test_query_writes_parquet_output(spark, awkward_dir, tmp_path):
    main(["query", "quality_funnel", awkward_dir, "--output", str(tmp_path / "funnel")])
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 3


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "anywhere"])
