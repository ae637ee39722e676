import pytest

from sparkmart import cli
from sparkmart.plans.catalog import discover_jobs
from tests.raw_tables import deal, write_raw_tables
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI job on two deals using the test Spark session."""
    monkeypatch.setattr(cli, "get_session", lambda _: spark)
    deals = [deal(n, f"2024-01-0{n}", amount=str(n)) for n in (1, 2)]
    source_dir = write_raw_tables(tmp_path / "raw", raw_deals=deals)
    return lambda job, *options: cli.main(
        ["run", job, "--source", source_dir, *options]
    )


def test_list_prints_every_job_with_summary(capsys):
    cli.main(["list"])
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [words[0] for words in lines] == list(discover_jobs())
    assert all(words[-1].endswith(".") for words in lines)


def test_describe_prints_job_parameters(capsys):
    cli.main(["describe", "fct_deal"])
    assert "min_deal_amount: float = 0" in capsys.readouterr().out


def test_run_passes_parameters_and_writes_to_warehouse(spark, run, tmp_path, capsys):
    target_args = ["--warehouse", str(tmp_path / "out"), "--schema", "cli_facts"]
    assert run("fct_deal", *target_args, "--set", "min_deal_amount=1.5") == 0
    assert collect_sorted_rows(spark.table("cli_facts.fct_deal"), "deal_id") == [(2,)]
    run_output = capsys.readouterr().out
    cli.main(["show", "cli_facts.fct_deal", *target_args[:2]])
    assert capsys.readouterr().out == run_output


def test_incremental_job_resumes_on_next_run(spark, run, tmp_path):
    target_args = ["--warehouse", str(tmp_path / "out"), "--schema", "cli_loads"]
    for until in ("2024-01-02", "2024-01-03"):
        run("inc_deal_append", *target_args, "--until", until)
    archive_df = spark.table("cli_loads.inc_deal_archive")
    assert collect_sorted_rows(archive_df, "deal_id", "run_no") == [(1, 1), (2, 2)]


def test_daily_snapshots_accumulate_until_full_refresh(spark, run, tmp_path):
    target_args = ["--warehouse", str(tmp_path / "out"), "--schema", "cli_days"]

    def run_and_count_snapshots(day, *options):
        run(
            "fct_deal_daily",
            *target_args,
            "--set",
            f'day_ranges=[["{day}", "{day}"]]',
            *options,
        )
        return (
            spark.table("cli_days.fct_deal_daily")
            .select("snapshot_date")
            .distinct()
            .count()
        )

    assert [
        run_and_count_snapshots("2024-02-01"),
        run_and_count_snapshots("2024-02-02"),
    ] == [1, 2]
    assert run_and_count_snapshots("2024-02-03", "--full-refresh") == 1


@pytest.mark.parametrize(("hours", "exit_code"), [(23, 1), (24, 0)])
def test_json_parameters_are_parsed_and_fail_on_sets_exit_code(run, hours, exit_code):
    limits = f'limits={{"raw_deals": {{"warn_after_hours": 1, "error_after_hours": {hours}}}}}'
    fail_condition = "source_table = 'raw_deals' AND status = 'error'"
    options = [
        "--set",
        "checked_at=2024-01-03",
        "--set",
        limits,
        "--fail-on",
        fail_condition,
    ]
    assert run("source_freshness", *options) == exit_code


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["no_such_job"], "there is no job"),
        (["fct_deal", "--set", "minimum=1"], "has no parameter minimum"),
        (["fct_deal", "--set", "min_deal_amount=lots"], "cannot read 'lots' as float"),
        (["fct_deal", "--full-refresh"], "does not take --full-refresh"),
        (["fct_deal", "--until", "2024-01-01"], "does not take --until"),
        (["deal_classes", "--warehouse", "anywhere"], "writes no table"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, arguments, message):
    with pytest.raises(SystemExit):
        run(*arguments)
    assert message in capsys.readouterr().err
