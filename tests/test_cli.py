from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyworks.cli import main
from tallyworks.configuration import Configuration
from tallyworks.registry import QUERIES
from tallyworks.sources.store import Store
from tests.examples import MORNING_CALLS, RETAIL_FILES
from tests.support import collect_sorted_rows, write_files, write_tables

DOCS = Path(__file__).parents[1] / "docs"
SETTINGS = """
[retail]
analysis_time = 2022-01-31 10:00:00
campaign.average_check.factor = 2

[school]
passed_tasks = ["C_basics", "DO_shell"]
today = 2024-06-03
report_day = 2024-05-13

[school_files.names]
tracking = "time_tracking"
"""


@pytest.fixture
def settings_file(tmp_path):
    return write_files(tmp_path, {"settings.toml": SETTINGS}) + "/settings.toml"


@pytest.fixture
def run(spark, tmp_path_factory, settings_file):
    """Provide a function that runs a CLI command and returns its output as a DataFrame."""

    def run_command(*args):
        output_path = f"{tmp_path_factory.mktemp('command')}/result"
        main([*map(str, args), "--settings", settings_file, "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_settings_file_overrides_only_specified_keys(settings_file):
    config = Configuration.from_file(settings_file)
    assert (config.school.passed_tasks, config.school.today) == (
        ("C_basics", "DO_shell"),
        date(2024, 6, 3),
    )
    assert config.retail.campaign.average_check.factor == 2
    assert config.retail.campaign.visits == Configuration().retail.campaign.visits


@pytest.mark.parametrize(
    "text",
    ["school.luck = 3", "school.today = 'now'", "retail.margin.mode = 'weeks'", "= ="],
)
def test_invalid_settings_are_rejected_before_execution(tmp_path, text):
    write_files(tmp_path, {"bad.toml": text})
    with pytest.raises(SystemExit):
        main(["run", "task_depth", "nowhere", "--settings", f"{tmp_path}/bad.toml"])


def test_docs_match_defaults_and_list_every_query():
    assert Configuration.from_file(DOCS / "settings.toml") == Configuration()
    query_docs = (DOCS / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_reports_use_domain_settings(run, example_tables):
    assert collect_sorted_rows(run("run", "passed_two_not_third", example_tables)) == [
        ("ada",)
    ]
    assert collect_sorted_rows(
        run("run", "customer_metrics", example_tables), "inactive_period"
    ) == [(10,), (16,)]
    assert collect_sorted_rows(run("run", "last_arrival", example_tables), "peer") == [
        ("ben",)
    ]
    with pytest.raises(SystemExit, match="takes no --store"):
        run("run", "total_xp", example_tables, "--store", "anywhere")


def test_sql_joins_reports_with_input_tables(run, example_tables):
    statement = "SELECT month(birthday) AS month, xp FROM top_xp_peer JOIN peers ON nickname = peer"
    assert collect_sorted_rows(
        run("sql", example_tables, statement, "--reports", "top_xp_peer")
    ) == [(5, 410)]


@pytest.mark.parametrize(
    ("order", "first"), [([], "ada"), (["--order-by", "points_change DESC"], "eli")]
)
def test_printed_rows_are_ordered(spark, capsys, example_tables, order, first):
    main(["run", "points_change", example_tables, "--rows", "1", *order])
    assert first in capsys.readouterr().out


def test_folders_lists_current_and_superseded_versions(
    run, tmp_path, capsys, example_tables
):
    for _ in range(2):
        run("run", "derive_xp", example_tables, "--store", tmp_path)
    main(["folders", str(tmp_path)])
    folder_entries = [
        line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()
    ]
    assert folder_entries == [["current", "awards"], ["superseded", "awards"]]


@pytest.mark.parametrize(
    ("model", "result"),
    [
        ("customer_churn_model", "churn_probability"),
        ("customer_clusters", "cluster_id"),
        ("cross_sell_recommender", "score"),
    ],
)
def test_saved_model_scores_new_customers(
    spark, run, tmp_path, awkward_tables, example_tables, model, result
):
    QUERIES[model](spark, awkward_tables, store=Store(spark, str(tmp_path / "model")))
    scored_df = run("score", example_tables, tmp_path / "model").dropna(subset=result)
    assert {row.customer_id for row in scored_df.collect()} == {"1", "2"}


def test_retail_pipeline_end_to_end(run, tmp_path):
    input_dir = write_files(tmp_path / "files", RETAIL_FILES)
    store_dir = tmp_path / "store"
    assert ("offer_average_check_by_count", "2", "1", 20, 0) in collect_sorted_rows(
        run("loyalty", input_dir, store_dir)
    )
    assert collect_sorted_rows(
        run("run", "primary_store", store_dir), "primary_store"
    ) == [("A",), ("B",)]
    assert collect_sorted_rows(
        run("sql", store_dir, "SELECT count(*) AS pairs FROM purchase_periods")
    ) == [(3,)]
    assert run("offer-marts", store_dir, store_dir).count() == 2
    offers_df = run(
        "sql", store_dir, "FROM offer_average_check_by_count(1, 3, 25, 16, 0.6)"
    )
    assert ("2", 30) in collect_sorted_rows(
        offers_df, "customer_id", "required_check_measure"
    )
    assert run("merge-delivery", store_dir, tmp_path / "marts").count() == 3
    assert collect_sorted_rows(
        run("refresh-groups", tmp_path / "marts"), "margin_total"
    ) == [(8,), (Decimal("15.6"),)]


def test_school_pipeline_end_to_end(
    run, tmp_path, capsys, settings_file, example_tables
):
    main(
        [
            "export-school",
            example_tables,
            f"{tmp_path}/files",
            "--settings",
            settings_file,
            "--with-ids",
        ]
    )
    export_dir = capsys.readouterr().out.strip()
    assert (
        run("import-school", export_dir, tmp_path / "imported", "--with-ids").count()
        == 0
    )
    calls_path = (
        write_tables(tmp_path / "calls", review_calls=MORNING_CALLS)
        + "/review_calls.parquet"
    )
    assert collect_sorted_rows(
        run("close-reviews", tmp_path / "imported", calls_path, tmp_path / "live"),
        "check_id",
    ) == [(9,), (10,)]
    assert collect_sorted_rows(
        run("run", "check_success_rates", tmp_path / "live"), "total_checks"
    ) == [(10,)]
    assert collect_sorted_rows(run("run", "frequent_leavers", tmp_path / "live")) == [
        ("ada", 3)
    ]
    late_data_dir = write_files(tmp_path / "late", {"xp.csv": "check,xp\n3,5\n"})
    assert collect_sorted_rows(
        run("merge-school", late_data_dir, tmp_path / "live", "--delivery", "June")
    )[-1] == (2, "xp", "", "new", 1)
