"""End-to-end CLI tests, from CSV files to reports. The card number and secret are synthetic."""

import pytest

from tallyhouse import schemas
from tallyhouse.cli import main
from tallyhouse.jobs import JOBS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.marts import DAILY_REVENUE
from tests.awkward import DELIVERY_DAYS
from tests.support import write_lines, write_table


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a CLI command and collects its output rows."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main(["--output", output_path, *map(str, args)])
        return spark.read.parquet(output_path).collect()

    return run_command


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    transaction_line = (
        "1,2022-01-05 10:00,7,11,$12.50,Chip Transaction,77,Ash,NY,501.0,5300,"
    )
    write_lines(
        export_dir / "transactions_data.csv",
        "header",
        transaction_line,
        transaction_line,
    )
    write_lines(
        export_dir / "cards_data.csv", "id,client_id,card_number", "11,7,990012345"
    )
    write_lines(export_dir / "users_data.csv", "id", "7")
    return export_dir


def test_builds_updates_and_queries_warehouse(spark, run, exports, tmp_path, capsys):
    warehouse_dir = tmp_path / "warehouse"
    secret_file = tmp_path / "secret"
    assert len(run("refresh", warehouse_dir, exports)) == 12
    update_row = dict(
        id="2", client_id="7", amount="7.50", delivered_on=DELIVERY_DAYS[0]
    )
    write_table(tmp_path, schemas.TRANSACTION_UPDATES, [update_row])
    run("update", warehouse_dir, tmp_path)

    query = """
        SELECT lifetime_spend, (SELECT count(*) FROM curated.facts_table) AS facts
        FROM mart.customer_ltv JOIN ingestion.users_data ON id = user_id
    """
    assert run("sql", warehouse_dir, query) == [(20, 2)]
    assert run("run", "top_merchant_countries", warehouse_dir) == [
        (1, "USA", 1),
        (2, None, 1),
    ]
    secret_file.write_text("made up")
    main(
        [
            "export-cards",
            str(warehouse_dir),
            f"{tmp_path}/masked",
            "--secret-file",
            str(secret_file),
        ]
    )
    exported_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert exported_df.first().masked_number == "*****2345"


def test_load_and_watch_ingest_exports(run, exports, tmp_path):
    statuses = sorted(row.status for row in run("load", tmp_path / "loaded", exports))
    assert statuses == ["fallback", "fallback", "loaded", "missing"]
    assert run("watch", tmp_path / "watched", exports, "--once") == [("exports", 2, 0)]


def test_rebuilds_loaded_tables_individually(run, exports, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    run("load", warehouse_dir, exports)
    for job in ("clean_cards", "dim_cards"):
        (card,) = run("run", job, warehouse_dir, "--store-in", warehouse_dir)
    assert (card.id, card.client_id) == (11, 7)


def test_stream_once_processes_backlog(spark, tmp_path, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    write_table(landing_dir, schemas.RAW_TRANSACTIONS, [dict(id="1", amount="$3")] * 2)
    main(
        ["stream", str(tmp_path), str(landing_dir), "--once", "--keep", "daily_revenue"]
    )
    assert Warehouse(spark, tmp_path).read(DAILY_REVENUE).first().gross_revenue == 3


def test_saved_model_scores_stored_purchases(run, sample_dir, tmp_path):
    run("run", "build_star_schema", sample_dir, "--store-in", tmp_path)
    holdout_rows = run("run", "fraud_score_model", sample_dir, "--store-in", tmp_path)
    assert {row.src_order for row in holdout_rows} < {
        row.src_order for row in run("score", tmp_path)
    }


def test_obsolete_lists_superseded_loads(run, sample_dir, tmp_path, capsys):
    for _ in range(2):
        run("run", "clean_mcc", sample_dir, "--store-in", tmp_path)
    main(["obsolete", str(tmp_path)])
    assert (
        capsys.readouterr().out
        == f"file:{tmp_path}/clean/mcc/loads/load=00000001-full-load\n"
    )


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_report_job_rejects_store_in_option(tmp_path):
    with pytest.raises(SystemExit, match="stores no tables"):
        main(["run", "monthly_revenue", str(tmp_path), "--store-in", str(tmp_path)])
