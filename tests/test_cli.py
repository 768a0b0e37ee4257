import pyarrow.parquet as pq
import pytest

from careerlake import catalog, cli
from tests.support import change, record, collect_tuples, write_inputs

pytestmark = pytest.mark.usefixtures("spark")


def test_accepts_job_parameters_and_table_overrides(tiny, tmp_path):
    override_dir = write_inputs(tmp_path / "other", roster=[("Ab01", "A B")])
    args = ["player_urls", "--inputs", tiny, "--base-url", "http://site"]
    args += [
        "--table",
        f"roster={override_dir}/roster.parquet",
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main(args) == 0
    output_table = pq.read_table(tmp_path / "out")
    assert collect_tuples(output_table) == [
        ("Ab01", "A B", "http://site/players/a/Ab01.html")
    ]


def test_job_reads_table_stored_by_upstream_job(tmp_path):
    changes = [change(1, "a", deleted=True)]
    input_dir = write_inputs(
        tmp_path, bronze_players=map(record, "ab"), record_changes=changes
    )
    cli.main(
        ["delete_keys", "--inputs", input_dir, "--store-root", f"{tmp_path}/store"]
    )
    table_spec = f"bronze_players={tmp_path}/store/bronze/players"
    cli.main(["silver_players", "--stored", table_spec, "--output", f"{tmp_path}/out"])
    assert pq.read_table(tmp_path / "out")["player_id"].to_pylist() == ["b"]


@pytest.mark.parametrize(("player_id", "status"), [("ab01", 0), ("AB01", 1)])
def test_exit_status_reflects_data_quality_results(tmp_path, player_id, status):
    input_dir = write_inputs(
        tmp_path, roster=[(player_id, "n")], bronze_players=[record(player_id)]
    )
    assert cli.main(["quality_test_run", "--inputs", input_dir]) == status


def test_every_job_has_a_subcommand():
    parser = cli.build_parser()
    assert all(
        parser.parse_args([name, "--inputs", "x"]).job == name
        for name in catalog.jobs()
    )


def test_rejects_unknown_table(tiny):
    with pytest.raises(SystemExit):
        cli.main(["player_urls", "--inputs", tiny, "--table", "rooster=x"])
