import re
import subprocess
import sys

import pytest

from careerlake import catalog, cli
from careerlake.llm import decontamination, jobs, postings, sharding
from careerlake.llm.corpus import TABLES
from tests.llm.support import write_corpus
from tests.support import assert_matches_sql

JOBS = catalog.discover_jobs(jobs)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, no_corpus, name):
    assert JOBS[name](spark, no_corpus).collect() == []


@pytest.mark.parametrize("name", sorted(JOBS.keys() & catalog.find_sql_files()))
def test_job_matches_reference_sql(spark, sample, name):
    assert_matches_sql(JOBS[name](spark, sample), name, sample)


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "chat_windows", "stratified_shards"]
)
def test_sql_operators_avoid_python_udfs_and_cross_joins(
    spark, tiny, capsys, monkeypatch, name
):
    def explain_and_return(df, _):
        df.explain()
        return df

    for module in (decontamination, postings, sharding):
        monkeypatch.setattr(module, "materialize", explain_and_return)
    JOBS[name](spark, tiny).explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plans
    )


def test_job_runs_from_cli(spark, tmp_path):
    input_dir = write_corpus(tmp_path, documents=[(n, "text") for n in range(6)])
    args = ["stratified_shards", "--inputs", input_dir, "--shards", "3"]
    assert cli.main([*args, "--output", f"{tmp_path}/out"], JOBS, TABLES) == 0
    assert spark.read.parquet(f"{tmp_path}/out").select("shard").distinct().count() == 3
    usage = subprocess.check_output(
        [sys.executable, "-m", "careerlake.llm", "--help"], text=True
    )
    assert all(name in usage for name in JOBS)
