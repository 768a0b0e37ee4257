"""Test that every job runs on empty tables and that fixed-size reports keep their row counts."""

import pytest

from careerlake import catalog
from tests.support import collect_tuples, write_inputs

FIXED_ROW_COUNTS = {
    "ingest_summary": 1,
    "plausibility_report": 19,
    "source_accuracy": 16,
    "completeness": 17,
    "quality_test_run": 7,
    "metric_profile": 14,
    "metric_correlations": 91,
    "learn_score_weights": 10,
}
# This job also requires a model, so its empty-input case is covered in test_narratives.py.
JOB_REQUIRING_MODEL = "text_embeddings"


@pytest.fixture(scope="module")
def nothing(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name", [name for name in catalog.jobs() if name != JOB_REQUIRING_MODEL]
)
def test_job_runs_on_empty_tables(spark, nothing, name):
    rows = collect_tuples(catalog.jobs()[name](spark, nothing))
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    assert not any(
        value for row in rows for value in row if not isinstance(value, str | bool)
    )
