"""Tests that each job returns the output schema its downstream consumers rely on."""

from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tripstats.catalog import JOBS

RESULT_COLUMNS_PATH = Path(__file__).parent / "support" / "result_columns.txt"
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in RESULT_COLUMNS_PATH.read_text(encoding="utf-8").splitlines()
)


def test_expected_schemas_cover_all_jobs_except_import_files():
    assert set(EXPECTED_COLUMNS) == set(JOBS) - {"import_files"}


@pytest.mark.parametrize("job", EXPECTED_COLUMNS)
def test_job_output_matches_expected_schema(job, result, outcomes, dataset):
    schema = from_arrow_schema(
        outcomes(job, dataset).table.schema, prefer_timestamp_ntz=True
    )
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == EXPECTED_COLUMNS[job]
    )
