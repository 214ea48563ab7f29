"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from somnolake import jobs
from somnolake.operators.quality import QualityGateError
from somnolake.reference_sql import QUARANTINE_RATE_GATE_SQL, oracle_statements

from .conftest import duck_rows, rows_of

CASES = sorted(oracle_statements())


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_root, name, table_set):
    data_dir = os.path.join(data_root, table_set)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {table_set} tables")
    if name == "quality_gate_run":
        _, gate = duck_rows(QUARANTINE_RATE_GATE_SQL, data_dir)
        if not gate[0][-1]:
            # Above the threshold the run must fail instead of publishing.
            with pytest.raises(QualityGateError):
                jobs.quality_gate_run(spark, data_dir)
            return
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duck_rows(oracle_statements()[name], data_dir)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
