"""Every job that has a DuckDB statement returns the same rows at sf0.001."""

import pytest

from tripstar.jobs import analyses, loads, quality, streams
from tripstar.plans.oracles import oracle_queries
from tripstar.testing import compare

STATEMENTS = oracle_queries()


def _job(name):
    for module in (analyses, loads, quality, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, small_dir, name):
    problems = compare(_job(name)(spark, small_dir), STATEMENTS[name], small_dir)
    assert not problems, problems
