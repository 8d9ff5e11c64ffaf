import pytest

from ticketlens.plans import reports
from ticketlens.plans import sql as reference
from tests.compare import diff


@pytest.mark.parametrize("name", reference.available())
def test_report_matches_reference_sql(spark, small, name):
    problem = diff(getattr(reports, name)(spark, small), small, reference.statement(name))
    assert problem is None, problem
