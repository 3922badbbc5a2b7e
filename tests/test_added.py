import pytest

from tablelab.plans import events, purchases
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("query,sql", [
    (purchases.purchase_crosstab, purchases.PURCHASE_CROSSTAB_SQL),
    (events.event_daily_totals, events.EVENT_DAILY_TOTALS_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_added_jobs_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, data_dir), sql, data_dir) > 0
