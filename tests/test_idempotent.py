"""Re-running merges and the refresh over their own output changes nothing."""

import pytest

from plotline import jobs, schemas
from plotline.operators.linking import with_territory_key


def same_rows(a, b):
    b = b.select(a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/odd"


def test_refresh_repeats(spark, tables):
    first = jobs.refresh_properties(spark, tables)
    second = jobs.refresh_properties(spark, tables)
    same_rows(first, second)
    assert first.select(*schemas.PROPERTY_KEY).distinct().count() == first.count()


def test_territory_key_keeps_rows(spark, tables):
    props = jobs.table(spark, tables, "property_store")
    assert with_territory_key(props, jobs._territories(spark, tables)).count() == props.count()
