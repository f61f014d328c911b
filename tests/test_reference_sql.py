"""Every job with a reference SQL file returns the same rows as that SQL."""

import pytest

import folio.queries as Q
from folio.operators import sql as reference_sql

from compare import same_rows


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, sf_mid, name):
    df = getattr(Q, name)(spark, sf_mid)
    ok, detail = same_rows(df, sf_mid, reference_sql.load(name))
    assert ok, detail


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    df = getattr(Q, name)(spark, folder)
    ok, detail = same_rows(df, folder, reference_sql.load(name))
    assert ok, detail
