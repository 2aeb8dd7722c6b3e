"""Every job with reference SQL returns exactly what the SQL returns."""

import os

import pytest

from compare import compare, duck
from shelfprice.oracles import ORACLE_SQL
from shelfprice.plans import catalogue, history, io, loads, products, reports

JOB_MODULES = [reports, loads, catalogue, history, products, io]


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_dir, table_set, name):
    root = os.path.join(data_dir, table_set)
    places = 2 if name == "deflate" else 6
    only_spark, only_sql, n_spark, n_sql = compare(job(name)(spark, root), duck(root), ORACLE_SQL[name], places)
    assert not only_spark and not only_sql, (name, n_spark, n_sql, only_spark[:3], only_sql[:3])
