"""All reference SQL statements (DuckDB dialect), keyed by job name.

The statements live beside the jobs they describe; this module only
gathers them for the tests.
"""

from shelfprice.plans import catalogue, history, loads, products, reports

ORACLE_SQL: dict[str, str] = {**reports.ORACLE_SQL, **loads.ORACLE_SQL, **catalogue.ORACLE_SQL,
                               **history.ORACLE_SQL, **products.ORACLE_SQL}
