"""Every named query with reference SQL returns the same rows as that SQL run by DuckDB,
on the regular tables and on the small tables full of nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from stockrecon.plans import oracle, queries
from tests.oracle_check import assert_same_rows

NAMES = sorted(oracle.all_sql())



def _report_order_key(row):
    """Report order: branch, production date, link key ascending, leg descending, verdict,
    legacy product and description ascending; NULL first where ascending."""

    def asc(value):
        return (value is not None, value if value is not None else "")

    leg = row["leg_label"]
    return (
        asc(row["branch_label"]),
        asc(row["production_date"]),
        asc(row["link_key"]),
        (leg is None, "" if leg is None else "".join(chr(0x10FFFF - ord(c)) for c in leg)),
        asc(row["verdict"]),
        asc(row["legacy_product"]),
        asc(row["description"]),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    tables_dir = data_root / folder
    if not tables_dir.exists():
        tables_dir = data_root.parent / folder
    df = getattr(queries, name)(spark, str(tables_dir))
    assert_same_rows(df, tables_dir, oracle.sql_for(name))
    if name == "reconcile_slaughter_capped":
        keys = [_report_order_key(r) for r in df.collect()]
        assert keys == sorted(keys)
