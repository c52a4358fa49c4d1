import pytest
from tabflow.sources.catalogs import Catalog
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("make", [lambda spark: Catalog.fresh(spark, "trial")])
def test_warehouse_tables_support_append_reload_and_replace(spark, table, make):
    warehouse = make(spark)
    schema = "id bigint, cell string"
    assert not warehouse.exists(spark, "cells")
    assert warehouse.reload("cells", table(schema, [(2**62, " Ñ ")]), schema) == 1
    warehouse.append("cells", table("cell string, id int", [(None, 1)]), unit="id")
    assert warehouse.exists(spark, "cells")
    assert collect_sorted_rows(warehouse.read(spark, "cells", "id")) == [
        (1, None),
        (2**62, " Ñ "),
    ]

    warehouse.reload("cells", table("id int, cell int", [(2, 7)]), schema)
    assert collect_sorted_rows(warehouse.read(spark, "cells")) == [(2, "7")]
    assert warehouse.replace("cells", table("share double", [0.5, 0.5])) == 2
    assert warehouse.read(spark, "cells").dtypes == [("share", "double")]


def test_catalog_table_can_be_reloaded_from_itself_and_queried_with_sql(spark, table):
    catalog = Catalog.fresh(spark, "trial")
    catalog.replace("counts", table("n int", [1, 2]))
    catalog.reload(
        "counts", catalog.read(spark, "counts").selectExpr("n * 10 as n"), "n int"
    )
    assert collect_sorted_rows(
        spark.sql(f"SELECT sum(n) FROM {catalog.name}.counts")
    ) == [(30,)]
