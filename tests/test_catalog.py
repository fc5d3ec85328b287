"""Tables and saved reports that a later session finds in the lake's folder."""

import pytest

from cartlake.plans import catalog, reports
from cartlake.session import work_path
from tests.helpers import same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restored_reports_equal_the_jobs(spark, data_dir, folder):
    root, zone = f"{data_dir}/{folder}", work_path(spark, "test-catalog")
    listed = {row.name: row for row in catalog.restore_catalog(spark, root, zone).collect()}
    later = spark.newSession()
    found = catalog.restore_entries(later, zone)
    assert {name: (row.row_count, row.columns) for name, row in listed.items()} == {
        name: (table.count(), sorted(table.columns)) for name, table in found.items()}
    for name in catalog.SAVED_REPORTS:
        expected = getattr(reports, name)(spark, root)
        assert found[name].columns == expected.columns
        assert [f.dataType for f in found[name].schema] == [f.dataType for f in expected.schema]
        ok, why = same_rows(later.table(name).collect(), expected.collect())
        assert ok, f"{name}: {why}"
    assert found["transactions"].exceptAll(reports.open_lake(spark, root).transactions()).isEmpty()


def test_saving_again_replaces_an_entry(spark):
    zone = work_path(spark, "test-catalog")
    catalog.save_entries(spark, zone, {"t": (spark.range(3), ())}, {"big": "SELECT * FROM t WHERE id > 0", "bigger": "SELECT * FROM big WHERE id > 1"})
    catalog.save_entries(spark, zone, {"t": (spark.range(9), ()), "none": (spark.range(0).selectExpr("id", "id AS part"), ["part"])})
    catalog.save_entries(spark, zone, reports={"big": "SELECT * FROM t WHERE id > 4"})
    for _ in range(2):
        found = catalog.restore_entries(spark.newSession(), zone)
        assert {name: table.count() for name, table in found.items()} == {"t": 9, "none": 0, "big": 4, "bigger": 4}
