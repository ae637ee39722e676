import pytest

from sparkmart import TableSpec, Warehouse
from sparkmart.quality.checks import Severity, not_null, unique
from sparkmart.sinks.audited import DataTestError, publish_if_valid, publish_or_raise
from tests.support import collect_sorted_rows, visible_rows


@pytest.mark.parametrize(
    ("spec", "expected"),
    [
        (TableSpec("t"), "`target`.`t`"),
        (TableSpec("t", schema=" "), "`target`.`t`"),
        (TableSpec("t", schema=" custom ", alias=" stored "), "`custom`.`stored`"),
    ],
)
def test_custom_schema_overrides_target_schema(spark, tmp_path, spec, expected):
    assert (
        Warehouse(spark, str(tmp_path), " target ").relation(spec).sql_name == expected
    )


def test_sandbox_isolates_tables_in_custom_schemas(spark, warehouse):
    spec = TableSpec("t", schema="custom")
    warehouse.sandbox("dev").publish(spec, spark.range(1))
    assert not warehouse.table(spec).exists


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "ann's tables"), prefix="spaced_").table(
        TableSpec("t")
    )
    table.replace(spark.range(1))
    assert visible_rows(table) == [(0,)]


def test_publish_registers_descriptions_keys_and_tags_in_catalog(
    spark, warehouse, frame
):
    spec = TableSpec(
        "people",
        "One row per 'person'.",
        ["id"],
        column_docs={"email": "It's personal."},
        foreign_keys={"id": "others"},
        personal_data=["email"],
    )
    warehouse.publish(spec, frame("id int, email string"))
    name = warehouse.relation(spec).sql_name
    assert spark.catalog.getTable(name).description == spec.description
    assert [c.description for c in spark.catalog.listColumns(name)] == [
        None,
        "It's personal.",
    ]
    tags = {"primary_key": "id", "foreign_keys": "id->others", "personal_data": "email"}
    assert (
        tags.items()
        <= dict(collect_sorted_rows(spark.sql(f"SHOW TBLPROPERTIES {name}"))).items()
    )


def test_audit_log_records_successes_and_errors(spark, warehouse):
    with warehouse.audit.record("run", "good") as entry:
        entry.row_count = 3
    with pytest.raises(KeyError), warehouse.audit.record("run", "bad"):
        raise KeyError("planted")
    for log_df in (
        warehouse.audit.read(),
        spark.table(f"{warehouse.prefix}audit.run_log"),
    ):
        assert collect_sorted_rows(
            log_df.where("started_at <= ended_at"), "model", "status", "row_count"
        ) == [
            ("bad", "error", None),
            ("good", "success", 3),
        ]


def test_check_errors_block_publish_but_warnings_do_not(warehouse, frame):
    checks = [unique("id"), not_null("id").with_severity(Severity.WARN)]
    table = warehouse.table(TableSpec("t", checks=checks))
    assert publish_if_valid(table, frame("id int", (None,))).published
    result = publish_if_valid(table, frame("id int", (1,), (1,)))
    assert (result.published, result.row_count) == (False, 2)
    with pytest.raises(DataTestError, match=r"unique\(id\)"):
        publish_or_raise(table, frame("id int", (1,), (1,)))
    assert visible_rows(table) == [(None,)]
