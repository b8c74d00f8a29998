import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, when
from pyspark.sql.types import IntegralType

from marketmill.functions.convert import Converter
from marketmill.operators.binding import (
    SchemaBinding,
    bind_by_header,
    bind_by_position,
    map_headers,
)
from tests.support.frames import assert_same_rows, create_df

PARTS_BINDING = SchemaBinding("label string, stock int")


def files(spark, *bodies):
    schema = "file_id int, sep_char string, quote_char string, escape_char string, skip_lines int"
    rows = [(file_id, ",", '"', None, 0, body) for file_id, body in enumerate(bodies)]
    return create_df(spark, f"{schema}, body string", rows)


def records(spark, *rows):
    return create_df(
        spark, "fields array<string>", [(list(values),) for values in rows]
    )


def test_binds_each_file_by_its_own_header(spark):
    bound_df = bind_by_header(
        files(spark, " STOCK,,Label\n 4 ,x, nut \n5", "label\nbolt,6"), PARTS_BINDING
    )
    expected = [
        (0, 2, " nut ", 4, None),
        (0, 3, None, 5, None),
        (1, 2, "bolt", None, None),
    ]
    assert_same_rows(bound_df, expected)


def test_duplicate_header_uses_last_field_and_flags_any_conversion_error(spark):
    bound_df = bind_by_header(
        files(spark, "stock,stock\n1,2\n3\nmany,4"), PARTS_BINDING
    )
    assert_same_rows(
        bound_df.select("stock", "bad_column"), [(2, None), (3, None), (4, "stock")]
    )


def test_header_mapping_ignores_case_but_not_whitespace(spark):
    mapping = map_headers({"Größe (n)": "stock", "Teil": "label"})
    bound_df = bind_by_header(
        files(spark, "GRÖßE (N), Teil,label\n1,a,b"), PARTS_BINDING, mapping
    )
    assert_same_rows(bound_df.select("label", "stock"), [(None, 1)])


def test_custom_mapping_supports_positions_and_unpivots_repeating_column(spark):
    def map_column(position, header):
        return when(position == 1, "label").when(header.startswith("site"), "stock")

    wide_df = files(spark, "?,site a,note,site b\nnut,1,x,2\nbolt,3")
    bound_df = bind_by_header(wide_df, PARTS_BINDING, map_column, repeating="stock")
    expected = [
        ("nut", 2, "site a", 1),
        ("nut", 4, "site b", 2),
        ("bolt", 2, "site a", 3),
    ]
    assert_same_rows(
        bound_df.select("label", "field_no", "field_header", "stock"), expected
    )


def test_bind_by_position_uses_defaults_for_missing_fields(spark):
    binding = SchemaBinding(PARTS_BINDING.schema, defaults={"stock": -1})
    df = records(spark, ["nut", "skipped", "2", "surplus"], ["bolt"], ["pin", "", ""])
    bound_df = bind_by_position(df, ["label", None, "stock"], binding).drop("fields")
    assert_same_rows(
        bound_df, [("nut", 2, None), ("bolt", -1, None), ("pin", None, "stock")]
    )


def test_column_converter_overrides_type_converter(spark):
    converters = {IntegralType: Converter(length), "b": Converter(F.ascii)}
    binding = SchemaBinding("a int, b int, c double", converters)
    bound_df = bind_by_position(records(spark, ["10"] * 3), ["a", "b", "c"], binding)
    assert_same_rows(bound_df.select("a", "b", "c"), [(2, ord("1"), 10.0)])


def test_bind_by_position_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="colour"):
        bind_by_position(records(spark), ["colour"], PARTS_BINDING)
