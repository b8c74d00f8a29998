from marketmill.functions import json_text
from marketmill.functions.arrays import let
from tests.support.frames import assert_column_results


def parse_member_value(text):
    return json_text.get_member(json_text.parse_object(text), "k")


def test_preserves_original_value_text(spark):
    literals = [
        "27000000.0",
        "1.50",
        "-0",
        "1e5",
        "123456789012345678901234567890",
        "true",
    ]
    cases = {f'{{"k": {value} }}': value for value in literals}
    cases |= {
        r'{"k": " \u00e9\"\\ 1, "}': ' é"\\ 1, ',
        '{"k": "=5="}': "=5=",
        '{"k": ""}': "",
        '{"k": null}': None,
        '{"k": [1.0, {"a=": "2"}]}': '[1.0,{"a=":"2"}]',
        '{"other": {"k": 1}, "K": 2}': None,
    }
    assert_column_results(
        spark, lambda text: let(parse_member_value(text), json_text.as_text), cases
    )


def test_parse_object_requires_single_complete_object(spark):
    # These inputs are intentionally invalid.
    invalid = [
        "",
        "null",
        "[{}]",
        '"{}"',
        "{} {}",
        "{},{}",
        "{}]",
        '{"k": 1',
        '{"k": 1,}',
    ]
    invalid += [
        "{'k': 1}",
        '{"k": NaN}',
        '{"k": 01}',
        '{"k": 1.}',
        '{"k": "a',
        "<html>",
        None,
    ]
    invalid += ['{},{"end":""}]}', "{},5]"]
    cases = dict.fromkeys(invalid, False) | {"{}": True, ' {"k": [{}]}\n': True}
    assert_column_results(
        spark, lambda text: json_text.parse_object(text).isNotNull(), cases
    )


def test_null_valued_key_counts_as_present(spark):
    def has_required_keys(text):
        return json_text.has_keys(json_text.parse_object(text), ["a", "b"])

    assert_column_results(
        spark,
        has_required_keys,
        {'{"a": null, "b": 1}': True, '{"a": 1}': False, "[]": False},
    )


def test_stringified_json_is_not_parsed_as_array_or_object(spark):
    def get_type_code(text):
        is_array = let(parse_member_value(text), json_text.as_array).isNotNull()
        is_object = let(
            parse_member_value(text), lambda value: json_text.has_keys(value, ["a"])
        )
        return is_array.cast("int") + 2 * is_object.cast("int")

    cases = {
        '{"k": []}': 1,
        '{"k": {"a": 1}}': 2,
        '{"k": "[]"}': 0,
        r'{"k": "{\"a\": 1}"}': 0,
    }
    assert_column_results(spark, get_type_code, cases)


def test_preserves_numbers_inside_strings(spark):
    cases = {
        r'{"a": "\\", "b": 0.10, "k": "\": 1.50, 1e3]"}': '": 1.50, 1e3]',
        "1.50": None,
    }
    assert_column_results(
        spark,
        lambda text: json_text.get_member_text(json_text.parse_object(text), "k"),
        cases,
    )


def test_duplicate_keys_use_last_value(spark):
    json_text.allow_duplicate_keys(spark)
    cases = {'{"k": 1, "k": 2.0}': "2.0", '{"k": 1, "other": {"a": 1, "a": 2}}': "1"}
    assert_column_results(
        spark, lambda text: json_text.as_text(parse_member_value(text)), cases
    )
