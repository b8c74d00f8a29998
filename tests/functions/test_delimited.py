import itertools
from functools import partial

import pytest
from pyspark.sql.functions import array, lit

from marketmill.functions import delimited
from marketmill.functions.delimited import Dialect, OutputDialect
from tests.support import delimited_model
from tests.support.frames import assert_column_results, evaluate_column_function


def generate_all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_split_fields_handles_doubled_and_escaped_quotes(spark):
    cases = {
        None: None,
        "": [""],
        ",": ["", ""],
        'bolt,"M4, zinc",12': ["bolt", "M4, zinc", "12"],
        r'"5"" nail","6\" nail"': ['5" nail', '6" nail'],
        r"C:\\temp,a\b": [r"C:\temp", "ab"],
        '  "padded" , plain ': ['padded" ', " plain "],
        'in"the"middle': ['in"the"middle'],
        '"two\nlines"': ["two\nlines"],
        'left,"open': None,
    }
    assert_column_results(spark, delimited.split_fields, cases)


def test_split_fields_matches_reference_model_on_all_short_records(spark):
    texts = generate_all_strings('a ,"\\', 6)
    assert evaluate_column_function(spark, delimited.split_fields, texts) == [
        delimited_model.split_fields(text) for text in texts
    ]
    modes = {
        "strict": {"strict_quotes": True},
        "keep_space": {"keep_leading_space": True},
    }
    for mode, settings in modes.items():
        split = partial(delimited.split_fields, dialect=Dialect(**settings))
        assert evaluate_column_function(spark, split, texts) == list(
            map(delimited_model.SPLITTERS[mode], texts)
        )


@pytest.mark.parametrize(
    "characters", [("|", "'", "^"), ("]", None, "-"), ("\\", "$", None)]
)
def test_dialect_supports_regex_metacharacters(spark, characters):
    texts = generate_all_strings(["a", *filter(None, characters)], 4)
    split = partial(delimited.split_fields, dialect=Dialect(*characters))
    expected = [delimited_model.split_fields(text, *characters) for text in texts]
    assert evaluate_column_function(spark, split, texts) == expected


def test_keep_leading_space_preserves_space_before_quote(spark):
    split = partial(delimited.split_fields, dialect=Dialect(keep_leading_space=True))
    assert_column_results(spark, split, {'"x", "y"': ["x", ' "y']})


def test_long_field_does_not_cause_stack_overflow(spark):
    (fields,) = evaluate_column_function(
        spark, delimited.split_fields, ['"' + 'a""\\\\' * 200_000 + '",end']
    )
    assert fields == ['a"\\' * 200_000, "end"]


@pytest.mark.parametrize(
    "characters",
    [(",", ",", "\\"), (",", '"', '"'), (";;", '"', None), (None, '"', None)],
)
def test_rejects_invalid_dialects(characters):
    with pytest.raises(ValueError):
        Dialect(*characters)


def test_split_at_commas_splits_inside_quoted_fields(spark):
    cases = {
        '"Acme, Inc.","u",,': ["Acme", " Inc.", "u"],
        ",,": [],
        "": [""],
        'a,""': ["a", ""],
    }
    assert_column_results(spark, delimited.split_at_commas, cases)


@pytest.mark.parametrize(
    "dialect, expected",
    [
        (OutputDialect(), '"5"" \\x",,""'),
        (OutputDialect(";", '"', "\\"), '"5\\" \\\\x";;""'),
        (OutputDialect(escape=None), '"5" \\x",,""'),
        (OutputDialect(quote=None, escape=None), '5" \\x,,'),
    ],
)
def test_format_record_distinguishes_null_from_empty_string(spark, dialect, expected):
    def build_record(value):
        return delimited.format_record(value, lit(None), lit(""), dialect=dialect)

    assert_column_results(spark, build_record, {'5" \\x': expected})


@pytest.mark.parametrize(
    "written, read",
    [(OutputDialect(), Dialect(escape=None)), (OutputDialect(escape="\\"), Dialect())],
)
def test_formatted_fields_round_trip(spark, written, read):
    def round_trip(value):
        return delimited.split_fields(
            delimited.format_fields(array(value, value), written), read
        )

    texts = generate_all_strings('a ,"\\\n', 4)
    assert evaluate_column_function(spark, round_trip, texts) == [
        [text, text] for text in texts
    ]
