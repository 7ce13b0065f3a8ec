import json

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import apply_column_function
from wattloom.functions import codes, json_values, numbers


def test_parse_number_accepts_only_plain_numeric_strings(spark):
    valid = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "1.5E+02": 150.0,
        "007": 7.0,
    }
    invalid = [
        "1,5",
        "null",
        "-",
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "1 2",
        "1e",
        "1\n",
        "\t1",
        None,
    ]
    assert apply_column_function(spark, numbers.parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_decimal_comma(spark):
    texts = ["1,5", "-0,25", "12", "1.5", "1,5e3", " 1,5", "1,2,3", "-", None]
    assert (
        apply_column_function(spark, numbers.parse_decimal_comma, texts)
        == [1.5, -0.25, 12.0] + [None] * 6
    )


@given(
    values=st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=30, max_size=80
    )
)
def test_format_decimal_comma_is_lossless_without_scientific_notation(spark, values):
    values = [*values, 1e-4, 1e7, 0.1 + 0.2, 5e-324, -1.7976931348623157e308, 0.0]
    texts = apply_column_function(spark, numbers.format_decimal_comma, values, "double")
    assert set("".join(texts)) <= set("-0123456789,")
    assert [float(text.replace(",", ".")) for text in texts] == values


def test_round_half_even_matches_numpy(spark):
    values = [
        1.015,
        0.125,
        0.135,
        -0.125,
        2.675,
        *(number / 1000 for number in range(5, 5000, 10)),
    ]
    assert apply_column_function(
        spark, numbers.round_half_even, values, "double"
    ) == list(np.round(values, 2))


def test_strip_id_prefix_removes_first_four_characters(spark):
    assert apply_column_function(
        spark, codes.strip_id_prefix, ["GSRN012", "æøå 9", "abc", None]
    ) == ["012", "9", "", None]


def test_is_below_limit_is_false_for_null_size_label(spark):
    assert apply_column_function(
        spark, codes.is_below_limit, ["< 50 kW", ">= 50 kW", None]
    ) == [True, False, False]


def test_corridor_functions_return_null_for_malformed_input(spark):
    malformed = ["A-A", "A-", "-B", "AB", "A-B-C", "", None]
    assert (
        apply_column_function(spark, codes.reverse_corridor, ["DE-D1", *malformed])
        == ["D1-DE"] + [None] * 7
    )
    assert (
        apply_column_function(spark, codes.border_of, ["DE-D1", "D1-DE", *malformed])
        == ["D1-DE", "D1-DE"] + [None] * 7
    )


def test_border_of_sorts_by_zone_not_by_corridor_string(spark):
    assert apply_column_function(spark, codes.border_of, ["A 1-A", "A-A 1"]) == [
        "A-A 1",
        "A-A 1",
    ]


def test_parse_array_accepts_only_complete_valid_arrays(spark):
    # The malformed documents are synthetic test data.
    malformed = [
        "[1, 2",
        "[1] x",
        "[1]]",
        "[1]}",
        "[1],[2]",
        "{}",
        '"[1]"',
        "['a']",
        "[NaN]",
        "[1,]",
        "null",
        "",
        None,
    ]
    malformed += ['[1],"x":1', '[1]],"x":[', "[1],[0]] x", "[1],", '""', "7"]
    sizes = apply_column_function(
        spark,
        lambda text: F.array_size(json_values.parse_array(text)),
        [" [1, {}, null]\n", "[]", *malformed],
    )
    assert sizes == [3, 0] + [None] * len(malformed)


def test_parse_object_accepts_only_complete_valid_objects(spark):
    # The malformed documents are synthetic test data.
    texts = [
        '{"a": 1, "b": 2}',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        "{'a': 1}",
        "",
        None,
    ]
    texts += [
        '{"a": 1},"x":1',
        '{"a": 1},{"a": 2}',
        '{"a": 1},{"_seal": 0}] x',
        '[{"a": 1}]',
    ]
    assert (
        apply_column_function(
            spark, lambda text: json_values.parse_object(text, "a: int")["a"], texts
        )
        == [1] + [None] * 10
    )


def test_json_types_are_not_coerced(spark):
    texts = [
        '{"v": 1.5}',
        '{"v": 2}',
        '{"v": 1e2}',
        '{"v": "3"}',
        '{"v": true}',
        '{"v": null}',
        '{"v": [1]}',
        '{"V": 1}',
        "7",
    ]

    def get_field(text):
        return json_values.field(F.parse_json(text), "v")

    assert (
        apply_column_function(
            spark, lambda text: json_values.number_value(get_field(text)), texts
        )
        == [1.5, 2.0, 100.0] + [None] * 6
    )
    assert (
        apply_column_function(
            spark, lambda text: json_values.extract_string(get_field(text)), texts
        )
        == [None] * 3 + ["3"] + [None] * 5
    )


def test_canonical_json_is_equal_iff_records_are_equal(spark):
    groups = [
        [
            '{"a": 100, "b": "å"}',
            '{"b":"\\u00e5","a":100.00}',
            '{ "a": 1e2, "b": "å" }',
            '{"a":0.1E+3,"b":"å"}',
        ],
        ['{"a": 0.0001}', '{"a": 1e-4}'],
        ['{"a": 0.00000001}', '{"a": 1e-8}'],
        ['{"a": [12000000000, {"c": -5}]}', '{"a": [1.2e10, {"c": -5e0}]}'],
        ['{"a": 0}', '{"a": -0.0}', '{"a": -0e0}'],
        ['{"a": 1.5}', '{"a": 15e-1}', '{"a": 1.50}'],
        ['{"a": "1.0,", "b": 1e0}', '{"a": "1.0,", "b": 1}'],
        ['{"a": "1,", "b": 1}'],
        ['{"a": "100", "b": "å"}'],
        ['{"a": 100}'],
        ['{"a": 100, "b": null}'],
    ]
    texts = [text for group in groups for text in group]
    canonical = dict(
        zip(
            texts,
            apply_column_function(
                spark,
                lambda text: json_values.to_canonical_json(F.parse_json(text)),
                texts,
            ),
        )
    )
    assert all(
        len({canonical[text] for text in group}) == 1 for group in groups
    ), canonical
    assert len(set(canonical.values())) == len(groups)
    assert all(
        json.loads(text) == json.loads(result) for text, result in canonical.items()
    )
