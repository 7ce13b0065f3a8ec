import pytest

from tests.support import assert_same_rows, at, apply_column_function, create_df, on
from wattloom.operators import cleaning


def test_conform_columns_ignores_missing_columns(spark):
    df = create_df(spark, "a int, b int, c int", [(1, 2, 3)])
    result_df = cleaning.conform_columns(
        df, rename={"a": "x", "gone": "y"}, constants={"k": "v"}, drop=["b", "gone"]
    )
    assert result_df.first().asDict() == {"x": 1, "c": 3, "k": "v"}
    assert cleaning.conform_columns(df, keep=["c", "a"]).columns == ["c", "a"]


def test_filter_values_matches_all_or_any_conditions(spark):
    df = create_df(
        spark,
        "kind string, area string",
        [("a", "1"), ("b", "2"), ("A", "1"), (None, "1"), ("c", "3")],
    )
    conditions = {"kind": ["a", "b"], "area": "1"}
    assert_same_rows(cleaning.filter_values(df, conditions), [("a", "1")])
    assert cleaning.filter_values(df, conditions, match_any=True).count() == 4


def test_filter_period_includes_start_and_excludes_end(spark):
    df = create_df(
        spark,
        "t timestamp_ntz",
        [("2021-01-01",), ("2021-01-01 23:59:59.999999",), ("2021-01-02",), (None,)],
    )
    assert (
        cleaning.filter_period(df, "t", on("2021-01-01"), on("2021-01-02")).count() == 2
    )
    assert cleaning.filter_period(df, "t", start=at("2021-01-01 00:00:01")).count() == 2
    assert cleaning.filter_period(df, "t").count() == 4


def test_normalize_nulls_treats_null_string_as_missing(spark):
    rows = [
        ("1", "null", None),
        ("null", "x", 1.0),
        (None, "x", 1.0),
        ("NULL", "x", 2.0),
    ]
    df = create_df(spark, "id string, note string, qnt double", rows)
    assert_same_rows(
        cleaning.normalize_nulls(df, ["id"]), [("1", "null", None), ("NULL", "x", 2.0)]
    )
    assert_same_rows(
        cleaning.normalize_nulls(df, ["id"], ["note"], {"qnt": 0.0}),
        [("1", None, 0.0), ("NULL", "x", 2.0)],
    )


def test_cast_columns_nulls_invalid_values_unless_strict(spark):
    df = create_df(
        spark, "x string, n string", [("1.5", "2"), (None, None), ("1,5", "two")]
    )
    types = {"x": "double", "n": "int"}
    assert_same_rows(
        cleaning.cast_columns(df, types), [(1.5, 2), (None, None), (None, None)]
    )
    assert_same_rows(
        cleaning.cast_columns(df.limit(2), types, strict=True), [(1.5, 2), (None, None)]
    )
    with pytest.raises(Exception, match="x is not a valid double: 1,5"):
        cleaning.cast_columns(df, types, strict=True).collect()


def test_classify_uses_last_matching_rule(spark):
    labels = apply_column_function(
        spark,
        lambda n: cleaning.classify({"some": n > 0, "many": n > 5}),
        [0, 1, 9, None],
        "int",
    )
    assert labels == [None, "some", "many", None]


def test_recode_keeps_unmapped_values_or_applies_default(spark):
    values = ["Kul", "kul", None]
    assert apply_column_function(
        spark, lambda text: cleaning.recode(text, {"Kul": "Coal"}), values
    ) == ["Coal", "kul", None]
    assert apply_column_function(
        spark, lambda text: cleaning.recode(text, {"Kul": "Coal"}, "?"), values
    ) == ["Coal", "?", "?"]


def test_add_row_totals_propagates_nulls(spark):
    df = create_df(spark, "a double, b double", [(1.0, 2.0), (1.0, None)])
    assert_same_rows(
        cleaning.add_row_totals(df, {"both": ["a", "b"]}),
        [(1.0, 2.0, 3.0), (1.0, None, None)],
    )
