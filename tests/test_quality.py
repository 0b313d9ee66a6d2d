"""Each check kind fails on a planted row and passes otherwise; the rule catalogue is complete."""

from __future__ import annotations

from handlog.operators import quality
from handlog.operators.quality import ALL_RULES, SOURCE_RULES, Rule


def _df(spark):
    return spark.createDataFrame(
        [(1, 5, "a", 10), (2, None, "b", 0), (2, -1, None, 3), (3, 7, "z", None)],
        "k int, v int, s string, w int",
    )


def test_rule_catalogue_size():
    assert len(SOURCE_RULES) == 22
    assert len(ALL_RULES) == 190
    keys = {(r.table, r.column, r.kind) for r in ALL_RULES}
    assert len(keys) == 190


def test_row_checks(spark):
    df = _df(spark)
    assert quality.check_not_null(df, "v").count() == 1
    assert quality.check_accepted_values(df, "s", ["a", "b", None]).count() == 1
    assert quality.check_accepted_range(df, "v", 0, 6).count() == 2
    assert quality.check_expression(df, "w <= v").count() == 2
    assert quality.check_positive(df, "w").count() == 2
    assert quality.check_non_negative(df, "v").count() == 2
    assert quality.check_scoped(df, quality.check_not_null, "k = 2", col="v").count() == 1


def test_key_checks(spark):
    df = _df(spark)
    assert [r.k for r in quality.check_unique(df, "k").collect()] == [2]
    assert quality.check_unique_combination(df, ["k"]).count() == 1
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    assert [r.k for r in quality.check_relationship(df, "k", parent, "k").collect()] == [3]


def test_report_counts_each_rule(spark):
    df = _df(spark)
    rules = [
        Rule("t", "v", "not_null"),
        Rule("t", "k", "unique"),
        Rule("t", "v", "non_negative", where="k = 2"),
        Rule("t", "s", "accepted_values", ("a", "b")),
    ]
    got = {(r.column_name, r.rule): r.violations for r in quality.quality_report({"t": df}, rules).collect()}
    assert got == {("v", "not_null"): 1, ("k", "unique"): 1, ("v", "non_negative"): 2, ("s", "accepted_values"): 1}
