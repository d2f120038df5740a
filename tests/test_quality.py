"""The data tests: each check on hand-worked values, and the report."""

from __future__ import annotations

from tenantlens.operators.checks import (
    ACCEPTED_VALUES,
    NON_NEGATIVE,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    UNIQUE_COMBINATION,
    Rule,
    check_accepted_values,
    check_non_negative,
    check_not_null,
    check_relationships,
    check_unique,
    check_unique_combination,
    failure_counts,
)
from tenantlens.plans import quality


def _values(spark):
    return spark.createDataFrame([(-1,), (0,), (5,), (5,), (None,), (None,)], "v int")


def test_checks_on_hand_worked_values(spark):
    df = _values(spark)
    assert check_not_null(df, "v").count() == 2
    assert check_unique(df, "v").collect()[0].asDict() == {"v": 5, "rows": 2}
    assert [r.v for r in check_accepted_values(df, "v", (0, 5)).collect()] == [-1]
    assert check_non_negative(df, "v").count() == 1


def test_failure_counts_on_hand_worked_values(spark):
    df = _values(spark)
    rules = [Rule("m", NOT_NULL, ("v",)), Rule("m", UNIQUE, ("v",)), Rule("m", ACCEPTED_VALUES, ("v",), (0, 5)),
             Rule("m", NON_NEGATIVE, ("v",))]
    got = {r.test: r.failures for r in failure_counts(df, rules).collect()}
    assert got == {NOT_NULL: 2, UNIQUE: 1, ACCEPTED_VALUES: 1, NON_NEGATIVE: 1}


def test_accepted_values_are_exact_and_counted_per_value(spark):
    df = spark.createDataFrame([("email",), ("EMAIL",), ("EMAIL",), (" email",), (None,)], "c string")
    assert failure_counts(df, [Rule("m", ACCEPTED_VALUES, ("c",), ("email",))]).first().failures == 2


def test_relationships_and_combinations(spark):
    child = spark.createDataFrame([("a", 1), ("b", 1), ("b", 1), (None, 2), ("z", None), ("z", None)],
                                  "k string, n int")
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    assert [r.k for r in check_relationships(child, "k", parent, "k").collect()] == ["z", "z"]
    assert sorted(r.k for r in check_unique_combination(child, ["k", "n"]).collect()) == ["b", "z"]
    rules = [Rule("m", RELATIONSHIPS, ("k",), parent="p", parent_column="k"),
             Rule("m", UNIQUE_COMBINATION, ("k", "n"))]
    got = {r.test: (r.column_name, r.failures) for r in failure_counts(child, rules, {"p": parent}).collect()}
    assert got == {RELATIONSHIPS: ("k", 2), UNIQUE_COMBINATION: ("k,n", 2)}


def test_every_test_passes_on_empty_tables(spark):
    empty = {
        "raw_campaigns": spark.createDataFrame([], "channel string"),
        "raw_events": spark.createDataFrame([], "event_type string"),
        "stage_events": spark.createDataFrame(
            [], "event_id string, campaign_id string, client_id string, event_date date, event_type string, "
                "revenue_influenced decimal(28,6)"),
        "stage_campaigns": spark.createDataFrame(
            [], "campaign_id string, client_id string, channel string, budget decimal(28,6)"),
        "stage_accounts": spark.createDataFrame(
            [], "account_id string, account_name string, client_id string, employee_count int"),
        "efficient_campaigns": spark.createDataFrame(
            [], "client_id string, campaign_id string, channel string, budget decimal(28,6), "
                "meetings_booked long, cost_per_meeting double, avg_cost_per_meeting_for_channel double"),
        "top_channels_per_client": spark.createDataFrame(
            [], "client_id string, channel string, total_revenue_influenced decimal(38,6), channel_rank long"),
    }
    rows = quality.quality_report(empty).collect()
    assert len(rows) == 44 and all(r.failures == 0 for r in rows)
    assert len({(r.model, r.column_name, r.test) for r in rows}) == 44


def test_rule_set_counts_per_model():
    per_model = {}
    for r in quality.DEFAULT_RULES:
        per_model[r.model] = per_model.get(r.model, 0) + 1
    assert per_model == {"raw_campaigns": 1, "raw_events": 1, "stage_events": 8, "stage_campaigns": 6,
                         "stage_accounts": 5, "efficient_campaigns": 15, "top_channels_per_client": 8}
