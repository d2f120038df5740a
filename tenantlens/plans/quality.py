"""The declared data tests and the quality report.

Forty-four rules cover the raw sources, the staged views and the two tested
marts.  A staged view has the rows of its raw table that staging keeps, so the
rules of both share the scans of that table.  The report is the union of all
models, so no test is skipped because another failed and an empty table
passes every test.  The marts are built and stored first, from one more scan of
the events, and the tests run over the stored tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import cast_money
from tenantlens.operators.checks import (
    ACCEPTED_VALUES,
    NON_NEGATIVE,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    UNIQUE_COMBINATION,
    Rule,
    failure_counts,
)
from tenantlens.operators.joins import materialize
from tenantlens.operators.staging import all_present, with_staged_views
from tenantlens.plans import event_totals, marts
from tenantlens.plans.inputs import mart_path, publish, raw, staged
from tenantlens.sources.schemas import CHANNELS, EVENT_TYPES, REQUIRED_KEYS


def _rules(model: str, test: str, *columns, **kw) -> list[Rule]:
    return [Rule(model, test, (c,), **kw) for c in columns]


RAW_SOURCE_RULES = [
    Rule("raw_campaigns", ACCEPTED_VALUES, ("channel",), CHANNELS),
    Rule("raw_events", ACCEPTED_VALUES, ("event_type",), EVENT_TYPES),
]

STAGED_EVENTS_RULES = [
    *_rules("stage_events", NOT_NULL, "event_id", "campaign_id", "client_id", "event_date", "event_type"),
    Rule("stage_events", UNIQUE, ("event_id",)),
    Rule("stage_events", ACCEPTED_VALUES, ("event_type",), EVENT_TYPES),
    Rule("stage_events", NON_NEGATIVE, ("revenue_influenced",)),
]

STAGED_CAMPAIGNS_RULES = [
    *_rules("stage_campaigns", NOT_NULL, "campaign_id", "client_id", "channel"),
    Rule("stage_campaigns", UNIQUE, ("campaign_id",)),
    Rule("stage_campaigns", ACCEPTED_VALUES, ("channel",), CHANNELS),
    Rule("stage_campaigns", NON_NEGATIVE, ("budget",)),
]

STAGED_ACCOUNTS_RULES = [
    *_rules("stage_accounts", NOT_NULL, "account_id", "account_name", "client_id"),
    Rule("stage_accounts", UNIQUE, ("account_id",)),
    Rule("stage_accounts", NON_NEGATIVE, ("employee_count",)),
]

EFFICIENT_CAMPAIGNS_RULES = [
    *_rules("efficient_campaigns", NOT_NULL, "client_id", "campaign_id", "channel", "budget", "meetings_booked",
            "cost_per_meeting", "avg_cost_per_meeting_for_channel"),
    Rule("efficient_campaigns", UNIQUE, ("campaign_id",)),
    Rule("efficient_campaigns", RELATIONSHIPS, ("campaign_id",), parent="stage_campaigns",
         parent_column="campaign_id"),
    Rule("efficient_campaigns", ACCEPTED_VALUES, ("channel",), CHANNELS),
    Rule("efficient_campaigns", UNIQUE_COMBINATION, ("client_id", "campaign_id")),
    *_rules("efficient_campaigns", NON_NEGATIVE, "budget", "meetings_booked", "cost_per_meeting",
            "avg_cost_per_meeting_for_channel"),
]

TOP_CHANNELS_RULES = [
    *_rules("top_channels_per_client", NOT_NULL, "client_id", "channel", "total_revenue_influenced",
            "channel_rank"),
    Rule("top_channels_per_client", ACCEPTED_VALUES, ("channel",), CHANNELS),
    Rule("top_channels_per_client", ACCEPTED_VALUES, ("channel_rank",), (1, 2, 3)),
    Rule("top_channels_per_client", UNIQUE_COMBINATION, ("client_id", "channel")),
    Rule("top_channels_per_client", NON_NEGATIVE, ("total_revenue_influenced",)),
]

DEFAULT_RULES = (RAW_SOURCE_RULES + STAGED_EVENTS_RULES + STAGED_CAMPAIGNS_RULES + STAGED_ACCOUNTS_RULES
                 + EFFICIENT_CAMPAIGNS_RULES + TOP_CHANNELS_RULES)


def quality_report(models: dict, rules=DEFAULT_RULES, subsets: dict | None = None) -> DataFrame:
    """Failure counts of ``rules`` over the named ``models`` (a model name
    maps to its DataFrame; relationship parents are looked up there too).
    Models that share a DataFrame share its scan; ``subsets`` maps a model that
    has only some of its rows to the condition that they meet."""
    sources = {}
    for name in dict.fromkeys(r.model for r in rules):
        sources.setdefault(id(models[name]), (models[name], []))[1].append(name)
    parts = [failure_counts(df, [r for r in rules if r.model in names], models, subsets) for df, names in sources.values()]
    return reduce(lambda a, b: a.unionByName(b), parts)


# -- jobs over a source folder -------------------------------------------------

def _source_models(spark: SparkSession, source_dir: str) -> tuple[dict, dict]:
    """The raw tables, each also as its staged view, and the condition on the rows of each view."""
    models, subsets = {}, {}
    for table in ("raw_events", "raw_campaigns", "raw_accounts"):
        view = "stage_" + table.removeprefix("raw_")
        kept = all_present(REQUIRED_KEYS[table])
        df = raw(spark, source_dir, table)
        money = [c for c in ("revenue_influenced", "budget") if c in df.columns]
        # Staging casts money, and only in the rows that it keeps.
        models[table] = models[view] = df.withColumns({c: F.when(kept, cast_money(c)) for c in money})
        subsets[view] = kept
    return models, subsets


def _source_report(spark: SparkSession, source_dir: str, rules) -> DataFrame:
    models, subsets = _source_models(spark, source_dir)
    return quality_report(models, rules, subsets)


def quality_raw_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _source_report(spark, source_dir, RAW_SOURCE_RULES)


def quality_staged_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _source_report(spark, source_dir, STAGED_EVENTS_RULES)


def quality_staged_campaigns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _source_report(spark, source_dir, STAGED_CAMPAIGNS_RULES)


def quality_staged_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _source_report(spark, source_dir, STAGED_ACCOUNTS_RULES)


def quality_efficient_campaigns_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    models = {"stage_campaigns": staged(spark, source_dir, "raw_campaigns"),
              "efficient_campaigns": marts.efficient_campaigns_job(spark, source_dir, store)}
    return quality_report(models, EFFICIENT_CAMPAIGNS_RULES)


def quality_top_channels_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    models = {"top_channels_per_client": marts.top_channels_per_client_job(spark, source_dir, store)}
    return quality_report(models, TOP_CHANNELS_RULES)


def quality_report_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Build the two tested marts from one scan of the events, then run all 44
    declared tests over the stored marts, the staged views and the sources."""
    models, subsets = _source_models(spark, source_dir)
    campaigns = staged(spark, source_dir, "raw_campaigns")
    totals = materialize(event_totals.campaign_totals(staged(spark, source_dir, "raw_events")))
    built = {"efficient_campaigns": marts.compare_campaigns(event_totals.meetings(totals), campaigns),
             "top_channels_per_client": marts.top_channels(event_totals.recent_revenue(totals), campaigns)}
    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        stored = {name: pool.submit(publish, df, mart_path(spark, source_dir, name, store)) for name, df in built.items()}
        models.update({name: task.result() for name, task in stored.items()})
    return quality_report(models, DEFAULT_RULES, subsets)


# -- reference SQL over the raw tables ---------------------------------------

def _sql_literal(v) -> str:
    return f"'{v}'" if isinstance(v, str) else str(v)


def _rule_sql(rule: Rule) -> str:
    m, c = rule.model, rule.columns[0]
    if rule.test == NOT_NULL:
        failures = f"(select count(*) from {m} where {c} is null)"
    elif rule.test == NON_NEGATIVE:
        failures = f"(select count(*) from {m} where {c} < 0)"
    elif rule.test == UNIQUE:
        failures = (f"(select count(*) from (select {c} from {m} where {c} is not null "
                    f"group by {c} having count(*) > 1))")
    elif rule.test == ACCEPTED_VALUES:
        listed = ", ".join(_sql_literal(v) for v in rule.values)
        failures = f"(select count(distinct {c}) from {m} where {c} is not null and {c} not in ({listed}))"
    elif rule.test == RELATIONSHIPS:
        failures = (f"(select count(*) from {m} x where x.{c} is not null and not exists "
                    f"(select 1 from {rule.parent} p where p.{rule.parent_column} = x.{c}))")
    else:
        cols = ", ".join(rule.columns)
        failures = f"(select count(*) from (select 1 from {m} group by {cols} having count(*) > 1))"
    return (f"select '{m}' as model, '{rule.column_name}' as column_name, '{rule.test}' as test, "
            f"cast({failures} as bigint) as failures")


def _rules_sql(rules) -> str:
    return "\nunion all\n".join(_rule_sql(r) for r in rules)


_MART_CTES = (
    marts.CAMPAIGN_COSTS_CTES.strip()
    + """,
efficient_campaigns as (
    select *, avg(cost_per_meeting) over (partition by client_id, channel) as avg_cost_per_meeting_for_channel
    from costs
),
"""
    + marts.CHANNEL_REVENUE_CTES.strip()
    + """,
top_channels_per_client as (select * from ranked where channel_rank <= 3)"""
)

QUALITY_RAW_SOURCES_SQL = _rules_sql(RAW_SOURCE_RULES)
QUALITY_STAGED_EVENTS_SQL = with_staged_views(_rules_sql(STAGED_EVENTS_RULES))
QUALITY_STAGED_CAMPAIGNS_SQL = with_staged_views(_rules_sql(STAGED_CAMPAIGNS_RULES))
QUALITY_STAGED_ACCOUNTS_SQL = with_staged_views(_rules_sql(STAGED_ACCOUNTS_RULES))
QUALITY_EFFICIENT_CAMPAIGNS_SQL = with_staged_views(_rules_sql(EFFICIENT_CAMPAIGNS_RULES), _MART_CTES)
QUALITY_TOP_CHANNELS_SQL = with_staged_views(_rules_sql(TOP_CHANNELS_RULES), _MART_CTES)
QUALITY_REPORT_SQL = with_staged_views(_rules_sql(DEFAULT_RULES), _MART_CTES)
