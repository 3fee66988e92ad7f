"""Check the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.samples import make_transaction
from tests.support import at, day, create_df
from tillwatch.cli import get_named_queries
from tillwatch.operators.skew import join_lookup
from tillwatch.operators.staging import accepted, stage_transactions
from tillwatch.plans.facts import FactTable
from tillwatch.session import prepare_session
from tillwatch.sources.delimited import stage_transaction_lines
from tillwatch.sources.inputs import Inputs


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_all_four_rules_share_one_scan_and_stay_in_the_jvm(
    spark, small_tables, plan_of
):
    plan = plan_of(Inputs(spark, small_tables).fraud_hits())
    assert plan.count("txn_feed.parquet") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_terminal_location_join_precedes_hot_key_splitting(
    hot_spark, small_tables, plan_of
):
    plan = plan_of(Inputs(hot_spark, small_tables).fraud_hits())
    assert (
        len(re.findall("ReadSchema: struct<terminal_id", plan))
        == plan.count("txn_feed.parquet")
        == 1
    )
    assert count_nodes(plan, "Scan") <= 7 and count_nodes(plan, "Exchange") <= 5


def test_city_changes_are_ranked_from_materialized_rows(
    hot_spark, small_tables, plan_of
):
    plan = plan_of(get_named_queries()["city_changes"](hot_spark, small_tables))
    assert "txn_feed.parquet" not in plan
    assert count_nodes(plan, "Scan") <= 6 and count_nodes(plan, "Exchange") <= 11


def test_restatement_reuses_staged_operations(spark, awkward_tables, plan_of):
    assert "txn_feed.parquet" not in plan_of(
        get_named_queries()["report_restatement"](spark, awkward_tables)
    )


def test_expired_contract_rule_prunes_columns_and_pushes_down_filter(
    spark, small_tables, plan_of
):
    plan = plan_of(get_named_queries()["expired_contract"](spark, small_tables))
    assert "struct<trans_id:string,trans_date:timestamp_ntz,card_num:string>" in plan
    assert "IsNotNull(valid_to)" in plan


@pytest.mark.parametrize("name", ["client_risk_ranking", "terminal_fraud_hotspots"])
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, small_tables, plan_of, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        plan_of(get_named_queries()[name](spark, small_tables)),
    )


def test_field_filters_do_not_duplicate_split_expression(spark, plan_of):
    lines_df = spark.range(1).selectExpr(
        "string(id) AS line", "DATE '2024-01-01' AS load_date"
    )
    assert plan_of(accepted(stage_transaction_lines(lines_df))).count("split(") == 1


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, plan_of):
    session = spark.newSession()
    prepare_session(session)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(50_000, numPartitions=8).selectExpr(
        "if(id % 5 > 0, 0, id) AS key", "id"
    )
    joined_df = (
        join_lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_nightly_report_prunes_old_partitions_but_includes_postdated_rows(
    spark, tmp_path, plan_of
):
    feed = [
        make_transaction(at(1)),
        make_transaction(at(9, 1), delivered=day(1)),
        make_transaction(at(9, 2)),
        make_transaction(at(10)),
    ]
    fact_table = FactTable(spark, str(tmp_path))
    fact_table.load(stage_transactions(create_df(spark, "txn_feed", feed)))
    recent_df = fact_table.made_on([day(8), day(9)])
    assert sorted(row.trans_date for row in recent_df.collect()) == [at(9, 1), at(9, 2)]
    assert re.search(
        r"PartitionFilters: .*file_date#\d+ >= 2024-01-08\) OR \(status#\d+ = postdated",
        plan_of(recent_df),
    )


def test_load_writes_one_file_per_day_and_status_partition(spark, tmp_path):
    feed = [
        make_transaction(at(1 + i % 5), amt="1" if i % 7 else "one") for i in range(700)
    ]
    create_df(spark, "txn_feed", feed).repartition(24).write.parquet(
        str(tmp_path / "txn_feed.parquet")
    )
    fact_table = FactTable(spark, str(tmp_path / "warehouse"))
    assert fact_table.load(Inputs(spark, str(tmp_path)).operations()) == [
        day(day_num) for day_num in range(1, 6)
    ]
    assert len(list((tmp_path / "warehouse").rglob("*.parquet"))) == 5 * 2


def test_masked_passport_keys_are_not_broadcast(spark, awkward_tables, plan_of):
    matches_df = get_named_queries()["blacklist_near_matches"](spark, awkward_tables)
    matches_df.collect()
    assert "Broadcast" not in plan_of(matches_df)
