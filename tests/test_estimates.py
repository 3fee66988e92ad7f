"""Validate sketches against exact results and evaluate models on holdout data."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.samples import make_transaction, write_tables
from tests.support import at, to_multiset, day, create_df, run_sql
from tillwatch.analytics.sketches import TerminalSketchStore, find_reject_heavy_hitters
from tillwatch.models import scoring
from tillwatch.operators.staging import get_delivery_days
from tillwatch.queries import estimates
from tillwatch.queries.common_sql import STAGED, LATEST_VERDICTS, with_terminal_location
from tillwatch.sources.inputs import Inputs

LOCATED_TRANSACTIONS_SQL = f"SELECT *, trans_date::DATE AS business_day FROM ({with_terminal_location(STAGED)})"

ROLLING_WEEK_SQL = """
SELECT DISTINCT terminal, trans_date::DATE, count(*) OVER week, count(DISTINCT card_num) OVER week
FROM txn_feed WHERE terminal IS NOT NULL AND card_num IS NOT NULL AND trans_date IS NOT NULL
WINDOW week AS (PARTITION BY terminal ORDER BY trans_date::DATE RANGE INTERVAL 6 DAY PRECEDING)
"""


@pytest.fixture(params=["given", "awkward"])
def tables(request, medium_tables, awkward_tables):
    return medium_tables if request.param == "given" else awkward_tables


def assert_counts_close(estimated, exact):
    """Assert that rows match, allowing a tolerance on the distinct count in the last column."""
    estimated, exact = (
        {row[:-1]: row[-1] for row in to_multiset(rows)} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(0.05 * count, 2)
        for key, count in exact.items()
    )


def compute_roc_auc(scores_df, tables_dir: str) -> float:
    labeled = (
        scores_df.select("trans_id", "score")
        .toPandas()
        .merge(run_sql(tables_dir, LATEST_VERDICTS).to_pandas())
    )
    fraud_ranks = labeled.score.rank()[labeled.is_fraud]
    num_frauds = labeled.is_fraud.sum()
    return (fraud_ranks.sum() - num_frauds * (num_frauds + 1) / 2) / (
        num_frauds * (len(labeled) - num_frauds)
    )


def test_cards_per_city(spark, tables):
    exact_sql = f"""
    SELECT terminal_city, business_day, count(*), count(DISTINCT card_num) FROM ({LOCATED_TRANSACTIONS_SQL})
    WHERE card_num IS NOT NULL AND terminal_city IS NOT NULL GROUP BY terminal_city, ROLLUP (business_day)
    """
    assert_counts_close(
        estimates.approx_city_cards(spark, tables), run_sql(tables, exact_sql)
    )


def test_rolling_cards_per_terminal(spark, medium_tables):
    actual_df = estimates.approx_rolling_terminal_cards(spark, medium_tables)
    assert_counts_close(actual_df, run_sql(medium_tables, ROLLING_WEEK_SQL))


def test_sketch_store_handles_late_rows_and_is_idempotent(
    spark, tmp_path, awkward_tables
):
    operations_df = Inputs(spark, awkward_tables).operations()
    store = TerminalSketchStore(spark, str(tmp_path))
    days = get_delivery_days(operations_df)
    for batch_days in (days[:3], days[2:], days[-1:]):
        store.add(operations_df, batch_days)
    assert to_multiset(store.rolling()) == to_multiset(
        run_sql(awkward_tables, ROLLING_WEEK_SQL)
    )


def test_redelivery_overwrites_its_previous_sketches(spark, tmp_path):
    store = TerminalSketchStore(spark, str(tmp_path / "summaries"))
    unchanged = make_transaction(at(2), "C1")
    added = make_transaction(at(2), "C2")
    removed = make_transaction(at(1), delivered=day(2))
    for delivery in ([unchanged, removed], [unchanged, added], [unchanged, added]):
        store.add(create_df(spark, "txn_feed", delivery), [day(2)])
    assert to_multiset(store.rolling()) == to_multiset([("T1", day(2), 2, 2)])


def test_operations_with_null_card_do_not_share_history(spark, tmp_path):
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path,
            txn_feed=[make_transaction(at(day_num, 9), None) for day_num in (1, 2, 3)],
        ),
    )
    features_df = scoring.build_operation_features(
        inputs.operations(), inputs.terminal_history()
    )
    assert (features_df.count(), features_df.select("features").distinct().count()) == (
        3,
        1,
    )


def test_amount_quantiles(spark, tables):
    exact_sql = f"""
    SELECT terminal_city, oper_result, list(amt ORDER BY amt) AS amounts FROM ({LOCATED_TRANSACTIONS_SQL})
    WHERE amt IS NOT NULL AND oper_result IN ('SUCCESS', 'REJECT') GROUP BY ALL
    """
    groups = {
        (row["terminal_city"], row["oper_result"]): row["amounts"]
        for row in run_sql(tables, exact_sql).to_pylist()
    }
    for city, result, count, *quantiles in estimates.approx_amount_quantiles(
        spark, tables
    ).collect():
        amounts = groups.pop((city, result))
        tolerance = 0.001 * count + 1
        assert count == len(amounts)
        for probability, amount in zip((0.5, 0.95, 0.99), quantiles):
            assert amount in amounts
            assert (
                bisect_left(amounts, amount) + 1 - tolerance
                <= probability * count
                <= bisect_right(amounts, amount) + tolerance
            )
    assert not groups


def test_heavy_hitters(spark, tables):
    exact_sql = """
    SELECT kind, item, count(*), sum(count(*)) OVER (PARTITION BY kind)::BIGINT
    FROM (SELECT card_num AS card, terminal FROM txn_feed WHERE oper_result = 'REJECT')
    UNPIVOT (item FOR kind IN (card, terminal)) GROUP BY kind, item
    """
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_reject_heavy_hitters(spark, tables).collect()
    }
    for kind, item, count, total in to_multiset(run_sql(tables, exact_sql)):
        if estimate := actual.pop((kind, item), None):
            assert count >= 0.004 * total and estimate == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.005 * total
    assert not actual


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    card_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id < 3000 THEN 'just enough' WHEN id < 5380 THEN 'too few' END"
    rejects_df = spark.range(400_000).selectExpr(
        f"coalesce({card_expr}, string(id)) AS card_num",
        "if(id < 10, 'T1', NULL) AS terminal",
        "'REJECT' AS oper_result",
    )
    actual = {
        row[:2]: row[2:] for row in find_reject_heavy_hitters(rejects_df).collect()
    }
    assert actual == {
        ("card", "third"): (pytest.approx(133_334, abs=200), 400_000),
        ("card", "just enough"): (pytest.approx(2000, abs=200), 400_000),
        ("terminal", "T1"): (10, 10),
    }


def test_fraud_scores_meet_auc_threshold_on_holdout_week(spark, medium_tables):
    scores_df = estimates.fraud_score_model(spark, medium_tables)
    holdout_sql = """
    SELECT trans_id, min(trans_date) FROM txn_feed
    WHERE trans_id IS NOT NULL AND trans_date >= (SELECT max(file_date) - 6 FROM txn_feed) GROUP BY trans_id
    """
    assert to_multiset(
        scores_df.where("score BETWEEN 0 AND 1").drop("score")
    ) == to_multiset(run_sql(medium_tables, holdout_sql))
    assert compute_roc_auc(scores_df, medium_tables) >= 0.9


def test_features_do_not_leak_future_data(spark, hot_spark, awkward_tables):
    cutoff_filter = "trans_date < TIMESTAMP_NTZ '2024-02-01'"
    inputs = Inputs(spark, awkward_tables)
    hot_key_inputs = Inputs(hot_spark, awkward_tables)
    with_future_df = scoring.build_operation_features(
        hot_key_inputs.operations(), hot_key_inputs.terminal_history()
    ).where(cutoff_filter)
    past_only_df = scoring.build_operation_features(
        inputs.operations().where(cutoff_filter), inputs.terminal_history()
    )
    rounded_features = F.transform(
        "features", lambda value: F.round(value, 6) + 0
    ).cast("string")
    assert to_multiset(
        with_future_df.withColumn("features", rounded_features)
    ) == to_multiset(past_only_df.withColumn("features", rounded_features))


def test_labels_after_cutoff_are_excluded_from_training(
    spark, tmp_path, awkward_tables
):
    inputs = Inputs(spark, awkward_tables)
    features_df = scoring.build_operation_features(
        inputs.operations(), inputs.terminal_history()
    )
    reviews = [(n, str(n % 9), at(31 + n // 9), n >= 9) for n in range(18)]
    result = scoring.train_and_score(
        features_df, create_df(spark, "fraud_reviews", reviews), day(32), str(tmp_path)
    )
    assert result.scores.select("score").distinct().collect() == [(0.0,)]
    assert result.reviewed > 0 and result.auc is None


def test_segment_inertia_is_no_worse_than_single_feature_binning(spark, tables):
    cards = estimates.card_segments(spark, tables).toPandas()
    profiles_sql = f"""
    SELECT card_num, count(*), avg((oper_result IS NOT DISTINCT FROM 'REJECT')::INT),
        avg((oper_type IS NOT DISTINCT FROM 'WITHDRAW')::INT), coalesce(avg(ln(1 + if(amt > 0, amt, NULL))), 0)
    FROM ({STAGED}) WHERE card_num IS NOT NULL GROUP BY card_num
    """
    assert to_multiset(
        cards.drop(columns="segment").itertuples(index=False)
    ) == to_multiset(run_sql(tables, profiles_sql))

    points = cards[["reject_share", "cash_share", "mean_log_amt"]].assign(
        uses=np.log(cards.operations)
    )
    points = (points - points.mean()) / points.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(cards.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (centroids.index[distances.argmin(axis=1)] == cards.segment).mean() >= 0.95
    assert set(cards.segment) <= set(range(6))
    for feature in points:
        assert compute_inertia(cards.segment) <= compute_inertia(
            (points[feature].rank(method="first") - 1) * 6 // len(points)
        )


@pytest.mark.parametrize(
    ("amounts", "segments"),
    [(["5"], [0]), (["5", "5"], [0, 0]), (["5", "5", "90"], [0, 0, 1])],
)
def test_cards_with_identical_features_share_a_segment(
    spark, tmp_path, amounts, segments
):
    feed = [
        make_transaction(at(1), f"C{i}", amt=amount) for i, amount in enumerate(amounts)
    ]
    cards = sorted(
        estimates.card_segments(spark, write_tables(tmp_path, txn_feed=feed)).collect()
    )
    assert [card.segment for card in cards] == segments


def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(
    spark, medium_tables
):
    forecasts = estimates.city_volume_forecast(spark, medium_tables).collect()
    daily_counts_sql = f"SELECT terminal_city, business_day, count(*) FROM ({LOCATED_TRANSACTIONS_SQL}) GROUP BY ALL"
    counts = {
        row[:2]: row[2] for row in to_multiset(run_sql(medium_tables, daily_counts_sql))
    }
    [(first_day, last_day)] = to_multiset(
        run_sql(medium_tables, "SELECT min(file_date), max(file_date) FROM txn_feed")
    )
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    cities = {city for city, date in counts if city is not None and date in days[:-7]}
    assert to_multiset(row[:3] for row in forecasts) == to_multiset(
        (c, date, counts.get((c, date), 0)) for c in cities for date in days[-7:]
    )

    def compute_weekday_mean(city, date):
        return np.mean(
            [
                counts.get((city, train_day), 0)
                for train_day in days[:-7]
                if train_day.weekday() == date.weekday()
            ]
        )

    total_abs_error = sum(abs(row.forecast - row.actual) for row in forecasts)
    assert total_abs_error <= 1.1 * sum(
        abs(compute_weekday_mean(*row[:2]) - row.actual) for row in forecasts
    )


def test_anomaly_scores_detect_fraud_without_labels(spark, medium_tables):
    assert (
        compute_roc_auc(
            estimates.operation_anomaly_scores(spark, medium_tables), medium_tables
        )
        >= 0.85
    )


def test_each_anomaly_type_increases_its_score_component(spark, tmp_path):
    feed = [
        make_transaction(at(day_num, 13), amt=f"{100 + day_num}")
        for day_num in range(1, 41)
    ]
    feed += [
        make_transaction(at(5, 3), amt="110", trans_id="time_surprise"),
        make_transaction(
            at(6, 13), terminal="far", amt="110", trans_id="place_surprise"
        ),
        make_transaction(at(7, 13), amt="9000", trans_id="amount_surprise"),
        ("all missing", *[None] * 6, day(1)),
    ]
    terminals = [
        ("T1", "POS", "Home", None, day(1)),
        ("far", "ATM", "Away", None, day(1)),
    ]
    tables_dir = write_tables(tmp_path, txn_feed=feed, terminal_feed=terminals)
    scores = (
        estimates.operation_anomaly_scores(spark, tables_dir)
        .toPandas()
        .set_index("trans_id")
    )
    components = ["time_surprise", "place_surprise", "amount_surprise"]
    assert len(scores) == len(feed) and scores.score["all missing"] == 0
    assert list(scores[components].idxmax()) == components
    assert set(scores.score.nlargest(3).index) == set(components)
