"""Test sketches against exact counts, and models against held-out data."""

import re
from collections.abc import Callable, Iterator
from datetime import date
from itertools import combinations
from math import ceil, floor
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_rows, connect_duckdb
from tests.odd_tables import generate_edge_case_tables
from tests.samples import append_parquet_files, make_dimensions, feed, make_df
from tillroll.plans.models import recommendations
from tillroll.plans.models.abuse import score_accounts
from tillroll.plans.models.forecast import category_sales_forecast, forecast_platform
from tillroll.plans.models.gaps import duration_imputation, resource_category_suggestion
from tillroll.plans.models.recommendations import recommend, resource_recommendations
from tillroll.plans.models.users import segment_users, user_churn_scores, user_segments
from tillroll.plans.sketches import audiences, distributions

EVENTS_CATALOG_JOIN = "usage_events LEFT JOIN resource_docs ON id = resource_id"
HISTORY_FILTER = "received_at < '2024-03-01'"
TWO_WEEK_FILTER = "received_at::DATE BETWEEN '2024-03-01' AND '2024-03-14'"


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def exact(tables) -> Iterator[Callable[[str], list[tuple]]]:
    with connect_duckdb(tables) as connection:
        yield lambda query: connection.sql(query).fetchall()


def by_key(rows, width: int = 2) -> dict[tuple, tuple]:
    rows_by_key = {tuple(row[:width]): tuple(row[width:]) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_close_counts(pairs) -> None:
    estimated, expected = np.array(list(pairs)).T
    errors = abs(estimated - expected)
    assert np.mean(errors <= 0.05 * expected + 2) >= 0.95
    assert all(errors <= 0.15 * expected + 5) and all(estimated >= 1)


def test_resource_audiences(spark, tables, exact):
    result = by_key(audiences.approx_resource_audience(spark, tables).collect())
    expected = by_key(
        exact(
            """SELECT resource_id, left(event_time, 7) AS m, count(*), count(DISTINCT user_id)
            FROM usage_events WHERE (resource_id || user_id || event_time) IS NOT NULL
            GROUP BY resource_id, ROLLUP (m)"""
        )
    )
    assert {k: row[0] for k, row in result.items()} == {
        k: row[0] for k, row in expected.items()
    }
    assert_close_counts((result[key][1], expected[key][1]) for key in expected)


def test_rolling_active_users(spark, tables, exact):
    result = by_key(audiences.approx_rolling_active_users(spark, tables).collect())
    expected = by_key(
        exact("""WITH seen AS (SELECT received_at::DATE AS d, country_code AS c, user_id
                FROM usage_events WHERE user_id IS NOT NULL)
            SELECT a.d, a.c, count(DISTINCT user_id) FILTER (a.d = b.d),
                count(DISTINCT user_id) FILTER (a.d - b.d < 7), count(DISTINCT user_id)
            FROM (SELECT DISTINCT d, c FROM seen) a
            JOIN seen b ON a.c IS NOT DISTINCT FROM b.c AND a.d - b.d BETWEEN 0 AND 29
            GROUP BY ALL""")
    )
    assert result.keys() == expected.keys()
    for window_idx in range(3):
        assert_close_counts(
            (result[key][window_idx], expected[key][window_idx]) for key in expected
        )


def test_category_overlap(spark, tables, exact):
    result = by_key(audiences.approx_category_overlap(spark, tables).collect())
    user_lists = exact(f"""SELECT category_id, list(user_id) FROM {EVENTS_CATALOG_JOIN}
        WHERE (category_id || user_id) IS NOT NULL GROUP BY ALL""")
    users = {category: set(ids) for category, ids in user_lists}
    assert result.keys() == set(combinations(sorted(users), 2))
    assert_close_counts(
        (row[0], len(users[a] | users[b])) for (a, b), row in result.items()
    )
    for (a, b), (union_size, overlap) in result.items():
        assert (
            abs(overlap - len(users[a] & users[b]))
            <= 0.1 * len(users[a] | users[b]) + 5
        )
        assert 0 <= overlap <= union_size


def test_duration_quantiles(spark, tables, exact):
    result = by_key(distributions.approx_duration_quantiles(spark, tables).collect())
    expected = by_key(
        exact(
            f"""SELECT left(event_time, 7), category_id, list(duration ORDER BY duration)
            FROM {EVENTS_CATALOG_JOIN} WHERE duration >= 0 AND event_time IS NOT NULL GROUP BY ALL"""
        )
    )
    assert result.keys() == expected.keys()
    for key, (count, max_duration, *quantiles) in result.items():
        (durations,) = expected[key]
        assert (count, max_duration) == (len(durations), durations[-1])
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = floor((q - 0.005) * count)
            max_rank = ceil((q + 0.005) * count)
            assert value in durations[max(min_rank - 1, 0) : max_rank]


def test_heavy_sellers(spark, tables, exact):
    result = by_key(distributions.approx_heavy_sellers(spark, tables).collect())
    expected = by_key(
        exact(
            """SELECT left(event_time, 7) AS m, resource_id, sum(count(*)) OVER (PARTITION BY m),
                count(*)
            FROM usage_events WHERE (m || resource_id) IS NOT NULL GROUP BY 1, 2"""
        )
    )
    assert {
        key for key, (total, sales) in expected.items() if sales * 100 >= total
    } <= result.keys()
    for key, (total, estimated) in result.items():
        assert total == expected[key][0] <= 200 * expected[key][1]
        assert abs(estimated - expected[key][1]) * 200 <= total


def test_forecast_beats_daily_mean_baseline(spark, tables, exact):
    rows = category_sales_forecast(spark, tables).collect()
    daily_counts = exact(
        f"SELECT category_id, received_at::DATE, count(*) FROM {EVENTS_CATALOG_JOIN} GROUP BY ALL"
    )
    sales = {(category, day): count for category, day, count in daily_counts}
    baseline_error, forecast_error = sum(
        abs(np.array(row[2:]) - sales.get(row[:2], 0)) for row in rows
    )
    assert {row.forecast_date for row in rows} == {
        date(2024, 3, day) for day in range(1, 15)
    }
    assert forecast_error <= 0.9 * baseline_error


def test_forecast_preserves_weekly_seasonality_and_ignores_outlier():
    week = [100, 100, 100, 100, 100, 200, 300]
    history = {day: week[day % 7] for day in range(-70, 0)} | {-7: 5_000}
    assert forecast_platform(history, 7) == pytest.approx(week, rel=0.05)


def test_churn_scores_rank_churned_users_higher(spark, tables, exact):
    rows = user_churn_scores(spark, tables).collect()
    history = exact(
        f"""SELECT user_id, count(*), DATE '2024-03-01' - max(received_at)::DATE
        FROM usage_events WHERE {HISTORY_FILTER} AND user_id IS NOT NULL GROUP BY ALL"""
    )
    assert sorted(row[:3] for row in rows) == sorted(history)
    retained = {
        user
        for (user,) in exact(
            f"SELECT user_id FROM usage_events WHERE {TWO_WEEK_FILTER}"
        )
    }
    churned = np.array([row.user_id not in retained for row in rows])
    ranks = pd.Series([row.churn_score for row in rows]).rank()
    roc_auc = (ranks[churned].mean() - (churned.sum() + 1) / 2) / (~churned).sum()
    assert roc_auc >= 0.75


def test_segments_are_compact(spark, tables):
    rows = np.array(user_segments(spark, tables).drop("user_id").collect())
    points, labels = np.log1p(rows[:, :3]), rows[:, 3].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()


def test_segmentation_with_fewer_distinct_points_than_clusters(spark):
    events = feed(spark, *[{"user_id": user} for user in "abcc"])
    segments = {row.user_id: row.segment for row in segment_users(events).collect()}
    assert segments["a"] == segments["b"] != segments["c"]


def test_recommendation_hit_rate_beats_popularity_baseline(spark, tables, exact):
    purchases_sql = "usage_events WHERE (user_id || resource_id) IS NOT NULL"
    query_template = (
        f"SELECT user_id, list(resource_id) FROM {purchases_sql} AND {{}} GROUP BY ALL"
    )
    history = {
        user: set(ids) for user, ids in exact(query_template.format(HISTORY_FILTER))
    }
    held_out = {
        user: set(ids)
        for user, ids in exact(query_template.format(f"NOT {HISTORY_FILTER}"))
    }
    popular = exact(
        f"""SELECT resource_id FROM {purchases_sql} AND {HISTORY_FILTER} GROUP BY ALL
        ORDER BY count(DISTINCT user_id) DESC, 1"""
    )
    recs = {user: set() for user in history}
    for row in resource_recommendations(spark, tables).collect():
        recs[row.user_id].add(row.resource_id)
    hits = baseline_hits = 0
    for user, owned in history.items():
        assert len(recs[user] - owned) == len(recs[user]) == 10
        best_sellers = [
            key for (key,) in popular[: len(owned) + 10] if key not in owned
        ][:10]
        hits += bool(held_out.get(user, set()) & recs[user])
        baseline_hits += bool(held_out.get(user, set()) & set(best_sellers))
    assert hits > baseline_hits


def test_long_tail_buyers_get_long_tail_recommendations(spark):
    """Each of the 5,000 popular resources has more buyers than any long-tail resource."""
    popular = [
        (f"u{(n + 7 * i) % 50}", f"common{n}") for n in range(5000) for i in range(6)
    ]
    long_tail = [
        (f"fan{n}", f"rare{(n + i) % 600}") for n in range(600) for i in range(5)
    ]
    recs = recommend(
        make_df(spark, "user_id string, resource_id string", popular + long_tail)
    )
    fan_recs = recs.where("user_id LIKE 'fan%'").select("resource_id").collect()
    assert sum(key.startswith("rare") for (key,) in fan_recs) > 0.5 * len(fan_recs)


def test_recommends_all_unowned_resources_when_fewer_than_ten(spark):
    owned = {"some": "a", "most": "ab", "all": "abc"}
    events = [
        {"user_id": user, "resource_id": key} for user in owned for key in owned[user]
    ]
    assert_rows(
        recommend(feed(spark, *events)).drop("score"),
        [("some", 1, "b"), ("some", 2, "c"), ("most", 1, "c")],
    )


def test_recommend_does_not_broadcast_users_resources_or_purchases(spark):
    purchases = [(f"u{n}", f"r{(n + i) % 30}") for n in range(40) for i in range(3)]
    with patch.object(
        recommendations, "materialize", wraps=recommendations.materialize
    ) as spy:
        recs = recommend(
            make_df(spark, "user_id string, resource_id string", purchases)
        )
    dfs = [recs, *(call.args[0] for call in spy.call_args_list)]
    plans = "".join(df._jdf.queryExecution().sparkPlan().toString() for df in dfs)
    assert not re.findall(r"BroadcastHashJoin.*(?:user_id|resource_id|place)#", plans)
    assert recs.count() == 400


def test_category_suggestions_beat_majority_class_baseline(spark, tables, exact):
    rows = resource_category_suggestion(spark, tables).collect()
    labels = dict(exact("SELECT id, category_id FROM resource_docs"))
    held_out = [row for row in rows if row.held_out]
    baseline = (
        pd.Series([labels[row.id] for row in held_out])
        .value_counts(normalize=True)
        .max()
    )
    accuracy = np.mean(
        [labels[row.id] == row.suggested_category_id for row in held_out]
    )
    assert accuracy >= baseline + 0.2
    assert all(0 <= row.confidence <= 1 and row.suggested_category_id for row in rows)


def test_duration_imputation_beats_median_baseline(spark, tables, exact):
    rows = duration_imputation(spark, tables).collect()
    durations = dict(exact("SELECT delivery_id, duration FROM usage_events"))
    missing = sorted(key for key, duration in durations.items() if duration is None)
    assert sorted(row.delivery_id for row in rows if not row.held_out) == missing
    pairs = [
        (row.estimated_seconds, durations[row.delivery_id])
        for row in rows
        if row.held_out
    ]
    estimated, measured = np.log(pairs).T
    assert (
        abs(estimated - measured).mean()
        <= 0.8 * abs(np.median(measured) - measured).mean()
    )


@pytest.mark.parametrize(
    "model", [category_sales_forecast, user_churn_scores, resource_recommendations]
)
def test_no_data_leakage_from_rows_after_cutoff(spark, tmp_path, model):
    rows = generate_edge_case_tables()
    full_result = model(spark, append_parquet_files(tmp_path / "all", **rows))
    rows["usage_events"] = [
        row for row in rows["usage_events"] if row["received_at"].month < 3
    ]
    assert_rows(
        full_result,
        model(spark, append_parquet_files(tmp_path / "past", **rows)).collect(),
    )


def test_abuse_score_flags_bursts_of_short_events_but_not_retries(spark):
    events = feed(
        spark,
        *[{"user_id": "burst", "duration": 2}] * 30,
        *[{"user_id": "retries", "duration": 2, "event_id": "same"}] * 30,
        *[{"user_id": "keen", "resource_id": f"r{i}"} for i in range(30)],
    )
    users = [{"email": user, "id": user} for user in ("burst", "retries", "keen")]
    scored = score_accounts(
        events, make_dimensions(spark)[0], make_df(spark, "user_profiles", users)
    )
    accounts = {row.user_id: row for row in scored.collect()}
    assert (
        accounts["burst"].abuse_score > 0.9
        and "short_use_bursts" in accounts["burst"].reasons
    )
    assert accounts["retries"].abuse_score < 0.1 and accounts["keen"].abuse_score < 0.1
