"""Tests for royalties, payouts and refunds against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.compare import assert_rows
from tests.samples import (
    NOON,
    RESOURCES,
    make_requests,
    make_dimensions,
    feed,
    make_df,
    make_event_on,
    requests,
)
from tillroll.plans.catalog.categories import build_rate_periods
from tillroll.plans.catalog.history import resource_states
from tillroll.plans.revenue.payouts import (
    compute_payouts,
    provider_payouts,
    revenue_by_usage_time,
    revenue_splits,
)
from tillroll.plans.revenue.refunds import match_refunds
from tillroll.plans.revenue.royalties import (
    STATEMENTS,
    historical_royalties,
    late_adjustments,
    royalties_monthly,
    royalty_terms,
    settle,
    statements,
)


def test_statements_use_only_latest_delivery_per_event(spark):
    events_df = feed(
        spark,
        {"event_id": "a", "item_price": "99"},
        {"event_id": "a", "item_price": "8.0001"},
        {"item_price": "-2"},
        {"item_price": "free"},
        {"resource_id": "gone"},
    )
    assert_rows(
        statements(events_df, royalty_terms(*make_dimensions(spark))).drop(
            "report_month"
        ),
        [("ink", 3, 1, Decimal("6.0001"), Decimal("0.7500125")), (None, 1, 1, 10, 0)],
    )


def test_settle_with_run_date_overwrites_only_previous_month(spark, out):
    terms = royalty_terms(*make_dimensions(spark))
    events = [make_event_on("2023-12-31"), make_event_on("2024-01-01")]
    settle(feed(spark, *events), terms, out)
    settle(feed(spark, *events * 2), terms, out, run_date=date(2024, 1, 1))
    published_df = STATEMENTS.read(spark, out).select("report_month", "purchases")
    assert_rows(published_df, [("2023-12", 2), ("2024-01", 1)])


def test_event_moved_to_another_month_is_not_paid_twice(spark, out):
    terms = royalty_terms(*make_dimensions(spark))
    versions = [
        make_event_on("2024-01-31", event_id="a"),
        make_event_on("2024-02-01", event_id="a"),
    ]
    settle(feed(spark, versions[0]), terms, out)
    settle(feed(spark, *versions), terms, out)
    assert_rows(STATEMENTS.read(spark, out).select("report_month"), [("2024-02",)])


def test_rate_stays_effective_when_fetch_omits_category(spark):
    format_body = '{{"content": [{{"id": "CAT.01", "percent": {}}}]}}'.format
    responses = make_requests(format_body(0.1), '{"content": []}', format_body(0.5))
    rates_df = build_rate_periods(make_df(spark, "category_responses", responses))
    sales = [
        {"received_at": NOON + timedelta(minutes=n), "event_time": str(n)}
        for n in range(4)
    ]
    states_df = resource_states(
        make_df(spark, "resource_docs", RESOURCES), requests(spark)
    )
    royalties_df = historical_royalties(feed(spark, *sales), states_df, rates_df).drop(
        "provider_id"
    )
    assert_rows(royalties_df, [("0", 1, 0), ("1", 1, 1), ("2", 1, 1), ("3", 1, 5)])


def test_correction_received_at_month_close_is_late_adjustment(spark):
    correction = {
        "event_id": "e1",
        "resource_id": "song",
        "received_at": datetime(2024, 2, 1),
    }
    adjustments_df = late_adjustments(
        feed(spark, {}, correction), royalty_terms(*make_dimensions(spark))
    )
    assert_rows(
        adjustments_df.drop("report_month"),
        [("ink", 1.25, 0, -1.25), ("tone", 0, 5, 5)],
    )


def test_payouts_carry_forward_small_negative_and_subcent_balances_and_hold_invalid_rows(
    spark,
):
    ledger = [
        ("2024-01", "0", "24.99999999", "0", "24.99999999"),
        ("2024-02", "24.99999999", "0.00000002", "25", "0.00000001"),
        ("2024-04", "0.00000001", "-10", "0", "-9.99999999"),
        ("2024-05", "-9.99999999", "40.019", "30.01", "0.00900001"),
    ]
    expected = [(month, "ink", *map(Decimal, amounts), 0) for month, *amounts in ledger]
    royalties = [
        (month, provider, royalty)
        for month, provider, _, royalty, *_ in reversed(expected)
    ]
    royalties += [("2024-13", "ink", Decimal(99)), ("2024-01", None, Decimal(99))]
    expected += [
        (month, provider, 0, 99, 0, 0, 99) for month, provider, _ in royalties[-2:]
    ]
    schema = "report_month string, provider_id string, royalty decimal(38,8)"
    assert_rows(compute_payouts(make_df(spark, schema, royalties)), expected)


def test_revenue_is_allocated_by_pooled_and_per_user_usage_time(spark):
    events_df = feed(
        spark,
        {"user_id": "reader", "duration": 10},
        {"user_id": "both", "duration": 10},
        {"user_id": "both", "duration": 30, "resource_id": "song"},
    )
    assert_rows(
        revenue_splits(events_df, make_dimensions(spark)[0]).drop("report_month"),
        [("ink", 20, 20, 15.0, 12.0), ("tone", 30, 10, 15.0, 18.0)],
    )


def test_unallocatable_revenue_stays_with_selling_provider(spark):
    unknown_user = {"user_id": None, "duration": 75, "resource_id": "song"}
    events_df = feed(spark, {}, {"duration": 0, "item_price": "7"}, unknown_user)
    assert_rows(
        revenue_splits(events_df, make_dimensions(spark)[0]).drop("report_month"),
        [("ink", 25, 17, 17.0, 12.0), ("tone", 75, 10, 10.0, 15.0)],
    )


def test_payouts_and_splits_reconcile_with_statements(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    revenue, royalty = (
        royalties_monthly(spark, tables).groupBy().sum("revenue", "royalty").first()
    )
    splits = revenue_by_usage_time(spark, tables).groupBy()
    sold, *allocated = splits.sum(
        "sold_revenue", "per_user_revenue", "pooled_revenue"
    ).first()
    assert sold == revenue and allocated == pytest.approx([float(revenue)] * 2)
    payouts = provider_payouts(spark, tables).collect()
    closing_balance = sum(row.carried_forward - row.brought_forward for row in payouts)
    assert sum(row.paid + row.held for row in payouts) + closing_balance == royalty


def test_refunds_accumulate_per_purchase(spark):
    prices = ["10", "-4", "-6", "-10"]
    events = [
        make_event_on(f"2024-01-0{n}", item_price=p) for n, p in enumerate(prices, 1)
    ]
    refunds_df = match_refunds(
        feed(spark, *events, {"event_time": "soon", "item_price": "-1"})
    )
    assert_rows(
        refunds_df.select("delivery_id", "refunded_so_far", "status"),
        [(2, 4, "partial"), (3, 10, "full"), (4, 20, "excess"), (5, None, "undated")],
    )


def test_refund_is_matched_to_latest_preceding_purchase(spark):
    prices = ["-10", "10", "-10", "4", "-3", "-10"]
    events_df = feed(
        spark,
        *[
            make_event_on(f"2024-01-0{n}", item_price=p)
            for n, p in enumerate(prices, 1)
        ],
    )
    assert_rows(
        match_refunds(events_df).select(
            "delivery_id", "purchase_delivery_id", "status"
        ),
        [(1, None, "unmatched"), (3, 2, "full"), (5, 4, "partial"), (6, 4, "excess")],
    )
