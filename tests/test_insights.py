"""Timeline, cart, interaction, health and category jobs on small shops whose answers are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from splitscope.operators import carts, experiment, quality, segments, starts, validity
from splitscope.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 5, 1, 12)


def at(days, hours=0):
    return DAY + dt.timedelta(days=days, hours=hours)


@pytest.fixture(scope="module")
def table(spark):
    def build(name, rows, **columns):
        """Rows with the given fields; the schema's other columns are NULL."""
        fields = columns["fields"]
        full = [tuple(dict(zip(fields, row)).get(f.name) for f in SCHEMAS[name].fields) for row in rows]
        return spark.createDataFrame(full, SCHEMAS[name])
    return build


@pytest.fixture(scope="module")
def shop(table):
    """Users 1-3 are in control, 4-6 in treatment from day 0 on; user 3 is assigned twice and user 6 later."""
    users = table("users", [(u,) for u in range(1, 7)], fields=["user_id"])
    groups = table("experiment_groups", [(1, "control"), (2, "treatment"), (4, "control")], fields=["group_id", "group_name"])
    rows = [(1, 1, at(0)), (2, 1, at(0)), (3, 1, at(3)), (3, 4, at(1)), (4, 2, at(0)), (5, 2, at(0)), (6, 2, at(4)), (99, 2, at(0)), (1, 9, at(0)),
            (2, None, at(0)), (None, 1, at(0))]
    assignments = table("user_assignments", [(i, u, g, "exp", t) for i, (u, g, t) in enumerate(rows)],
                        fields=["assignment_id", "user_id", "group_id", "experiment_name", "assigned_at"])
    orders = [(1, 1, 7, at(0, -1), "5.00"), (2, 1, 7, at(0, 1), "10.00"), (2, 1, 7, at(0, 1), "10.00"), (3, 3, 8, at(2), "20.00"),
              (4, 4, 8, at(-9), "40.00"), (5, 4, 7, at(2, 3), "30.00"), (6, 5, None, at(-1), None), (7, None, 7, at(1), "9.00"), (8, 6, 7, at(4), "1.50")]
    transactions = table("shop_transactions", [(i, u, p, t, a and Decimal(a)) for i, u, p, t, a in orders],
                         fields=["transaction_id", "user_id", "product_id", "transaction_date", "total_amount"])
    return users, groups, assignments, transactions


def test_timeline_counts_members_and_first_orders_after_the_start(shop):
    users, groups, assignments, transactions = shop
    rows = starts.experiment_timeline(starts.member_starts(assignments, users, groups), transactions).orderBy("day").collect()
    assert [((r.day - DAY.date()).days, r.control_users, r.treatment_users, r.control_buyers, r.treatment_buyers) for r in rows] == [
        (0, 2, 2, 1, 0), (1, 3, 2, 1, 0), (2, 3, 2, 2, 1), (4, 3, 3, 2, 2)]
    assert rows[-1].z_statistic == 0 and rows[-1].p_value == 1 and not rows[-1].significant


def test_prior_spending_is_taken_out(table, shop):
    users, groups, _, _ = shop
    assigned = table("user_assignments", [(u, u, 1 if u < 4 else 2, "exp", at(0)) for u in range(1, 7)],
                     fields=["assignment_id", "user_id", "group_id", "experiment_name", "assigned_at"])
    members = starts.member_starts(assigned, users, groups)
    fields = ["transaction_id", "user_id", "transaction_date", "total_amount"]
    before = [(u, u, at(0, -1), Decimal(10 * u)) for u in range(1, 7)]
    after = [(10 + u, u, at(0, 1), Decimal(20 * u + 3)) for u in range(1, 7)]
    exact = starts.prior_adjusted_revenue_test(members, table("shop_transactions", before + after, fields=fields)).first()
    assert exact.theta == pytest.approx(2) and exact.variance_reduction == pytest.approx(1)
    assert exact.control_adjusted_revenue == pytest.approx(exact.treatment_adjusted_revenue) == pytest.approx(73)
    assert (exact.t_statistic, exact.p_value, exact.significant) == (0, 1, False)
    plain = starts.prior_adjusted_revenue_test(members, table("shop_transactions", after, fields=fields)).first()
    assert (plain.theta, plain.variance_reduction) == (0, 0)
    assert (plain.control_adjusted_revenue, plain.treatment_adjusted_revenue) == (43, 103)
    assert plain.t_statistic == pytest.approx(60 / (2 * 400 / 3) ** 0.5)


def test_time_to_first_purchase_counts_the_watched_time(shop):
    users, groups, assignments, transactions = shop
    rows = starts.time_to_first_purchase(assignments, users, groups, transactions, at(4, -1)).collect()
    got = {(r.group_name, r.day): (r.at_risk, r.buyers, round(r.bought_percentage, 6)) for r in rows}
    # Control: waits of 0 (bought), 1 (bought) and 3 days; treatment: 2 (bought) and 3 days, user 6 starts too late.
    assert got == {("control", 0): (3, 1, 33.333333), ("control", 1): (2, 1, 66.666667), ("treatment", 2): (2, 1, 50)}


def test_last_cart_event_decides(spark, table):
    members = spark.createDataFrame([("exp", 1, "control"), ("exp", 2, "treatment"), ("exp", 3, "treatment")],
                                    "experiment_name string, user_id long, group_name string")
    products = table("products", [(1, Decimal("5.00")), (2, Decimal("7.50")), (3, None)], fields=["product_id", "price"])
    events = [(1, 1, "a", 1, "add_to_cart", 0), (2, 1, "a", 2, "add_to_cart", 0), (3, 1, "a", 2, "remove_from_cart", 0), (4, 1, "b", 1, "add_to_cart", 0),
              (5, 1, "b", None, "purchase", -5), (6, 2, "c", 3, "add_to_cart", 0), (7, 2, "c", 9, "add_to_cart", 0), (8, 2, "d", 1, "remove_from_cart", 0),
              (9, 3, "e", None, "add_to_cart", 0), (10, 2, "f", 1, "add_to_cart", 2), (11, 2, "f", 1, "remove_from_cart", 1), (1, 1, "a", 1, "add_to_cart", 0),
              (12, 3, None, 1, "add_to_cart", 0), (13, None, "a", 1, "add_to_cart", 0)]
    stream = table("site_events", [(i, u, s, p, e, at(0, h)) for i, u, s, p, e, h in events],
                   fields=["event_id", "user_id", "session_id", "product_id", "event_type", "event_timestamp"])
    got = {r.group_name: tuple(r)[2:] for r in carts.cart_abandonment(members, stream, products).collect()}
    assert got == {"control": (2, 1, 50.0, Decimal("5.00")), "treatment": (2, 2, 100.0, Decimal("5.00"))}


def test_health_check_names_each_unusable_row(shop):
    users, groups, assignments, _ = shop
    checked = validity.checked_assignments(assignments, users, groups)
    reasons = {(r.user_id, r.group_id): r.reason for r in checked.where("reason IS NOT NULL").collect()}
    assert reasons == {(99, 2): "unknown user", (1, 9): "unknown group", (2, None): "no group", (None, 1): "no user"}
    row = validity.experiment_health_check(checked, 0.25).first()
    assert (row.assignment_rows, row.unusable_rows, row.mixed_users, row.control_users, row.treatment_users) == (11, 4, 1, 4, 3)
    assert row.chi_square == pytest.approx((3 - 1.75) ** 2 / (7 * 0.25 * 0.75)) and not row.split_mismatch
    with pytest.raises(ValueError):
        validity.experiment_health_check(checked, 1)


def test_interactions_compare_effects_between_the_other_experiments_arms(spark):
    rows, user = [], 0
    for (a, b), (n, buyers) in {("control", "control"): (10, 2), ("treatment", "control"): (10, 5), ("control", "treatment"): (5, 1),
                                ("treatment", "treatment"): (5, 5)}.items():
        for k in range(n):
            user += 1
            rows += [("a", user, a, int(k < buyers)), ("b", user, b, int(k < buyers))]
    rows += [("a", 999, "control", 0), ("c", 1, "control", 1)]  # no partner experiment, and a pair with empty cells
    metrics = spark.createDataFrame(rows, "experiment_name string, user_id long, group_name string, converted int")
    (got,) = validity.experiment_interactions(metrics).collect()
    se = (0.16 / 10 + 0.25 / 10 + 0.16 / 5) ** 0.5
    assert (got.experiment_a, got.experiment_b, got.shared_users) == ("a", "b", 30)
    assert (got.effect_in_control, got.effect_in_treatment, got.z_statistic) == pytest.approx((0.3, 0.8, 0.5 / se))


def test_category_differences_add_up_to_the_revenue_test(table, shop):
    users, groups, assignments, transactions = shop
    products = table("products", [(7, "toys"), (8, None)], fields=["product_id", "category"])
    metrics = experiment.user_metrics(users, assignments, groups, transactions)
    got = {r.category: r for r in segments.revenue_lift_by_category(metrics, transactions, products).collect()}
    # User 3 is in two control groups and counts twice, as in the user table.
    assert (got["toys"].control_revenue_per_user, got[None].control_revenue_per_user) == (15 / 4, 40 / 4)
    assert (got["toys"].treatment_revenue_per_user, got[None].treatment_revenue_per_user) == (31.5 / 3, 40 / 3)
    whole = experiment.revenue_welch_test(metrics).first()
    assert sum(r.difference for r in got.values()) == pytest.approx(whole.treatment_avg_revenue - whole.control_avg_revenue)


def test_orders_and_purchase_events_are_matched_with_nulls(table):
    orders = table("shop_transactions", [(1, 1, 7, at(0)), (1, 1, 7, at(0)), (2, None, 7, at(1)), (3, 2, None, at(2)), (4, 2, 8, at(2))],
                   fields=["transaction_id", "user_id", "product_id", "transaction_date"])
    events = table("site_events", [(1, 1, 7, at(0), "purchase"), (2, None, 7, at(1), "purchase"), (3, 2, 9, at(2), "purchase"), (4, 2, 8, at(2), "view"),
                                   (5, 2, None, at(2), "purchase"), (6, 2, None, at(2), "purchase")],
                   fields=["event_id", "user_id", "product_id", "event_timestamp", "event_type"])
    got = {(r.user_id, r.product_id): (r.orders, r.purchase_events) for r in quality.purchase_reconciliation(orders, events).collect()}
    assert got == {(2, 8): (1, 0), (2, 9): (0, 1), (2, None): (1, 2)}


@pytest.mark.parametrize("sizes", [(3, 2), (7, 11), (49, 3)])
def test_equal_revenues_have_no_effect(spark, sizes):
    rows = [("exp", u, g, Decimal("0.10"), 1) for g, n in zip(("control", "treatment"), sizes) for u in range(n)]
    metrics = spark.createDataFrame(rows, "experiment_name string, user_id long, group_name string, total_revenue decimal(20,2), converted int")
    row = experiment.revenue_welch_test(metrics).first()
    assert (row.t_statistic, row.df, row.p_value, row.statistically_significant, row.lift_percentage) == (0, None, 1, False, 0)
    assert experiment.experiment_report(metrics).first().revenue_p_value == 1
