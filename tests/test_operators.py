"""Operator semantics on small rows built in the test, odd rows included."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators.current import latest_per_key
from tillroll.operators.pnl import derive_pnl, estimate_traffic
from tillroll.operators.promotions import join_promotions, resolve_promotion_conflicts
from tillroll.operators.sampling import jitter_measures, sample_fault_targets
from tillroll.operators.series import asof_index_join, clean_observations

D = dt.date
PROMO_DDL = ("promo_id bigint, department_id bigint, discount_pct decimal(18,4), "
             "start_date date, end_date date, lift_factor decimal(18,4)")


def test_latest_delivery_wins_and_ties_are_one_row(spark):
    t1, t2 = dt.datetime(2024, 1, 2, 6), dt.datetime(2024, 1, 9, 6)
    rows = [(D(2024, 1, 1), 1, 7, Decimal("10.00"), t1),
            (D(2024, 1, 1), 1, 7, Decimal("12.00"), t2),
            (D(2024, 1, 1), 1, 7, Decimal("12.00"), t2),
            (D(2024, 1, 1), 1, 8, None, t1)]
    df = spark.createDataFrame(rows, "date_key date, store_id bigint, department_id bigint, "
                                     "gross_sales decimal(18,2), loaded_at timestamp_ntz")
    out = {(r.department_id): (r.gross_sales, r.loaded_at)
           for r in latest_per_key(df, ["date_key", "store_id", "department_id"]).collect()}
    assert out == {7: (Decimal("12.00"), t2), 8: (None, t1)}


def test_first_live_promotion_never_multiplies_rows(spark):
    promos = spark.createDataFrame([
        (5, 7, Decimal("0.2000"), D(2024, 3, 1), D(2024, 3, 10), Decimal("1.2")),
        (3, 7, Decimal("0.1000"), D(2024, 3, 5), D(2024, 3, 6), Decimal("1.1")),
        (2, 7, None, D(2024, 3, 1), D(2024, 3, 31), Decimal("1.0")),          # no discount
        (1, 7, Decimal("0.5000"), D(2024, 3, 9), D(2024, 3, 2), Decimal("1.0")),  # end first
    ], PROMO_DDL)
    facts = spark.createDataFrame(
        [(D(2024, 3, d), s, 7) for d in (1, 5, 6, 20) for s in (1, 2)] + [(D(2024, 3, 5), 1, 7)],
        "date_key date, store_id bigint, department_id bigint")
    out = join_promotions(facts, promos).collect()
    assert len(out) == 9
    by_day = {(r.date_key.day, r.promo_id, r.promo_flag, r.discount_pct) for r in out}
    assert by_day == {(1, 5, True, Decimal("0.2000")), (5, 3, True, Decimal("0.1000")),
                      (6, 3, True, Decimal("0.1000")), (20, None, False, Decimal("0.0000"))}


def test_pnl_chain_example(spark):
    rows = spark.createDataFrame(
        [(Decimal("1000.00"), Decimal("0.2000"), True, Decimal("0.4800")),
         (Decimal("0.00"), Decimal("0.2000"), True, Decimal("0.4800")),
         (Decimal("10.05"), Decimal("0.5000"), False, Decimal("0.3000"))],
        "gross_sales decimal(18,2), discount_pct decimal(18,4), promo_flag boolean, "
        "base_margin_pct decimal(18,4)")
    out = [(r.discount_amount, r.net_sales, r.cogs, r.gross_margin, r.gross_margin_pct,
            r.discount_rate) for r in derive_pnl(rows).collect()]
    assert out[0] == (Decimal("200.00"), Decimal("800.00"), Decimal("416.00"),
                      Decimal("384.00"), Decimal("0.4800"), Decimal("0.2000"))
    assert out[1] == (Decimal("0.00"),) * 4 + (Decimal("0.0000"),) * 2
    # 10.05 x 0.70 = 7.035 rounds half away from zero to 7.04
    assert out[2][2] == Decimal("7.04")


def test_traffic_example_and_zero_net(spark):
    rows = spark.createDataFrame(
        [(Decimal("800.00"), 40.0, Decimal("3.2000")), (Decimal("0.00"), 40.0, Decimal("0.1000"))],
        "net_sales decimal(18,2), ticket_base double, items decimal(18,4)")
    out = [(r.transactions, r.units_sold, r.avg_ticket)
           for r in estimate_traffic(rows).collect()]
    assert out == [(20, 64, Decimal("40.00")), (1, 1, Decimal("0.00"))]


def _greedy(cands, quota=None):
    """Plain-Python greedy acceptance, the statement of the rule itself."""
    accepted = []
    months = sorted({(s.year, s.month) for _, _, s, _ in cands})
    for month in months:
        todo = sorted(c for c in cands if (c[2].year, c[2].month) == month)
        taken, tried = [], 0
        for pid, dept, start, end in todo:
            if quota is not None and (len(taken) >= quota or tried >= 8 * quota):
                break
            tried += 1
            if all(d != dept or e < start or s > end for _, d, s, e in taken):
                taken.append((pid, dept, start, end))
        accepted += taken
    return [(i + 1, *c) for i, c in enumerate(accepted)]


def test_conflict_resolution_example(spark):
    promos = spark.createDataFrame([
        (1, 4, Decimal("0.1"), D(2024, 5, 1), D(2024, 5, 5), Decimal("1")),
        (2, 4, Decimal("0.1"), D(2024, 5, 5), D(2024, 5, 9), Decimal("1")),
        (3, 4, Decimal("0.1"), D(2024, 5, 9), D(2024, 5, 12), Decimal("1"))], PROMO_DDL)
    out = resolve_promotion_conflicts(promos, "2023-01-01", "2025-12-31").orderBy("new_id")
    assert [(r.new_id, r.promo_id) for r in out.collect()] == [(1, 1), (2, 3)]


def test_conflict_resolution_matches_brute_force(spark):
    rng = random.Random(7)
    raw = []
    for pid in range(1, 400):
        start = D(2024, 1, 1) + dt.timedelta(days=rng.randrange(0, 120))
        raw.append((pid, rng.randrange(1, 4), Decimal("0.1"), start,
                    start + dt.timedelta(days=rng.randrange(-2, 15)), Decimal("1")))
    promos = spark.createDataFrame(raw, PROMO_DDL)
    cands = []
    for pid, dept, _, start, end, _ in raw:
        if start <= end:
            month_end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1) \
                - dt.timedelta(days=1)
            cands.append((pid, dept, start, min(end, month_end)))
    for quota in (None, 3):
        got = resolve_promotion_conflicts(promos, "2023-01-01", "2025-12-31", quota)
        rows = sorted(tuple(r) for r in got.collect())
        assert rows == _greedy(cands, quota)


def test_asof_takes_latest_observation_on_or_before(spark):
    obs = spark.createDataFrame([
        ("X", dt.datetime(2024, 1, 1), 1.0, "feed"),
        ("X", dt.datetime(2024, 2, 1, 5), 2.0, "feed"),
        ("X", dt.datetime(2024, 2, 1), 9.0, "manual"),
        ("X", dt.datetime(2024, 3, 1), float("nan"), "feed"),
        ("Y", dt.datetime(2024, 2, 15), None, "feed")],
        "series_name string, obs_date timestamp_ntz, value double, source string")
    dates = spark.createDataFrame([(D(2023, 12, 31),), (D(2024, 1, 31),), (D(2024, 2, 1),),
                                   (D(2024, 3, 5),)], "date_key date")
    out = {(r.date_key, r.series_name): r.value
           for r in asof_index_join(dates, clean_observations(obs), ["X", "Y"]).collect()}
    assert out[(D(2023, 12, 31), "X")] is None
    assert out[(D(2024, 1, 31), "X")] == 1.0
    assert out[(D(2024, 2, 1), "X")] == 2.0
    assert out[(D(2024, 3, 5), "X")] == 2.0
    assert all(out[(d, "Y")] is None for d in (D(2023, 12, 31), D(2024, 3, 5)))


def _detail(spark, stores=40, days=30, depts=(1, 2, 7)):
    rows = [(D(2024, 1, 1) + dt.timedelta(days=d), s, k, Decimal(100 + s + d))
            for d, s, k in itertools.product(range(days), range(1, stores + 1), depts)]
    return spark.createDataFrame(
        rows, "date_key date, store_id bigint, department_id bigint, gross_sales decimal(18,2)")


def test_jitter_is_clipped_and_independent_of_partitioning(spark):
    df = _detail(spark)
    keys = ["date_key", "store_id", "department_id"]
    a = jitter_measures(df, keys, {"gross_sales": 0.04}, seed=11)
    b = jitter_measures(df.repartition(7, "store_id"), keys, {"gross_sales": 0.04}, seed=11)
    ra = sorted(tuple(r) for r in a.collect())
    assert ra == sorted(tuple(r) for r in b.collect())
    factors = [r.gross_sales_factor for r in a.collect()]
    assert all(0.88 <= f <= 1.12 for f in factors)
    assert abs(sum(factors) / len(factors) - 1) <= 4 * 0.04 / len(factors) ** 0.5


def test_fault_targets_pick_present_departments(spark):
    df = _detail(spark)
    a = sample_fault_targets(df, seed=3, rate=0.1).collect()
    b = sample_fault_targets(df.repartition(5), seed=3, rate=0.1).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(r.department_id in (1, 2, 7) for r in a)
    n = 40 * 30
    assert abs(len(a) - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5
    assert len({(r.date_key, r.store_id) for r in a}) == len(a)


def test_delivery_changes_equal_a_diff_of_first_and_latest(spark):
    from tillroll.operators.current import delivery_changes, diff_tables

    t = [dt.datetime(2024, 1, d) for d in (2, 5, 9)]
    rows = [(D(2024, 1, 1), 1, 7, Decimal("10.00"), 3, t[0]),
            (D(2024, 1, 1), 1, 7, Decimal("11.00"), 3, t[1]),
            (D(2024, 1, 1), 1, 7, Decimal("12.00"), None, t[2]),
            (D(2024, 1, 1), 1, 8, Decimal("5.00"), 1, t[0]),
            (D(2024, 1, 1), 1, 8, Decimal("5.00"), 1, t[0]),
            (D(2024, 1, 1), 2, 8, None, 1, t[0]),
            (D(2024, 1, 1), 2, 8, Decimal("1.00"), 1, t[1])]
    feed = spark.createDataFrame(rows, "date_key date, store_id bigint, department_id bigint, "
                                       "gross_sales decimal(18,2), transactions bigint, "
                                       "loaded_at timestamp_ntz")
    keys, cols = ["date_key", "store_id", "department_id"], ["gross_sales", "transactions"]
    joined = diff_tables(latest_per_key(feed, keys, earliest=True), latest_per_key(feed, keys),
                         keys, cols)
    single = delivery_changes(feed, keys, cols)
    assert sorted(map(tuple, single.collect())) == sorted(map(tuple, joined.collect()))
    assert {(r.store_id, r.department_id, r.column_name) for r in single.collect()} == {
        (1, 7, "gross_sales"), (1, 7, "transactions"), (2, 8, "gross_sales")}


def test_checked_broadcast_hints_only_under_the_bound(spark):
    from tillroll.operators.joins import checked_broadcast

    facts = spark.range(100).withColumnRenamed("id", "k")
    dim = spark.range(5).withColumnRenamed("id", "k")

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    assert "BROADCAST" in plan(facts.join(checked_broadcast(dim, max_rows=5), "k")).upper()
    assert "BROADCAST" not in plan(facts.join(checked_broadcast(dim, max_rows=4), "k")).upper()
    assert facts.join(checked_broadcast(dim, max_rows=4), "k").count() == 5
