"""Properties that must hold for any input: reconciliation across grains and independence from partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.operators import pareto, performance
from shelfwise.sources import SCHEMAS

STORES = [(i, "Hardware" if i % 2 else "General Merchandise", ["QLD", "VIC", "NSW"][i % 3], f"{4000 + i}", None, None,
           f"Store {i % 4}") for i in range(1, 9)]
PRODUCTS = [(i, ["Hardware", "Food", "Home", None][i % 4], f"Item {i}", "Brand") for i in range(1, 7)]

sales = st.lists(
    st.tuples(
        st.dates(dt.date(2023, 12, 25), dt.date(2025, 2, 5)),
        st.integers(1, 8), st.integers(1, 6),
        st.one_of(st.none(), st.decimals(-500, 100000, places=2, allow_nan=False, allow_infinity=False)),
        st.one_of(st.none(), st.decimals(-500, 30000, places=2, allow_nan=False, allow_infinity=False)),
        st.one_of(st.none(), st.integers(0, 50)),
    ),
    min_size=1, max_size=60)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frames(spark, rows):
    fact = spark.createDataFrame(
        [(d, s, p, r, g, q, dt.datetime(2025, 3, 1)) for d, s, p, r, g, q in rows], SCHEMAS["fact_daily_sales"])
    return fact, spark.createDataFrame(STORES, SCHEMAS["dim_store"]), spark.createDataFrame(PRODUCTS, SCHEMAS["dim_product"])


def total(df, col):
    return df.agg(F.sum(col)).collect()[0][0] or D(0)


@SETTINGS
@given(rows=sales)
def test_revenue_reconciles_across_grains(spark, rows):
    fact, store, product = frames(spark, rows)
    since_rows = [r for r in rows if r[0] >= dt.date(2024, 1, 1)]
    expected = sum((r[3] for r in since_rows if r[3] is not None), D(0))
    assert total(performance.store_performance(fact, store), "daily_revenue") == expected
    assert total(performance.product_performance(fact, product, store), "daily_revenue") == expected
    assert total(pareto.pareto_analysis(fact, store), "total_revenue") == expected
    assert total(performance.sales_breakdown(fact.filter(F.col("sale_date") >= "2024-01-01"), store, product),
                 "gross_revenue") == expected


@SETTINGS
@given(rows=sales)
def test_results_do_not_depend_on_partitioning(spark, rows):
    fact, store, product = frames(spark, rows)
    for build in (lambda f: pareto.pareto_analysis(f, store),
                  lambda f: performance.product_performance(f, product, store)):
        one = build(fact.coalesce(1))
        many = build(fact.repartition(7))
        assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


@SETTINGS
@given(rows=sales)
def test_pareto_ends_at_the_whole_profit(spark, rows):
    fact, store, _ = frames(spark, rows)
    result = pareto.pareto_analysis(fact, store).collect()
    groups = {}
    for r in result:
        groups.setdefault((r.state_abbr, r.year), []).append(r)
    for members in groups.values():
        profits = [m.total_profit for m in members if m.total_profit is not None]
        if not profits:
            continue
        for m in members:
            if m.total_profit == min(profits):
                assert m.running_total_profit == m.state_total_profit
                if m.state_total_profit:
                    assert m.cumulative_percentage == D("100.00")


money_values = st.one_of(st.none(), st.decimals(D("-99999999.99"), D("99999999.99"), places=2,
                                                allow_nan=False, allow_infinity=False))


@SETTINGS
@given(st.lists(st.tuples(money_values, money_values), min_size=1, max_size=40))
def test_row_margin_equals_exact_margin(spark, pairs):
    from shelfwise.functions.measures import margin_pct, row_margin_pct

    # Extremes, zero revenue and half-way values ride along with every example.
    fixed = [(D("99999999.99"), D("1000.00")), (D("-0.01"), D("99999999.99")), (D("1.00"), D("0.00")),
             (D("0.01"), D("8.00")), (D("-0.01"), D("8.00")), (D("1.23"), D("-4.56"))]
    # Margins beyond decimal(10,2) raise an overflow error in both forms, so only storable ones are compared.
    storable = [(p, r) for p, r in pairs + fixed if p is None or not r or abs(p / r * 100) < D("99999999")]
    df = spark.createDataFrame(storable, "p decimal(10,2), r decimal(10,2)")
    got = df.select(row_margin_pct(F.col("p"), F.col("r")).alias("a"), margin_pct(F.col("p"), F.col("r")).alias("b"))
    assert got.schema["a"].dataType == got.schema["b"].dataType
    assert all(row.a == row.b for row in got.collect())
