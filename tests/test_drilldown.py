"""Sales with subtotals: compared with plain loops, and the shape of the plan."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from ledgerlens.plans import retail
from ledgerlens.plans.drilldown import sales_drilldown


def sales(spark, rows):
    """Sales lines from (category, subcategory, brand, quantity, amount, customer)."""
    return spark.createDataFrame([("P", "x", b, c, s, 1.0, 5, 0, q, a, None, "web", 1, u, "FR") for c, s, b, q, a, u in rows],
                                 retail.TX_SCHEMA)


def expected(rows):
    found = defaultdict(lambda: [0, Decimal(0), set()])
    for *names, quantity, amount, customer in rows:
        for level in range(4):
            group = found[level, *names[:level], *[None] * (3 - level)]
            group[0] += quantity or 0
            group[1] += Decimal(str(amount or 0))
            group[2] |= {customer} - {None}
    return sorted(((*key, units, float(revenue), len(who)) for key, (units, revenue, who) in found.items()), key=str)


def test_missing_values_repeated_lines_and_a_customer_with_most_lines(spark):
    names = [(c, s, b) for c in ("a", "", None) for s in ("s", None, "t") for b in ("x", "y", None)]
    rows = [(*names[i * 7 % 27], i % 4 or None, i % 5 / 10 or None, None if i % 9 == 0 else "all" if i % 2 else f"c{i % 11}")
            for i in range(300)]
    rows += rows[:40] + [("only", "missing", "values", None, None, None)]
    found = sales_drilldown(sales(spark, rows).repartition(5))
    assert found.columns == ["level", "category", "sub_category", "brand", "units", "revenue", "customers"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)
    assert sales_drilldown(sales(spark, rows).limit(0)).collect() == []


def test_only_totals_of_brands_are_repeated_for_the_levels(spark):
    plan = sales_drilldown(sales(spark, [("a", "s", "x", 1, 1.0, "c")]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Expand") == 1
    assert plan.partition("Expand")[2].count("Aggregate [") == 2
