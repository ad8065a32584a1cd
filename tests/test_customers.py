"""Customers matched by name and zip code against comparing all pairs."""

import os
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq

from cargolens.jobs.loading import feed_path, match_customers
from cargolens.plans import customers
from cargolens.plans.reports import customer_lifetime_value
from cargolens.schemas import CUSTOMER_NATURAL_KEY, FEED_SOURCE_SCHEMA
from cargolens.sources.tables import Star


def one_apart(a, b):
    """Equal, or equal after inserting, deleting or replacing one character."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_match(rows):
    """Profile to (profile id, person id, profiles, revenue in cents) by comparing all pairs of labels."""
    lines = {r["order_item_id"]: r for r in rows}
    profiles = {}
    for number, r in sorted(lines.items()):
        found = profiles.setdefault(tuple(r[c] for c in CUSTOMER_NATURAL_KEY), [number, 0])
        found[1] += round((r["sales"] or 0) * 100)
    label = {p: None if None in (p[0], p[1], p[6]) else f"{p[0]} {p[1]} {p[6]}".lower() for p in profiles}
    by_label = {}
    for p, text in label.items():
        by_label.setdefault(p if text is None else text, []).append(p)
    texts = [t for t in by_label if isinstance(t, str)]
    root = {t: t for t in by_label}

    def find(t):
        while root[t] != t:
            t = root[t]
        return t

    for i, a in enumerate(texts):
        for b in texts[i + 1 :]:
            if abs(len(a) - len(b)) < 2 and one_apart(a, b):
                root[find(a)] = find(b)
    people = {}
    for text, members in by_label.items():
        people.setdefault(find(text), []).extend(members)
    return {p: (profiles[p][0], min(profiles[m][0] for m in members), len(members), sum(profiles[m][1] for m in members))
            for members in people.values() for p in members}


def check(found, rows):
    expected = plain_match(rows)
    assert len(found) == len(expected)
    assert {tuple(r[c] for c in CUSTOMER_NATURAL_KEY): (r.profile_id, r.person_id, r.person_profiles, round(r.person_revenue * 100))
            for r in found} == expected
    return expected


def test_matches_agree_with_all_pairs(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = pq.read_table(feed_path(folder)).to_pylist()
    check(match_customers(spark, folder).collect(), rows)


def test_chains_and_missing_names(spark):
    """Names made up for the test: chains of single changes, equal labels, accents, empty and missing parts."""
    names = [("Ann", "Lee", "1"), ("Anne", "Lee", "1"), ("Anne", "Leo", "1"), ("Ane", "Leo", "1"), ("ANN", "lee", "1"), ("Ann", "Lee", None),
             ("Ann", None, "1"), ("Ann", None, "1"), ("Zoé", "X", "9"), ("Zoe", "X", "9"), ("", "", ""), ("", "", "1"), ("Bob", "Ray", "7")]
    blank = dict.fromkeys(FEED_SOURCE_SCHEMA.fieldNames())
    rows = [blank | {"order_item_id": i % 15, "customer_fname": f, "customer_lname": l, "customer_zipcode": z, "customer_city": str(i % 2 if i < 13 else 0),
                     "sales": None if i == 3 else i % 15 + 0.1} for i, (f, l, z) in enumerate(names)]
    rows += [rows[2]] * 3
    table = spark.createDataFrame([tuple(r[c] for c in blank) for r in rows], FEED_SOURCE_SCHEMA)
    expected = check(customers.match_customers(table).collect(), rows)
    assert max(n for _, _, n, _ in expected.values()) == 5
    assert customers.match_customers(table.limit(0)).collect() == []


def test_orders_are_counted_for_the_returned_customers_alone(spark):
    """Made-up lines: customer n has n orders of two lines worth 10 each, in turn of segment A and B."""
    lines = [(c, 100 * c + order, Decimal(10), Decimal(1), Decimal(1), 0, date(2020, 1, 1 + order)) for c in range(1, 21) for order in range(c) for _ in range(2)]
    facts = spark.createDataFrame(lines, "customer_id long, order_id long, sales_per_order decimal(12,2), order_profit_per_order decimal(12,2), "
                                  "order_item_discount decimal(12,2), is_delayed int, order_date date")
    people = spark.createDataFrame([(c, "F", str(c), "AB"[c % 2], "X") for c in range(1, 21)],
                                   "customer_id long, customer_fname string, customer_lname string, customer_segment string, customer_country string")
    top = customer_lifetime_value(Star(people, None, None, facts), 7)
    assert "LeftSemi" in top._jdf.queryExecution().executedPlan().toString()
    found = [(r.customer_id, r.customer_name, r.total_orders, r.lifetime_revenue, r.tenure_days, r.revenue_tier, r.rank_in_segment) for r in top.collect()]
    assert found == [(c, f"F {c}", c, 20.0 * c, c - 1, 1 if c > 15 else 2, (20 - c) // 2 + 1) for c in range(20, 13, -1)]
