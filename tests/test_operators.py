"""Operators on small hand-built tables, checked against hand-worked or brute-force results."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quire.entities import entity
from quire.operators.gates import curate, land
from quire.operators.graph import connected_components
from quire.operators.ranking import global_position
from quire.operators.versions import latest_version
from quire.plans import clickstream as K
from quire.plans.models import stable_kmeans

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


ORDER_COLS = "order_id string, customer_id string, order_status string, total_amount decimal(12,2), order_timestamp timestamp, created_at timestamp, updated_at timestamp, deleted_at timestamp, extracted_at timestamp"


def _order(oid, status, total, updated, extracted):
    t = ts("2024-01-01 10:00:00")
    return (oid, "c1", status, None if total is None else Decimal(total), t, t, ts(updated), None, ts(extracted))


def test_curation_dedups_before_rules(spark):
    rows = [
        _order("a", "paid", "10.00", "2024-01-01 10:00:00", "2024-01-02 02:00:00"),
        _order("a", "cancelled", "10.00", "2024-01-03 10:00:00", "2024-01-04 02:00:00"),  # newest fails: order absent
        _order("b", "paid", "10.00", "2024-01-01 10:00:00", "2024-01-02 02:00:00"),
        _order("b", "paid", None, "2024-01-03 10:00:00", "2024-01-04 02:00:00"),  # NULL total fails the raw gate
        _order("c", "paid", "10.00", "2024-01-01 10:00:00", "2024-01-02 02:00:00"),
        _order("c", "shipped", "10.00", "2024-01-01 10:00:00", "2024-01-05 02:00:00"),  # tie on updated_at: later extract wins
        _order("d", " Paid", "10.00", "2024-01-01 10:00:00", "2024-01-02 02:00:00"),  # padded status fails
        _order("d", " Paid", "10.00", "2024-01-01 10:00:00", "2024-01-02 02:00:00"),  # exact duplicate row
    ]
    extract = spark.createDataFrame(rows, ORDER_COLS)
    raw = land(extract, "orders")
    assert raw.count() == 7
    cur = {r.order_id: r.order_status for r in curate(raw, "orders", ts("2025-01-01 03:00:00")).collect()}
    assert cur == {"b": "paid", "c": "shipped"}


def test_item_key_collapses_lines_of_one_book(spark):
    cols = "order_item_id string, order_id string, book_id string, quantity int, unit_price decimal(10,2), line_total decimal(12,2), created_at timestamp, updated_at timestamp, extracted_at timestamp"
    t = ts("2024-01-01 00:00:00")
    rows = [
        ("i1", "o1", "b1", 1, Decimal("2.00"), Decimal("2.00"), t, t, ts("2024-01-02 02:00:00")),
        ("i2", "o1", "b1", 3, Decimal("2.00"), Decimal("6.00"), t, ts("2024-01-01 01:00:00"), ts("2024-01-02 02:00:00")),
        ("i3", "o1", "b2", 0, Decimal("2.00"), None, t, t, ts("2024-01-02 02:00:00")),  # quantity 0: raw gate drops
    ]
    cur = curate(land(spark.createDataFrame(rows, cols), "order_items"), "order_items", ts("2025-01-01 00:00:00")).collect()
    assert [(r.book_id, r.quantity) for r in cur] == [("b1", 3)]


def test_unknown_entity_is_rejected(spark):
    with pytest.raises(ValueError):
        entity("reviews")


def test_latest_version_is_idempotent_and_order_free(spark):
    random.seed(3)
    rows = [(f"k{random.randint(0, 20)}", random.randint(0, 5), random.randint(0, 3), random.choice(["x", "y", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, u int, e int, v string")
    once = latest_version(df, ["k"], ["u", "e"])
    twice = latest_version(once, ["k"], ["u", "e"])
    shuffled = latest_version(df.repartition(7), ["k"], ["u", "e"])
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())
    best = {}
    for r in rows:
        best[r[0]] = max(best.get(r[0], r), r, key=lambda x: (x[1], x[2], x[3] is not None, x[3] or ""))
    assert {r.k: (r.u, r.e) for r in once.collect()} == {k: (v[1], v[2]) for k, v in best.items()}


# The log lines below are made up for the test.
GOOD = '10.0.0.1 - Ann@Example.com [05/Mar/2024:14:02:03 +0130] "GET /search?q=caf%C3%A9+au+lait HTTP/1.1" 200 512 "-" "curl/8.4.0" "session_id=s1 event_type=search"'
LINES = [
    (1, GOOD),
    (2, GOOD),  # re-delivery of line 1
    (3, '::1 - - [05/Mar/2024:14:02:03 -0000] "POST /cart/add?book_id=979-1 HTTP/1.1" 404 7 "https://ref" "A B" "session_id=s2 event_type=add_to_cart"'),
    (4, GOOD + "\n"),  # trailing newline: malformed
    (5, GOOD.replace("05/Mar", "31/Feb")),  # no such day: malformed
    (6, ""),
    (7, ""),  # repeated malformed lines are all kept
    (8, '10.0.0.2 - x@y.z [05/Mar/2024:14:02:03 +0000] "GET /search?q=%FF HTTP/1.1" 200 1 "-" "a" "session_id=s3 event_type=search"'),
    (9, '10.0.0.2 - x@y.z [05/Mar/2024:14:02:03 +0000] "GET /books/97 HTTP/1.1" 200 1 "-" "a" "session_id=s4 event_type=home_view"'),
]


def _log(spark, lines=LINES):
    return spark.createDataFrame(
        [(s, "f", ts("2024-03-05 13:00:00") + dt.timedelta(seconds=s), line) for s, line in lines],
        "seq_no bigint, log_file string, arrival_time timestamp, line string",
    )


def test_parse_flags_and_types(spark):
    parsed = {r.seq_no: r for r in K.parse_access_log(_log(spark)).collect()}
    assert [s for s, r in sorted(parsed.items()) if r.is_malformed] == [4, 5, 6, 7]
    one = parsed[1]
    assert one.event_time == dt.datetime(2024, 3, 5, 12, 32, 3)
    assert (one.user_email, one.method, one.status, one.size, one.referrer) == ("Ann@Example.com", "GET", 200, 512, None)
    assert parsed[3].user_email is None and parsed[3].ip == "::1" and parsed[3].referrer == "https://ref"
    assert parsed[4].ip is None and parsed[4].event_time is None


def test_routes_and_search_decoding(spark):
    routed = {r.seq_no: r for r in K.request_routes(K.parse_access_log(_log(spark)).filter("NOT is_malformed")).collect()}
    assert (routed[1].route, routed[1].search_text, routed[1].matches_trailer) == ("search", "café au lait", True)
    assert (routed[3].route, routed[3].isbn) == ("add_to_cart", "979-1")
    assert routed[8].search_text is None  # not valid UTF-8
    assert (routed[9].route, routed[9].isbn, routed[9].matches_trailer) == ("book_view", "97", False)


def test_dedup_keeps_first_delivery_and_all_malformed(spark):
    kept = sorted(r.seq_no for r in K.dedup_lines(_log(spark)).collect())
    assert kept == [1, 3, 4, 5, 6, 7, 8, 9]


def _brute_sessions(events, gap):
    out = []
    by_user = {}
    for user, t, route in events:
        by_user.setdefault(user, []).append((t, route))
    for user, evs in by_user.items():
        evs.sort()
        cur = [evs[0]]
        for e in evs[1:]:
            if (e[0] - cur[-1][0]).total_seconds() > gap * 60:
                out.append((user, cur[0][0], cur[-1][0], len(cur), len({r for _, r in cur})))
                cur = [e]
            else:
                cur.append(e)
        out.append((user, cur[0][0], cur[-1][0], len(cur), len({r for _, r in cur})))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    random.seed(11)
    start = dt.datetime(2024, 1, 1)
    events = []
    for user in ("busy", "a", "b"):
        t = start
        for _ in range(400 if user == "busy" else 40):
            t += dt.timedelta(minutes=random.choice([1, 5, 29, 30, 31, 90, 600]))
            events.append((user, t, random.choice(["book_view", "search", "order_created"])))
    df = spark.createDataFrame(
        [(u, t.replace(tzinfo=UTC), r) for u, t, r in events], "user_email string, event_time timestamp, route string"
    )
    got = sorted(
        (r.user, r.session_start, r.session_end, r.events, r.routes) for r in K.user_sessions(df, 30).collect()
    )
    assert got == _brute_sessions(events, 30)


def test_components_match_union_find(spark):
    random.seed(5)
    ids = [f"c{i:03d}" for i in range(120)]
    links = [(random.choice(ids), f"v{random.randint(0, 70)}") for _ in range(90)]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    owner = {}
    for c, v in links:
        if v in owner:
            a, b = find(owner[v]), find(c)
            parent[max(a, b)] = min(a, b)
        else:
            owner[v] = c
    records = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    got = connected_components(records, "customer_id", spark.createDataFrame(links, "customer_id string, value string"))
    comps = {}
    for i in ids:
        comps.setdefault(find(i), []).append(i)
    expected = {i: min(members) for members in comps.values() for i in members}
    assert {r.customer_id: r.component for r in got.collect()} == expected


def test_global_position_matches_sort(spark):
    random.seed(2)
    rows = [(f"id{i:04d}", random.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, v int")
    got = {r.id: r.p for r in global_position(df, [F.desc("v"), F.asc("id")], "p", partitions=5).collect()}
    expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_kmeans_assignment_is_stable(spark):
    random.seed(9)
    pts = [(f"c{i}", random.gauss(c, 1), random.gauss(-c, 1), random.random()) for i, c in enumerate([0, 5, 10, 15] * 40)]
    df = spark.createDataFrame(pts, "customer_id string, x double, y double, z double")
    out = stable_kmeans(df, ["x", "y", "z"], 4).collect()
    seg = {r.customer_id: r.segment for r in out}
    assert len(set(seg.values())) == 4
    means = {}
    for s in set(seg.values()):
        members = [p for p in pts if seg[p[0]] == s]
        means[s] = [sum(m[j] for m in members) / len(members) for j in (1, 2, 3)]
    for p in pts:
        d = {s: sum((p[j + 1] - m[j]) ** 2 for j in range(3)) for s, m in means.items()}
        assert d[seg[p[0]]] <= min(d.values()) + 1e-9


def test_components_of_a_long_chain(spark):
    """500 records, each linked with the next one only, form one component."""
    links = [(f"c{n:03d}", f"v{n + step}") for n in range(500) for step in (0, 1)]
    records = spark.createDataFrame([(f"c{n:03d}",) for n in range(500)], "customer_id string")
    got = connected_components(records, "customer_id", spark.createDataFrame(links, "customer_id string, value string"))
    assert {r.component for r in got.collect()} == {"c000"}


def test_rows_with_two_broken_references_count_once(spark):
    from quire.operators.integrity import rows_with_orphans

    items = spark.createDataFrame([(1, 1, 1), (2, 9, 9), (3, 9, 1), (4, None, 1)], "item int, order_id int, book_id int")
    orders, books = (spark.createDataFrame([(1,)], f"{name} int") for name in ("order_id", "book_id"))
    got = rows_with_orphans(items, [(orders, "order_id"), (books, "book_id")])
    assert sorted(r.item for r in got.collect()) == [2, 3]


def test_cohorts_by_pattern_and_by_list(spark):
    from quire.operators.cohorts import cohort_filter

    people = spark.createDataFrame([("ann@a.test",), ("bob@b.test",), (None,)], "email string")
    assert [r.email for r in cohort_filter(people, "email", "%@a.test").collect()] == ["ann@a.test"]
    assert [r.email for r in cohort_filter(people, "email", ["bob@b.test"]).collect()] == ["bob@b.test"]


def test_revenue_does_not_read_book_descriptions(spark, data_dir):
    from quire.jobs import reports

    plan = reports.category_revenue_monthly(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    read = [line.split("ReadSchema:")[1] for line in plan.splitlines() if "ReadSchema:" in line]
    assert read and not any("description" in columns for columns in read)
