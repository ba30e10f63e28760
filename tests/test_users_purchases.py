"""User and purchase jobs on small rows with the awkward cases spelled out."""

import datetime as dt


from lakeshore.functions.schemas import PURCHASE_SCHEMA
from lakeshore.operators.cleaning import unique_checks
from lakeshore.plans import purchases as p
from lakeshore.plans import users as u

USERS = "user_id STRING, user_first_touch_timestamp BIGINT, email STRING, updated TIMESTAMP"


def test_clean_users_domain_and_consolidation(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("A", 1709596800123456, "a@x.test", t), ("A", 1709596800123456, None, t + dt.timedelta(days=1)),
        ("B", 1, "no-at-sign", t), ("C", 2, "ends@", t), ("D", 3, None, t), (None, 4, "z@z", t),
        ("E", None, "e@one@two", t),
    ]
    out = {r.user_id: r for r in u.clean_users(spark.createDataFrame(rows, USERS)).collect()}
    assert set(out) == {"A", "B", "C", "D", "E"}
    a = out["A"]
    assert a.email == "a@x.test" and a.updated == t + dt.timedelta(days=1)
    assert a.first_touch_date == "Mar 5, 2024" and a.first_touch_time == "00:00:00"
    assert a.first_touch == dt.datetime(2024, 3, 5, 0, 0, 0, 123456)
    assert out["B"].email_domain == "" and out["C"].email_domain == "" and out["D"].email_domain is None
    assert out["E"].email_domain == "one@two" and out["E"].first_touch is None


def test_unique_checks_on_empty_and_repeated(spark):
    empty = spark.createDataFrame([], "user_id STRING, email STRING")
    r = unique_checks(empty, {"ids": "user_id", "emails": "email"}).collect()[0]
    assert r.ids is None and r.emails is None
    rows = spark.createDataFrame([("a", "m"), ("b", "m"), ("c", None), ("d", None)], "user_id STRING, email STRING")
    r = unique_checks(rows, {"ids": "user_id", "emails": "email"}).collect()[0]
    assert r.ids is True and r.emails is False
    no_mail = spark.createDataFrame([("a", None)], "user_id STRING, email STRING")
    assert unique_checks(no_mail, {"ids": "user_id", "emails": "email"}).collect()[0].emails is True


def _purchase(order_id, items, revenue=10.0, user="U1"):
    return (order_id, user, "m@x.test", 1, len(items), revenue, len(items), items)


def _item(item_id, name, revenue=10.0, qty=1):
    return (None, item_id, name, revenue, 10.0, qty)


def test_item_arrays(spark):
    rows = [
        _purchase(1, [_item("MT_K", "Big Mattress", 0.29), _item("PL_S", "Soft Pillow", None)]),
        _purchase(1, [_item("MT_K", "Big Mattress", 0.29), _item("PL_S", "Soft Pillow", None)]),  # re-sent
        _purchase(2, [_item("X_K", None)]),
        _purchase(3, []),
        _purchase(4, [_item("SH_Q", "Sheet Set mattress"), _item("SH_Q", "Sheet Set mattress", qty=2)]),
    ]
    df = spark.createDataFrame(rows, PURCHASE_SCHEMA)
    flags = {r.order_id: (r.mattress, r.pillow) for r in p.product_flags(df).collect()}
    assert flags == {1: (True, True), 2: (None, None), 3: (False, False), 4: (False, False)}
    cents = {r.order_id: r.item_revenues for r in p.revenue_cents(df).collect()}
    assert cents == {1: [28, None], 2: [1000], 3: [], 4: [1000, 1000]}
    king = {r.order_id: [i.item_id for i in r.king_items] for r in p.king_size_items(df).collect()}
    assert king == {1: ["MT_K"], 2: ["X_K"]}
    qty = {r.order_id: r.asDict() for r in p.quantities_by_product(df, ["SH_Q", "MT_K", "NONE"]).collect()}
    assert set(qty) == {1, 2, 4}
    assert qty[4]["SH_Q"] == 3 and qty[4]["MT_K"] is None and qty[2]["NONE"] is None
    assert list(qty[1]) == ["order_id", "SH_Q", "MT_K", "NONE"]


def test_top_by_revenue_breaks_ties_by_order(spark):
    rows = [_purchase(i, [], revenue=100.0 if i < 4 else float(i)) for i in range(1, 8)] + [_purchase(9, [], None)]
    rows.append(rows[0])
    out = [(r.rank, r.order_id) for r in p.top_by_revenue(spark.createDataFrame(rows, PURCHASE_SCHEMA), 4).collect()]
    assert out == [(1, 1), (2, 2), (3, 3), (4, 7)]


def test_sale_functions_round_half_up(spark):
    p.register_catalogue_functions(spark)
    got = spark.sql("SELECT sale_announcement('Pillow', 59) a, sale_announcement(NULL, 59) b, "
                    "sale_announcement('Bed', 995) c, item_preference('Thing', 101) d").collect()[0]
    assert got.a == "The Pillow is on sale for $47" and got.b is None
    assert got.c == "The Bed is on sale for $796"
    assert got.d == "I'd wait until the Thing is on sale for $81"


def test_first_letter_both_kinds(spark):
    from lakeshore.functions.udfs import first_letter_pandas, first_letter_udf, register_first_letter
    df = spark.createDataFrame([("Émile@x",), ("",), (None,), ("a",)], "email STRING")
    a = [r[0] for r in df.select(first_letter_pandas("email")).collect()]
    b = [r[0] for r in df.select(first_letter_udf("email")).collect()]
    assert a == b == ["É", None, None, "a"]
    register_first_letter(spark, "first_letter_test")
    assert spark.sql("SELECT first_letter_test('xyz')").collect()[0][0] == "x"


def test_every_product_gets_a_column_in_catalogue_order(spark):
    products = spark.createDataFrame([("ZZ_NEW",), ("PL_GEL_K",), ("AA_NEW",), ("MT_CLOUD_T",)], "item_id STRING")
    assert p.product_columns(products) == ["MT_CLOUD_T", "PL_GEL_K", "AA_NEW", "ZZ_NEW"]
