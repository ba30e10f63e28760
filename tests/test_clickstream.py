"""Envelope decoding and event reports on small envelopes with odd rows."""

import json


from lakeshore.functions.schemas import ENVELOPE_SCHEMA
from lakeshore.sources.envelopes import decode, quarantined, site_events


def _event(user, name, ts=1, items=(), **extra):
    doc = {"user_id": user, "event_name": name, "event_timestamp": ts, "items": list(items),
           "geo": {"city": "Ély", "state": "CA"}}
    doc.update(extra)
    return json.dumps(doc).encode()


def _item(item_id, name="Cloudrest Queen Mattress", qty=1):
    return {"item_id": item_id, "item_name": name, "quantity": qty, "price_in_usd": 10.0,
            "item_revenue_in_usd": 10.0, "coupon": None}


def envelopes(spark):
    rows = [
        (b"U1", 0, 0, 1000, "site_events", _event("U1", "cart", items=[_item("A_K"), _item("B_Q")])),
        (b"U1", 1, 0, 1000, "site_events", _event("U1", "cart", items=[_item("A_K"), _item("B_Q")])),
        # the same message delivered twice
        (b"U1", 1, 0, 1000, "site_events", _event("U1", "cart", items=[_item("A_K"), _item("B_Q")])),
        (b"U1", 2, 0, 1000, "site_events", _event("U1", "home")),
        (b"U2", 0, 1, 1000, "site_events", _event("U2", "finalize", items=[_item("C_T")])),
        (None, 0, 2, 1000, "site_events", _event(None, "finalize", items=[_item(None)])),
        # a quoted number where a number is declared, and an undeclared field
        (b"U3", 0, 3, 1000, "site_events", _event("U3", "finalize", ts="17", app_version="1.2")),
        (b"U3", 0, 4, 1000, "site_events", b'{"user_id": "U3", "event_na'),  # truncated JSON
        (b"U3", 0, 5, 1000, "site_events", b"[1, 2]"),  # valid JSON, not an object
    ]
    # rows above read (key, partition, offset, ...); the schema orders offset first
    return spark.createDataFrame([(k, o, p, t, topic, v) for k, p, o, t, topic, v in rows], ENVELOPE_SCHEMA)


def messages(spark, *values):
    rows = [(b"k", i, 0, 0, "t", v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key BINARY, offset BIGINT, partition INT, timestamp BIGINT, topic STRING, value BINARY")


def test_text_after_the_event_is_no_event(spark):
    values = ['{"user_id":"a"}', '{"user_id":"a"},"b":2', '{"user_id":"a"},"v":{}', '{"user_id":"a"} x', '[1]', '7']  # made up for the test
    rows = spark.createDataFrame([(b"k", 0, i, 0, "t", v.encode()) for i, v in enumerate(values)],
                                 "key BINARY, partition INT, offset BIGINT, timestamp BIGINT, topic STRING, value BINARY")
    assert [r.offset for r in site_events(rows).collect()] == [0]
    assert sorted(r.offset for r in quarantined(decode(rows)).collect()) == [1, 2, 3, 4, 5]
