"""Overdue orders from streamed events; all events are made up for the test."""

import datetime as dt
import random

from marketlens.streaming.overdue import EVENTS, stream_overdue_orders


def slow_overdue(events):
    today = max(at for _, _, at, *_ in events if at).date()
    delivered = {order: at for order, kind, at, *_ in events if kind == "delivered" and at}
    found = set()
    for order, kind, at, status, promised in events:
        if kind == "ordered" and at and status not in (None, "canceled", "unavailable") and promised and promised < today:
            arrived = delivered.get(order)
            if arrived is None or arrived.date() > promised:
                found.add((order, promised, arrived, ((arrived.date() if arrived else today) - promised).days))
    return found


def test_overdue_orders_follow_from_the_events_so_far(spark, scratch):
    rng, start, events = random.Random(3), dt.datetime(2018, 1, 1), []
    for i in range(300):
        bought = start + dt.timedelta(hours=rng.randrange(2000))
        promised = None if i % 31 == 0 else (bought + dt.timedelta(days=rng.randrange(3, 30))).date()
        events.append((f"o{i}", "ordered", None if i % 41 == 0 else bought, rng.choice(["delivered", "shipped", "canceled", None]), promised))
        if i % 4:
            arrived = bought + dt.timedelta(hours=rng.randrange(40, 900)) if i % 5 else dt.datetime.combine(promised or start, dt.time(23, 59, 59))
            events.append((f"o{i}", "delivered", arrived, None, None))
    rng.shuffle(events)
    folder, seen = f"{scratch}/order-events", []
    for part in (events[:200], events[200:350] + events[:20], events[350:], []):
        seen += part
        if part:
            spark.createDataFrame(part, EVENTS).repartition(2).write.mode("append").parquet(folder)
        found = stream_overdue_orders(spark, folder, f"{scratch}/overdue-ck", f"{scratch}/overdue-out").collect()
        assert len(found) == len({row.order_id for row in found}) > 10
        assert {tuple(row) for row in found} == slow_overdue(seen)
