"""Generate a small, random shop dataset with many edge cases.

All data is synthetic, including the email addresses and malformed payloads. The data is skewed:
one user produces a third of the events. Gaps between events equal the jobs' thresholds or exceed
them by one microsecond, so ties and boundary conditions occur frequently.
"""

import json
import random
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.tapes import write_shop
from tillstream.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND, WEEK

HISTORY_START = datetime(2024, 1, 8, tzinfo=UTC)
TOPIC_START = datetime(2024, 2, 15, tzinfo=UTC)

_BUSY_USER = "1"
_USER_IDS = [
    *(
        None,
        "",
        " ",
        "2",
        "3",
        "4",
        "5",
        "6",
        " 1 ",
        "01",
        "+2",
        "-7",
        "1.0",
        "\t1",
        "1\n",
    ),
    *("9" * 20, "guest-1", "u" * 51, "￮", "\U0001f6d2"),
]
_EVENT_NAMES = [
    *["visit"] * 6,
    *["add_to_cart"] * 12,
    *["order_confirmed"] * 3,
    *("Visit", "search", "", None),
]
_CHANNELS = [
    None,
    "",
    " ",
    "organic",
    "ads",
    "ADS",
    "email",
    "start",
    "\U0001f6d2" * 50,
    "c" * 51,
]
_ITEMS = [
    None,
    "",
    " ",
    "￮",
    "\U0001f6d2",
    *(f"/{s}/{n}" for s in "ab" for n in range(5)),
]
_PAGES = [
    *(None, "", "?only", "/", "/a", "/a?x#y", "/a#y?x", '/q?"\\\t\n\x01é'),
    *("/u?m=ann%40shop.example&n=a@b.c_d@e.f", "/x%40y@z.example.", "/no@dot"),
]
_EMAILS = [
    *(None, "", "n/a", " "),
    *("É@shop.example", "é@shop.example", " A@Shop.example ", "a@shop.example"),
]
_MALFORMED_PAYLOADS = [
    *(None, b"", b" ", b"null", b"12", b'"visit"', b"visit", b"\xff\xfe{"),
    *(
        b'[{"event_name":"visit"}]',
        b'{"event_name":"visit"',
        b'{"event_name":"visit","page":{"a":',
    ),
]
_EDGE_CASE_PAYLOADS = [
    b"{}",
    b' {"user_id":1,"event_name":"\\u0076isit","channel":true,"page":[1, {"a" : null}]} ',
    b'{"user_id":"2","user_id":null,"event_name":"search","event_name":"order_confirmed"}',
    b'{"USER_ID":"2","\\u0075ser_id":"3","event_name":"visit","app":{"channel":"x"},"_unread":"x"}',
    b'{"user_id":2,"event_name":"add\\u005fto_cart","item_url":7,"page":"visit","":1.5}',
]

_SHORT_GAPS = [
    timedelta(0),
    timedelta(0),
    SECOND,
    2 * SECOND,
    3 * SECOND,
    5 * SECOND,
    5 * SECOND,
]
_LONG_GAPS = [
    10 * SECOND,
    MINUTE,
    5 * MINUTE,
    10 * MINUTE,
    30 * MINUTE,
    HOUR,
    12 * HOUR,
    DAY,
]
_ARRIVAL_DELAYS = [timedelta(0)] * 20 + [
    -MINUTE,
    10 * MINUTE,
    10 * MINUTE + MICROSECOND,
    HOUR,
    2 * DAY,
]


def write_edge_case_shop(directory: Path, seed: int) -> str:
    rng = random.Random(seed)
    topic_records = _generate_topic_records(rng)
    return write_shop(
        directory,
        topic_files=3,
        event_records=topic_records,
        event_history=_generate_history(rng),
        shop_users=[
            {"id": id_, **_random_profile(rng)} for id_ in (1, 2, 3, 4, -7, 8, 9)
        ],
        user_changes=_changes(rng, [record["ts"] for record in topic_records]),
        job_batches=_batches(rng, topic_records),
        fraud_reviews=_generate_reviews(rng),
        order_values=_generate_entries(rng),
        channel_costs=_costs(rng),
    )


def _generate_events(
    rng: random.Random, start: datetime
) -> Iterator[tuple[datetime, dict]]:
    for user in (*_USER_IDS, _BUSY_USER):
        ts = start + rng.randrange(3) * DAY
        for _ in range(500 if user == _BUSY_USER else 50):
            ts += rng.choice(_SHORT_GAPS if rng.random() < 0.7 else _LONG_GAPS)
            ts += MICROSECOND * (rng.random() < 0.05)
            event = _random_event(rng, user)
            yield ts, event
            if rng.random() < 0.15:
                yield ts + WEEK + MICROSECOND * rng.randrange(2), _random_event(
                    rng, user
                )
    # Simulate a bot that adds its fifth item exactly five seconds after its first.
    for i, item in enumerate(_ITEMS[2:]):
        event = {"user_id": "2", "event_name": "add_to_cart", "item_url": item}
        yield start - DAY + i * 1.25 * SECOND, event
    # Simulate a fraud ring whose members add items from one list and are chained by shared emails.
    for member in range(8):
        user = f"ring-{member}"
        for i, item in enumerate(_ITEMS[5:]):
            ts = start + i * MINUTE + rng.randrange(12) * SECOND
            if rng.random() < 0.8:
                yield ts, {
                    "user_id": user,
                    "event_name": "add_to_cart",
                    "item_url": item,
                }
        for email_index in (member, member + 1):
            email = f"link{email_index}@shop.example"
            yield start, {
                "user_id": user,
                "event_name": "order_confirmed",
                "order_email": email,
            }


def _random_event(rng: random.Random, user: str | None) -> dict:
    return {
        "user_id": user,
        "event_name": rng.choice(_EVENT_NAMES),
        "page": rng.choice(_PAGES),
        "item_url": rng.choice(_ITEMS),
        "order_email": rng.choice(_EMAILS) if rng.random() < 0.2 else None,
        "channel": rng.choice(_CHANNELS),
        "order_id": rng.choice([None, "", "o" * 51, *(f"o{n}" for n in range(60))]),
    }


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_history(rng: random.Random) -> list[dict]:
    events = [*_generate_events(rng, HISTORY_START), (HISTORY_START, {})]
    rng.shuffle(events)
    rows = [{"seq": seq, "ts": ts, **event} for seq, (ts, event) in enumerate(events)]
    return _with_duplicates(rng, rows)


def _generate_topic_records(rng: random.Random) -> list[dict]:
    messages = [
        (ts, json.dumps(event, ensure_ascii=rng.random() < 0.5).encode())
        for ts, event in _generate_events(rng, TOPIC_START)
    ]
    messages += [
        (TOPIC_START, value) for value in (*_MALFORMED_PAYLOADS, *_EDGE_CASE_PAYLOADS)
    ]
    arrivals = sorted(
        (
            (ts + rng.choice(_ARRIVAL_DELAYS), ts, value)
            for ts, value in _with_duplicates(rng, messages)
        ),
        key=lambda arrival: arrival[0],
    )
    seq_numbers = rng.sample(range(10_000, 10_000 + len(arrivals)), len(arrivals))
    return [
        {
            "seq": seq_numbers[i],
            "partition_id": rng.choice([0, 0, 1, 2, 5]),
            # Offsets have large gaps and do not always follow arrival order.
            "record_offset": 2**40 + 200 * (i ^ 1),
            "ts": ts,
            "arrived_at": arrived_at,
            "value": value,
        }
        for i, (arrived_at, ts, value) in enumerate(arrivals)
    ]


def _random_profile(rng: random.Random) -> dict:
    if rng.random() < 0.4:
        return {}
    return {
        "birthdate": rng.choice(
            [None, date(1, 1, 1), date(1989, 12, 31), date(1990, 1, 1)]
        ),
        "country_code": rng.choice([None, "", "gb", "GB"]),
        "web_user_agent": rng.choice([None, "", "/x", "Plain", "Family/1.0 Other/2"]),
    }


def _changes(rng: random.Random, event_times: list[datetime]) -> list[dict]:
    change_times = rng.sample(event_times, 25)
    changes = [
        {
            "change_id": change_id,
            "changed_at": rng.choice(change_times),
            "change_kind": rng.choice(
                ["insert", "update", "DELETE", "delete", "delete"]
            ),
            "id": rng.choice([1, 1, 2, 3, 5, 8, 10]),
            **_random_profile(rng),
        }
        for change_id in range(80)
    ]
    return _with_duplicates(rng, changes)


def _batches(rng: random.Random, topic_records: list[dict]) -> list[dict]:
    """Generate batch offset ranges with overlaps, gaps, empty or reversed bounds, and unknown partitions."""
    batches = []
    for batch_no in range(120):
        start_offset = rng.choice(topic_records)["record_offset"] + rng.randrange(2)
        batches.append(
            {
                "job_name": rng.choice(["land", "land", "fraud"]),
                "run_no": 0,
                "batch_no": batch_no,
                "partition_id": rng.choice([0, 1, 2, 3]),
                "from_offset": start_offset,
                "until_offset": start_offset
                + rng.choice([-4000, 0, 1, 200, 4000, 70_000]),
                "finished_at": rng.choice(topic_records[::50])["arrived_at"]
                - rng.randrange(2) * DAY,
            }
        )
    return _with_duplicates(rng, batches)


def _generate_reviews(rng: random.Random) -> list[dict]:
    reviews = [
        {
            "review_id": review_id,
            "user_id": rng.choice([*_USER_IDS, "no-events"]),
            "reviewed_at": datetime(2024, 2, rng.choice([17, 18, 18, 19]), tzinfo=UTC),
            "is_fraud": rng.choice([None, True, False, False]),
        }
        for review_id in range(1, 50)
    ]
    fraud_ring_review = {
        "review_id": 0,
        "user_id": "ring-0",
        "reviewed_at": TOPIC_START,
        "is_fraud": True,
    }
    return [fraud_ring_review, *reviews]


def _random_cents(rng: random.Random) -> int | None:
    return rng.choice([None, 0, 1999, -1999, 2**33])


def _generate_entries(rng: random.Random) -> list[dict]:
    order_ids = rng.choices([None, "", " o1", *(f"o{n}" for n in range(20, 70))], k=120)
    entries = [
        {
            "entry_id": n,
            "booked_at": TOPIC_START,
            "order_id": order_id,
            "amount_cents": _random_cents(rng),
        }
        for n, order_id in enumerate(order_ids)
    ]
    return _with_duplicates(rng, entries)


def _costs(rng: random.Random) -> list[dict]:
    channels = rng.choices([*_CHANNELS[:-2], "unvisited"], k=20)
    cost_rows = [
        {"cost_id": n, "channel": channel, "cost_cents": _random_cents(rng)}
        for n, channel in enumerate(channels)
    ]
    return _with_duplicates(rng, cost_rows)
