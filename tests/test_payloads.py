"""Tests for parsing payloads and user IDs. The malformed inputs are synthetic."""

from tests import tapes
from tests.comparing import to_sorted_rows
from tests.tapes import add, visit_event
from tillstream.functions.events import account_id, event_channel, url_path
from tillstream.operators.fraud import parse_cart_adds
from tillstream.operators.payloads import decode, parse_events

# Maps each payload to its expected user ID.
VALID_PAYLOADS = {
    b'{"user_id":"1","more":{"user_id":"2"}}': "1",
    b' { "user_id" : 7 } ': "7",
    b'{"user_id":true}': "true",
    b'{"user_id":{"a" : [1, null]}}': '{"a":[1,null]}',
    b'{"user_id":123456789012345678901234567890}': "123456789012345678901234567890",
    b'{"\\u0075ser_id":"\\u00e9\\n"}': "é\n",
    b'{"user_id":""}': "",
    b'{"user_id":"1","user_id":"2"}': "2",
    b'{"user_id":"1","user_id":null}': None,
    b'{"USER_ID":"1"}': None,
    b"{}": None,
}
MALFORMED_PAYLOADS = [
    *(None, b"", b"null", b"7", b"junk", b"\xff\xfe"),
    *(b'{"user_id":"1"', b'[{"user_id":"1"}]'),
]

# Maps each raw user ID to its expected account ID.
ACCOUNT_ID_CASES = {
    **dict.fromkeys(("7", " 7 ", "+7", "007", "0" * 30 + "7"), 7),
    "-7": -7,
    str(2**63 - 1): 2**63 - 1,
    **dict.fromkeys(
        (None, "", "7.0", "7e0", "\t7", "7\n", "- 7", "٧", "guest-7", str(2**63))
    ),
}


def records(spark, payloads):
    return tapes.make_df(
        spark, "event_records", tapes.records((0, payload) for payload in payloads)
    )


def collect_in_seq_order(df, *columns) -> list[tuple]:
    return [row[1:] for row in to_sorted_rows(df.select("seq", *columns))]


def test_json_fields_are_decoded_as_strings(spark):
    decoded_df = decode(records(spark, VALID_PAYLOADS), ["user_id"])
    assert collect_in_seq_order(decoded_df, "user_id", "readable") == [
        (user, True) for user in VALID_PAYLOADS.values()
    ]


def test_malformed_payloads_are_flagged_not_dropped(spark):
    decoded_df = decode(records(spark, MALFORMED_PAYLOADS), ["user_id"])
    assert collect_in_seq_order(decoded_df, "user_id", "readable") == [
        (None, False)
    ] * len(MALFORMED_PAYLOADS)


def test_event_name_byte_prefilter_does_not_change_results(spark):
    payloads = [
        b'{"event_name":"\\u0076isit"}',
        visit_event("1"),
        add("1", "visit"),
        b"visit",
    ]
    visits = parse_events(records(spark, payloads), ["event_name"], named=["visit"])
    assert to_sorted_rows(visits.select("seq")) == [(1,), (2,)]


def test_payload_is_parsed_once_despite_filters(spark, odd_shop, capsys):
    parse_cart_adds(spark.read.parquet(f"{odd_shop}/event_records.parquet")).explain()
    assert capsys.readouterr().out.count("from_json") == 1


def test_account_id_parses_only_decimal_integers(spark):
    events = tapes.events(spark, ((0, visit_event(user)) for user in ACCOUNT_ID_CASES))
    assert collect_in_seq_order(events, account_id()) == [
        (account,) for account in ACCOUNT_ID_CASES.values()
    ]


def test_only_null_or_empty_channel_defaults_to_organic(spark):
    events = tapes.events(
        spark, ((0, visit_event("1", channel)) for channel in (None, "", " ", "ads"))
    )
    assert collect_in_seq_order(events, event_channel()) == [
        ("organic",),
        ("organic",),
        (" ",),
        ("ads",),
    ]


def test_url_path_strips_query_and_fragment(spark):
    pages = ("/a?b#c", "/a#b?c", "/a", "?b", None)
    events = tapes.events(spark, ((0, visit_event("1", page=page)) for page in pages))
    assert collect_in_seq_order(events, url_path("page")) == [
        ("/a",),
        ("/a",),
        ("/a",),
        ("",),
        (None,),
    ]
