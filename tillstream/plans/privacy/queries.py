"""Encrypted and pseudonymized exports, erasure, URL redaction and re-identification risk.

Plans that need a key fall back to ``TILLSTREAM_KEY`` if none is passed, and fail if it is unset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from tillstream.config import load_secret_key
from tillstream.functions.privacy import AT_SIGNS, SecretKey
from tillstream.operators import privacy
from tillstream.operators.enrichment import ENRICHED_FIELDS
from tillstream.operators.payloads import may_contain, parse_events
from tillstream.operators.profiles import get_deleted_ids
from tillstream.sinks.folders import write_table
from tillstream.sources.schemas import ALL_FIELDS, build_string_schema
from tillstream.sources.shop import Shop
from tillstream.streaming.enrichment import start_encrypted_enrichment
from tillstream.streaming.replay import Replay
from tillstream.workspace import new_temp_path


def encrypted_republish_stream(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Publish enriched events with their PII fields encrypted.

    For consumers who need the e-mail address, birthdate or user agent on a shared topic. Each value
    is encrypted with AES-256-GCM and a fresh nonce, so equal values produce different ciphertexts.
    """
    shop = Shop(spark, data_dir)
    key = load_secret_key() if key is None else key
    replay = Replay(spark, shop.archive, in_any_order=True)
    messages = replay.table("encrypted-events")
    replay.play(
        lambda app: start_encrypted_enrichment(app, shop.users(), messages, key)
    )

    string_columns_ddl = build_string_schema(
        "user_id",
        "event_name",
        "country_code",
        "order_email_enc",
        "birthdate_enc",
        "agent_enc",
    )
    parsed_message = from_json("value", f"seq bigint, {string_columns_ddl}").alias(
        "message"
    )
    return messages.read("value string").select(parsed_message).select("message.*")


def pseudonymized_events(
    spark: SparkSession,
    data_dir: str,
    key: bytes | None = None,
    target: str | None = None,
) -> DataFrame:
    """Export stored events with user ids and order e-mails replaced by keyed tokens.

    Tokens are deterministic, so analysts can still count and join on them. Unlike plain hashes,
    they are not open to a dictionary attack without the key.
    """
    events = Shop(spark, data_dir).history(
        "event_name", "channel", "user_id", "order_email"
    )
    export_df = privacy.pseudonymize(
        events, SecretKey(spark, load_secret_key() if key is None else key)
    )
    return write_table(
        export_df, target or new_temp_path(spark, "pseudonymized-events")
    )


def erase_deleted_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rewrite the stored events without those of deleted accounts, and write an erasure log.

    Events are erased however the user id is formatted; reactivated accounts keep their events. The
    log has a row for every deleted id, as proof that the erasure request was fulfilled.
    """
    shop = Shop(spark, data_dir)
    target = target or new_temp_path(spark, "erasure")
    deleted_ids = get_deleted_ids(shop.user_changes())
    retained_df, erasure_log = privacy.erase_accounts(shop.raw_history(), deleted_ids)
    events = write_table(retained_df, f"{target}/events")
    write_table(erasure_log, f"{target}/log")
    return events


def redact_emails_in_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact e-mail addresses that leaked into the page and item URLs of stored events.

    Newsletter links contain plain or percent-encoded addresses, which redacting the e-mail column
    misses. ``n_redacted`` helps trace their source.
    """
    events = privacy.redact_addresses(Shop(spark, data_dir).history("page", "item_url"))
    return privacy.redact(events).select(
        "seq", "page", "item_url", "order_email", "n_redacted"
    )


def address_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields of which events contain e-mail addresses, other than ``order_email``.

    Redacting ``order_email`` misses these. ``is_published`` flags the fields that enrichment
    publishes to other teams, and therefore which producers to fix first.
    """
    records = Shop(spark, data_dir).records().filter(may_contain(AT_SIGNS))
    fields = [name for name in ALL_FIELDS if name != "order_email"]
    leaks = privacy.find_address_leaks(parse_events(records), fields)
    return leaks.withColumn("is_published", col("field_name").isin(*ENRICHED_FIELDS))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the k-anonymity of the published user profile and of generalized versions of it.

    Users are grouped by all three profile fields, then without the user agent, then by birth year
    and country. A user in a group of one can be re-identified without an id.
    """
    return privacy.compute_k_anonymity(Shop(spark, data_dir).users())
