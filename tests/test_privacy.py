"""Tests for encryption, tokenization, redaction and erasure. All keys and emails are synthetic."""

import base64
import hmac
import re

import pytest
from pyspark.sql.functions import col

from tests import tapes
from tests.comparing import query_rows, to_sorted_rows
from tests.rough_replay import play_roughly
from tests.tapes import user_change, order_event, visit_event
from tillstream.config import SECRET_KEY_ENV_VAR, ConfigError
from tillstream.functions.privacy import SecretKey
from tillstream.operators.privacy import pseudonymize, redact_addresses
from tillstream.plans.privacy.queries import (
    encrypted_republish_stream,
    erase_deleted_users,
)
from tillstream.streaming.enrichment import start_encrypted_enrichment
from tillstream.streaming.replay import Replay

TEST_KEY = b"a made-up key of thirty-two byte"


def decrypt_with_java(spark, ciphertext: str) -> str:
    """Decrypt with javax.crypto, as a non-Spark consumer would."""
    data = base64.b64decode(ciphertext, validate=True)
    crypto = spark._jvm.javax.crypto
    cipher = crypto.Cipher.getInstance("AES/GCM/NoPadding")
    gcm_spec = crypto.spec.GCMParameterSpec(128, data[:12])
    cipher.init(
        crypto.Cipher.DECRYPT_MODE, crypto.spec.SecretKeySpec(TEST_KEY, "AES"), gcm_spec
    )
    return bytes(cipher.doFinal(data[12:])).decode()


def test_published_fields_decrypt_to_original_values(spark, odd_shop, monkeypatch):
    monkeypatch.setattr(Replay, "play", play_roughly)
    published_df = encrypted_republish_stream(spark, odd_shop, TEST_KEY)
    encrypted_columns = ("order_email_enc", "birthdate_enc", "agent_enc")
    key = SecretKey(spark, TEST_KEY)
    decrypted_df = published_df.withColumns(
        {column: key.decrypt(col(column)) for column in encrypted_columns}
    )
    assert to_sorted_rows(decrypted_df) == query_rows(
        odd_shop,
        """SELECT seq, user_id, event_name, country_code, order_email, birthdate::VARCHAR,
               web_user_agent
           FROM topic JOIN shop_users USING (id)""",
    )
    ciphertexts = [
        value
        for row in published_df.select(*encrypted_columns).collect()
        for value in row
        if value
    ]
    assert len(set(ciphertexts)) == len(ciphertexts) > 0


def test_ciphertext_is_standard_aes_gcm(spark):
    plaintexts = ["", "é" * 500]
    df = spark.createDataFrame(
        [(plaintext,) for plaintext in plaintexts], "text string"
    )
    encrypted_rows = df.select(
        SecretKey(spark, TEST_KEY).encrypt(col("text"))
    ).collect()
    assert [
        decrypt_with_java(spark, ciphertext) for (ciphertext,) in encrypted_rows
    ] == plaintexts


def test_tokens_are_hmacs_of_raw_ids_and_normalized_emails(spark):
    def compute_hmac(text: str) -> str:
        return hmac.new(TEST_KEY, text.encode(), "sha256").hexdigest()

    timed_payloads = [
        (0, order_event(" É ", order_email=" É@Shop.Example ")),
        (0, order_event("", order_email=" ")),
    ]
    pseudonymized_df = pseudonymize(
        tapes.events(spark, timed_payloads), SecretKey(spark, TEST_KEY)
    )
    assert to_sorted_rows(pseudonymized_df.select("user_token", "email_token")) == [
        (None, None),
        (compute_hmac(" É "), compute_hmac("É@shop.example")),
    ]
    assert not {"user_id", "order_email"} & set(pseudonymized_df.columns)


def test_key_does_not_leak_into_query_plans_or_files(spark, live, capsys):
    pseudonymize(
        tapes.events(spark, [(0, order_event("1"))]), SecretKey(spark, TEST_KEY)
    ).explain(True)
    users = tapes.make_df(spark, "shop_users", tapes.CORE_USERS)
    live.send(tapes.CORE_EVENTS)
    live.run(
        lambda app: start_encrypted_enrichment(
            app, users, live.table("messages"), TEST_KEY
        )
    )

    file_contents = [
        path.read_bytes() for path in live.folder.rglob("*") if path.is_file()
    ]
    all_output = b"".join([capsys.readouterr().out.encode(), *file_contents]).lower()
    for pad in (0, 0x36, 0x5C):
        secret = bytes(byte ^ pad for byte in TEST_KEY)
        assert (
            secret.lower() not in all_output and secret.hex().encode() not in all_output
        )


def test_missing_key_raises_config_error(spark, empty_shop, monkeypatch):
    monkeypatch.delenv(SECRET_KEY_ENV_VAR)
    with pytest.raises(ConfigError, match=SECRET_KEY_ENV_VAR):
        encrypted_republish_stream(spark, empty_shop)


def test_key_must_be_256_bits(spark):
    with pytest.raises(ValueError, match="32 bytes"):
        SecretKey(spark, TEST_KEY[:16])


def test_emails_are_redacted_at_any_position(spark):
    email_pattern = re.compile(
        r"[A-Za-z0-9._+-]+(@|%40)[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    )
    pages = [
        "/?to=a.b%40c.example&cc=d@e.example.",
        "a@b.c_d@e.f",
        "a@b@c.d",
        "a@b",
        "é@é.é",
        "",
    ]
    expected = [email_pattern.subn("[Redacted]", page) for page in pages]
    pages.append("x" * 1_000_000 + "@ z@shop.example")
    expected.append(("x" * 1_000_000 + "@ [Redacted]", 1))

    redacted_df = redact_addresses(
        tapes.events(spark, ((0, visit_event("1", page=page)) for page in pages))
    )
    assert to_sorted_rows(redacted_df.select("page", "n_redacted")) == sorted(expected)
    assert to_sorted_rows(
        redact_addresses(redacted_df).select("page")
    ) == to_sorted_rows(redacted_df.select("page"))


def test_erasure_logs_every_deleted_account(spark, tmp_path):
    events = tapes.history(
        (0, visit_event(user)) for user in ("1", " 01", "2", "guest", None)
    )
    changes = [user_change(account, "delete", account) for account in (1, 2, 3)]
    shop_dir = tapes.write_shop(
        tmp_path / "shop",
        event_history=events * 2,
        user_changes=[*changes, user_change(4, "insert", 2)],
    )
    remaining_df = erase_deleted_users(spark, shop_dir, str(tmp_path / "out"))
    assert to_sorted_rows(remaining_df.select("user_id")) == [
        (None,),
        ("2",),
        ("guest",),
    ]
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "out" / "log"))) == [
        (1, 2),
        (3, 0),
    ]
