"""Redaction, encryption and keyed tokenization of PII."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    base64,
    concat,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    sha2,
    unbase64,
    unhex,
    when,
)

# Placeholder for redacted values.
REDACTED = "[Redacted]"

# The at sign, plain and percent-encoded.
AT_SIGNS = ("@", "%40")

# Matches an email address with a plain or percent-encoded at sign. A match can start only at the
# beginning of a run of local-part characters or at the end of the previous match, and possessive
# quantifiers prevent backtracking, so the search is linear even on long text with no address.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._+-]))[A-Za-z0-9._+-]++(?:@|%40)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

_KEY_BYTES = 32

# Block size of SHA-256, and the inner and outer pad bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def _may_contain_email(text: Column) -> Column:
    plain_at, encoded_at = AT_SIGNS
    return text.contains(plain_at) | text.contains(encoded_at)


def redact_emails(text: Column) -> Column:
    """Replace every email address in the text with the ``REDACTED`` placeholder."""
    redacted = regexp_replace(text, EMAIL_PATTERN, REDACTED)
    return when(_may_contain_email(text), redacted).otherwise(text)


def count_emails(text: Column) -> Column:
    match_count = regexp_count(text, lit(EMAIL_PATTERN))
    return when(_may_contain_email(text), match_count).otherwise(0).cast("bigint")


class SecretKey:
    """A 256-bit key for use in column expressions.

    The key is passed to queries as a scalar subquery. A literal would leak into every printed
    query plan and the Spark event log.
    """

    def __init__(self, spark: SparkSession, key: bytes):
        if len(key) != _KEY_BYTES:
            raise ValueError(f"the key must have {_KEY_BYTES} bytes")
        padded_key = key.ljust(_BLOCK_BYTES, b"\0")
        self._key = self._as_data(spark, key)
        self._inner = self._as_data(
            spark, bytes(byte ^ _INNER_PAD for byte in padded_key)
        )
        self._outer = self._as_data(
            spark, bytes(byte ^ _OUTER_PAD for byte in padded_key)
        )

    @staticmethod
    def _as_data(spark: SparkSession, secret: bytes) -> Column:
        return spark.sql("VALUES (:secret)", args={"secret": secret}).scalar()

    def encrypt(self, text: Column) -> Column:
        """Encrypt with AES-256-GCM; return a random nonce, ciphertext and tag as one Base64 line."""
        ciphertext = aes_encrypt(text.cast("binary"), self._key, lit("GCM"))
        return replace(base64(ciphertext), lit("\r\n"))

    def decrypt(self, ciphertext: Column) -> Column:
        return aes_decrypt(unbase64(ciphertext), self._key, lit("GCM")).cast("string")

    def token(self, text: Column) -> Column:
        """Return the hex-encoded HMAC-SHA-256 of the text, or null for null or empty input."""
        inner_digest = unhex(sha2(concat(self._inner, text.cast("binary")), 256))
        return when(text != "", sha2(concat(self._outer, inner_digest), 256))
