"""Keyed hashing and message sealing as native Spark expressions.

Spark has SHA-256 and AES but no HMAC, so HMAC-SHA256 is built from its
RFC 2104 definition: ``H((K ^ opad) || H((K ^ ipad) || m))``. Only the two
64-byte pads are computed on the driver; every row is hashed on executors
inside generated code.

Sealed messages use the Fernet token layout: version byte 0x80, 8-byte
big-endian seconds, 16-byte IV, AES-128-CBC ciphertext with PKCS7 padding,
and an HMAC-SHA256 of all preceding bytes, the whole URL-safe base64.
"""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billreach.functions.normalize import col_, unicode_strip

_BLOCK = 64


def _pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def hmac_sha256(message_bytes: Column, key: bytes | str) -> Column:
    """Binary HMAC-SHA256 of a binary column under ``key``."""
    if isinstance(key, str):
        key = key.encode("utf-8")
    inner, outer = _pads(key)
    inner_hash = F.unhex(F.sha2(F.concat(F.lit(inner), message_bytes), 256))
    return F.unhex(F.sha2(F.concat(F.lit(outer), inner_hash), 256))


def hmac_sha256_hex(message_bytes: Column, key: bytes | str) -> Column:
    """Lower-case hex HMAC-SHA256 of a binary column under ``key``."""
    if isinstance(key, str):
        key = key.encode("utf-8")
    inner, outer = _pads(key)
    inner_hash = F.unhex(F.sha2(F.concat(F.lit(inner), message_bytes), 256))
    return F.sha2(F.concat(F.lit(outer), inner_hash), 256)


def ban_hash(ban, key: bytes | str) -> Column:
    """History key of an account: hex HMAC-SHA256 of the stripped BAN text."""
    return hmac_sha256_hex(F.encode(unicode_strip(col_(ban)), "UTF-8"), key)


def is_hex_digest(c) -> Column:
    """True for text that already is a 64-character lower-case hex digest."""
    return col_(c).rlike(r"^[0-9a-f]{64}$")


# --------------------------------------------------------------------------- #
# Sealing


def split_seal_key(key_b64: str) -> tuple[bytes, bytes]:
    """Signing and encryption halves of a 32-byte URL-safe base64 key."""
    raw = base64.urlsafe_b64decode(key_b64.encode("ascii"))
    if len(raw) != 32:
        raise ValueError("a sealing key is 32 bytes in URL-safe base64")
    return raw[:16], raw[16:]


def _to_urlsafe_b64(binary: Column) -> Column:
    text = F.regexp_replace(F.base64(binary), r"[\r\n]", "")
    return F.translate(text, "+/", "-_")


def seal_frame(df: DataFrame, body: str, key_b64: str, out: str = "token") -> DataFrame:
    """Add ``out``, the token of text column ``body``; each row gets a fresh random IV.

    The steps are separate projections, so the encryption runs once per row
    and the signature covers exactly the ciphertext in the token. The IV is
    random, so a sealed table must be written once before it is read twice.
    """
    signing, encryption = split_seal_key(key_b64)
    seconds = F.unix_timestamp(F.current_timestamp()).cast("bigint")
    time_bytes = F.unhex(F.lpad(F.hex(seconds), 16, "0"))
    step = df.withColumn("_seal_ct", F.aes_encrypt(F.encode(F.col(body), "UTF-8"), F.lit(encryption),
                                                   F.lit("CBC"), F.lit("PKCS")))
    step = step.withColumn("_seal_signed", F.concat(F.unhex(F.lit("80")), time_bytes, F.col("_seal_ct")))
    step = step.withColumn("_seal_mac", hmac_sha256(F.col("_seal_signed"), signing))
    return step.withColumn(out, _to_urlsafe_b64(F.concat(F.col("_seal_signed"), F.col("_seal_mac")))) \
        .drop("_seal_ct", "_seal_signed", "_seal_mac")


def open_frame(df: DataFrame, token: str, key_b64: str, ok: str = "ok", body: str = "body") -> DataFrame:
    """Add ``ok`` and ``body``: the opened text, or ok false and a null body.

    A token opens only when it decodes, carries version 0x80, is long enough,
    its signature verifies under the key, and the ciphertext decrypts.
    """
    signing, encryption = split_seal_key(key_b64)
    text = F.translate(F.col(token), "-_", "+/")
    raw = F.when(text.rlike(r"^[A-Za-z0-9+/]+={0,2}$") & (F.length(text) % 4 == 0),
                 F.try_to_binary(text, F.lit("base64")))
    step = df.withColumn("_open_raw", raw).withColumn("_open_n", F.octet_length("_open_raw"))
    n = F.col("_open_n")
    step = step.withColumns({
        "_open_signed": F.when(n >= 73, F.substring("_open_raw", 1, n - 32)),
        "_open_mac": F.when(n >= 73, F.substring("_open_raw", n - 31, 32)),
        "_open_cipher": F.when(n >= 73, F.substring("_open_raw", 10, n - 9 - 32)),
        "_open_version": F.hex(F.substring("_open_raw", 1, 1)) == F.lit("80"),
    })
    step = step.withColumn("_open_expected", hmac_sha256(F.col("_open_signed"), signing))
    verified = F.coalesce(F.col("_open_version") & (F.col("_open_expected") == F.col("_open_mac")), F.lit(False))
    step = step.withColumn("_open_verified", verified)
    plain = F.try_aes_decrypt(F.col("_open_cipher"), F.lit(encryption), F.lit("CBC"), F.lit("PKCS"))
    step = step.withColumn("_open_body", F.when(F.col("_open_verified"), plain.cast("string")))
    opened = F.col("_open_verified") & F.col("_open_body").isNotNull()
    return step.withColumns({ok: opened, body: F.when(opened, F.col("_open_body"))}).drop(
        "_open_raw", "_open_n", "_open_signed", "_open_mac", "_open_cipher", "_open_version", "_open_expected",
        "_open_verified", "_open_body")
