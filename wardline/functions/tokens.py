"""Keyed pseudonyms and date offsets, computed in the JVM with HMAC-SHA256 (RFC 2104)."""

import hashlib
import hmac
import os

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import to_column
from wardline.runtime import create_local_df

SECRET_ENV_VAR = "WARDLINE_SECRET"
DEFAULT_SHIFT_RANGE = 365

_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C

# Domain separation: 0xFF never occurs in UTF-8, so no crafted ID has a token that leaks an offset.
_OFFSET_CONTEXT = b"\xffshift:"
_FINGERPRINT_CONTEXT = b"\xfffingerprint:"


class Pseudonymizer:
    """Maps IDs to tokens, and tokens to date offsets of 0 to ``shift_range - 1`` days.

    The secret defaults to the environment variable ``WARDLINE_SECRET`` and must not be empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        secret: str | None = None,
        shift_range: int = DEFAULT_SHIFT_RANGE,
    ):
        if secret is None:
            secret = os.environ.get(SECRET_ENV_VAR)
        if not secret:
            raise ValueError(
                f"Masking needs a secret: pass one or set {SECRET_ENV_VAR}"
            )
        if shift_range < 1:
            raise ValueError("shift_range must be at least 1 day")
        key = secret.encode()
        if len(key) > _BLOCK_BYTES:
            key = hashlib.sha256(key).digest()
        key = key.ljust(_BLOCK_BYTES, b"\0")

        # Pass the keys as scalar subqueries; literals would leak into query plans and event logs.
        padded_keys = [
            bytes(byte ^ pad for byte in key) for pad in (_INNER_PAD, _OUTER_PAD)
        ]
        keys_df = create_local_df(
            spark, [padded_keys], "inner_key binary, outer_key binary"
        )
        self._inner_key = keys_df.select("inner_key").scalar()
        self._outer_key = keys_df.select("outer_key").scalar()
        self._shift_range = shift_range
        self._fingerprint = hmac.digest(
            key, _FINGERPRINT_CONTEXT + b"%d" % shift_range, "sha256"
        )

    @property
    def fingerprint(self) -> str:
        """A digest shared by pseudonymizers with identical tokens and offsets; safe to store."""
        return self._fingerprint[:4].hex()

    def token(self, raw_id: Column | str) -> Column:
        """Hash an ID, without normalization, to 64 lowercase hex digits. Nulls stay null."""
        return self._hmac(to_column(raw_id).cast("string").cast("binary"))

    def offset_days(self, token: Column | str) -> Column:
        """Return a token's date offset, keyed so it cannot be derived from the published token."""
        digest = self._hmac(
            F.concat(F.lit(_OFFSET_CONTEXT), to_column(token).cast("binary"))
        )
        return (
            F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
            % self._shift_range
        )

    def _hmac(self, message: Column) -> Column:
        inner_digest = F.unhex(F.sha2(F.concat(self._inner_key, message), 256))
        return F.sha2(F.concat(self._outer_key, inner_digest), 256)
