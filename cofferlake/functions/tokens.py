"""Keyed tokenisation of identifiers, using the first 32 hex digits of HMAC-SHA256 (RFC 2104).

Tokens are deterministic for a given value and key, so tokenised columns still work as join keys.
"""

import hashlib

from pyspark.sql import DataFrame

from cofferlake.functions.parsing import is_full_match

KEY_COLUMN = "_token_key"
_BLOCK_BYTES = 64


class TokenKey:
    """Secret key for tokenisation. It is never exposed in ``repr`` or query plans."""

    def __init__(self, secret: str | None):
        if secret is None or not secret.strip():
            raise ValueError("a tokenisation key is required and must not be blank")
        key = secret.encode()
        if len(key) > _BLOCK_BYTES:
            key = hashlib.sha256(key).digest()
        padded_key = key.ljust(_BLOCK_BYTES, b"\0")
        self._pads = {
            "inner_pad": bytes(byte ^ 0x36 for byte in padded_key),
            "outer_pad": bytes(byte ^ 0x5C for byte in padded_key),
        }

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the key column used by ``tokenise_value``. The caller must drop it in the next projection.

        The key is passed as data in a scalar subquery, because a literal would be printed by
        ``explain`` and written to the event log.
        """
        pads_df = df.sparkSession.sql(
            "VALUES (array(:inner_pad, :outer_pad))", args=self._pads
        )
        return df.withColumn(KEY_COLUMN, pads_df.scalar())


def tokenise_value(value: str) -> str:
    """Tokenise a value, preserving nulls. Requires the key column added by ``TokenKey.attach``."""
    inner_hash = f"unhex(sha2(concat({KEY_COLUMN}[0], binary({value})), 256))"
    return f"left(sha2(concat({KEY_COLUMN}[1], {inner_hash}), 256), 32)"


def is_cleartext(value: str) -> str:
    """Check whether a non-null value fails to match the expected token format."""
    return f"({is_full_match(value, '[0-9a-f]{32}')} IS FALSE)"
