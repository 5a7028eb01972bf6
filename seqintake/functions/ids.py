"""Identifier expressions: batch names, pseudonyms and upload timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits of the base-24 batch names, values 0..23 in order.
BATCH_ALPHABET = "BCDFGHJKMPQRTVWXY2346789"
BATCH_DIGITS = 7
_MODULUS = 24 ** BATCH_DIGITS


def batch_name(sha256_hex: Column) -> Column:
    """``B-`` plus the 7 least significant base-24 digits of a SHA-256 digest, lowest first.

    The 256-bit digest does not fit a Spark integer, so it is reduced modulo
    24^7 by folding its 16 four-hex-digit chunks (each step stays below 2^49).
    """
    folded = F.aggregate(
        F.sequence(F.lit(0), F.lit(15)),
        F.lit(0).cast("long"),
        lambda acc, i: (acc * F.lit(65536)
                        + F.conv(F.substring(sha256_hex, i * 4 + 1, 4), 16, 10).cast("long")) % F.lit(_MODULUS),
    )
    digits = F.transform(
        F.sequence(F.lit(0), F.lit(BATCH_DIGITS - 1)),
        lambda i: F.substring(F.lit(BATCH_ALPHABET),
                              (F.floor(folded / F.pow(F.lit(24), i).cast("long")) % 24 + 1).cast("int"), 1),
    )
    return F.concat(F.lit("B-"), F.array_join(digits, ""))


def keyed_uuid(secret: str, *keys: Column) -> Column:
    """A version-4-shaped UUID derived from SHA-256 of a secret and the keys.

    Repeatable across runs for the same secret, unlike ``uuid()``; the local
    names cannot be recovered from it without the secret.
    """
    h = F.sha2(F.concat_ws("\u0001", F.lit(secret), *keys), 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12),
    )


def upload_time_text(ts: Column, time_zone: str, session_time_zone: str) -> Column:
    """Local time in milliseconds, a literal ``Z``, then the zone offset: ``...T10:20:30.123Z+01:00``.

    Independent of the session time zone: the instant is shifted to the wall
    clock of ``time_zone`` and formatted, and the offset is computed from the
    same shift.
    """
    shifted = F.from_utc_timestamp(ts, time_zone)
    wall = F.to_utc_timestamp(shifted, session_time_zone)
    offset_min = ((F.unix_micros(shifted) - F.unix_micros(ts)) / F.lit(60_000_000)).cast("int")
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(offset_min)
    offset = F.concat(sign, F.lpad((a / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                      F.lpad((a % 60).cast("string"), 2, "0"))
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z"), offset)
