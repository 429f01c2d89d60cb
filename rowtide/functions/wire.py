"""Wire formats that connectors use for decimals, dates and local timestamps in row images.

Each decoder returns null if the input is malformed or its result type cannot represent it exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from rowtide.functions.times import HOUR_MS, epoch_millis, from_millis
from rowtide.model import SOURCE_UTC_OFFSET_HOURS

# 0001-01-01 and 9999-12-31 in days since the Unix epoch.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896
_DAY_MS = 24 * HOUR_MS

_HEX_DIGITS = "0123456789ABCDEF"
_LOW_DIGITS = 35
# Maximum precision that always fits in 64 bits. Wider numbers are split into three 48-bit limbs.
_LONG_DIGITS, _LIMB_BITS = 18, 48
# Redundant leading sign-extension bytes.
_SIGN_PADDING = "^(?:00(?=[0-7]))++|^(?:FF(?=[89A-F]))++"


def encoded(
    value: Column, data_type: DataType, utc_offset_hours: int = SOURCE_UTC_OFFSET_HOURS
) -> Column:
    """Encode a typed value for a row image. Types with no wire encoding are returned unchanged."""
    if isinstance(data_type, DecimalType):
        minimal_hex = F.regexp_replace(
            _unscaled_hex(value, data_type), _SIGN_PADDING, ""
        )
        return F.base64(F.unhex(minimal_hex))
    if isinstance(data_type, DateType):
        return F.unix_date(value)
    if isinstance(data_type, TimestampNTZType):
        return epoch_millis(value) + utc_offset_hours * HOUR_MS
    return value


def encode_row(
    row: Column, schema: StructType, utc_offset_hours: int = SOURCE_UTC_OFFSET_HOURS
) -> Column:
    fields = [
        encoded(row[f.name], f.dataType, utc_offset_hours).alias(f.name) for f in schema
    ]
    return F.struct(*fields)


def wire_date(days: Column) -> Column:
    """Convert days since the Unix epoch to a date."""
    return F.date_from_unix_date(
        F.when(days.between(_FIRST_DAY, _LAST_DAY), days).cast("int")
    )


def wire_datetime(
    millis: Column, utc_offset_hours: int = SOURCE_UTC_OFFSET_HOURS
) -> Column:
    """Convert epoch milliseconds in the source's local time to a UTC timestamp."""
    utc_millis = F.try_subtract(millis, F.lit(utc_offset_hours * HOUR_MS))
    return from_millis(
        F.when(
            utc_millis.between(_FIRST_DAY * _DAY_MS, (_LAST_DAY + 1) * _DAY_MS - 1),
            utc_millis,
        )
    )


def unscaled_digits(text: Column) -> Column:
    """Decode a big-endian two's-complement integer from padded base64 to signed decimal digits."""
    is_base64 = (F.length(text) % 4 == 0) & text.rlike(r"\A[A-Za-z0-9+/]++={0,2}\z")
    hex_digits = F.hex(F.try_to_binary(text, F.lit("base64")))
    return F.when(
        is_base64, F.transform(F.array(hex_digits), _signed_hex_to_decimal)[0]
    )


def scaled_decimal(digits: Column, scale: Column, result_scale: int = 6) -> Column:
    """Divide the output of `unscaled_digits` by 10^`scale`, returning a decimal of precision 38."""
    significand = F.rtrim(digits, F.lit("0"))
    exponent = F.length(digits) - F.length(significand) - scale.cast("bigint")
    text = F.when(significand == "", "0").when(
        exponent.between(-result_scale, 38), F.concat(significand, F.lit("E"), exponent)
    )
    return text.try_cast(f"decimal(38,{result_scale})")


def _unscaled_hex(value: Column, data_type: DecimalType) -> Column:
    """Return a decimal's unscaled value as fixed-width two's-complement hex."""
    if data_type.precision <= _LONG_DIGITS:
        return F.lpad(F.hex((value * 10**data_type.scale).cast("bigint")), 16, "0")

    def to_hex(unscaled: Column) -> Column:
        remaining = F.when(unscaled < 0, -1 - unscaled).otherwise(unscaled)
        limbs = []
        for _ in range(3):
            limb = remaining % (1 << _LIMB_BITS)
            limbs.insert(0, F.lpad(F.hex(limb.cast("bigint")), _LIMB_BITS // 4, "0"))
            remaining = ((remaining - limb) / (1 << _LIMB_BITS)).cast("decimal(38,0)")
        inverted = F.translate(F.concat(*limbs), _HEX_DIGITS, _HEX_DIGITS[::-1])
        return F.when(unscaled < 0, inverted).otherwise(F.concat(*limbs))

    digits = F.translate(F.format_number(value, data_type.scale), ",.", "")
    return F.transform(F.array(digits.cast("decimal(38,0)")), to_hex)[0]


def _signed_hex_to_decimal(hex_digits: Column) -> Column:
    is_negative = hex_digits >= "8"
    sign_extended = F.lpad(hex_digits, 16, F.when(is_negative, "F").otherwise("0"))
    inverted = F.translate(hex_digits, _HEX_DIGITS, _HEX_DIGITS[::-1])
    return (
        F.when(F.length(hex_digits) <= 16, F.conv(sign_extended, 16, -10))
        .when(is_negative, F.concat(F.lit("-"), _wide_hex_to_decimal(inverted, plus=1)))
        .otherwise(_wide_hex_to_decimal(hex_digits, plus=0))
    )


def _wide_hex_to_decimal(hex_digits: Column, plus: int) -> Column:
    """Convert a hex number wider than 64 bits to decimal digits, adding the small offset `plus`.

    A source DECIMAL has up to 65 digits but Spark supports only 38, so the accumulator is split
    into high and low limbs.
    """
    limb_type = "decimal(38,0)"
    base = F.lit(str(10**_LOW_DIGITS)).cast(limb_type)
    last_byte_pos = F.length(hex_digits) - 1

    def make_limbs(high: Column, low: Column) -> Column:
        return F.array(high.try_cast(limb_type), low.try_cast(limb_type))

    def accumulate_byte(acc: Column, pos: Column) -> Column:
        byte = F.conv(F.substring(hex_digits, pos, 2), 16, 10).cast("int")
        low = acc[1] * 256 + byte + F.when(pos == last_byte_pos, plus).otherwise(0)
        carry = F.call_function("div", low, base)
        return make_limbs(
            F.try_add(F.try_multiply(acc[0], F.lit(256)), carry), low % base
        )

    def format_digits(acc: Column) -> Column:
        low = acc[1].cast("string")
        return F.when(acc[0] == 0, low).otherwise(
            F.concat(acc[0], F.lpad(low, _LOW_DIGITS, "0"))
        )

    byte_positions = F.sequence(F.lit(1), last_byte_pos, F.lit(2))
    return F.aggregate(
        byte_positions, make_limbs(F.lit(0), F.lit(0)), accumulate_byte, format_digits
    )
