"""Exact decoding of JSON-RPC hex quantities with built-in Spark expressions.

Quantities arrive as ``0x`` + hex digits.  ``conv`` only handles 64 bits, while
amounts are 256-bit integers, so wider values are decoded on two 64-bit limbs
in ``decimal(38,0)`` arithmetic.  The hot decoders (``wei_to_eth``,
``hex_to_decimal38``) use nothing else and so stay inside whole-stage code
generation.  Only the exact decimal text of amounts above 31 hex digits
(``hex_to_decimal_text``) needs schoolbook long division of 32-bit limbs by
10^9, written with higher-order functions.  Everything stays inside the JVM;
no Python UDF is involved.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296
_BILLION = 1000000000
_TWO_POW_64 = Decimal(2**64)

QUANTITY_PATTERN = r"^0[xX][0-9a-fA-F]{1,64}\z"
HASH_PATTERN = r"^0[xX][0-9a-fA-F]{64}\z"
ADDRESS_PATTERN = r"^0[xX][0-9a-fA-F]{40}\z"
DATA_PATTERN = r"^0[xX]([0-9a-fA-F]{2})*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_digits(c: Column | str) -> Column:
    """Lower-case hex digits of a ``0x`` quantity with leading zeros removed ('' for zero)."""
    return F.ltrim(F.lower(F.substr(_col(c), F.lit(3))), F.lit("0"))


def hex_to_long(c: Column | str) -> Column:
    """A hex quantity as bigint (block numbers, gas, indexes).

    Values above 2^63-1 raise under ANSI mode rather than wrap around.
    """
    return F.conv(F.substr(_col(c), F.lit(3)), 16, 10).cast("bigint")


def _bignum_text(digits: Column) -> Column:
    """Decimal text of an arbitrary-length hex digit string (no leading zeros, non-empty).

    The number is split into 32-bit limbs, most significant first.  Each outer
    round divides the limb array by 10^9 (remainders stay below 10^9 * 2^32 <
    2^63, so bigint arithmetic is exact) and prepends the remainder as one
    base-10^9 digit group.
    """
    n_limbs = F.ceil(F.length(digits) / 8).cast("int")
    padded = F.lpad(digits, n_limbs * 8, "0")
    limbs = F.transform(
        F.sequence(F.lit(0), n_limbs - 1),
        lambda i: F.conv(F.substring(padded, i * 8 + 1, 8), 16, 10).cast("bigint"),
    )
    # 16^len < 10^(1.2042 * len): this many base-10^9 groups always suffice.
    rounds = (F.floor(F.length(digits) * 1.2042 / 9) + 1).cast("int")

    def one_round(state, _i):
        def step(acc, limb):
            current = acc["r"] * _TWO_POW_32 + limb
            return F.struct(
                F.concat(acc["q"], F.array(F.call_function("div", current, F.lit(_BILLION)))).alias("q"),
                (current % _BILLION).alias("r"),
            )

        return F.aggregate(
            state["l"],
            F.struct(F.array().cast("array<bigint>").alias("q"), F.lit(0).cast("bigint").alias("r")),
            step,
            lambda acc: F.struct(acc["q"].alias("l"), F.concat(F.array(acc["r"]), state["d"]).alias("d")),
        )

    groups = F.aggregate(
        F.sequence(F.lit(1), rounds),
        F.struct(limbs.alias("l"), F.array().cast("array<bigint>").alias("d")),
        one_round,
        lambda st: st["d"],
    )
    text = F.array_join(F.transform(groups, lambda g: F.lpad(g.cast("string"), 9, "0")), "")
    return F.regexp_replace(text, r"^0+(?=[0-9])", "")


def _two_limb_decimal(digits: Column) -> Column:
    """Exact decimal(38,0) of 17 to 31 hex digits: hi * 2^64 + lo."""
    n = F.length(digits)
    hi = F.conv(F.substring(digits, 1, n - 16), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(digits, n - 15, 16), 16, 10).cast("decimal(38,0)")
    return (hi * F.lit(_TWO_POW_64) + lo).cast("decimal(38,0)")


def digits_to_text(digits: Column) -> Column:
    """Exact unsigned decimal digits from ``hex_digits`` output, at any size."""
    n = F.length(digits)
    return (
        F.when(digits.isNull(), F.lit(None).cast("string"))
        .when(n == 0, F.lit("0"))
        .when(n <= 16, F.conv(digits, 16, 10))
        .when(n <= 31, _two_limb_decimal(digits).cast("string"))
        .otherwise(_bignum_text(digits))
    )


def digits_to_decimal38(digits: Column) -> Column:
    """Exact decimal(38,0) from ``hex_digits`` output; NULL when the value is 10^38 or more.

    Built from ``conv`` and decimal arithmetic only, so it stays inside
    whole-stage code generation: 32 hex digits are combined with overflow-checked
    ``try_multiply``/``try_add``, and anything longer is at least 2^128 > 10^38.
    """
    n = F.length(digits)
    hi = F.conv(F.substring(digits, 1, 16), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(digits, 17, 16), 16, 10).cast("decimal(38,0)")
    thirty_two = F.try_add(F.try_multiply(hi, F.lit(_TWO_POW_64)), lo)
    return (
        F.when(digits.isNull(), F.lit(None).cast("decimal(38,0)"))
        .when(n == 0, F.lit(0).cast("decimal(38,0)"))
        .when(n <= 16, F.conv(digits, 16, 10).cast("decimal(38,0)"))
        .when(n <= 31, _two_limb_decimal(digits))
        .when(n == 32, thirty_two.cast("decimal(38,0)"))
        .otherwise(F.lit(None).cast("decimal(38,0)"))
    )


def digits_to_eth(digits: Column) -> Column:
    """wei / 10^18 as the nearest double from ``hex_digits`` output, exact for any 256-bit amount.

    * Below 2^52 wei (13 hex digits: every gas price, most values) the amount
      and 10^18 are exact doubles, so one IEEE division is the correctly
      rounded quotient.
    * Up to 31 hex digits the exact decimal text with an ``e-18`` exponent is
      parsed by the JVM's correctly rounded string-to-double conversion.
    * Longer amounts N = T * 2^k + R keep the top 30 hex digits T and a sticky
      bit for R: at this magnitude the rounding midpoints of N / 10^18 fall on
      integer multiples of 2^k, so N rounds like (2T + 1) * 2^(k-1) when R > 0
      and like T * 2^k when R = 0; that value is parsed as above and scaled by
      an exact power of two.

    Only ``conv``, decimal arithmetic and casts are used, so the expression
    stays inside whole-stage code generation.
    """
    n = F.length(digits)
    small = F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(1e18)
    mid_text = F.when(n <= 16, F.conv(digits, 16, 10)).otherwise(_two_limb_decimal(digits).cast("string"))
    mid = F.concat(mid_text, F.lit("e-18")).cast("double")
    top = _two_limb_decimal(F.substring(digits, 1, 30))
    sticky = F.ltrim(F.substr(digits, F.lit(31)), F.lit("0")) != ""
    scaled = F.when(sticky, top * 2 + 1).otherwise(top).cast("decimal(38,0)")
    shift = (n - 30) * 4 - F.when(sticky, 1).otherwise(0)
    big = F.concat(scaled.cast("string"), F.lit("e-18")).cast("double") * F.pow(F.lit(2.0), shift)
    return (
        F.when(digits.isNull(), F.lit(None).cast("double"))
        .when(n == 0, F.lit(0.0))
        .when(n <= 13, small)
        .when(n <= 31, mid)
        .otherwise(big)
    )


# Single-column forms.  Plans that decode many rows select ``hex_digits`` into
# its own column first and apply the ``digits_to_*`` form to it: the digits
# are then computed once per value, and the generated code stays small enough
# for the JIT compiler.


def hex_to_decimal_text(c: Column | str) -> Column:
    """Exact unsigned decimal digits of a hex quantity or data word, at any size; ``0x`` reads as 0."""
    return digits_to_text(hex_digits(c))


def hex_to_decimal38(c: Column | str) -> Column:
    """A hex quantity as exact decimal(38,0); NULL when it is 10^38 or more."""
    return digits_to_decimal38(hex_digits(c))


def wei_to_eth(c: Column | str) -> Column:
    """wei / 10^18 as the nearest double, exact for any 256-bit amount (see ``digits_to_eth``)."""
    return digits_to_eth(hex_digits(c))


def scale_token_amount(raw: Column, decimals: int, places: int = 2) -> Column:
    """raw / 10^decimals rounded half to even to ``places`` as decimal(38, places).

    Rounds the integer first (half-even to a multiple of 10^(decimals-places)),
    then multiplies by 10^-decimals: the product keeps enough integer digits
    for any decimal(38,0) input and has at most ``places`` decimals, so it is
    exact.  A result too large for decimal(38, places) fails the run.
    """
    rounded = F.bround(raw, places - decimals) if decimals > places else raw
    return (rounded * F.lit(Decimal(1).scaleb(-decimals))).cast(f"decimal(38,{places})")


def is_quantity(c: Column | str) -> Column:
    return _col(c).rlike(QUANTITY_PATTERN)


def is_hash(c: Column | str) -> Column:
    return _col(c).rlike(HASH_PATTERN)


def is_address(c: Column | str) -> Column:
    return _col(c).rlike(ADDRESS_PATTERN)


def strip_hash(c: Column | str) -> Column:
    """A 32-byte hash as 64 lower-case hex digits without ``0x``."""
    return F.lower(F.substr(_col(c), F.lit(3)))
