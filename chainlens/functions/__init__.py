"""Column-level helpers: hex decoding, order-independent sums, local time, address normalisation."""

from chainlens.functions.addresses import clean_watchlist, normalize_address, topic_address
from chainlens.functions.hexcodec import (
    digits_to_decimal38,
    digits_to_eth,
    digits_to_text,
    hex_digits,
    hex_to_decimal38,
    hex_to_decimal_text,
    hex_to_long,
    is_address,
    is_hash,
    is_quantity,
    scale_token_amount,
    strip_hash,
    wei_to_eth,
)
from chainlens.functions.timecols import epoch_to_local, epoch_to_utc_ntz, truncate_to_hour, truncate_to_minute

__all__ = [
    "digits_to_decimal38",
    "digits_to_eth",
    "digits_to_text",
    "hex_digits",
    "clean_watchlist",
    "normalize_address",
    "topic_address",
    "hex_to_decimal38",
    "hex_to_decimal_text",
    "hex_to_long",
    "is_address",
    "is_hash",
    "is_quantity",
    "scale_token_amount",
    "strip_hash",
    "wei_to_eth",
    "epoch_to_local",
    "epoch_to_utc_ntz",
    "truncate_to_hour",
    "truncate_to_minute",
]
