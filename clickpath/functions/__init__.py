"""Column expressions shared by the operators; all are Spark built-ins."""

from clickpath.functions.channels import channel, cut_at_hyphen, is_junk_transaction
from clickpath.functions.params import param_keys, param_value
from clickpath.functions.time import epoch_seconds, parse_export_date
from clickpath.functions.urls import decode_url, utm_value

__all__ = [
    "channel",
    "cut_at_hyphen",
    "decode_url",
    "epoch_seconds",
    "is_junk_transaction",
    "param_keys",
    "param_value",
    "parse_export_date",
    "utm_value",
]
