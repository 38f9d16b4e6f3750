"""Reading claims out of signed sign-in tokens (header.payload.signature,
each part base64url-encoded JSON).

The signature is not checked: these columns serve the analysis of sign-in
logs, never access decisions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def token_payload(token: Column) -> Column:
    """The payload JSON text of a token; NULL when the token does not have
    three parts or its payload is not base64url."""
    parts = F.split(token, r"\.")
    b64 = F.translate(parts.getItem(1), "-_", "+/")
    padded = F.rpad(b64, (F.ceil(F.length(b64) / 4) * 4).cast("int"), "=")
    return F.when(F.size(parts) == 3, F.try_to_binary(padded, F.lit("base64")).cast("string"))


def token_claim_text(token: Column, claim: str) -> Column:
    """The claim as text: a string as is, a list joined with commas, and the
    empty string when the claim is absent or the token unreadable."""
    value = F.from_json(token_payload(token), "map<string,string>")[claim]
    as_list = F.array_join(F.from_json(value, "array<string>"), ",")
    return F.coalesce(F.when(F.ltrim(value).startswith("["), as_list).otherwise(value), F.lit(""))
