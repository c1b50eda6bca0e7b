"""Hashed business keys and well-id canonicalisation.

Keys are MD5 hex digests of the parts' text joined by ``-``. A NULL part is replaced by a
fixed sentinel so that rows with missing parts still get a key and never fall out of a join,
and so that NULL and the empty string hash differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspring.functions._util import as_col, ident, quote

# Sentinel text that stands in for a NULL part of a hashed key. It is the surrogate-key
# convention of the dbt_utils package, so keys match warehouses that were built with it.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"

# Separator placed between the parts of a hashed key.
KEY_SEPARATOR = "-"


def surrogate_key(*cols: str | Column, sep: str = KEY_SEPARATOR, null_token: str = NULL_TOKEN) -> Column:
    """MD5 hex of the parts' text joined by ``sep``, each NULL part replaced by ``null_token``.

    Parts are hashed as delivered: no trimming or case folding, so every spelling variant
    gets its own key. Non-string parts are cast to text first.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    if all(isinstance(c, str) for c in cols):
        # Built as one SQL expression: a single call into the JVM however many parts.
        parts = ", ".join(f"coalesce(cast({ident(c)} as string), {quote(null_token)})" for c in cols)
        return F.expr(f"md5(concat_ws({quote(sep)}, {parts}))")
    parts = [F.coalesce(as_col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def canonical_api10(col: str | Column) -> Column:
    """Canonical ten-digit well id of a delivered id text.

    Every character other than an ASCII digit is removed; nine remaining digits get a
    leading ``0`` (ids that lost their leading zero); the result is NULL unless it is then
    exactly ten digits and not all zeros (the placeholder id).
    """
    if isinstance(col, str):
        digits = f"regexp_replace({ident(col)}, '[^0-9]', '')"
        padded = f"(case when length({digits}) = 9 then concat('0', {digits}) else {digits} end)"
        return F.expr(f"case when length({padded}) = 10 and not {padded} rlike '^0+$' then {padded} end")
    digits = F.regexp_replace(as_col(col), r"[^0-9]", "")
    padded = F.when(F.length(digits) == 9, F.concat(F.lit("0"), digits)).otherwise(digits)
    return F.when((F.length(padded) == 10) & ~padded.rlike(r"^0+$"), padded)
