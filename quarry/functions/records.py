"""Column expressions that turn raw text lines into typed fields.

Each parser returns plain columns; a row that does not parse gets nulls and a
validity flag, so callers can filter, quarantine or fail as they choose
without a second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import _col, split_tokens, strip_control

# An optional sign and ASCII digits: the only text accepted as a 32-bit integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A price: optional minus, digits, then optionally a point and one or two digits.
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
PRICE_TYPE = "decimal(18,2)"


def parse_int32(c: Column | str) -> Column:
    """The integer a line holds, or null.

    The text, stripped of characters up to U+0020 at both ends, must be an
    optional sign and ASCII digits within the signed 32-bit range. The
    pattern check comes first because Spark's own cast would also accept
    forms such as ``3.5``; ``try_cast`` then turns out-of-range values into null.
    """
    s = strip_control(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def purchase_fields(line: Column | str) -> dict[str, Column]:
    """``user``, ``product`` and ``price`` of a headerless ``user,product,price`` line.

    A purchase has exactly three comma-separated fields and a price that,
    without surrounding spaces, matches :data:`PRICE_PATTERN`; user and
    product are kept exactly as written. Other lines give three nulls and
    ``is_purchase`` false.
    """
    fields = F.split(_col(line), ",", -1)
    price_text = F.trim(F.get(fields, 2))
    price = F.when(
        (F.size(fields) == 3) & price_text.rlike(PRICE_PATTERN), price_text.try_cast(PRICE_TYPE)
    )
    ok = price.isNotNull()
    return {
        "user": F.when(ok, F.get(fields, 0)),
        "product": F.when(ok, F.get(fields, 1)),
        "price": price,
        "is_purchase": ok,
    }


def student_fields(line: Column | str) -> dict[str, Column]:
    """``name`` and ``score`` of a padded ``name, score`` line.

    Both fields are stripped of characters up to U+0020; a record needs
    exactly two fields, a non-empty name and a 32-bit integer score.
    """
    fields = F.split(_col(line), ",", -1)
    name = strip_control(F.get(fields, 0))
    score = parse_int32(F.get(fields, 1))
    ok = (F.size(fields) == 2) & (name != "") & score.isNotNull()
    return {
        "name": F.when(ok, name),
        "score": F.when(ok, score),
        "is_valid": ok,
    }


NAME_HEADER = "last_name,first_name"


def name_fields(line: Column | str) -> dict[str, Column]:
    """``last_name`` and ``first_name`` of a ``last_name,first_name`` line.

    A name row has at least two comma-separated fields and is not the
    header; fields are kept exactly as written and extra fields are ignored.
    """
    line = _col(line)
    fields = F.split(line, ",", -1)
    ok = (F.size(fields) >= 2) & (line != NAME_HEADER)
    return {
        "last_name": F.when(ok, F.get(fields, 0)),
        "first_name": F.when(ok, F.get(fields, 1)),
        "is_name": ok,
    }


def access_log_fields(line: Column | str) -> dict[str, Column]:
    """Normalised access-log line with its client and status tokens.

    The line is stripped of characters up to U+0020 at both ends and
    lower-cased. Client is space-separated token 0 and status token 8 as text,
    null when the line has fewer than nine tokens.
    """
    norm = F.lower(strip_control(line))
    tokens = split_tokens(norm)
    return {
        "line": norm,
        "client": F.get(tokens, 0),
        "status": F.get(tokens, 8),
    }


def access_log_time(norm_line: Column | str) -> Column:
    """The time written in a normalised access-log line, or null.

    The time is token 3 without its leading ``[``, read as
    ``dd/MMM/yyyy:HH:mm:ss`` in UTC with the month in any case; text that
    does not read so gives null.
    """
    token = F.get(split_tokens(norm_line), 3)
    stamp = F.regexp_replace(token, r"^\[", "")
    return F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit("dd/MMM/yyyy:HH:mm:ssZ"))


def access_log_hour(norm_line: Column | str) -> Column:
    """Start of the hour of :func:`access_log_time`, computed on epoch seconds
    so that the session time zone cannot shift it."""
    ts = access_log_time(norm_line)
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def tab_message(line: Column | str) -> Column:
    """Text between the first and second tab of a line; null when it has no tab."""
    line = _col(line)
    return F.when(F.instr(line, "\t") > 0, F.get(F.split(line, "\t", 3), 1))
