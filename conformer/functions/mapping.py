"""Column expressions that map claim fields to transaction fields.

Every function returns a ``Column`` built from Spark built-ins, so the whole
mapping stays inside one whole-stage-codegen projection.  Labels, patterns and
formats are arguments; the module constants are the transactions model's
defaults.  Parsing never raises: text that does not fit gives NULL, whatever
the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label written into CONTRACT_SOURCE_SYSTEM for every transaction.
SOURCE_SYSTEM_LABEL = "Europe 3"
# CLAIM_TYPE code -> TRANSACTION_TYPE label; anything else is DEFAULT_TYPE_LABEL.
TRANSACTION_TYPE_LABELS = {2: "Corporate", 1: "Private"}
DEFAULT_TYPE_LABEL = "Unknown"
# CLAIM_ID prefix -> TRANSACTION_DIRECTION, first match wins; otherwise the empty string.
DIRECTION_PREFIXES = [("CL", "COINSURANCE"), ("RX", "REINSURANCE")]
DEFAULT_DIRECTION = ""
# Letter prefixes removed from a claim id before reading its number, and the kept length.
SOURCE_ID_PREFIX_PATTERN = "[A-Z]+_"
SOURCE_ID_LENGTH = 10
# Text layouts of the feeds: day.month.year, and day.month.year hour:minute (UTC).
DATE_FORMAT = "dd.MM.yyyy"
DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"
TIMESTAMP_FORMAT = "dd.MM.yyyy HH:mm"
TIMESTAMP_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}\z"
# Fixed-point type of CONFORMED_VALUE.
CONFORMED_VALUE_TYPE = "decimal(16,5)"
# An optionally signed decimal integer, blanks allowed around it.
_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def source_system_label(label: str = SOURCE_SYSTEM_LABEL) -> Column:
    """The constant contract source system label."""
    return F.lit(label)


def contract_source_system_id(contract_id: Column | str = "CONTRAT_ID") -> Column:
    """The claim's contract id as a 64-bit integer."""
    return _c(contract_id).try_cast("bigint")


def strip_id_prefixes(claim_id: Column | str = "CLAIM_ID", pattern: str = SOURCE_ID_PREFIX_PATTERN,
                      length: int = SOURCE_ID_LENGTH) -> Column:
    """Claim id with every letter prefix removed, cut to ``length`` characters (still text)."""
    return F.substring(F.regexp_replace(_c(claim_id), F.lit(pattern), F.lit("")), 1, length)


def integer_from_text(text: Column) -> Column:
    """Optionally signed decimal integer text (blanks around it allowed) as int; else NULL."""
    return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("int"))


def source_system_id(claim_id: Column | str = "CLAIM_ID", pattern: str = SOURCE_ID_PREFIX_PATTERN,
                     length: int = SOURCE_ID_LENGTH) -> Column:
    """Integer source-system id of a claim id; NULL when not numeric or beyond 32 bits."""
    return integer_from_text(strip_id_prefixes(claim_id, pattern, length))


def transaction_type(claim_type: Column | str = "CLAIM_TYPE",
                     labels: Mapping[int, str] = TRANSACTION_TYPE_LABELS,
                     default: str = DEFAULT_TYPE_LABEL) -> Column:
    """Decode a numeric claim type; unknown codes and NULL give ``default`` (never NULL)."""
    code = _c(claim_type).try_cast("int")
    expr = None
    for value, label in labels.items():
        expr = F.when(code == value, label) if expr is None else expr.when(code == value, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def transaction_direction(claim_id: Column | str = "CLAIM_ID",
                          prefixes: Sequence[tuple[str, str]] = tuple(DIRECTION_PREFIXES),
                          default: str = DEFAULT_DIRECTION) -> Column:
    """Direction label from the id's leading characters, case-sensitive, untrimmed."""
    cid = _c(claim_id)
    expr = None
    for prefix, label in prefixes:
        cond = cid.startswith(prefix)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def business_date(text: Column | str = "DATE_OF_LOSS") -> Column:
    """Date from exact ``dd.MM.yyyy`` text naming a real day; otherwise NULL."""
    t = _c(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, DATE_FORMAT))


def utc_timestamp(text: Column | str = "CREATION_DATE") -> Column:
    """Instant from exact ``dd.MM.yyyy HH:mm`` text read as UTC; otherwise NULL.

    The explicit offset makes the result independent of the session time zone.
    """
    t = _c(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(TIMESTAMP_FORMAT + " Z"))
    return F.when(t.rlike(TIMESTAMP_PATTERN), parsed)


def system_timestamp(as_of=None) -> Column:
    """One timestamp for every row of a run: ``as_of`` when given, else the query's start time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    return F.lit(as_of).cast("timestamp")


def conformed_value(amount: Column | str = "AMOUNT", target: str = CONFORMED_VALUE_TYPE) -> Column:
    """Amount as fixed-point, rounded half away from zero from its shortest decimal text.

    NULL, NaN, infinities and values too large for the type give NULL.  Text
    amounts are converted exactly, without passing through a double.
    """
    return _c(amount).try_cast(target)


def nse_id(claim_id: Column | str = "CLAIM_ID", algorithm: str = "md4") -> Column:
    """Transaction key: hex digest of the claim id's UTF-8 bytes.

    ``md4`` (the model's key) runs as a vectorised pandas UDF; ``md5`` and
    ``sha256`` use Spark built-ins for feeds that choose another key.
    """
    cid = _c(claim_id)
    if algorithm == "md4":
        from conformer.functions.md4 import md4_hex

        return md4_hex(cid)
    if algorithm == "md5":
        return F.md5(cid)
    if algorithm == "sha256":
        return F.sha2(cid, 256)
    raise ValueError(f"unknown key algorithm {algorithm!r}")
