"""Pieces shared by the DuckDB reference statements that sit beside the jobs.

DuckDB's regular expressions are RE2: ``\\s`` is ASCII only and there is no
``\\p{IsWhite_Space}``, so the whitespace sets are spelled out as code-point classes.
"""

# Python's str.strip() whitespace (str.isspace()), as an RE2 class.
PY_SPACE = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# The Unicode White_Space property, as an RE2 class.
WHITE_SPACE = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Accepted starts of a stored date (see postflow.functions.dates.DATE_SHAPES).
DATE_SHAPES_RE2 = (
    r"^(\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}|[A-Z][a-z]{2}, \p{Nd}{1,2} [A-Z][a-z]{2} \p{Nd}{4}"
    r"|\p{Nd}{2}/\p{Nd}{2}/\p{Nd}{4}|\p{Nd}{10,13}$)"
)


def strip_sql(expr: str) -> str:
    """DuckDB expression stripping Python whitespace from both ends of ``expr``."""
    return f"regexp_replace({expr}, '^{PY_SPACE}+|{PY_SPACE}+$', '', 'g')"

_ISO = (r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?"
        r"(Z|[+-][0-9]{2}:?[0-9]{2})?)?")
_RFC = (r"(?:[A-Za-z]{3}, )?([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) "
        r"(GMT|UTC|Z|[+-][0-9]{4})")
_DMY = r"([0-9]{2})/([0-9]{2})/([0-9]{4})"
_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"


def _offset_sql(zone: str) -> str:
    z = f"replace({zone}, ':', '')"
    return (f"CASE WHEN {zone} IN ('', 'Z', 'GMT', 'UTC') THEN '+00:00' "
            f"ELSE substr({z}, 1, 3) || ':' || substr({z}, 4, 2) END")


def parse_ts_sql(expr: str) -> str:
    """DuckDB expression parsing a creation string to a UTC ``TIMESTAMP`` by the rules of
    :func:`postflow.functions.dates.parse_timestamp`."""
    s = strip_sql(expr)

    def g(pattern: str, i: int) -> str:
        return f"regexp_extract({s}, '^{pattern}$', {i})"

    iso = (f"{g(_ISO, 1)} || 'T' || CASE WHEN {g(_ISO, 2)} = '' THEN '00:00' ELSE {g(_ISO, 2)} END"
           f" || CASE WHEN {g(_ISO, 3)} = '' THEN ':00' ELSE {g(_ISO, 3)} END || {_offset_sql(g(_ISO, 4))}")
    month = f"list_position({_MONTHS}, {g(_RFC, 2)})"
    rfc = (f"{g(_RFC, 3)} || '-' || lpad(CAST({month} AS VARCHAR), 2, '0') || '-' || lpad({g(_RFC, 1)}, 2, '0')"
           f" || 'T' || {g(_RFC, 4)} || {_offset_sql(g(_RFC, 5))}")
    dmy = f"{g(_DMY, 3)} || '-' || {g(_DMY, 2)} || '-' || {g(_DMY, 1)} || 'T00:00:00+00:00'"
    text = (f"CASE WHEN regexp_full_match({s}, '{_ISO}') THEN {iso} "
            f"WHEN regexp_full_match({s}, '{_RFC}') AND coalesce({month}, 0) > 0 THEN {rfc} "
            f"WHEN regexp_full_match({s}, '{_DMY}') THEN {dmy} END")
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{13}}') THEN make_timestamp(CAST({s} AS BIGINT) * 1000) "
            f"WHEN regexp_full_match({s}, '[0-9]{{10}}') THEN make_timestamp(CAST({s} AS BIGINT) * 1000000) "
            f"ELSE CAST(timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ)) AS TIMESTAMP) END")


def fold_sql(expr: str) -> str:
    """DuckDB accent- and case-insensitive form (marks removed, lower-cased)."""
    return f"lower(strip_accents({expr}))"
