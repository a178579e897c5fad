"""Cleaning functions for manually entered fields. Each takes and returns a Spark SQL expression."""

from cohortspark.functions.sql_text import literal, quote_literals

# Missing-value tokens written by spreadsheets and data tools. Matching is case-sensitive and does not trim whitespace.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x0009, 0x000E),
        *(0x0020, 0x0085, 0x00A0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)

_PLAIN_INTEGER = literal(r"^-?[0-9]{1,15}+\z")
_DECIMAL_NUMBER = literal(r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z")


def is_missing(field: str) -> str:
    """Check whether a field is null, empty or a missing-value token."""
    return f"({field} IS NULL OR {field} IN ('', {quote_literals(MISSING_TOKENS)}))"


def missing_to_null(field: str) -> str:
    """Replace missing values with null and leave other values unchanged."""
    return f"IF({is_missing(field)}, NULL, {field})"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace. By default, Spark's ``trim`` removes only ASCII spaces.

    Trimming with a character list is slow, so it is skipped for text that starts and ends with visible ASCII.
    """
    last_char = f"substring({text}, -1)"
    is_trimmed = (
        f"{text} >= '!' AND {text} <= '~' AND {last_char} >= '!' AND {last_char} <= '~'"
    )
    return f"IF({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def clean_text(field: str) -> str:
    """Replace missing values with null and trim the rest. Whitespace-padded tokens are not treated as missing."""
    return f"IF({is_missing(field)}, NULL, {strip(field)})"


def normalize_sex(text: str) -> str:
    """Return the first character of the uppercased text, or null if the text is empty."""
    return f"IF({text} = '', NULL, substring(upper({text}), 1, 1))"


def parse_whole_number(field: str) -> str:
    """Parse a field as a double: null if non-numeric, NaN if fractional or at least 10^15 in magnitude.

    Integers below 10^15 are exact as doubles. The integer check inspects the digits, because a double
    cannot distinguish ``3.00000000000000000001`` from 3, or ``1e-400`` from 0. This rarely used path is wrapped
    in a lambda, which Spark does not inline, to keep a sheet's generated code within the JIT size limit.
    """
    digits = "translate(regexp_extract(_text, '^[^eE]*', 0), '+-.', '')"
    n_significant = f"length(trim(TRAILING '0' FROM {digits}))"
    n_integer_digits = "length(regexp_extract(_text, '^[+-]?([0-9]*)', 1))"
    exponent = "double(regexp_extract(concat(_text, 'e0'), '[eE]([^e]*)', 1))"
    is_valid = f"{n_significant} <= greatest({n_integer_digits} + {exponent}, 0) AND abs(double(_text)) < 1e15"
    fallback_expr = f"IF(_text RLIKE {_DECIMAL_NUMBER}, IF({is_valid}, double(_text), double('NaN')), NULL)"
    return f"""
        IF({field} RLIKE {_PLAIN_INTEGER}, double(bigint({field})),
           transform(array({strip(field)}), _text -> {fallback_expr})[0])"""
