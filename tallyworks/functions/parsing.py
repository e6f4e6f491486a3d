"""Validation and parsing of amount, date and time strings.

Each function takes the name of a string column and returns a Spark SQL expression, for use
as a validation rule's condition or as a conversion in ``selectExpr``.
"""

AMOUNT_PLACES = 4
AMOUNT_TYPE = f"decimal(18,{AMOUNT_PLACES})"

# Accepted formats: an unsigned decimal, DD.MM.YYYY H:MM:SS, YYYY-MM-DD, H:MM[:SS], an integer.
# In Spark's regular expressions, \d matches only ASCII digits.
AMOUNT_PATTERN = r"\d{1,12}(?:\.\d+)?"
DATETIME_PATTERN = r"(?!00)[0-3]\d\.(?:0[1-9]|1[0-2])\.(?!0000)\d{4} (?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d"
ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
INTEGER_PATTERN = r"-?\d+"


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether the entire string, including any trailing newline, matches ``pattern``."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def is_amount(text: str) -> str:
    """Check whether the string is an unsigned decimal with up to 12 integer digits. Nulls propagate."""
    return matches_pattern(text, AMOUNT_PATTERN)


def to_amount(text: str) -> str:
    """Cast a string that passes ``is_amount`` to a decimal, rounded half up to four places."""
    return f"try_cast({text} AS {AMOUNT_TYPE})"


def is_datetime(text: str) -> str:
    """Check whether the string is a valid date and time in day-first format. Nulls propagate.

    Every month has at least 28 days, so only later days need calendar validation.
    """
    return f"({matches_pattern(text, DATETIME_PATTERN)} AND ({text} < '29' OR {to_datetime(text)} IS NOT NULL))"


def to_datetime(text: str) -> str:
    """Reformat a string that passes ``is_datetime`` as ISO and cast it to ``timestamp_ntz``."""
    year, month, day, time = (
        f"substr({text}, {substr_args})"
        for substr_args in ("7, 4", "4, 2", "1, 2", "11")
    )
    return (
        f"try_cast(concat({year}, '-', {month}, '-', {day}, {time}) AS timestamp_ntz)"
    )


def parse_date(text: str) -> str:
    """Parse an ISO date, returning null for invalid input."""
    return (
        f"if({matches_pattern(text, ISO_DATE_PATTERN)}, try_cast({text} AS date), NULL)"
    )


def parse_integer(text: str, data_type: str) -> str:
    """Parse a plain base-10 integer as ``data_type``, returning null for invalid or out-of-range input."""
    return f"if({matches_pattern(text, INTEGER_PATTERN)}, try_cast({text} AS {data_type}), NULL)"


def parse_clock(text: str) -> str:
    """Parse ``H:MM``, ``H:MM:SS`` or ``H:MM:SS.fff`` into whole seconds since midnight, or null if invalid."""
    since_midnight = f"try_cast('1970-01-01 ' || {text} AS timestamp_ntz) - timestamp_ntz '1970-01-01'"
    return f"if({matches_pattern(text, CLOCK_PATTERN)}, int({since_midnight}), NULL)"
