"""Strict parsers for string values. Malformed values become null instead of failing the job."""

_NUMBER_PATTERN = (
    r"^ *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_YEAR_FIRST_PATTERN = rf"^{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} {_TIME_PATTERN}\z"
_DAY_FIRST_PATTERN = (
    rf"^([0-9]{{2}})/([0-9]{{2}})/({_YEAR_PATTERN}) ({_TIME_PATTERN})\z"
)


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite doubles with null so that they do not propagate into sums."""
    # Modulo infinity leaves finite values unchanged and returns NaN for non-finite values.
    return f"nanvl(({value}) % double('Infinity'), NULL)"


def number(cell: str) -> str:
    """Parse a finite number, allowing a sign, decimal point, exponent and surrounding spaces."""
    return finite_or_null(
        f"if({cell} RLIKE r'{_NUMBER_PATTERN}', try_cast({cell} AS double), NULL)"
    )


def parse_french_number(cell: str) -> str:
    """Parse a price formatted like ``1 234,50 $``, with regular, no-break or narrow no-break spaces."""
    return number(f"translate({cell}, ',$ \u00a0\u202f', '.')")


def is_blank(cell: str) -> str:
    """Check whether a value is missing (null, blank or ``NaN``), as opposed to malformed."""
    return f"coalesce(trim({cell}) IN ('', 'NaN'), true)"


def parse_utc_timestamp(cell: str) -> str:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return f"if({cell} RLIKE r'{_YEAR_FIRST_PATTERN}', try_cast({cell} AS timestamp_ntz), NULL)"


def parse_day_first_timestamp(cell: str) -> str:
    """Parse a valid timestamp in the exact format ``dd/MM/yyyy HH:mm:ss``."""
    year_first = f"regexp_replace({cell}, r'{_DAY_FIRST_PATTERN}', '$3-$2-$1 $4')"
    return f"if({cell} RLIKE r'{_DAY_FIRST_PATTERN}', try_cast({year_first} AS timestamp_ntz), NULL)"
