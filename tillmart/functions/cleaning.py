"""Expressions for cleaning raw ids, strings and numbers."""

from tillmart.functions.sql import case_when, literal, one_of

# Unicode whitespace characters.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder strings that upstream exports use for missing values.
MISSING_MARKERS = ("", "nan", "NaN", "None", "<NA>")

_PADDED_TEMPLATE = r"(?U)\A\s*+{}\s*+\z"
_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = _PADDED_TEMPLATE.format(_MANTISSA_PATTERN + "(?:[eE][+-]?[0-9]++)?")
# An exponent of five or more digits cannot yield an integer id and would stall the decimal cast.
_CASTABLE_NUMBER_PATTERN = _PADDED_TEMPLATE.format(
    _MANTISSA_PATTERN + "(?:[eE][+-]?0*[0-9]{1,4})?"
)
_ZERO_PATTERN = _PADDED_TEMPLATE.format(
    r"[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?[0-9]++)?"
)
# Fast path for ids that are already clean, such as 12345 and KIT-12345. Nearly every row matches.
_CLEAN_ID_PATTERN = r"\A(?:[1-9][0-9]*+|[A-Za-z]++-?[0-9]++)\z"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def clean_text(text: str, fallback: str | None = None) -> str:
    """Trim ``text`` and replace nulls and missing-value markers with ``fallback``."""
    stripped = strip(text)
    is_present = f"NOT {one_of(stripped, MISSING_MARKERS)}"
    return case_when([(is_present, stripped)], literal(fallback))


def clean_code(code: str) -> str:
    """Apply ``clean_text`` with a fast path for the single-character codes on every daily row."""
    return case_when(
        [(f"octet_length({code}) = 1 AND {code} > ' '", code)], clean_text(code)
    )


def clean_id(raw: str) -> str:
    """Normalize a product id to the canonical form used to join all tables.

    Integer values of up to 18 digits become plain integer strings, so ``007``, ``7.0`` and
    ``0.7e1`` all become ``7``. Other values go through ``clean_text`` and have one trailing ``.0``
    removed.
    """
    rounded = f"CAST(try_cast({strip(raw)} AS DECIMAL(18, 0)) AS STRING)"
    # Rounding is lossless if and only if it preserves the significant digits.
    significant_digits = f"btrim(regexp_replace({raw}, '[eE].*|[^0-9]', ''), '0')"
    is_integer = f"{_rlike(raw, _CASTABLE_NUMBER_PATTERN)} AND btrim({rounded}, '-0') = {significant_digits}"
    zero_suffix_pattern = literal(r"\.0\z")
    return case_when(
        [
            (_rlike(raw, _CLEAN_ID_PATTERN), raw),
            (is_integer, rounded),
            (_rlike(raw, _ZERO_PATTERN), "'0'"),
        ],
        f"regexp_replace({clean_text(raw)}, {zero_suffix_pattern}, '')",
    )


def id_join_key(raw: str) -> str:
    """Apply ``clean_id`` and replace null with an empty string, which is never a product id.

    Spark adds a null filter to the scan for a nullable join key, which would clean every id twice.
    Rows with an empty key are dropped by the join to the catalog.
    """
    return f"coalesce({clean_id(raw)}, '')"


def clean_number(number: str) -> str:
    """Round a double to four decimals, half away from zero. NaN and infinities become null.

    ``round`` converts via a decimal string, so it is used only for near-ties and very large values.
    """
    scaled = f"{number} * 1e4"
    can_use_rint = f"abs({scaled} - rint({scaled})) < 0.49D AND abs({number}) < 1e9"
    return case_when(
        [
            (can_use_rint, f"CAST(rint({scaled}) AS BIGINT) / 1e4"),
            (is_finite(number), f"round({number}, 4)"),
        ]
    )


def is_finite(number: str) -> str:
    """Check that a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"abs({number}) < double('inf')"


def parse_number(text: str) -> str:
    """Parse a decimal string as a double, or return null. A plain cast would accept ``12D``."""
    return case_when(
        [(_rlike(text, _NUMBER_PATTERN), f"try_cast({strip(text)} AS DOUBLE)")]
    )


def match_key(name: str) -> str:
    """Normalize a company name for matching: uppercase, no commas, single spaces."""
    separator_pattern = literal(r"(?U)[,\s]+")
    return f"regexp_replace({strip(f'upper({name})')}, {separator_pattern}, ' ')"


def _rlike(text: str, pattern: str) -> str:
    return f"{text} RLIKE {literal(pattern)}"
