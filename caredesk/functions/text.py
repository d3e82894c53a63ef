"""String normalization for names, categories and object keys."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import expr

# ASCII whitespace and punctuation delimit words, except for the apostrophe. The space is omitted
# because `initcap` already handles it.
_WORD_DELIMITERS = [
    char for char in string.whitespace + string.punctuation if char not in "' "
]
_WORD_DELIMITER_PATTERN = (
    "([" + "".join(rf"\x{ord(char):02x}" for char in _WORD_DELIMITERS) + "])"
)


def proper_case(text: str) -> Column:
    """Convert to title case: `bo-ra o'LUND` becomes `Bo-Ra O'lund`.

    `initcap` only splits words on spaces, so a temporary space is inserted after all other
    delimiters and removed afterwards. Whitespace is not trimmed.
    """
    padded = f"regexp_replace({text}, r'{_WORD_DELIMITER_PATTERN}', '$1 ')"
    capitalized = (
        f"regexp_replace(initcap({padded}), r'{_WORD_DELIMITER_PATTERN} ', '$1')"
    )
    return expr(
        f"IF({text} RLIKE r'{_WORD_DELIMITER_PATTERN}', {capitalized}, initcap({text}))"
    )


def normalize_text(text: str) -> Column:
    """Trim and lowercase a string for comparison, returning null if the result is empty."""
    return expr(f"lower(nullif(trim({text}), ''))")


def base_name(key: str) -> Column:
    """Return the part of an object key after the last slash."""
    return expr(f"substring_index({key}, '/', -1)")


def strip_byte_order_mark(text: str) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add to files."""
    return expr(f"IF(startswith({text}, '\ufeff'), substr({text}, 2), {text})")
