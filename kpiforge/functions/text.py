"""Text expressions: UTM label extraction, label decoding and romanization.

All of them are native column expressions, so they run inside whole-stage
code generation with no Python in the executor's hot path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# First 'utm_campaign=' followed by at least one character other than '&';
# the regex engine skips an empty occurrence and tries the next one.
UTM_CAMPAIGN_PATTERN = r"utm_campaign=([^&]+)"


def utm_campaign_label(url_parameters: Column) -> Column:
    """The raw UTM campaign label of a URL query string.

    The value after the first non-empty ``utm_campaign=`` up to the next
    ``&``, lower-cased and still percent-encoded; the text ``nan`` and a
    missing key give NULL.
    """
    raw = F.regexp_extract(url_parameters, UTM_CAMPAIGN_PATTERN, 1)
    lowered = F.lower(raw)
    return F.when((raw != "") & (lowered != "nan"), lowered)


_REPLACEMENT_CHAR = "�"
# A '%' that is not followed by two hexadecimal digits; checked explicitly
# because the JVM decoder also accepts a sign, reading '%+9' as a byte.
MALFORMED_ESCAPE = "%(?![0-9a-fA-F]{2})"


def _occurrences(text: Column, needle: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)


def decode_label(raw: Column) -> tuple[Column, Column]:
    """Percent-decode a label as UTF-8: ``(decoded, undecodable)``.

    ``+`` becomes a space and ``%XX`` a byte. A ``%`` without two hex digits
    after it, or bytes that are not UTF-8, leave the label unchanged and set
    ``undecodable``. Invalid
    bytes show up as extra U+FFFD characters beyond those the label spelled
    out itself (literally or as ``%ef%bf%bd``).
    """
    attempt = F.try_url_decode(raw)
    spelled = _occurrences(raw, _REPLACEMENT_CHAR) + _occurrences(F.lower(raw), "%ef%bf%bd")
    malformed = raw.rlike(MALFORMED_ESCAPE)
    bad = malformed | attempt.isNull() | (_occurrences(attempt, _REPLACEMENT_CHAR) > spelled)
    undecodable = F.when(raw.isNotNull(), bad)
    return F.when(bad, raw).otherwise(attempt), undecodable


# Ukrainian Cyrillic in Latin letters: the national romanization table applied
# without positional rules. Multi-letter outputs, lower then capital forms.
UKRAINIAN_DIGRAPHS = [
    ("є", "ie"), ("ж", "zh"), ("х", "kh"), ("ц", "ts"), ("ч", "ch"), ("ш", "sh"), ("щ", "shch"),
    ("ю", "iu"), ("я", "ia"),
    ("Є", "Ie"), ("Ж", "Zh"), ("Х", "Kh"), ("Ц", "Ts"), ("Ч", "Ch"), ("Ш", "Sh"), ("Щ", "Shch"),
    ("Ю", "Iu"), ("Я", "Ia"),
]
# Single-letter outputs, position by position.
UKRAINIAN_LETTERS_FROM = "абвгґдеизіїйклмнопрстуфАБВГҐДЕИЗІЇЙКЛМНОПРСТУФ"
UKRAINIAN_LETTERS_TO = "abvhgdeyziiiklmnoprstufABVHGDEYZIIIKLMNOPRSTUF"
# Soft signs and apostrophes are dropped.
UKRAINIAN_DROPPED = "ьЬ'’ʼ"


def romanize_ukrainian(text: Column, mapping: Mapping[str, str] | None = None) -> Column:
    """Rewrite Ukrainian Cyrillic letters in Latin letters.

    Any other character, other Cyrillic letters included, is kept. ``mapping`` replaces
    the national table by another one, from single characters to texts of any length.
    """
    out = text
    if mapping is not None:
        # One pass over the characters, so that what a letter becomes is not rewritten again.
        table = F.create_map(*[F.lit(part) for pair in mapping.items() for part in pair])
        return F.array_join(F.transform(F.split(text, ""), lambda c: F.coalesce(table[c], c)), "") if mapping else out
    for cyr, lat in UKRAINIAN_DIGRAPHS:
        out = F.replace(out, F.lit(cyr), F.lit(lat))
    return F.translate(out, UKRAINIAN_LETTERS_FROM + UKRAINIAN_DROPPED, UKRAINIAN_LETTERS_TO)


def contains_ignore_case(text: Column, needle: str) -> Column:
    """True when ``text`` contains ``needle`` in any case; NULL text is False."""
    return F.coalesce(F.lower(text).contains(needle.lower()), F.lit(False))


def distinct_code_points(text: Column) -> Column:
    """Number of distinct Unicode code points in ``text``; NULL stays NULL.

    Splitting on the empty pattern yields one element per code point (a
    character outside the Basic Multilingual Plane stays whole), line breaks
    included. Empty text splits into one empty element, so it is handled
    apart and gives 0.
    """
    chars = F.split(text, "")
    return F.when(text == "", F.lit(0)).when(text.isNotNull(), F.size(F.array_distinct(chars)))
