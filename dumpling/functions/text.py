"""Column expressions for the text rules shared by the jobs.

Every function takes and returns a ``Column`` built from Spark's own string
functions, so all of them run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace folding of the dump reader: a run of spaces at the very start,
# each CR or LF with the spaces after it, and each tab become one space.
FOLD_PATTERN = r"^ +|[\r\n] *|\t"

# Characters Java's String.trim removes: everything up to U+0020.
JAVA_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A token is a maximal run of characters other than space, tab, LF, CR and form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Java's \s: space, tab, LF, vertical tab, form feed and CR.
JAVA_SPACE_CLASS = r"[ \t\n\x0B\f\r]"

# Leading client address of a log line: digits and dots, then one whitespace character.
CLIENT_ADDRESS_PATTERN = r"^([0-9.]+)" + JAVA_SPACE_CLASS

# A double-bracket link: the text between [[ and the first ]] after it.
LINK_PATTERN = r"(?s)\[\[(.*?)\]\]"


def fold_whitespace(col: Column) -> Column:
    """Fold whitespace as the dump reader does, with ``^`` meaning the start of ``col``."""
    return F.regexp_replace(col, FOLD_PATTERN, " ")


def fold_inside(col: Column) -> Column:
    """Fold whitespace in text that something precedes, so that leading spaces stay."""
    return F.regexp_replace(col, r"[\r\n] *|\t", " ")


def fold_after_prefix(col: Column, prefix_chars: int) -> Column:
    """Keep the first ``prefix_chars`` characters and fold the rest.

    The dump reader folds the text after its start marker, so a record keeps
    its ``<page>`` marker as it is and ``^`` refers to the first character
    after it.
    """
    head = F.substring(col, 1, prefix_chars)
    rest = col.substr(F.lit(prefix_chars + 1), F.length(col))
    return F.concat(head, fold_whitespace(rest))


def java_trim(col: Column) -> Column:
    """Remove every character up to U+0020 from both ends (Java's ``trim``)."""
    return F.regexp_replace(col, JAVA_TRIM_PATTERN, "")


def strip_whitespace(col: Column) -> Column:
    """Delete every space, tab, CR and LF; other characters stay."""
    return F.translate(col, " \t\r\n", "")


def is_blank(col: Column) -> Column:
    """True when ``col`` has no character other than space, tab, CR, LF, VT and FF."""
    return col.rlike(r"^[ \t\r\n\x0B\f]*\z")


def client_address(line: Column) -> Column:
    """The leading address of an access-log line, or NULL when it has none."""
    ip = F.regexp_extract(line, CLIENT_ADDRESS_PATTERN, 1)
    return F.when(ip != "", ip)


def bytes_len(col: Column) -> Column:
    """UTF-8 length in bytes, as a bigint."""
    return F.octet_length(col).cast("bigint")


# An XML entity or character reference.
REFERENCE_PATTERN = r"&(?:amp|lt|gt|quot|apos|#[0-9]{1,7}|#x[0-9A-Fa-f]{1,6});"
_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}


def decode_references(col: Column) -> Column:
    """Decode XML entities and character references once, so ``&amp;lt;`` gives ``&lt;``.

    References to no character (zero, surrogates, beyond U+10FFFF) stay as written.
    """

    def decoded(ref: Column) -> Column:
        digits = F.regexp_extract(ref, "#x?([0-9A-Fa-f]+)", 1)
        code = F.when(ref.startswith("&#x"), F.conv(digits, 16, 10)).otherwise(digits).try_cast("int")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        character = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        out = F.when(valid, character).otherwise(ref)
        for name, char in _ENTITIES.items():
            out = F.when(ref == name, F.lit(char)).otherwise(out)
        return out

    between = F.split(col, REFERENCE_PATTERN, -1)
    refs = F.transform(F.regexp_extract_all(col, F.lit(REFERENCE_PATTERN), 0), decoded)
    joined = F.array_join(F.transform(F.arrays_zip(between.alias("a"), refs.alias("b")),
                                      lambda p: F.concat(p["a"], F.coalesce(p["b"], F.lit("")))), "")
    return F.when(col.contains("&"), joined).otherwise(col)


# The first [dd/Mon/yyyy:HH:MM:SS ±hhmm] of a line.
REQUEST_TIME_PATTERN = r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"
REQUEST_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def request_time(line: Column) -> Column:
    """Request time of a log line in UTC, or NULL when the line has none."""
    text = F.regexp_extract(line, REQUEST_TIME_PATTERN, 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit(REQUEST_TIME_FORMAT)))
