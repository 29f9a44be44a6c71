"""UTF-8 handling as JVM expressions.

The relay decodes each payload as UTF-8 and encodes it again. Ill-formed input
must become U+FFFD exactly as the JVM's lenient decoder (``new String(bytes,
UTF_8)``) does: one replacement per maximal ill-formed subsequence, one per byte
for overlong and above-U+10FFFF forms, one for a three-byte encoded surrogate.

``decode(b, 'UTF-8')`` raises on bad input and ``make_valid_utf8`` differs on
encoded surrogates, but ``encode(cast(b AS string), 'UTF-8')`` goes through the
JVM decoder and matches it byte for byte. Every function here stays inside
whole-stage codegen; no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed UTF-8 byte sequences (Unicode Table 3-7), written over the
# ISO-8859-1 reading of the bytes so that one character stands for one byte.
WELL_FORMED_SEQUENCE = (
    "(?:[\\x00-\\x7F]"
    "|[\\xC2-\\xDF][\\x80-\\xBF]"
    "|\\xE0[\\xA0-\\xBF][\\x80-\\xBF]"
    "|[\\xE1-\\xEC\\xEE\\xEF][\\x80-\\xBF]{2}"
    "|\\xED[\\x80-\\x9F][\\x80-\\xBF]"
    "|\\xF0[\\x90-\\xBF][\\x80-\\xBF]{2}"
    "|[\\xF1-\\xF3][\\x80-\\xBF]{3}"
    "|\\xF4[\\x80-\\x8F][\\x80-\\xBF]{2})"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_utf8(data) -> Column:
    """Bytes decoded leniently as UTF-8 and encoded again; null stays null.

    Well-formed input, including BOM, NUL and CR/LF, comes back byte for byte.
    The result is always well-formed, so repairing twice changes nothing.
    """
    return F.encode(_col(data).cast("string"), "UTF-8")


def decode_utf8(data) -> Column:
    """Text of a payload, with ill-formed bytes replaced by U+FFFD."""
    return repair_utf8(data).cast("string")


def encode_utf8(text) -> Column:
    """UTF-8 bytes of text."""
    return F.encode(_col(text), "UTF-8")


def is_well_formed_utf8(data) -> Column:
    """True when the bytes are well-formed UTF-8 in the Unicode sense; null for null."""
    return F.is_valid_utf8(_col(data).cast("string"))


def well_formed_prefix_length(data) -> Column:
    """Length in bytes of the longest well-formed UTF-8 prefix of the bytes.

    A payload cut inside a multi-byte character gets the offset where that
    character starts. The possessive quantifier keeps the JVM regex engine from
    backtracking, so long payloads run in linear time without deep recursion.
    """
    latin1 = F.decode(_col(data), "ISO-8859-1")
    return F.length(F.regexp_extract(latin1, "^" + WELL_FORMED_SEQUENCE + "*+", 0)).cast(
        "bigint"
    )
