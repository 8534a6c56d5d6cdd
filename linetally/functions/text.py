"""Column expressions for splitting, trimming and tokenising raw text lines.

Everything here returns a ``Column`` built from Spark's own SQL functions, so it
runs inside whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set Java's String.trim removes from both ends.
# Spark's own trim only removes spaces, so a trailing tab or CR would survive it.
TRIM_CHARS = "".join(chr(code) for code in range(0x00, 0x21))

# Line breaks inside one stored cell: CRLF, a lone CR or a lone LF.
LINE_BREAKS = r"\r\n|\r|\n"

# Before words are split, everything but ASCII letters and the whitespace class of Java
# regular expressions (space, tab, LF, VT, FF, CR) is deleted. The deletion works on
# bytes: every byte value from 0x00 to 0xFF other than those characters is dropped. Every
# byte of a multi-byte UTF-8 character is 0x80 or above, so deleting these bytes from the
# UTF-8 encoding removes exactly the characters that are not kept.
KEPT_CHARS = string.ascii_letters + " \t\n\x0b\f\r"
DELETED_BYTES = "".join(chr(b) for b in range(0x100) if chr(b) not in KEPT_CHARS)

# The lowercase ASCII vowels counted by the vowel analysis.
VOWELS = ("a", "e", "i", "o", "u")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends of a string."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def before_first(c: Column | str, sep: str) -> Column:
    """Text before the first ``sep``; the whole string when ``sep`` is absent."""
    return F.substring_index(_col(c), sep, 1)


def after_first(c: Column | str, sep: str) -> Column:
    """Text after the first ``sep``; ``''`` when ``sep`` is absent."""
    col = _col(c)
    pos = F.instr(col, sep)
    return F.when(pos > 0, F.substr(col, pos + F.lit(len(sep)))).otherwise(F.lit(""))


def split_fields(c: Column | str, sep: str = ",", limit: int = -1) -> Column:
    """Split at every literal ``sep`` (at most ``limit`` parts), keeping empty fields."""
    return F.split(_col(c), _quote(sep), limit)


def field(parts: Column, index: int) -> Column:
    """The 0-based ``index``-th element of an array, NULL when the array is shorter."""
    return F.get(parts, index)


def split_cell_lines(c: Column | str) -> Column:
    """Split a stored cell at CRLF, CR or LF into its lines, keeping empty pieces."""
    return F.split(_col(c), LINE_BREAKS, -1)


def letters_and_spaces(c: Column | str) -> Column:
    """Delete every character that is not an ASCII letter or ASCII whitespace.

    Equal to ``regexp_replace(c, '[^A-Za-z\\s]', '')`` but several times faster: the
    UTF-8 bytes are viewed one byte per character (ISO-8859-1) and the unwanted byte
    values are dropped with ``translate``, a table lookup per byte instead of a regular
    expression. The result is plain ASCII, so it reads the same in any encoding.
    """
    as_bytes = F.decode(F.encode(_col(c), "UTF-8"), "ISO-8859-1")
    return F.translate(as_bytes, DELETED_BYTES, "")


def long_words(c: Column | str, min_len: int = 7) -> Column:
    """Array of the long words of a cell, in order of appearance.

    Characters other than ASCII letters and whitespace are deleted (so ``well-known``
    becomes ``wellknown`` and accented letters vanish), then the text is lowercased and
    split at single spaces; words of at least ``min_len`` characters are kept. A tab is
    not a separator, so it stays inside its word and counts toward its length. Line
    breaks inside the cell end a word, as if the cell had been split into lines first.

    A word is a maximal run of characters other than space, CR and LF (cleaning keeps CR
    and LF, so they still mark where the cell's lines end), and one regular-expression
    scan that extracts such runs of ``min_len`` or more yields exactly the kept words
    without materialising the short ones.
    """
    cleaned = F.lower(letters_and_spaces(_col(c)))
    return F.regexp_extract_all(cleaned, F.lit("[^ \r\n]{%d,}+" % min_len), 0)


def word_pairs(c: Column | str, min_len: int = 5) -> Column:
    """Array of the kept two-word phrases of a text, in order of appearance.

    The text is lowercased first (so the Kelvin sign becomes ``k``), then everything but
    ASCII letters and whitespace is deleted and the rest split at single spaces. Tokens are
    paired by position, 1-2, 3-4 and so on; empty tokens from doubled or leading spaces
    take a position and an odd last token is dropped. A pair is kept when both tokens have
    at least ``min_len`` characters, and the phrase is the two joined by one space.

    One regular-expression scan takes every pair, kept or not, so alignment never drifts
    and a long run of short words costs no stack; the length test follows on the pairs.
    """
    cleaned = letters_and_spaces(F.lower(_col(c)))
    # Possessive runs (*+, {n,}+): a token never contains a space, so giving characters
    # back can never help a match, and forbidding it saves the regex engine the attempts.
    pairs = F.regexp_extract_all(cleaned, F.lit(r"([^ ]*+ [^ ]*+)(?: |\z)"), 1)
    return F.filter(pairs, lambda pair: pair.rlike(r"^[^ ]{%d,}+ [^ ]{%d,}+\z" % (min_len, min_len)))


def plain_words(c: Column | str) -> Column:
    """Array of the words of a text, in order: lowercased, without anything but ASCII letters, split at white space.

    Case and punctuation don't matter, so ``Well-known`` is ``wellknown``; words of any length count.
    """
    return F.regexp_extract_all(letters_and_spaces(F.lower(_col(c))), F.lit("[a-z]++"), 0)


def char_count(c: Column | str, ch: str) -> Column:
    """Occurrences of the single character ``ch`` in a string, case-sensitive."""
    col = _col(c)
    return F.length(col) - F.length(F.replace(col, F.lit(ch), F.lit("")))


def whole_number(c: Column | str, trim: bool = True) -> Column:
    """A string read as a BIGINT (after Java-style trimming unless ``trim`` is false);
    NULL when it is not an optionally signed run of digits that fits."""
    text = java_trim(c) if trim else _col(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def decimal_number(c: Column | str) -> Column:
    """A string read as a DOUBLE after Java-style trimming; NULL when it is not a number."""
    return java_trim(c).try_cast("double")


def plain_decimal(c: Column | str) -> Column:
    """A string read as a DOUBLE after Java-style trimming; NULL unless it is written in
    decimal digits, so ``NaN``, ``Infinity``, ``0x1p3`` and ``100d`` are no numbers here."""
    text = java_trim(c)
    return F.when(text.rlike(r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"), text.try_cast("double"))


_REGEX_META = set("\\^$.|?*+()[]{}")


def _quote(sep: str) -> str:
    """Regular-expression quote of a literal separator for ``split``.

    Plain separators such as ``,``, ``@`` or a tab are passed as they are; anything with
    a metacharacter is wrapped in ``\\Q...\\E``.
    """
    return "\\Q" + sep + "\\E" if any(ch in _REGEX_META for ch in sep) else sep
