"""Text cleaning and tokenization as Spark column expressions.

Every rule is a built-in string or regular-expression function, so the whole
cleaning chain compiles into one projection that runs inside the JVM.  Words
are maximal runs of Unicode letters, Unicode decimal digits and underscores;
"ASCII word characters" are ``[A-Za-z0-9_]``.  Rule boundaries use look-around
on that word class instead of ``\\b``, whose meaning differs between engines.

The cleaning chain, in order:

1. lower-case, collapse each run of ASCII whitespace into one space;
2. delete the entity spellings ``&quot;`` and then ``&amps``;
3. delete 18 punctuation characters, fusing their neighbours;
4. delete stand-alone numbers of 1 to 9 ASCII digits with one following
   whitespace character;
5. delete words of 1 to 3 ASCII word characters, then trim;
6. put a space on both sides of every word, so leftover symbols become tokens;
7. drop stage-1 stop words;
8. turn runs of hyphens and spaces into one space, then trim;
9. delete ASCII word runs holding a digit, then trim.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode word characters: letters, decimal digits and the underscore.
WORD_CLASS = r"\p{L}\p{Nd}_"
# The six ASCII whitespace characters: space, tab, LF, VT, FF and CR.
ASCII_WHITESPACE = r" \t\n\x0B\f\r"
# What a Java-style trim strips from both ends: every character up to U+0020.
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x21))
# The two entity spellings the cleaning deletes, in the order they are deleted.
ENTITY_SPELLINGS = ("&quot;", "&amps")
# The 18 punctuation characters the cleaning deletes.
PUNCTUATION = ":;,.+/{}()&$*%'?=!"

_NOT_AFTER_WORD = f"(?<![{WORD_CLASS}])"
_NOT_BEFORE_WORD = f"(?![{WORD_CLASS}])"
_WHITESPACE_RUN = f"[{ASCII_WHITESPACE}]+"
_NUMBER_WORD = f"{_NOT_AFTER_WORD}[0-9]{{1,9}}{_NOT_BEFORE_WORD}[{ASCII_WHITESPACE}]?"
_SHORT_ASCII_WORD = f"{_NOT_AFTER_WORD}[A-Za-z0-9_]{{1,3}}{_NOT_BEFORE_WORD}"
_WORD_RUN = f"([{WORD_CLASS}]+)"
_HYPHENS_AND_SPACES = "[- ]+"
# A maximal ASCII word run that holds a digit.  The run must start after a
# non-ASCII-word character, and the possessive letter prefix keeps matching
# linear in the length of the run.
_DIGIT_ASCII_RUN = r"(?<![A-Za-z0-9_])[A-Za-z_]*+[0-9][A-Za-z0-9_]*+"


def as_text(col: Column | str) -> Column:
    """The text of a column, with NULL read as the empty string."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def java_trim(col: Column) -> Column:
    """Strip every character up to U+0020 from both ends."""
    return F.btrim(col, F.lit(TRIM_CHARACTERS))


def normalize_text(col: Column) -> Column:
    """Unicode lower case; each run of ASCII whitespace becomes one space."""
    return F.regexp_replace(F.lower(col), _WHITESPACE_RUN, " ")


def strip_entities(col: Column) -> Column:
    """Delete every ``&quot;``, then every ``&amps``."""
    for spelling in ENTITY_SPELLINGS:
        col = F.replace(col, F.lit(spelling), F.lit(""))
    return col


def strip_punctuation(col: Column) -> Column:
    """Delete each of the 18 punctuation characters."""
    return F.translate(col, PUNCTUATION, "")


def drop_numbers(col: Column) -> Column:
    """Delete words of 1 to 9 ASCII digits with one following whitespace character."""
    return F.regexp_replace(col, _NUMBER_WORD, "")


def drop_short_words(col: Column) -> Column:
    """Delete words of 1 to 3 ASCII word characters, then trim."""
    return java_trim(F.regexp_replace(col, _SHORT_ASCII_WORD, ""))


def split_symbols(col: Column) -> Column:
    """Put one space directly before and after every word."""
    return F.regexp_replace(col, _WORD_RUN, " $1 ")


def remove_stopwords(col: Column, words: Sequence[str], fold_case: bool = True) -> Column:
    """Split on single spaces, drop stop-word pieces, join with single spaces.

    Empty pieces are kept, so existing runs of spaces survive.  With
    ``fold_case`` a piece is compared by its lower case; the cleaning chain
    works on text that is already lower case and skips the fold.
    """
    if not words:
        return col
    stop = list(dict.fromkeys(words))
    pieces = F.split(col, " ", -1)
    kept = F.filter(pieces, lambda piece: ~(F.lower(piece) if fold_case else piece).isin(stop))
    return F.array_join(kept, " ")


def split_hyphens(col: Column) -> Column:
    """Each run of hyphens and spaces becomes one space, then trim."""
    return java_trim(F.regexp_replace(col, _HYPHENS_AND_SPACES, " "))


def drop_digit_words(col: Column) -> Column:
    """Delete each maximal ASCII word run holding a digit, then trim."""
    return java_trim(F.regexp_replace(col, _DIGIT_ASCII_RUN, ""))


def clean_text(col: Column | str, stage1: Sequence[str]) -> Column:
    """The nine cleaning rules, in order, on raw text (NULL is empty)."""
    text = as_text(col)
    text = normalize_text(text)
    text = strip_entities(text)
    text = strip_punctuation(text)
    text = drop_numbers(text)
    text = drop_short_words(text)
    text = split_symbols(text)
    text = remove_stopwords(text, stage1, fold_case=False)
    text = split_hyphens(text)
    return drop_digit_words(text)


def tokenize(col: Column) -> Column:
    """Split cleaned text on single spaces; empty tokens are dropped."""
    return F.array_remove(F.split(col, " ", -1), "")


def drop_stopword_tokens(tokens: Column, words: Sequence[str]) -> Column:
    """Remove tokens exactly equal to a stop word, keeping order and repeats."""
    if not words:
        return tokens
    stop = list(dict.fromkeys(words))
    return F.filter(tokens, lambda token: ~token.isin(stop))
