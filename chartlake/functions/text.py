"""Forum text cleaning and tokenising as native regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lower-case http:// or https:// and the longest run after it of "!",
# the ASCII range 0x24..0x5F and a-z (the characters of a URL).
URL_PATTERN = r"https?://[!\x24-\x5Fa-z]+"
# Everything except letters, digits, separators, underscore and the control
# characters that count as white space (0x09-0x0D, 0x1C-0x1F, 0x85).
PUNCTUATION_PATTERN = r"[^\p{L}\p{N}\p{Z}_\x09-\x0D\x1C-\x1F\x85]"
# Runs of white space left after cleaning.
SPACE_PATTERN = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]+"

# Words left out of word clouds.
STOP_WORDS = (
    "the a an and or but to of in on at for with is are was be it this that "
    "i you my me so just not"
).split()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_urls(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def remove_punctuation(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), PUNCTUATION_PATTERN, "")


def clean_text(c: Column | str) -> Column:
    """URLs removed, then punctuation removed, then each newline becomes a space."""
    return F.translate(remove_punctuation(remove_urls(c)), "\n", " ")


def tokens(c: Column | str) -> Column:
    """Lower-cased tokens of already cleaned text, split at white space, empties dropped."""
    parts = F.split(F.lower(_col(c)), SPACE_PATTERN)
    return F.filter(parts, lambda t: t != F.lit(""))


def ngrams(toks: Column, k: int) -> Column:
    """Space-joined runs of ``k`` consecutive tokens, in order (empty when too short).

    Built from ``k`` shifted copies of the token array zipped together, so the
    token expression is evaluated a fixed number of times per row rather than
    once per position.
    """
    if k == 1:
        return toks
    n = F.size(toks)
    shifted = [F.slice(toks, j + 1, F.greatest(n - j, F.lit(1))) for j in range(k)]
    zipped = F.slice(F.arrays_zip(*shifted), 1, F.greatest(n - k + 1, F.lit(1)))
    joined = F.transform(zipped, lambda s: F.concat_ws(" ", *[s[str(j)] for j in range(k)]))
    return F.when(n >= k, joined).otherwise(F.array().cast("array<string>"))


def materialized(df, expr: Column, name: str):
    """``df`` with ``expr`` computed once per row into column ``name``.

    Generating the value (explode of a one-element array) keeps the optimizer
    from copying an expensive expression into every place that uses it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
