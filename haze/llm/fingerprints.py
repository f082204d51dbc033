"""Winnowed fingerprints of texts, with expressions of Spark only.

Words end at white space.  In scripts that write none between words, and after the
first characters of a very long word, every character counts as a word.

All runs of a few words are hashed, and every window of neighbouring runs keeps
its smallest hash, the rightmost among equals.  Two texts that share
``GRAM_WORDS + WINDOW - 1`` words in a row therefore share a hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from haze.llm.steps import saved

GRAM_WORDS, WINDOW = 4, 4
LOW = 2**31 - 1
#: Thai, Lao, Burmese and Khmer, kana, and Chinese characters.
UNSPACED = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
SPACES = r"[\s\p{Z}]+"
BETWEEN_WORDS = rf"{SPACES}|(?<=[{UNSPACED}]|[^\s\p{{Z}}]{{24}})(?=[^\s\p{{Z}}])"
#: Texts without a match have the same words if they are cut at white space alone, which is far cheaper.
UNUSUAL = rf"[{UNSPACED}]|[^\s\p{{Z}}]{{25}}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once a row and not at each use inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def winnowed(text: Column) -> Column:
    """The chosen hashes with their word positions, as an array of longs in text order.

    The upper half of a value is the hash; the lower half falls with the position, so
    that the smallest value is the rightmost of equal hashes.  A text shorter than
    a run is one run; null counts as empty.
    """
    def grams(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - GRAM_WORDS + 1, F.lit(1))),
                           lambda i: F.shiftleft(F.xxhash64(F.slice(words, i, GRAM_WORDS)).bitwiseAND(F.lit(LOW)), 32)
                           + (F.lit(LOW) - i))

    def least(values: Column) -> Column:
        return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(values) - WINDOW + 1, F.lit(1))),
                                            lambda i: F.array_min(F.slice(values, i, WINDOW))))

    whole = F.coalesce(text, F.lit(""))
    words = F.when(whole.rlike(UNUSUAL), F.split(whole, BETWEEN_WORDS)).otherwise(F.split(whole, SPACES))
    return let(words, lambda words: let(grams(words), least))


def positions(winnow: Column) -> Column:
    """Word positions of the hashes, from 1."""
    return F.transform(winnow, lambda v: F.lit(LOW) - v.bitwiseAND(F.lit(2**32 - 1)))


def hashes(winnow: Column) -> Column:
    return F.array_distinct(F.transform(winnow, lambda v: F.shiftright(v, 32).cast("int")))


def digest(winnow: Column) -> Column:
    """A short text that is equal for equal hashes at equal positions."""
    return F.md5(F.array_join(F.transform(winnow, lambda v: v.cast("string")), ",").cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of two sets over their mean size, from 0 to 1."""
    return 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def fingerprint_pairs(texts: DataFrame) -> DataFrame:
    """Compare every text with its edited form and with the text of another row.

    ``texts`` has ``key`` and ``other`` (the key of that row; both without nulls),
    ``doc_id``, ``text`` and ``edited``.  Returns doc_id, n_chars, a digest of the
    edited text, both fingerprints and both likenesses.  Rows with one key count as
    one document to others, by the smallest of their fingerprints.  ``positions`` are the
    word positions of the text's hashes.  An empty table gives an empty result, and texts of
    any length are fingerprinted whole.
    """
    both = texts.select("key", "other", "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long")
                        .alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        winnowed(F.col("text")).alias("own"), winnowed(F.col("edited")).alias("changed"))
    rows = saved(both.select(
        "key", "other", "doc_id", "n_chars", "edited_sha256", digest(F.col("own")).alias("fingerprint"),
        digest(F.col("changed")).alias("edited_fingerprint"), hashes(F.col("own")).alias("own"),
        positions(F.col("own")).alias("positions"),
        likeness(hashes(F.col("own")), hashes(F.col("changed"))).alias("near_edited")), "fingerprints")
    others = rows.groupBy(F.col("key").alias("other")).agg(F.min("own").alias("others"))
    return rows.join(others, "other").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
        likeness(F.col("own"), F.col("others")).alias("near_next"), "positions")
