"""Document fingerprints from spot signatures.

Common words (the, und, que, ...) stand all over running text but rarely in
menus and boilerplate. Each is an anchor; the next few content words behind it
form a chain, and the hashes of all chains are the text's fingerprint. Changing
a passage changes only the chains near it, so the share of common chains
(Jaccard) tells how much two texts have in common.

Names, lists and other languages can go on for long without a common word. The
words that no chain reaches are therefore parted at words whose hash falls in a
fixed class, and each part counts as a signature too: every word of a text has
a say in its fingerprint.

Everything here is a column expression, so it runs inside Spark's own engine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish that serve as anchors.
ANCHORS = {
    "en": "the of and to in is that it was for on are as with at be this have from or by an not but which".split(),
    "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es bei".split(),
    "fr": "le la les de du et un une à en que qui dans pour sur par au est il elle ne pas".split(),
    "es": "el los las y se del con una su para al lo como más pero sus o este ha".split(),
}
_ANCHOR = " (?:" + "|".join(sorted({word for words in ANCHORS.values() for word in words})) + ")(?= |$)"
#: One word in so many parts the words that no chain reaches.
_PART_WORDS = 4


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and deep inside it is used."""
    return F.transform(F.array(value), use)[0]


def spot_signatures(text: Column, chain: int = 3) -> Column:
    """The set of a text's signatures, as ``array<bigint>``.

    The start of a text counts as an anchor too, so short texts have a
    signature. Case, marks and white space make no difference, except in texts
    without any content word, which are hashed as they are. Null and empty
    texts have no signature. Every content word is part of a signature.
    """
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[\s\p{Punct}]+", " ")))

    def hashed(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(2 ** 40))

    def parts(stretch: Column) -> Column:  # the words behind the chain, parted
        words = F.split(stretch, " ")  # the first is empty: a stretch starts with a space
        marked = F.transform(F.slice(words, chain + 2, F.greatest(F.size(words), F.lit(1))), lambda word: F.when(
            F.pmod(F.xxhash64(word), F.lit(_PART_WORDS)) == 0, F.concat(F.lit("\n"), word)).otherwise(word))
        return F.split(F.array_join(marked, " "), " ?\n")

    def signatures(stretches: Column) -> Column:  # the content words behind each anchor, where there are any
        chains = F.transform(stretches, lambda _, i: F.substring_index(F.ltrim(F.array_join(F.slice(stretches, i + 1, chain), "")), " ", chain))
        found = F.concat(chains, F.flatten(F.transform(stretches, parts)))
        return F.array_distinct(F.transform(F.filter(found, lambda c: c != ""), hashed))

    bare = F.when(F.length(text) > 0, F.array(hashed(text))).otherwise(F.array().cast("array<bigint>"))
    filled = F.filter(F.split(plain, _ANCHOR), lambda stretch: stretch != "")
    return _once(_once(filled, signatures), lambda found: F.when(F.size(found) > 0, found).otherwise(bare))


def fingerprint(signatures: Column) -> Column:
    """Signatures as text: hexadecimal numbers in rising order."""
    return F.array_join(F.transform(F.array_sort(signatures), lambda s: F.lower(F.hex(s))), " ")


def length_partition(signatures: Column, least: float) -> Column:
    """Partition by set length: sets at least ``least`` alike lie in the same partition or in neighbouring ones."""
    return F.floor(F.ln(F.greatest(F.size(signatures), F.lit(1))) / F.lit(-1.0) / F.ln(F.lit(least))).cast("int")


def likeness(a: Column, b: Column, least: float = 0.05) -> Column:
    """Jaccard likeness of two signature sets, 0 to 1; two empty sets are alike.

    Sets from partitions too far apart cannot be ``least`` alike: they count as
    0 and are never intersected.
    """
    apart = F.abs(length_partition(a, least) - length_partition(b, least)) > 1
    jaccard = _once(F.size(F.array_intersect(a, b)), lambda common: common / (F.size(a) + F.size(b) - common))
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
            .when(apart | (F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(jaccard))
