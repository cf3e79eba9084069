"""Document fingerprints by order MinHash, in Spark expressions only.

A text's k-mers (runs of ``WORDS`` words) are numbered by occurrence, so that
repeats stay apart, and hashed. Hashes fall into buckets; from each bucket the
``KEPT`` smallest k-mers are selected, put back into text order and hashed as
a tuple. Texts agree in a bucket if they share its k-mers in the same order,
which makes the share of equal buckets follow the edit distance and not only
the set of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 3
KEPT = 2
#: Signatures in a fingerprint (a power of two), 8 hex digits each.
BUCKET_BITS = 5
EMPTY = "--------"

#: Low bits of a packed number that hold a position in the text. No string is long
#: enough for more words than they count.
PLACE_BITS = 30
PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, not at each mention."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(PLACE)))


def _occurrence(packed: Column, i: Column) -> Column:
    """How many equal k-mers precede number ``i`` of the sorted array.

    Equal ones are adjacent, so their number is found by halving steps.
    """
    kmer = F.shiftright(F.get(packed, i), PLACE_BITS)

    def step(found: Column, size: Column) -> Column:
        # Before the array's start there is nothing: null, not equal.
        same = F.shiftright(F.get(packed, i - found - size), PLACE_BITS).eqNullSafe(kmer)
        return F.when(same, found + size).otherwise(found)

    steps = F.array(*[F.lit(1 << b) for b in reversed(range(PLACE_BITS))])
    repeated = F.shiftright(F.get(packed, i - 1), PLACE_BITS).eqNullSafe(kmer)
    return F.when(repeated, F.aggregate(steps, F.lit(0), step)).otherwise(F.lit(0))


def _signature(bucket: Column) -> Column:
    """Hash of a bucket's k-mers in text order; ``bucket`` is sorted by hash."""
    in_order = F.array_sort(F.transform(bucket, lambda x: F.struct(x.bitwiseAND(F.lit(PLACE)), F.shiftright(x, PLACE_BITS))))
    hashed = F.xxhash64(F.transform(in_order, lambda x: x["col2"]))
    return F.when(F.size(bucket) == 0, F.lit(EMPTY)).otherwise(F.lpad(F.hex(hashed.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))


def fingerprint(text: Column) -> Column:
    """Order MinHash fingerprint of a text, ``2 ** BUCKET_BITS`` groups of 8 characters.

    Equal texts have equal fingerprints. Buckets that no k-mer falls into read
    ``--------``; a null text is treated as empty, and a text of fewer than
    ``WORDS`` words as a single k-mer.
    """
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")

    def kmers(w: Column) -> Column:
        own = F.transform(w, lambda x: F.xxhash64(x))
        return _let(
            own,
            lambda h: F.transform(
                F.slice(h, 1, F.greatest(F.size(h) - (WORDS - 1), F.lit(1))),
                lambda x, i: _packed(F.xxhash64(x, *[F.get(h, i + n) for n in range(1, WORDS)]), i),
            ),
        )

    def numbered(packed: Column) -> Column:
        return F.transform(
            packed,
            lambda x, i: _packed(F.xxhash64(F.shiftright(x, PLACE_BITS), _occurrence(packed, i)), x.bitwiseAND(F.lit(PLACE))),
        )

    def bucket_of(x: Column) -> Column:
        return F.shiftrightunsigned(x, 64 - BUCKET_BITS)

    def smallest(ranked: Column) -> Column:
        return F.filter(
            ranked, lambda x, i: ~bucket_of(F.get(ranked, i - KEPT)).eqNullSafe(bucket_of(x))
        )

    def signatures(chosen: Column) -> Column:
        numbers = F.array(*[F.lit(b).cast("long") for b in range(1 << BUCKET_BITS)])
        return F.array_join(
            F.transform(numbers, lambda b: _let(F.filter(chosen, lambda x: bucket_of(x) == b), _signature)), ""
        )

    return _let(
        F.sort_array(kmers(words)),
        lambda packed: _let(F.sort_array(numbered(packed)), lambda ranked: _let(smallest(ranked), signatures)),
    )


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` plus the order MinHash fingerprint of column ``text``."""
    return docs.withColumn(name, fingerprint(F.col(text)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal signatures among those that either fingerprint has, 0 to 1."""
    size = len(EMPTY)
    starts = F.array(*[F.lit(1 + size * i) for i in range(1 << BUCKET_BITS)])
    pairs = F.transform(starts, lambda s: F.struct(F.substring(a, s, F.lit(size)).alias("a"), F.substring(b, s, F.lit(size)).alias("b")))
    used = F.filter(pairs, lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
    return _let(used, lambda u: F.size(F.filter(u, lambda p: p["a"] == p["b"])) / F.greatest(F.size(u), F.lit(1)))
