"""Column expressions for homomorphic multiset fingerprints of documents.

Each paragraph is hashed to a vector of `LANES` signed 16-bit integers, and a document's fingerprint
is the sum of these vectors modulo 2^32 per lane (Bellare and Micciancio, 1997). The fingerprint
depends on paragraph counts but not on their order, and can be updated incrementally from just the
inserted or deleted paragraphs.

Lanes are twice as wide as their summands, so the sum is also a random projection of the multiset:
the cosine similarity of two fingerprints estimates that of the paragraph counts to about 0.12.

A paragraph is any line containing a character other than ASCII whitespace, and is not normalized.
Null, empty and blank texts have the zero fingerprint. All functions are row-wise, so they require
no shuffle and no special handling of duplicate rows, other columns or empty tables.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sha2,
    shiftleft,
    shiftright,
    split,
    sqrt,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

LANES = 64

_LANE_BITS = 32
_SUMMAND_BITS = 16


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text as an array of `LANES` integers."""
    paragraphs = F.filter(
        split(coalesce(text, lit("")), "\n"),
        lambda line: line.rlike(r"[^\x20\x09-\x0D]"),
    )
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_digest(sums: Column, digest: Column) -> Column:
        return transform(
            sums,
            lambda total, lane: total
            + shiftright(xxhash64(lane, digest), 64 - _SUMMAND_BITS),
        )

    zeros = array_repeat(lit(0).cast("bigint"), LANES)
    return aggregate(
        digests, zeros, add_digest, lambda sums: transform(sums, _wrap_to_int32)
    )


def add_to_fingerprint(current: Column, text: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of `text` at any position."""
    return zip_with(
        current, fingerprint(text), lambda x, y: _wrap_to_int32(x.cast("bigint") + y)
    )


def remove_from_fingerprint(current: Column, text: Column) -> Column:
    """Return the fingerprint after removing one occurrence for each paragraph in `text`."""
    return zip_with(
        current, fingerprint(text), lambda x, y: _wrap_to_int32(x.cast("bigint") - y)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate cosine similarity, from 0 (no shared paragraphs) to 1 (equal fingerprints)."""
    cosine = try_divide(
        _dot_product(left, right),
        sqrt(_dot_product(left, left) * _dot_product(right, right)),
    )
    clipped = least(greatest(cosine, lit(0.0)), lit(1.0))
    return when(left == right, 1.0).otherwise(clipped)


def as_hex(lanes: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per lane."""
    unsigned = transform(lanes, lambda lane: lane.bitwiseAND(lit(2**_LANE_BITS - 1)))
    return lower(array_join(transform(unsigned, lambda x: lpad(F.hex(x), 8, "0")), ""))


def _wrap_to_int32(total: Column) -> Column:
    """Wrap a value modulo 2^32 to a signed 32-bit integer."""
    return shiftright(shiftleft(total, 64 - _LANE_BITS), 64 - _LANE_BITS).cast("int")


def _dot_product(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda total, product: total + product)
