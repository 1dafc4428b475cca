"""Column expressions over words and arrays. All of them run inside the JVM, without a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` or its lambdas reuse it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def sliding_reduce(
    values: Column, width: int, merge: Callable[[Column, Column, int], Column]
) -> Column:
    """Aggregate each sliding window of `width` values, in about log2(width) passes.

    `merge(left, right, right_width)` combines the aggregates of two adjacent windows. `values` is
    evaluated several times, so it should be a plain column or a value from `bind`.
    """
    if width == 1:
        return values
    n_windows = F.greatest(F.size(values) - (width - 1), F.lit(0))

    def merge_windows(left: Column, right: Column, right_width: int) -> Column:
        shifted = F.slice(right, width - right_width + 1, n_windows)
        return F.zip_with(
            F.slice(left, 1, n_windows), shifted, lambda a, b: merge(a, b, right_width)
        )

    if width % 2:
        return merge_windows(sliding_reduce(values, width - 1, merge), values, 1)
    return bind(
        sliding_reduce(values, width // 2, merge),
        lambda half: merge_windows(half, half, width // 2),
    )


def rolling_hashes(tokens: Column, width: int) -> Column:
    """Compute the 64-bit cyclic polynomial hash of each sliding window of `width` tokens.

    Every token is hashed once. The running hash is rotated left by one bit per appended token.
    """

    def combine_hashes(left: Column, right: Column, bits: int) -> Column:
        rotated = F.shiftleft(left, bits).bitwiseOR(
            F.shiftrightunsigned(left, 64 - bits)
        )
        return rotated.bitwiseXOR(right)

    token_hashes = F.transform(tokens, lambda token: F.xxhash64(token))
    return bind(
        token_hashes, lambda hashes: sliding_reduce(hashes, width, combine_hashes)
    )


def bucketize(value: Column, bounds: Sequence[int]) -> Column:
    """Return the bucket index (count of ascending integer `bounds` <= `value`) by binary search."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.expr(f"array({', '.join(f'{bound}L' for bound in bounds)})")
    steps = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
