"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Every word n-gram is hashed, and each window of `window_size` consecutive hashes contributes its
minimum, the rightmost on a tie. Two texts that share `ngram_size + window_size - 1` consecutive
words are guaranteed to share a hash, and matches shorter than `ngram_size` are ignored. About
2 / (window_size + 1) of the hashes are kept, each with its position, so that a match can be located
in both texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import MAX_LONG
from touchline.llm.expressions import bind, rolling_hashes, sliding_reduce, words

NGRAM_SIZE = 5
WINDOW_SIZE = 8


def fingerprint_documents(
    docs: DataFrame, ngram_size: int = NGRAM_SIZE, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Add a `fingerprint` column, computed independently for each row; see `winnow`."""
    return docs.withColumn(
        "fingerprint", winnow(F.col("text"), ngram_size, window_size)
    )


def winnow(
    text: Column, ngram_size: int = NGRAM_SIZE, window_size: int = WINDOW_SIZE
) -> Column:
    """Compute a text's fingerprint as an array of (`hash`, `position`), sorted by position.

    Positions are zero-based word offsets. A text that is null or has no words gets an empty
    fingerprint. A text shorter than one n-gram or one window is padded to fill it.
    """
    if not 1 <= ngram_size < 64 or window_size < 1:
        raise ValueError("gram must be from 1 to 63, and window at least 1")

    def fingerprint_tokens(tokens: Column) -> Column:
        hashes = _pad_array(
            rolling_hashes(_pad_array(tokens, ngram_size, ""), ngram_size),
            window_size,
            MAX_LONG,
        )
        selected = bind(hashes, lambda bound: _window_minima(bound, window_size))
        return F.when(F.size(tokens) > 0, selected).otherwise(F.array())

    return bind(words(text), fingerprint_tokens)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated `hash:position` pairs with hexadecimal hashes."""
    pairs = F.transform(
        fingerprint, lambda x: F.concat_ws(":", F.hex(x["hash"]), x["position"])
    )
    return F.concat_ws(" ", pairs)


def _window_minima(hashes: Column, window_size: int) -> Column:
    """Return the rightmost minimum of each window, without duplicates.

    A window selects a different entry than the previous window only if the minimum changed or the
    incoming hash equals it. The position is looked up only for those windows.
    """

    def select_minima(minima: Column) -> Column:
        def has_new_minimum(start: Column) -> Column:
            changed = ~minima[start].eqNullSafe(F.get(minima, start - 1))
            return changed | (minima[start] == hashes[start + (window_size - 1)])

        def build_entry(start: Column) -> Column:
            reversed_window = F.reverse(F.slice(hashes, start + 1, window_size))
            position = (
                start + window_size - F.array_position(reversed_window, minima[start])
            )
            return F.struct(
                minima[start].alias("hash"), position.cast("int").alias("position")
            )

        return F.transform(
            F.filter(F.sequence(F.lit(0), F.size(minima) - 1), has_new_minimum),
            build_entry,
        )

    return bind(
        sliding_reduce(
            hashes, window_size, lambda left, right, _: F.least(left, right)
        ),
        select_minima,
    )


def _pad_array(values: Column, min_length: int, fill_value: str | int) -> Column:
    def pad(bound: Column) -> Column:
        padded = F.concat(
            bound, F.array_repeat(F.lit(fill_value), min_length - F.size(bound))
        )
        return F.when(F.size(bound) >= min_length, bound).otherwise(padded)

    return bind(values, pad)
