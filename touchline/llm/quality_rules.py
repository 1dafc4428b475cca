"""Rule-based quality filtering: remove non-prose lines, then flag documents that lost too much text.

Filtering lines first preserves articles that are merely surrounded by a menu and a footer.
Documents that are too short or too repetitive fail regardless of the line rules. All steps are
row-level projections, so there is no shuffle.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import nest_columns, text_or_empty, unnest_columns
from touchline.llm.expressions import WHITESPACE, bind, rolling_hashes, words
from touchline.operators.cleaning import with_columns_evaluated_once

SYMBOL = "[#*$%&|<>]"
REPEATED_PUNCTUATION = "[!?]{2}"
# Sentence and clause terminators in several scripts, plus closing quotes and brackets.
TERMINAL_PUNCTUATION = ".!?:;…。！？؟।\"'”“’»」)]"
SENTENCE_END = "[.!?…؟।] |[。！？]"
# Separators between menu or breadcrumb items.
MENU_SEPARATOR = "[|>»›·•/](?<= .) "
# Link and button labels, matched against whole lines.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "skip to main content",
    "read more",
    "learn more",
    "click here",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "subscribe",
    "share",
    "print",
    "about us",
    "contact us",
)
# Phrases found in consent banners, legal footers and placeholder text.
BOILERPLATE = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "terms of use",
    "terms of service",
    "terms and conditions",
    "enable javascript",
    "javascript is disabled",
    "our newsletter",
    "follow us on",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Ratios are expressed as percentages."""

    max_line_symbols: int = 10
    max_menu_item_chars: int = 40
    max_boilerplate_chars: int = 200
    boilerplate: tuple[str, ...] = BOILERPLATE
    max_lost_chars: int = 50
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_words: int = 30


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, the text with failing lines removed, and a pass/fail flag.

    Metrics on the original text:
      `n_words`, `word_chars`  number of words, and their total length in code points
      `n_symbols`              characters that match `SYMBOL`
      `n_dup_lines`            non-blank lines that duplicate an earlier line
      `n_repeat_words`         words covered by a repeated n-gram of `repeat_window` words
      `base_failed`            too few words, or too many words in repeated n-grams
    Cleaning results:
      `line_faults`            the rule each line fails, or null; see `first_failed_line_rule`
      `clean_text`             the passing lines, including blank ones, unchanged
      `lost_chars`             code points in the removed lines and their line breaks
      `kept`                   not `base_failed`, and at most `max_lost_chars` percent was removed

    Null text is treated as empty and is not kept. A value exactly at a threshold passes. Rows are
    evaluated independently, so duplicate rows get the same result.
    """
    text = F.col("text")
    lines = F.col("lines")
    failures = F.col("line_faults")
    passing_lines = F.zip_with(
        lines, failures, lambda line, failure: F.when(failure.isNull(), line)
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_words * F.col(
        "n_words"
    )
    within_loss_limit = 100 * F.col("lost_chars") <= rules.max_lost_chars * F.length(
        text
    ).cast("long")
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_matches(text, SYMBOL),
        "n_dup_lines": _count_duplicates(
            F.filter(lines, lambda line: _trim_whitespace(line) != "")
        ),
        "n_repeat_words": bind(
            F.col("words"),
            partial(_count_repeated_ngram_words, width=rules.repeat_window),
        ),
    }
    quality_cols = {name: metric.cast("long") for name, metric in metrics.items()}
    quality_cols["line_faults"] = F.transform(
        lines, lambda line: first_failed_line_rule(line, rules)
    )
    split_cols = {"words": words(text), "lines": F.split(text, "\n")}
    evaluated_df = (
        with_columns_evaluated_once(
            nest_columns(docs, text=text_or_empty()).withColumns(split_cols),
            quality_cols,
        )
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
        .withColumn("clean_text", F.concat_ws("\n", passing_lines))
        .withColumn(
            "lost_chars", (F.length(text) - F.length("clean_text")).cast("long")
        )
        .withColumn("kept", ~F.col("base_failed") & within_loss_limit)
    )
    output_cols = [
        *metrics,
        "base_failed",
        "line_faults",
        "clean_text",
        "lost_chars",
        "kept",
    ]
    return unnest_columns(evaluated_df, **{name: F.col(name) for name in output_cols})


def first_failed_line_rule(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return the name of the first rule that a line fails, or null. Blank lines pass.

    `navigation`   a link label, or three or more short items delimited by menu separators
    `boilerplate`  a short line with a boilerplate phrase; longer paragraphs are treated as prose
    `punctuation`  too many symbols and repeated marks, or no terminal punctuation; the latter is
                   allowed if a sentence ends in the line's second half, as in a truncated paragraph
    """
    label_pattern = rf"(?iU)^\W*+({'|'.join(MENU_LABELS)})\W*+$"
    phrases = F.lit([phrase.lower() for phrase in rules.boilerplate]).cast(
        "array<string>"
    )

    def evaluate_rules(trimmed: Column, length: Column) -> Column:
        is_menu = bind(
            _count_matches(trimmed, MENU_SEPARATOR) + 1,
            lambda num_items: (num_items >= 3)
            & (length <= num_items * rules.max_menu_item_chars),
        )
        is_label = (length <= rules.max_menu_item_chars) & trimmed.rlike(label_pattern)
        has_phrase = bind(
            F.lower(trimmed),
            lambda lowered: F.exists(phrases, lambda p: lowered.contains(p)),
        )
        noise_chars = _count_matches(trimmed, SYMBOL) + 2 * _count_matches(
            trimmed, REPEATED_PUNCTUATION
        )
        has_late_sentence_end = F.right(trimmed, (length / 2).cast("int")).rlike(
            SENTENCE_END
        )
        is_unterminated = (
            ~F.lit(TERMINAL_PUNCTUATION).contains(F.substring(trimmed, -1, 1))
            & ~has_late_sentence_end
        )
        return (
            F.when(length == 0, None)
            .when(is_label | is_menu, "navigation")
            .when((length <= rules.max_boilerplate_chars) & has_phrase, "boilerplate")
            .when(
                is_unterminated | (100 * noise_chars > rules.max_line_symbols * length),
                "punctuation",
            )
        )

    def check_trimmed_line(trimmed: Column) -> Column:
        return bind(
            F.length(trimmed).cast("long"),
            lambda length: evaluate_rules(trimmed, length),
        )

    return bind(_trim_whitespace(line), check_trimmed_line)


def _count_repeated_ngram_words(tokens: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams of `width` words.

    A rolling-hash check skips texts with no repeats. For the rest, the n-grams are sorted to get an
    exact count.
    """

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(" ", F.slice(tokens, start, width))
        return F.struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(width))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - (width - 1)), build_ngram
    )
    exact_count = bind(
        bind(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(
        _count_duplicates(rolling_hashes(tokens, width)) > 0, exact_count
    ).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return bind(values, lambda array: F.size(array) - F.size(F.array_distinct(array)))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _trim_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE))
