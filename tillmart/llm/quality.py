"""A quality classifier built from a few interpretable rules over text statistics. Scoring runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
)

from tillmart.llm.corpus import sample_labelled_texts, text_or_empty
from tillmart.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble to ``labels`` (``doc_id``, ``label``; 1 is good). A higher ``penalty`` gives fewer rules.

    Statistics for at most ``max_examples`` labelled documents are collected to the driver. Null labels are ignored.
    If all examples have the same label, every text gets that label's score. With no examples, every text scores 0.
    """
    examples = compute_text_statistics(
        sample_labelled_texts(docs, labels, max_examples)
    )
    sample = (
        examples.select("document.doc_id", "document.label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names[2:]}
    return fit_rule_ensemble(
        features, sample["label"].to_numpy(), trees, depth, penalty
    )


def score_quality(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that the text is of good quality, replacing any existing column of that name.

    The score depends only on the full text, so duplicate rows get the same score and ids may be null.
    All statistics are 0 for null or empty text. Empty input returns an empty DataFrame.
    """
    scored = col("document").withField("score", rules.probability(col("statistics")))
    return (
        compute_text_statistics(docs)
        .select(scored.alias("document"))
        .select("document.*")
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each input row as a ``document`` struct, with a ``statistics`` struct of features for the rules."""
    text = text_or_empty()
    tokenized = docs.select(
        struct("*").alias("document"),
        length(text).alias("characters"),
        array_remove(split(text, r"\s+"), "").alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        # Most characters are lowercase letters or whitespace. Strip them so later counts scan a much shorter string.
        regexp_replace(text, r"[\p{Ll}\p{Lo}\p{M}\s]+", "").alias("marks"),
    )
    n_chars = col("characters")
    n_words = size("words")
    n_lines = size("lines")
    statistics = {
        "words": n_words.cast("double"),
        "word_length": _ratio(_count_characters(col("words")), n_words),
        "words_per_line": _ratio(n_words, n_lines),
        "distinct_word_share": _ratio(size(array_distinct("words")), n_words),
        "distinct_line_share": _ratio(
            _count_characters(array_distinct("lines")), _count_characters(col("lines"))
        ),
        "capital_share": _ratio(_count_marks(r"\p{Lu}"), n_chars),
        "digit_share": _ratio(_count_marks(r"\p{N}"), n_chars),
        "symbol_share": _ratio(
            length("marks") - _count_marks(r"\p{L}\p{N}.,!?"), n_chars
        ),
        "stops_per_word": _ratio(_count_marks("."), n_words),
        "commas_per_word": _ratio(_count_marks(","), n_words),
        "exclamations_per_word": _ratio(_count_marks("!?"), n_words),
    }
    fields = (value.alias(name) for name, value in statistics.items())
    return tokenized.select("document", struct(*fields).alias("statistics"))


def _count_characters(strings: Column) -> Column:
    return length(concat_ws("", strings))


def _count_marks(character_class: str) -> Column:
    return length(regexp_replace("marks", f"[^{character_class}]+", ""))


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))
