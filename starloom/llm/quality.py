"""Score document quality with a small set of interpretable rules over text statistics.

The statistics and the fitted rules are built-in Spark expressions, so scoring a corpus takes a single scan
in the JVM. The statistics use no word lists and work for any whitespace-delimited language.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    col,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    right,
    size,
    split,
    struct,
)

from starloom.llm.frames import temp_column_name, text_or_empty
from starloom.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from starloom.llm.training import uniform_hash, labelled_texts

# Each class is measured as a fraction of the total character count.
CHARACTER_CLASSES = {
    "letter_share": r"\p{L}",
    "capital_share": r"\p{Lu}",
    "digit_share": r"\p{N}",
    "stop_share": r".,;:",
}


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``statistics``, a struct of numeric features of the full text. All are 0 for a null or empty text."""
    text = text_or_empty(text_col)
    temp_col = temp_column_name()

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    parsed_struct = struct(
        array_remove(split(text, r"\s+"), "").alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        length(text).alias("chars"),
        *(
            count_chars(char_class).alias(name)
            for name, char_class in CHARACTER_CLASSES.items()
        ),
    )
    parsed = col(temp_col)
    num_words = size(parsed.words)
    num_lines = size(parsed.lines)
    non_space_chars = length(array_join(parsed.words, ""))
    consecutive_repeats = F.filter(
        parsed.words, lambda word, i: word == get(parsed.words, i - 1)
    )
    statistics = {
        "chars": parsed.chars,
        "words": num_words,
        "word_length": ratio(non_space_chars, num_words),
        "words_per_line": ratio(num_words, num_lines),
        **{name: ratio(parsed[name], parsed.chars) for name in CHARACTER_CLASSES},
        "symbol_share": ratio(
            non_space_chars
            - parsed.letter_share
            - parsed.digit_share
            - parsed.stop_share,
            parsed.chars,
        ),
        "distinct_word_share": ratio(size(array_distinct(parsed.words)), num_words),
        "echoed_word_share": ratio(size(consecutive_repeats), num_words),
        "distinct_line_share": ratio(size(array_distinct(parsed.lines)), num_lines),
        "ended_line_share": ratio(
            size(F.filter(parsed.lines, _ends_sentence)), num_lines
        ),
    }
    statistics_struct = struct(
        *(value.cast("double").alias(name) for name, value in statistics.items())
    )
    return (
        docs.withColumn(temp_col, parsed_struct)
        .withColumn("statistics", statistics_struct)
        .drop(temp_col)
    )


def _ends_sentence(line: Column) -> Column:
    return right(btrim(line, lit(" \t\r\"')")), lit(1)).isin(".", "!", "?")


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 10_000,
    trees: int = 30,
    depth: int = 3,
    l1: float = 0.5,
) -> RuleEnsemble:
    """Fit a rule ensemble on the statistics of a sample of at most ``max_rows`` labelled documents.

    Null ids and labels are ignored, null texts are treated as empty and duplicate examples count once. With no
    labels every text scores 0.5; with one class, every text scores as that class. Print the model to see its rules.
    """
    examples = with_statistics(
        labelled_texts(docs, labels, label_col, max_rows, id_col, text_col)
    )
    examples = examples.select(
        uniform_hash("text", "label").alias("turn"), "label", "statistics.*"
    ).distinct()
    sample = examples.orderBy("turn").limit(max_rows).toArrow()
    statistics = {name: sample[name].to_numpy() for name in sample.column_names[2:]}
    return fit_rule_ensemble(statistics, sample["label"].to_numpy(), trees, depth, l1)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, *, text_col: str = "text"
) -> DataFrame:
    """Add ``statistics`` and ``score``, the probability that the text is of good quality.

    Null or empty texts are scored on all-zero statistics, and long texts are not truncated. Rows, including
    duplicates, are scored independently of each other and of other columns; only the two output columns are
    overwritten. Empty input gives empty output. No shuffle is needed.
    """
    return with_statistics(docs, text_col).withColumn(
        "score", model.probability(col("statistics"))
    )
