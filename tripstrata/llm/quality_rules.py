"""Quality filtering by weak supervision, using only built-in Spark functions.

Each rule is a labelling function that votes good, votes bad or abstains. A label model estimates
each rule's reliability from their agreement across the corpus and combines the votes into a
probability that the document is good. Documents are filtered on that probability.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.corpus import (
    hint_shuffle_hash,
    doc_id_from_key,
    index_range,
    select_keyed_rows,
    select_keyed_texts,
    let,
    read_table,
    stored,
)
from tripstrata.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_COUNTED_CHARACTERS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_exclamations": r"[!?]",
    "n_non_letters": r"[^\p{L}\p{M}\x20\x09-\x0D]",
}


class QualityRule(NamedTuple):
    """A labelling function defined by two SQL predicates on text statistics. Abstains if neither holds."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        """Return the rule's vote for each row."""
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.3 * word_chars"
    ),
    QualityRule("exclamations", "false", "n_exclamations > 0.25 * n_words"),
    QualityRule(
        "letters",
        "n_non_letters < 0.08 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    QualityRule(
        "word_length",
        "false",
        "word_chars < 2.5 * n_words OR word_chars > 12 * n_words",
    ),
    QualityRule("repeated_lines", "false", "n_dup_lines > 0.3 * n_lines"),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words < 0.15 * n_words",
        "n_repeat_words > 0.35 * n_words",
    ),
    # Vocabulary size grows roughly as the square root of text length.
    QualityRule(
        "vocabulary",
        "n_distinct_words > 7 * sqrt(n_words)",
        "n_distinct_words < 3 * sqrt(n_words)",
    ),
    QualityRule(
        "wordless_tokens",
        "n_letterless < 0.05 * n_words",
        "n_letterless > 0.2 * n_words",
    ),
)


def score_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``quality`` is the posterior probability that the document is good. A text fails the base checks if
    it has fewer than ``MIN_WORDS`` words (including null and empty texts) or if over half of its words
    are in repeated trigrams. Other texts are kept if ``quality`` is at least ``min_probability``.
    Texts are never truncated. Duplicate rows all get the same result.
    """
    return (
        _score_documents(documents, rules, min_probability)
        .select(doc_id_from_key(), "*")
        .drop("doc")
    )


def keep_good_documents(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the input rows that :func:`score_quality` marks as ``kept``, with all their columns."""
    rejected = _score_documents(documents, rules, min_probability).filter("NOT kept")
    return (
        select_keyed_rows(documents)
        .join(hint_shuffle_hash(rejected), "doc", "anti")
        .select("row.*")
    )


def _score_documents(
    documents: DataFrame, rules: Sequence[QualityRule], min_probability: float
) -> DataFrame:
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    with_votes = stored(
        _compute_text_statistics(select_keyed_texts(documents)), "text-statistics"
    ).withColumns(
        {
            "votes": F.array(*[rule.vote() for rule in rules]),
            "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
        }
    )
    model = fit_label_model(with_votes, len(rules))
    scored = with_votes.withColumn("quality", model.posterior(F.col("votes")))
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def _compute_text_statistics(texts: DataFrame) -> DataFrame:
    """Compute the counts used by the rules in a single pass, without a shuffle."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"),
                lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != "",
            ),
        }
    )
    n_words_with_letters = F.regexp_count(text, F.lit(r"\p{L}[^\x20\x09-\x0D]*"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        **{
            name: F.regexp_count(text, F.lit(pattern))
            for name, pattern in _COUNTED_CHARACTERS.items()
        },
        "n_letterless": F.size(words) - n_words_with_letters,
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_words_in_repeated_phrases),
    }
    return tokenized.select(
        "doc", *[count.cast("long").alias(name) for name, count in counts.items()]
    )


def _count_words_in_repeated_phrases(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams so that duplicates are adjacent."""

    def build_trigram(i: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("words"),
            i.alias("at"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        matches = F.filter(
            index_range(F.size(trigrams) - 1),
            lambda i: trigrams[i].words == trigrams[i + 1].words,
        )
        word_positions = F.transform(
            matches,
            lambda i: F.array(
                *[trigrams[i + j].at + offset for j in (0, 1) for offset in range(3)]
            ),
        )
        return F.size(F.array_distinct(F.flatten(word_positions)))

    return let(
        F.sort_array(F.transform(index_range(F.size(words) - 2), build_trigram)),
        count_covered_words,
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base statistics, filter decision and probability of being good."""
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return score_quality(read_table(spark, data_dir)).select(
        "doc_id", *columns, "quality"
    )
