"""Detect licences by the Dice coefficient over word bigrams, using only built-in Spark functions.

A licence can be a whole document, a paragraph, a line or a sentence, so all these *passages* are scored.
Runs of consecutive sentences with at least half of their bigrams in the templates are scored too, to detect
multi-paragraph licences inside longer texts. The scan is row-wise and needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.corpus import index_range, let, read_table, text_or_empty
from tripstrata.llm.license_templates import TEMPLATES

MAX_TEMPLATE_CHARS = 4_000_000

# Copyright holders and years vary, and would prevent the trailing "all rights reserved" from matching.
_COPYRIGHT_HOLDER_PATTERN = r"(?m)^ ?copyright .{0,200}?(?=all rights reserved)"
_SENTENCE_END_PATTERN = r"[.!?]\s"
_EPSILON = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``licenses``, each with its best ``dice`` score, highest first.

    ``templates`` are (licence name, text) pairs totalling at most ``MAX_TEMPLATE_CHARS`` of text. Case,
    punctuation and comment markers are ignored. A passage matches its most similar template if the
    score is at least ``min_dice``; ties are broken alphabetically by name. Null and empty texts
    have no licence, texts are never truncated, and duplicate rows get the same result.
    """
    if (
        not 0 < min_dice <= 1
        or sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"min_dice must lie in (0, 1] and templates have at most {MAX_TEMPLATE_CHARS} characters"
        )
    templates_literal = _build_templates_literal(
        documents.sparkSession, templates, min_dice
    )
    text = text_or_empty()

    def find_matches(shared_bigrams: Column) -> Column:
        def match_passages(candidates: Column) -> Column:
            def match_passage(passage: Column) -> Column:
                return let(
                    _hash_bigrams(passage),
                    lambda bigrams: _find_best_match(bigrams, candidates, min_dice),
                )

            passages = F.when(
                F.size(candidates) > 0, _split_passages(text, shared_bigrams)
            ).otherwise(F.array())
            return F.flatten(F.transform(passages, match_passage))

        return let(
            _filter_candidate_templates(templates_literal, shared_bigrams),
            match_passages,
        )

    def keep_best_per_license(matches: Column) -> Column:
        best_matches = F.filter(
            matches,
            lambda match, i: F.array_position(matches.license, match.license) == i + 1,
        )
        return F.transform(
            best_matches,
            lambda match: F.struct(
                match.license.alias("license"), (-match.rank).alias("dice")
            ),
        )

    vocabulary = F.array_distinct(F.flatten(templates_literal.bigrams))
    matches = let(
        F.array_intersect(_hash_bigrams(_normalise_text(text)), vocabulary),
        find_matches,
    )
    return documents.select(
        "doc_id",
        let(F.sort_array(F.array_distinct(matches)), keep_best_per_license).alias(
            "licenses"
        ),
    )


def _normalise_text(text: Column) -> Column:
    """Lowercase the text, collapse separators other than newlines to one space, and strip copyright holders."""
    normalised = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    return let(
        normalised,
        lambda t: F.when(
            t.contains("copyright "), F.regexp_replace(t, _COPYRIGHT_HOLDER_PATTERN, "")
        ).otherwise(t),
    )


def _filter_candidate_templates(templates: Column, shared_bigrams: Column) -> Column:
    """Keep the templates that share enough bigrams with a text for a passage to match (usually none)."""

    def can_match(template: Column) -> Column:
        overlap = F.size(F.array_intersect(template.bigrams, shared_bigrams))
        return (F.size(shared_bigrams) >= template.fewest) & (
            overlap >= template.fewest
        )

    return F.filter(templates, can_match)


def _split_passages(text: Column, shared_bigrams: Column) -> Column:
    """Split a text into distinct normalised passages, given the bigrams it shares with the templates."""

    def split_by_layout(normalised: Column) -> Column:
        return F.concat(
            F.array(normalised),
            F.split(normalised, r"\n ?\n"),
            F.split(normalised, "\n"),
        )

    def mask_non_license_sentence(sentence: Column) -> Column:
        is_license_text = let(
            _hash_bigrams(sentence),
            lambda bigrams: 2 * F.size(F.array_intersect(bigrams, shared_bigrams))
            >= F.size(bigrams),
        )
        return F.when(is_license_text, sentence).otherwise("\n")

    def append_sentence_runs(sentences: Column) -> Column:
        return F.concat(
            sentences,
            F.split(
                F.array_join(F.transform(sentences, mask_non_license_sentence), " "),
                "\n",
            ),
        )

    sentences = F.split(
        _normalise_text(F.regexp_replace(text, _SENTENCE_END_PATTERN, "\n")), "\n"
    )
    return F.array_distinct(
        F.concat(
            let(_normalise_text(text), split_by_layout),
            let(sentences, append_sentence_runs),
        )
    )


def _hash_bigrams(passage: Column) -> Column:
    """Return the distinct hashes of a passage's word bigrams."""

    def hash_pairs(words: Column) -> Column:
        return F.array_distinct(
            F.transform(
                index_range(F.size(words) - 1),
                lambda i: F.xxhash64(words[i], words[i + 1]),
            )
        )

    return let(
        F.array_remove(F.split(F.replace(passage, F.lit("\n"), F.lit(" ")), " "), ""),
        hash_pairs,
    )


def _build_templates_literal(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
) -> Column:
    """Build an array literal of templates, each with its bigrams and the size bounds for a matching set.

    Sets of sizes a and b have a Dice coefficient of at most 2 min(a, b) / (a + b), which bounds their size ratio.
    """
    min_size_ratio = min_dice / (2 - min_dice)
    names, texts = (
        F.lit([pair[i] for pair in templates]).cast("array<string>") for i in (0, 1)
    )
    templates_df = (
        spark.range(1)
        .select(F.inline(F.arrays_zip(names, texts)))
        .toDF("license", "text")
        .select(
            "license", _hash_bigrams(_normalise_text(F.col("text"))).alias("bigrams")
        )
        .withColumn(
            "fewest",
            F.greatest(
                F.ceil(F.size("bigrams") * min_size_ratio - _EPSILON), F.lit(1)
            ).cast("int"),
        )
        .withColumn(
            "most", F.floor(F.size("bigrams") / min_size_ratio + _EPSILON).cast("int")
        )
        .agg(F.collect_list(F.struct("*")).alias("all"))
    )
    return F.from_json(
        F.lit(templates_df.select(F.to_json("all")).first()[0]),
        templates_df.schema["all"].dataType,
    )


def _find_best_match(bigrams: Column, templates: Column, min_dice: float) -> Column:
    """Return the best template match as an array of at most one element; ``rank`` is the negated Dice score."""
    n_bigrams = F.size(bigrams)

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(bigrams, template.bigrams))
        dice = 2 * overlap / (n_bigrams + F.size(template.bigrams))
        return F.struct((-dice).alias("rank"), template.license.alias("license"))

    candidates = F.filter(
        templates,
        lambda template: (template.most >= n_bigrams) & (template.fewest <= n_bigrams),
    )
    matches = F.filter(
        F.transform(candidates, score_template), lambda match: match.rank <= -min_dice
    )
    return F.slice(F.sort_array(matches), 1, 1)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's best matching licence, its Dice score, and all detected licence names."""
    best_match = F.get("licenses", 0)
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        best_match.license.alias("license"),
        best_match.dice.alias("dice"),
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses.license", ",").alias("licenses"),
    )
