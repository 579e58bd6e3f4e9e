"""Secret detection in text, using regex patterns and a character-level network for token-like strings.

The network is trained on labelled findings, such as the results of earlier triage. When none exist,
:func:`label_findings_by_rules` labels the corpus's own candidates using high-confidence rules,
and synthetic examples are added if that yields too few.
"""

import random
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.batches import map_texts
from tripstrata.llm.char_network import CONTEXT_CHARS, VALUE_CHARS, Example
from tripstrata.llm.corpus import read_table, stored, text_or_empty
from tripstrata.llm.sampling import sample_by_hash
from tripstrata.llm.secret_model import SecretModel, generate_synthetic_examples
from tripstrata.sources.scratch import release

# Maps each kind to a regex and the minimum length of its last group (or of the match if it has no groups).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24),
}
MODEL_KIND = "model"
KINDS = (*PATTERNS, MODEL_KIND)

MIN_RECALL = 0.99
MIN_PER_LABEL, MAX_PER_LABEL = 3, 5000
SYNTHETIC_EXAMPLES_PER_LABEL = 3000
BOOTSTRAP_VARIATIONS = 12_000

CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
PLAIN_WORD_PATTERN = "[A-Z]?[a-z]+|[A-Z]+"
# Known non-secret formats: words, identifiers and paths made of words, numbers and UUIDs.
_HARMLESS_PATTERN = re.compile(
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[/_-])++"
    r"|[0-9+/-]+"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
)
_FINDING_TYPE = pa.struct(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "label": pa.int32(),
    }
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)


class Span(NamedTuple):
    """A text range in code points, with an exclusive end. Spans sort by start, then by kind."""

    start: int
    kind: int
    end: int
    value_start: int
    """Start offset of the secret value. In an assignment, this follows the variable name."""

    def example(self, text: str) -> Example:
        """Return the span's left context, value and right context."""
        start, end = self.value_start, self.end
        return (
            text[max(start - CONTEXT_CHARS, 0) : start],
            text[start:end],
            text[end : end + CONTEXT_CHARS],
        )


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that meet its minimum length."""
    return [
        Span(match.start(), kind, match.end(), match.start(pattern.groups))
        for kind, (pattern, min_length) in enumerate(PATTERNS.values())
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]


def _find_candidates(
    text: str, known_spans: Sequence[Span]
) -> Iterator[tuple[Span, bool]]:
    """Yield the span of each token-like string and whether ``known_spans`` fully cover it."""
    covered = bytearray(len(text) if known_spans else 0)
    for span in known_spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    for match in CANDIDATE_PATTERN.finditer(text):
        start, end = match.span()
        yield Span(start, len(PATTERNS), end, start), bool(
            known_spans
        ) and covered.find(0, start, end) < 0


def label_findings_by_rules(documents: DataFrame) -> DataFrame:
    """Return candidates that match either a secret pattern (``label`` 1) or a non-secret format (0)."""
    schema = "before string, value string, after string, label int"
    return map_texts(documents.select(text_or_empty()), _label_batch, schema)


def _label_batch(batch: pa.RecordBatch) -> dict:
    findings = [
        (*span.example(text), int(is_confirmed))
        for text in batch["text"].to_pylist()
        for span, is_confirmed in _find_candidates(text, find_pattern_spans(text))
        if is_confirmed != bool(_HARMLESS_PATTERN.fullmatch(text, span.start, span.end))
    ]
    return dict(
        zip(
            _FINDING_TYPE.names,
            pa.array(findings, _FINDING_TYPE).flatten(),
            strict=True,
        )
    )


def train_secret_model(
    findings: DataFrame,
    min_recall: float = MIN_RECALL,
    max_per_label: int = MAX_PER_LABEL,
    variations: int = 0,
) -> SecretModel | None:
    """Train on findings with a ``value``, its ``before`` and ``after`` context, and a ``label`` of 1 or 0.

    Up to ``max_per_label`` distinct findings per label are sampled by hash, and long values are
    truncated. See :meth:`SecretModel.fit` for the other parameters. Findings without a value or label
    are ignored. Returns None if either label has fewer than three findings.
    """
    negatives, positives = _sample_examples(findings, max_per_label)
    if min(len(negatives), len(positives)) < MIN_PER_LABEL:
        return None
    return SecretModel.fit(negatives, positives, min_recall, variations)


def _sample_examples(
    findings: DataFrame, max_per_label: int
) -> tuple[list[Example], list[Example]]:
    """Deduplicate findings and return samples of the negative and positive examples."""
    valid = findings.filter("value <> ''").select(
        F.right(text_or_empty("before"), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left("value", F.lit(VALUE_CHARS)).alias("value"),
        F.left(text_or_empty("after"), F.lit(CONTEXT_CHARS)).alias("after"),
        F.col("label").cast("int"),
    )
    distinct = stored(valid.distinct(), "findings")
    by_label = [
        distinct.filter(F.col("label") == label).drop("label") for label in (0, 1)
    ]
    negatives, positives = (
        sample_by_hash(df, max_per_label).collect() for df in by_label
    )
    release(distinct)
    return negatives, positives


def bootstrap_secret_model(documents: DataFrame) -> SecretModel | None:
    """Train a model for an unlabelled corpus, augmenting the data because the rules cover few formats.

    If the rules label too few candidates of either class, synthetic examples are added to both.
    Returns None only for an empty corpus.
    """
    negatives, positives = _sample_examples(
        label_findings_by_rules(documents), MAX_PER_LABEL
    )
    if min(len(negatives), len(positives)) < MIN_PER_LABEL:
        if documents.isEmpty():
            return None
        synthetic_negatives, synthetic_positives = generate_synthetic_examples(
            SYNTHETIC_EXAMPLES_PER_LABEL
        )
        negatives = synthetic_negatives + negatives
        positives = synthetic_positives + positives
        for examples in (negatives, positives):
            # Shuffle so that real and synthetic examples reach both the training and holdout sets.
            random.Random(0).shuffle(examples)
    return SecretModel.fit(negatives, positives, MIN_RECALL, BOOTSTRAP_VARIATIONS)


def scan_secrets(
    documents: DataFrame, model: SecretModel | None, allowed: str = PLAIN_WORD_PATTERN
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``probability``), sorted by start.

    The model scores all ``PATTERNS`` matches and all other candidates. Matches are always reported, so
    their probability is only for ranking; it is null without a model. Other candidates are reported if
    they meet the model's threshold and don't match the ``allowed`` regex. Null and empty texts have no
    spans, texts and candidates of any length are scanned in full, and duplicate rows get the same result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty())
    schema = "doc_id long, spans array<struct<kind:string,start:long,end:long,probability:double>>"
    return map_texts(
        texts, partial(_scan_batch, model=model, allowed=re.compile(allowed)), schema
    )


def _scan_batch(
    batch: pa.RecordBatch, model: SecretModel | None, allowed: re.Pattern
) -> dict:
    texts, candidates = batch["text"].to_pylist(), []
    for row, text in enumerate(texts):
        matches = find_pattern_spans(text)
        unmatched = (
            [
                span
                for span, is_covered in _find_candidates(text, matches)
                if not is_covered
            ]
            if model
            else []
        )
        candidates += [(row, span) for span in sorted(matches + unmatched)]
    examples = [span.example(texts[row]) for row, span in candidates]
    probabilities = (
        model.probabilities(examples).tolist() if model else [None] * len(candidates)
    )

    spans = [[] for _ in texts]
    for (row, span), (_, value, _), probability in zip(
        candidates, examples, probabilities, strict=True
    ):
        kind = KINDS[span.kind]
        if kind != MODEL_KIND or (
            probability >= model.threshold and not allowed.fullmatch(value)
        ):
            spans[row].append((kind, span.start, span.end, probability))
    return {"doc_id": batch["doc_id"], "spans": pa.array(spans, pa.list_(_SPAN_TYPE))}


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per pattern, a hash of those matches, and all detected spans."""
    documents = read_table(spark, data_dir)
    scanned = scan_secrets(documents, bootstrap_secret_model(documents))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
