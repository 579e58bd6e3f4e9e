"""Tests for regex and model-based secret detection. All credentials here are synthetic."""

import hashlib
import random
import re
import string
import uuid

import numpy as np
import pytest

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.texts import make_documents_df, make_edge_case_texts, make_prose
from tests.rows import make_df
from tripstrata.llm.char_network import CharNetwork, encode
from tripstrata.llm.corpus import read_table
from tripstrata.llm.secret_scan import (
    bootstrap_secret_model,
    scan_secrets,
    secret_report,
    train_secret_model,
)

ALPHANUMERIC = string.ascii_letters + string.digits
NOUNS = [
    "request",
    "handler",
    "factory",
    "default",
    "session",
    "manager",
    "config",
    "window",
    "buffer",
]


def make_labelled_findings(count, seed):
    """Generate random keys labelled 1, and UUIDs, identifiers and checksums labelled 0."""
    rng, findings = random.Random(seed), []
    for _ in range(count):
        key, checksum = (
            "".join(rng.choices(ALPHANUMERIC, k=rng.randint(20, 40))) for _ in range(2)
        )
        identifier = rng.choice(["_", "/", ""]).join(
            noun.title() for noun in rng.sample(NOUNS, 3)
        )
        findings += [
            (rng.choice(["Bearer ", "the key is ", "auth: "]), key, " and so on", 1),
            rng.choice(
                [
                    ("auth: ", identifier, " and so on", 0),
                    (
                        "the key is ",
                        str(uuid.UUID(int=rng.getrandbits(128))),
                        " and so on",
                        0,
                    ),
                    ("file checksum ", checksum, " and so on", 0),
                ]
            ),
        ]
    return findings


def make_findings_df(spark, rows):
    return make_df(spark, rows, "before string, value string, after string, label int")


def scan_secret_spans(spark, texts, model):
    spans_by_id = dict(
        to_sorted_tuples(
            scan_secrets(make_documents_df(spark, list(enumerate(texts))), model)
        )
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans_by_id[i]]
        for i, text in enumerate(texts)
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        weight.astype(float) for weight in vars(CharNetwork.untrained(rng)).values()
    ]
    inputs = encode([finding[:3] for finding in make_labelled_findings(3, 0)])
    labels = np.array([1, 0] * 3)

    def compute_loss(i, delta):
        logits = CharNetwork(
            *weights[:i], weights[i] + delta, *weights[i + 1 :]
        ).log_odds(inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for i, gradient in enumerate(CharNetwork(*weights).gradients(inputs, labels)):
        delta = 1e-8 * rng.normal(size=gradient.shape)
        assert (compute_loss(i, delta) - compute_loss(i, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_patterns_respect_length_case_and_match_order(spark):
    hex_key = "0123456789abcdef01234567"
    access_key = "AKIA" + "X" * 16
    cases = {
        f'\U0001f695 API_Key\' : "{hex_key}"': [
            ("assign", f"API_Key' : \"{hex_key}"),
            ("hex", hex_key),
        ],
        f"{access_key} {access_key[:-1]} {access_key.lower()} {hex_key[1:]} {hex_key.upper()}": [
            ("access", access_key)
        ],
        "passwd=short token=token=abcdef": [("assign", "token=token=abcdef")],
        "secret:token : abcdef, toKen=abcdef, password\t=abcdef": [],
    }
    assert scan_secret_spans(spark, list(cases), None) == list(cases.values())


def test_trained_model_maintains_recall_on_holdout_and_uses_context(spark):
    edge_cases = [
        (None, "x" * 5000, None, 0),
        ("a", None, "b", 1),
        ("a", "", "b", 1),
        ("a", "value", "b", None),
    ]
    model = train_secret_model(
        make_findings_df(spark, make_labelled_findings(600, 1) + edge_cases),
        min_recall=0.99,
    )
    holdout = make_labelled_findings(500, 2)
    labels = np.array([label for *_, label in holdout])
    probabilities = model.probabilities([finding[:3] for finding in holdout])
    assert (probabilities[labels == 1] >= model.threshold).mean() >= 0.98
    assert (probabilities[labels == 0] >= model.threshold).mean() <= 0.05
    assert np.mean((probabilities - labels) ** 2) < 0.02


def test_model_scores_pattern_matches_without_dropping_any(spark):
    model = train_secret_model(
        make_findings_df(spark, make_labelled_findings(300, 5)), variations=1000
    )
    values = [make_labelled_findings(1, 6)[0][1], "Default_Session_Manager"]
    documents_df = make_documents_df(
        spark, [(i, f"token: {value} and so on") for i, value in enumerate(values)]
    )
    (_, [key]), (_, [placeholder]) = sorted(
        to_sorted_tuples(scan_secrets(documents_df, model))
    )
    assert key["kind"] == placeholder["kind"] == "assign"
    assert placeholder["probability"] < 0.1 and key["probability"] > 0.5


def test_higher_min_recall_lowers_threshold(spark):
    noisy_findings = [
        (*finding[:3], finding[3] or int(i % 20 == 1))
        for i, finding in enumerate(make_labelled_findings(300, 3))
    ]
    low_recall_threshold, high_recall_threshold = (
        train_secret_model(make_findings_df(spark, noisy_findings), recall).threshold
        for recall in (0.5, 0.99)
    )
    assert high_recall_threshold < low_recall_threshold == 0.5


def test_bootstrapped_model_detects_formats_missed_by_patterns(spark, corpus_dir):
    model = bootstrap_secret_model(read_table(spark, corpus_dir))
    rng = random.Random(4)
    keys = [
        "".join(rng.choices(ALPHANUMERIC, k=length)) for length in [32] * 30 + [3000]
    ]
    detections = scan_secret_spans(
        spark,
        [f"{make_prose(9, key)} {key} {make_prose(9, 1)}" for key in keys]
        + make_edge_case_texts(),
        model,
    )
    assert (
        sum(
            spans == [("model", key)]
            for spans, key in zip(detections, keys, strict=False)
        )
        >= 29
    )
    assert [spans for spans in detections[len(keys) :] if spans] == [
        [("hex", "a" * 700)]
    ]


@pytest.mark.parametrize(
    "confirmed", [0, 5], ids=["no secrets to learn from", "too few harmless values"]
)
def test_detects_unknown_formats_in_corpus_with_too_few_labels(
    spark, tmp_path, confirmed
):
    # These keys are synthetic.
    rng = random.Random(7)
    keys = ["".join(rng.choices(ALPHANUMERIC, k=32)) for _ in range(30)]
    non_secrets = [
        "Default_Session_Manager",
        str(uuid.UUID(int=rng.getrandbits(128))),
        "holiday/photos/summer2024",
    ]
    hex_keys = [f"{rng.getrandbits(128):032x}" for _ in range(confirmed)]
    texts = [
        f"Use {value} {make_prose(9, value)}" for value in keys + non_secrets + hex_keys
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    detections = [
        spans
        for _, spans in sorted(
            to_sorted_tuples(
                secret_report(spark, str(tmp_path)).select("doc_id", "spans")
            )
        )
    ]
    assert detections[: len(keys)].count("model:4:36") == len(keys)
    assert detections[len(keys) :] == [""] * len(non_secrets) + ["hex:4:36"] * confirmed


def test_sample_corpus_spans_match_reference_regexes(spark, corpus_dir, corpus):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[\w+/.=-]{6,}"""
    patterns = {
        "assign": assign_pattern,
        "access": "AKIA[A-Z0-9]{16,}",
        "hex": "[0-9a-f]{24,}",
    }
    expected = []
    for doc_id, text in corpus.items():
        spans = [
            (kind, *match.span())
            for kind, pattern in patterns.items()
            for match in re.finditer(pattern, text)
        ]
        spans_str = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        expected.append(
            (
                doc_id,
                *map(spans_str.count, patterns),
                hashlib.sha256(spans_str.encode()).hexdigest(),
                spans_str,
            )
        )
    assert_same_rows(secret_report(spark, corpus_dir), expected)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    assert bootstrap_secret_model(make_documents_df(spark, [])) is None
    assert scan_secrets(make_documents_df(spark, []), None).isEmpty()
    scanned_df = scan_secrets(
        make_documents_df(spark, [(None, "token=abcdef")] * 2), None
    )
    assert_same_rows(
        scanned_df.select("doc_id", "spans.kind"), [(None, ["assign"])] * 2
    )
