"""Test that licenses are detected regardless of formatting and that size-based pruning loses no matches."""

import random
import re
import textwrap
from itertools import groupby

import pytest

from tests.compare import assert_same_rows, get_physical_plan, to_sorted_tuples
from tests.llm.texts import make_documents_df, make_edge_case_texts, make_prose
from tripstrata.llm.license_scan import license_report, scan_licenses
from tripstrata.llm.license_templates import TEMPLATES


def bigrams(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return set(zip(tokens, tokens[1:], strict=False))


TEMPLATE_BIGRAMS = [(name, bigrams(text)) for name, text in TEMPLATES]
VOCABULARY = set().union(*(template_grams for _, template_grams in TEMPLATE_BIGRAMS))


def split_passages(text):
    sentences = re.split(r"[.!?]\s|\n", text)
    runs = groupby(
        sentences,
        lambda sentence: 2 * len(bigrams(sentence) & VOCABULARY)
        >= len(bigrams(sentence)),
    )
    return {
        text,
        *text.split("\n\n"),
        *text.split("\n"),
        *sentences,
        *(" ".join(run) for is_license_like, run in runs if is_license_like),
    }


def licenses_by_brute_force(text):
    best_by_license = {}
    for grams in map(bigrams, split_passages(text)):
        neg_dice, name = min(
            (
                -2 * len(grams & template_grams) / (len(grams) + len(template_grams)),
                name,
            )
            for name, template_grams in TEMPLATE_BIGRAMS
        )
        if neg_dice <= -0.8:
            best_by_license[name] = min(neg_dice, best_by_license.get(name, 0))
    return [
        {"license": name, "dice": -neg_dice}
        for neg_dice, name in sorted(
            zip(best_by_license.values(), best_by_license, strict=True)
        )
    ]


def scan_license_names(spark, texts, **options):
    result_df = scan_licenses(
        make_documents_df(spark, list(enumerate(texts))), **options
    )
    return [
        names
        for _, names in sorted(
            to_sorted_tuples(result_df.select("doc_id", "licenses.license"))
        )
    ]


def test_truncated_padded_and_edited_template_scores_match_brute_force(spark):
    rng, texts = random.Random(6), []
    for _, template in TEMPLATES * 3:
        tokens = template.split()
        edited_tokens = [
            word if rng.random() > 0.03 else "other"
            for word in tokens[: round(len(tokens) * rng.uniform(0.6, 1.3))]
        ]
        texts.append(
            " ".join(edited_tokens)
            + " "
            + make_prose(round(len(tokens) * rng.uniform(0, 0.5)), 1, per_line=999)
        )
    texts += [
        f"{first}\n{second}"
        for first, second in zip(texts[:30], texts[40:], strict=False)
    ]
    expected = [
        (doc_id, licenses_by_brute_force(text)) for doc_id, text in enumerate(texts)
    ]
    assert 20 < sum(bool(matches) for _, matches in expected) < len(texts) - 20
    assert_same_rows(
        scan_licenses(make_documents_df(spark, list(enumerate(texts)))), expected
    )


def test_detects_licenses_in_wrapped_comment_and_copyright_line(spark):
    header = textwrap.indent(textwrap.fill(TEMPLATES[0][1].upper(), 60), " * ").replace(
        "\n", "\r\n"
    )
    texts = [
        f"/* Example\n *\n{header}\n */\n{make_prose(300, 1)}",
        "Copyright (c) 2031 Nobody Ltd. All Rights Reserved.",
    ]
    assert scan_license_names(spark, texts) == [
        ["MIT"],
        ["LicenseRef-All-Rights-Reserved"],
    ]


@pytest.mark.parametrize("name", ["BSD-2-Clause", "BSD-3-Clause", "MIT"])
def test_detects_multi_paragraph_license_in_longer_text(spark, name):
    license_text = max(
        (text for template_name, text in TEMPLATES if template_name == name), key=len
    )
    clauses = re.split(r" (?=\d\. |The above|TH\w+ SOFTWARE IS)", license_text)
    header = textwrap.indent(
        "\n\n".join(textwrap.fill(clause, 70) for clause in clauses), "# "
    )
    assert scan_license_names(
        spark, [f"{make_prose(200, 1)}\n{header}\n{make_prose(900, 2)}"]
    ) == [[name]]


def test_detects_inline_notice_but_ignores_other_versions_and_mentions(spark):
    sentences = [
        "Released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Ask the MIT.",
    ]
    texts = [
        f"{make_prose(10, 1)} {sentence} {make_prose(10, 2)}" for sentence in sentences
    ]
    assert scan_license_names(spark, texts) == [["MIT"], [], []]


@pytest.mark.parametrize(
    ("templates", "found"),
    [([("b", "Use it freely"), ("a", "use it, freely"), ("c", "")], ["a"]), ([], [])],
)
def test_supports_custom_templates_and_breaks_ties_by_name(spark, templates, found):
    assert scan_license_names(spark, ["Use it freely!"], templates=templates) == [found]


def test_handles_edge_case_texts_duplicate_rows_and_empty_input(spark):
    assert (
        not any(scan_license_names(spark, make_edge_case_texts()))
        and scan_license_names(spark, []) == []
    )
    result_df = scan_licenses(
        make_documents_df(spark, [(None, "Released under the MIT License")] * 2)
    )
    assert_same_rows(result_df, [(None, [{"license": "MIT", "dice": 1.0}])] * 2)


def test_scans_sample_corpus_without_shuffles_or_python_udfs(spark, corpus_dir, corpus):
    report_df = license_report(spark, corpus_dir)
    assert not re.search("Exchange|Python|Arrow|Join", get_physical_plan(report_df))
    expected = [
        (doc_id, ",".join(match["license"] for match in licenses_by_brute_force(text)))
        for doc_id, text in corpus.items()
    ]
    assert_same_rows(report_df.select("doc_id", "licenses"), expected)
