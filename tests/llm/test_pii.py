"""All names, addresses and numbers in this file are synthetic test data."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from dealwright.llm import queries
from dealwright.llm.crf import LinearChainCRF, SequencePacking
from dealwright.llm.expressions import SPANS_SCHEMA
from dealwright.llm.pii import detect_pii, fit_tagger, redact_pii
from dealwright.llm.pii_examples import generate_training_examples
from dealwright.llm.pii_formats import FORMAT_KINDS, format_spans
from dealwright.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_tuples,
    documents,
    in_order,
    prose,
    table,
)


def reference_format_matches(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card_number(value):
        weighted = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return (
            14 <= len(weighted) <= 19
            and sum(d - 9 * (d > 9) for d in weighted) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_format_spans_match_reference_regexes():
    rng, kind_counts = random.Random(7), Counter()
    fragments = [
        *"@.+- (_é",
        "a",
        "b.c",
        "0",
        "1.",
        "255.",
        "256",
        "0001.",
        "4111",
        "1111",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=25))
        assert format_spans(text) == reference_format_matches(text)
        kind_counts.update(kind for kind, _, _ in format_spans(text))
    assert min(kind_counts[kind] for kind in FORMAT_KINDS) > 20


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(8)
    lengths = np.array([3, 1, 5, 2, 5])
    model = LinearChainCRF(rng.normal(size=(16, 3)), rng.normal(size=(3, 3)))
    best_labels = []
    marginals = np.zeros((16, 3))
    transition_counts = np.zeros((3, 3))
    for tokens in np.split(np.arange(16), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]]
        potentials = np.exp(
            model.weights[tokens, paths].sum(axis=1) + transition_scores.sum(axis=1)
        )
        best_labels += paths[potentials.argmax()].tolist()
        for path, prob in zip(paths, potentials / potentials.sum()):
            marginals[tokens, path] += prob
            for transition in pairwise(path):
                transition_counts[transition] += prob

    packing = SequencePacking(lengths)
    actual_marginals, actual_transition_counts = model.expectations(
        [packing.token_at_place], packing
    )
    assert model.decode([np.arange(16)], lengths).tolist() == best_labels
    assert actual_marginals[packing.place_of_token] == pytest.approx(marginals)
    assert actual_transition_counts == pytest.approx(transition_counts)


def test_tagger_recall_and_precision_on_held_out_examples(spark, tagger):
    rows = detect_pii(generate_training_examples(spark, 600, seed=1), tagger).collect()
    expected = {(i, *span[1:]) for i, row in enumerate(rows) for span in row.spans}
    detected = {
        (i, *s[1:]): s.kind for i, row in enumerate(rows) for s in row.personal_data
    }
    tagged = {span for span, kind in detected.items() if kind not in FORMAT_KINDS}
    assert len(expected & detected.keys()) >= 0.93 * len(expected)
    assert len(expected & tagged) >= 0.93 * len(tagged)


def test_redacts_format_and_tagger_spans_and_preserves_clean_text(spark, tagger):
    redactions = {
        "😀 Ask Dr. Ada Quill or mail a.q@example.org.": "😀 Ask Dr. [PERSON] or mail [EMAIL].",
        "We live at 12 Larch Road, call (555) 010-2233": "We live at [ADDRESS], call [TELEPHONE]",
        "paid by 4111 1111 1111 1111 from 10.0.0.1": "paid by [CARD] from [IP]",
        "write to ada [at] example [dot] org today": "write to [MAILBOX] today",
        "born on 03/04/1980, published 03/04/2001": "born on [BIRTHDAY], published 03/04/2001",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 2000),
        "The GNU General Public License, version 3.0 of 2007.",
    ]
    redacted_df = redact_pii(documents(spark, [*redactions, *clean_texts]), tagger)
    assert in_order(redacted_df, "text") == [*redactions.values(), *clean_texts]


def test_detects_pii_at_end_of_very_long_texts(spark, tagger):
    prefixes = [prose(2, 60_000), "a" * 500_000, "1" * 500_000, "7" * 5000 + ".1.1.1"]
    detected_df = detect_pii(
        documents(spark, [f"{prefix} or a@b.c" for prefix in prefixes]), tagger
    )
    last_spans = [
        as_tuples(spans)[-1] for spans in in_order(detected_df, "personal_data")
    ]
    assert last_spans == [
        ("email", len(prefix) + 4, len(prefix) + 9) for prefix in prefixes
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("word", [None, ("person", None, 3)])]]
)
def test_detects_only_format_spans_without_valid_training_examples(spark, rows):
    untrained_tagger = fit_tagger(
        table(spark, rows, f"text string, spans {SPANS_SCHEMA}")
    )
    detected_df = detect_pii(
        documents(spark, ["Dr. Ada at a@b.c", ""]), untrained_tagger
    )
    assert [*map(as_tuples, in_order(detected_df, "personal_data"))] == [
        [("email", 11, 16)],
        [],
    ]


def test_query_reports_pii_in_sample_corpus_without_flagging_clean_documents(
    spark, small_corpus
):
    texts = in_order(read_corpus(spark, small_corpus), "text")
    for text, row in zip(
        texts, sorted(queries.personal_data(spark, small_corpus).collect())
    ):
        spans = sorted(reference_format_matches(text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in FORMAT_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]", text) or not row.spans
