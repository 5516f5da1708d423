"""Tests for secret scanning. All credentials are fake, either handwritten or generated with a seeded RNG."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest

from gaugeline.llm import queries
from gaugeline.llm.automata import learn_automaton
from gaugeline.llm.secret_scan import (
    HARMLESS_LABEL,
    label_by_patterns,
    learn_formats,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text, table

FORMATS = {
    "prefixed": ("tok_", string.ascii_letters + string.digits, 30),
    "upper": ("ZK", string.ascii_uppercase + "234567", 20),
    "hex": ("", "0123456789abcdef", 40),
}


def generate_credential(format_name, seed):
    prefix, alphabet, length = FORMATS[format_name]
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def identifier(seed):
    return re.sub("[^a-z]+", "_" * (seed % 2), generate_text(seed, 6))


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (format_name, generate_credential(format_name, seed))
        for format_name in FORMATS
        for seed in range(400)
    ]
    examples += [(HARMLESS_LABEL, identifier(seed)) for seed in range(800)] + [
        (None, "x"),
        ("hex", None),
        ("hex", "z" * 999),
    ]
    return learn_formats(table(spark, examples, label=pa.string(), value=pa.string()))


def test_state_merging_recovers_a_small_grammar():
    rng = random.Random(0)
    automaton = learn_automaton(
        "k" + "ab" * int(math.log(rng.random(), 0.7)) + "z" for _ in range(3000)
    )
    assert len(automaton.moves) <= 6
    assert automaton.log_likelihood("k" + "ab" * 60 + "z") == pytest.approx(
        math.log(0.7**60 * 0.3), rel=0.1
    )
    assert automaton.log_likelihood("kbaz") < automaton.log_likelihood("kabz") - 10


def test_classifies_held_out_credentials_and_ignores_identifiers(spark, model):
    tokens = [
        (format_name, generate_credential(format_name, seed))
        for format_name in FORMATS
        for seed in range(1000, 1100)
    ]
    tokens += [(None, identifier(seed)) for seed in range(1000, 1300)]
    docs_df = create_documents_df(
        spark,
        [(doc_id, f"é😀 {token}, more") for doc_id, (_, token) in enumerate(tokens)],
    )
    num_correct = 0
    for row in scan_secrets(docs_df, model).collect():
        format_name, token = tokens[row.doc_id]
        format_spans = [
            (span.format, span.start, span.end)
            for span in row.spans
            if span.kind == "format"
        ]
        num_correct += format_spans == (
            [(format_name, 3, 3 + len(token))] if format_name else []
        )
    assert num_correct >= 0.99 * len(tokens)


def test_pattern_spans_match_reference_regexes(spark, model, sample_texts):
    edge_cases = [
        '😀 PassWord\' :  "0123456789abcdef0" apikey=AKIA0123456789ABCD',
        "token=token= abcdefghijklm, secret=elevenchars, api_key:twelve.chars",
        "to\u212aen=abcdefghijklmn \u017fecret=abcdefghijklmn token\t=abcdefghijklmn",
        "AKIA0123456789ABC xAKIAAKIA0123456789 0123456789abcde 0123456789abcdef",
    ]
    rows = sample_texts + list(enumerate(edge_cases, 10**6))
    report = {
        row.doc_id: row
        for row in queries.build_secret_report(
            scan_secrets(create_documents_df(spark, rows), model)
        ).collect()
    }
    for doc_id, text in rows:
        spans, row = reference_spans(text), report[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_assignment_span_covers_key_and_value(spark, model):
    # This credential is fake.
    scanned_df = scan_secrets(
        create_documents_df(spark, [(1, "😀 Token = '0123456789abcdef'")]), model
    )
    report = queries.build_secret_report(scanned_df).first()
    assert report.base_sha256 == hashlib.sha256(b"assign:2:27,hex:11:27").hexdigest()
    assert [span.value_start for span in scanned_df.first().spans] == [11, 11]


def test_format_learned_from_assignments_detects_bare_credential(spark):
    texts = [f"token = {generate_credential('prefixed', seed)}" for seed in range(200)]
    texts += [identifier(seed) for seed in range(200)]
    docs_df = create_documents_df(
        spark, enumerate([f"try {generate_credential('prefixed', 999)}", *texts])
    )
    spans = (
        scan_secrets(docs_df, learn_formats(label_by_patterns(docs_df)))
        .filter("doc_id = 0")
        .first()
        .spans
    )
    assert [span[:3] for span in spans] == [("format", 4, 38)]


@pytest.mark.parametrize(
    "shape",
    [
        "pin_" + "#" * 8,
        f"eyJ{'#' * 17}.eyJ{'#' * 40}.{'#' * 30}",
        f"sig{'#' * 22}==",
        "big_" + "#" * 500,
    ],
    ids=["short", "dotted", "padded", "long"],
)
def test_detects_full_span_of_bare_credential_for_each_learned_format(spark, shape):
    # These credentials are fake.
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits
    bare_token, *training_tokens = (
        re.sub("#", lambda _: rng.choice(alphabet), shape) for _ in range(200)
    )
    contexts = [
        f"try {bare_token}",
        f"It is {bare_token}. Keep it.",
        f"...{bare_token}...",
        f"session={bare_token}",
        f"see.{bare_token}",
    ]
    docs_df = create_documents_df(
        spark,
        enumerate(
            [
                *contexts,
                *(f"token = {token}" for token in training_tokens),
                *map(identifier, range(200)),
            ]
        ),
    )
    rows = sorted(
        scan_secrets(docs_df, learn_formats(label_by_patterns(docs_df))).collect()
    )
    for text, row in zip(contexts, rows, strict=False):
        assert [span[:3] for span in row.spans] == [
            ("format", text.index(bare_token), text.index(bare_token) + len(bare_token))
        ]
    assert not any(row.spans for row in rows[-200:])


def test_edge_case_rows(spark, odd_docs, model):
    rows = scan_secrets(odd_docs, model).collect()
    assert Counter((row.doc_id, *row.spans) for row in rows) == Counter(
        row[:1] for row in EDGE_CASE_ROWS
    )
    long_text = generate_text(1, 60_000)
    spans = (
        scan_secrets(
            create_documents_df(
                spark, [(None, f"{long_text} {generate_credential('upper', 5000)}")]
            ),
            model,
        )
        .first()
        .spans
    )
    assert [span.start for span in spans] == [len(long_text) + 1]


def test_empty_input(spark, no_docs):
    empty_model = learn_formats(label_by_patterns(no_docs))
    assert scan_secrets(no_docs, empty_model).count() == 0
    assert (
        scan_secrets(
            create_documents_df(spark, [(1, generate_credential("upper", 1))]),
            empty_model,
        )
        .first()
        .spans
        == []
    )
