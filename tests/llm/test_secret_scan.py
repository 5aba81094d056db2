import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm.automata import compile_automaton
from shelfpulse.llm.queries import secret_findings
from shelfpulse.llm.secret_scan import Rule, redact_secrets, scan_secrets
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, create_df, get_query_plan

# All credentials in this file are fake test data.
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "passwd",
        "secret",
        "ſecret",
        "=",
        ":",
        ": ",
        " ",
    ),
    *(
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "abc",
        "AKIA",
        "TESTTEST",
        "0123456789ab",
        "x.y",
        "token=",
        "ff",
    ),
]
SECRET_EXAMPLES = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "web_token": "eyJub3QiOjF9.eyJyZWFsIjowfQ." + "x" * 20,
    "bearer": "Bearer " + "z" * 32,
    "github": "ghp_" + "Z" * 36,
    "slack": "xoxb-" + "made-up-" * 2,
    "stripe": "sk_live_" + "Z" * 24,
    "url_password": "://someone:made-up@",
}
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", r"\d", r"\W", "(?i:A)"]),
    lambda inner: st.tuples(inner, inner).map("".join)
    | st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair))
    | st.tuples(inner, st.sampled_from(["*", "+", "?", "{1,2}"])).map(
        lambda p: f"({p[0]}){p[1]}"
    ),
    max_leaves=5,
)


def brute_force(doc_id, text):
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(span for *_, span in findings)
    counts = [sum(rule_index == i for _, rule_index, _ in findings) for i in range(3)]
    return (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)


@given(st.lists(PATTERNS, min_size=1, max_size=3), st.text("abA1 ", max_size=8))
@settings(deadline=None)
def test_automata_agree_with_regular_expressions(patterns, text):
    forward = compile_automaton(patterns)
    backward = compile_automaton(patterns, find_starts=True)
    ends = forward.accepts[forward.states_after(text.encode())]
    starts = backward.accepts[backward.states_after(text.encode()[::-1])[::-1]]
    for bit, pattern in enumerate(patterns):
        for offset in range(len(text)):
            assert ends[offset] >> bit & 1 == bool(
                re.fullmatch(pattern, text[: offset + 1])
            )
            assert starts[offset] >> bit & 1 == bool(re.match(pattern, text[offset:]))


def test_automata_are_minimal():
    assert len(compile_automaton(["(a|b)*abb"]).moves) == 5
    assert len(compile_automaton(["(aa|a)*|a+"]).moves) == 2


def test_corrects_speculative_lanes_that_never_converge():
    odd_length_dfa = compile_automaton(["b(aa)*"])
    accepted = odd_length_dfa.accepts[odd_length_dfa.states_after(b"b" + b"a" * 1000)]
    assert accepted.tolist() == [1, 0] * 500 + [1]


@pytest.mark.parametrize("pattern", [r"\bkey", "é", "a+?", "a*"])
def test_rejects_unsupported_rule_patterns(spark, pattern):
    with pytest.raises(ValueError):
        scan_secrets(make_documents(spark, []), [Rule("odd", pattern)])


def test_sample_corpus_matches_brute_force_without_shuffle(spark):
    result = secret_findings(spark, data_dir("sf0.01"))
    assert (
        "Exchange" not in get_query_plan(result)
        and get_query_plan(result).count("ArrowEvalPython") == 1
    )
    expected = [
        brute_force(*row)[:5] for row in sample_rows("documents", "doc_id", "text")
    ]
    assert_rows_equal(result.drop("spans"), expected)


def test_fuzzed_and_edge_case_texts_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "token:token:abcdefg", "a" * 23, "a" * 23, "f" * 20_000]
    texts.append(f"{generate_text(150_000, 1)} secret{' ' * 1000}= at.the.end")
    rows = [*enumerate(texts), (0, texts[0]), (None, "token=abcdef")]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA), "secrets")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        secret_findings(spark, str(tmp_path)), [brute_force(*row) for row in rows]
    )


def test_detects_known_credential_formats(spark):
    findings_df = scan_secrets(
        make_documents(spark, [f"é {secret} é" for secret in SECRET_EXAMPLES.values()])
    )
    expected = [(kind, 2, 2 + len(secret)) for kind, secret in SECRET_EXAMPLES.items()]
    assert_rows_equal(findings_df.selectExpr("inline(secrets)"), expected)


def test_redacts_all_secrets_in_long_text(spark):
    (row,) = redact_secrets(
        make_documents(spark, ["é token=made.up\n" * 200_000])
    ).collect()
    assert row.text == "é [REDACTED]\n" * 200_000


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [f"é token={'a' * 30} and AKIA{'Z' * 16}.", "token=short", *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(make_documents(spark, texts), "secrets")
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns and redacted_df.first().secrets == "mine"
    expected = list(enumerate(["é [REDACTED] and [REDACTED].", *texts[1:]]))
    assert_rows_equal(redacted_df.select("doc_id", "text"), expected)
    assert redact_secrets(make_documents(spark, [])).collect() == []
