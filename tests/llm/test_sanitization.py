"""All names, addresses, phone numbers and card numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from claimbook.llm import queries
from claimbook.llm.identifiers import IdentifierType
from claimbook.llm.sanitization import SanitizationPolicy, sanitize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    assert_native_plan,
    make_corpus,
    documents,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, read_table_rows


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    )
    return 14 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_spans(
    texts: list[str], policy: SanitizationPolicy
) -> list[list[tuple]]:
    """Return each text's redaction spans by scoring every entity-term pair in the document."""
    docs_by_entity = defaultdict(set)
    docs_by_term = defaultdict(set)
    parsed = []
    for i, text in enumerate(texts):
        spans = find_reference_spans(text)
        entities = {text[start:end].lower() for _, start, end in spans}
        for _, start, end in spans:
            text = text[:start] + " " * (end - start) + text[end:]
        terms = list(re.finditer(r"[^\W_]+", text.lower()))
        for entity in entities:
            docs_by_entity[entity].add(i)
        for term in terms:
            docs_by_term[term[0]].add(i)
        parsed.append((spans, entities, terms))

    def score_disclosure(entity: str, term: str) -> float:
        cooccurrences = docs_by_entity[entity] & docs_by_term[term]
        if len({texts[i] for i in cooccurrences}) < policy.min_texts:
            return 0
        information_content = math.log(len(texts) / len(docs_by_entity[entity]))
        return (
            1
            - math.log(len(docs_by_term[term]) / len(cooccurrences))
            / information_content
        )

    for spans, entities, terms in parsed:
        for term in terms:
            score = max(
                (score_disclosure(entity, term[0]) for entity in entities), default=0
            )
            if score >= policy.generalize_from:
                kind = "removed" if score >= policy.remove_from else "generalized"
                spans.append((kind, *term.span()))
    return [sorted(spans, key=lambda span: span[1]) for spans, *_ in parsed]


def sanitize_texts(spark, texts, policy=SanitizationPolicy(min_texts=3)) -> list[str]:
    result = sanitize(make_corpus(spark, documents(texts)), policy)
    return [row.sanitized_text for row in result.orderBy("doc_id").collect()]


def test_identifier_spans_match_reference_patterns(spark, without_broadcasts):
    rng = random.Random(4)
    fragments = [
        *"@.-+_()🙂éx01",
        *"a@b.c 25 256 1.2.3.4 007. 4111111111111111 +1 5550100123".split(),
    ]
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=14)) for _ in range(1_500)
    ]
    rows = documents(texts) + EDGE_CASE_DOCUMENTS
    rows += rows[:50]
    result = sanitize(
        with_colliding_columns(make_corpus(spark, rows), "spans"),
        SanitizationPolicy(min_texts=10**6),
    )
    actual = result.collect()
    assert_native_plan(result)
    assert_colliding_columns_preserved(result, actual)
    expected = [(doc_id, find_reference_spans(text)) for doc_id, text, *_ in rows]
    assert_rows_equal([(row.doc_id, row.spans) for row in actual], expected)
    assert all((row.sanitized_text == row.text) == (not row.spans) for row in actual)


def test_generalizes_or_removes_terms_by_disclosure_score(spark):
    """In 1,000 documents, a term that co-occurs with the email 3 times out of 4 scores 0.95."""
    mentions = [f"Quorra Zelb, the ZELB, at q@example.org{'!' * i}" for i in range(3)]
    other_texts = [
        "Quorra elsewhere",
        *["Vimp at v@example.org"] * 5,
        "the one at Q@example.org",
    ]
    result = sanitize_texts(
        spark, [*mentions, *other_texts, *["the text at hand"] * 990]
    )
    assert result[:3] == [f"[NAME] , the , at [EMAIL]{'!' * i}" for i in range(3)]
    assert result[3:10] == [
        "Quorra elsewhere",
        *["Vimp at [EMAIL]"] * 5,
        "the one at [EMAIL]",
    ]
    assert set(result[10:]) == {"the text at hand"}


def test_default_policy_removes_name_cooccurring_once_with_email(spark):
    texts = ["Ask Zelb at z@example.org", "Ask Vimp at home", *["Ask at the desk"] * 50]
    assert sanitize_texts(spark, texts, SanitizationPolicy()) == [
        "Ask  at [EMAIL]",
        *texts[1:],
    ]


def test_removes_name_at_any_distance_from_email(spark):
    body = " the text at hand" * 50
    texts = [f"Zelb{body * i} z@example.org" for i in range(4)] + [
        f"Vimp{body} v@example.org"
    ]
    result = sanitize_texts(spark, [*texts, *[body] * 995], SanitizationPolicy())
    assert result[:5] == [f"{body * i} [EMAIL]" for i in (0, 1, 2, 3, 1)]
    assert set(result[5:]) == {body}


def test_name_inside_email_does_not_count_as_term_occurrence(spark):
    texts = [
        "Ask Zelb at zelb@example.org",
        *["Ask at zelb@example.org"] * 3,
        *["Ask at"] * 50,
    ]
    assert sanitize_texts(spark, texts, SanitizationPolicy())[0] == "Ask  at [EMAIL]"


@pytest.mark.parametrize(
    "policy",
    [
        SanitizationPolicy(),
        SanitizationPolicy(generalize_from=0.7, remove_from=0.9, min_texts=2),
    ],
)
def test_spans_match_brute_force(spark, without_broadcasts, policy):
    rng, texts = random.Random(9), []
    for _ in range(1_200):
        words = [f"w{int(rng.paretovariate(0.6))}x" for _ in range(30)]
        for person_id in (
            int(rng.paretovariate(0.4)) % 90 for _ in range(rng.randrange(3))
        ):
            mention_probs = {
                f"Name{person_id}x": 0.8,
                f"name{person_id}x@example.org": 0.85,
            }
            mention_probs[f"host{person_id}x10.0.0.{person_id}"] = 0.3
            words += [
                mention
                for mention, prob in mention_probs.items()
                if rng.random() < prob
            ]
        texts.append(" ".join(rng.sample(words, len(words))))
    rows = documents(texts + texts[:30])
    rows += rows[20:60]
    expected = brute_force_spans([text for _, text, *_ in rows], policy)
    assert {"generalized", "removed"} <= {
        span[0] for spans in expected for span in spans
    }
    actual = sanitize(make_corpus(spark, rows), policy).select("doc_id", "spans")
    assert_rows_equal(actual, [(row[0], spans) for row, spans in zip(rows, expected)])


def test_removes_all_names_from_large_contact_list(spark):
    names = [f"Name{i}x" for i in range(20_000)]
    text = " ".join([*names, *(f"u{i}@example.org" for i in range(20_000))])
    result = sanitize_texts(spark, [text, text, "unrelated"], SanitizationPolicy())
    assert [set(text.split()) for text in result] == [
        {"[EMAIL]"},
        {"[EMAIL]"},
        {"unrelated"},
    ]


def test_redacts_custom_identifiers_and_ignores_distant_terms(spark):
    policy = SanitizationPolicy(
        [IdentifierType("illness", "(?i)glumpox")], reach=12, min_texts=3
    )
    texts = [f"faraway{' ' * (13 + i)}Glumpox: blotchy" for i in range(3)]
    result = sanitize_texts(spark, [*texts, "unrelated"], policy)
    assert [text.split() for text in result] == [
        *[["faraway", "[ILLNESS]:"]] * 3,
        ["unrelated"],
    ]


def test_handles_overlapping_spans_multibyte_characters_and_long_inputs(spark):
    texts = [
        "🙂 +3056 9309 0259 04 \ufeff世 1.2.3.4",
        "1" * 200_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        " ".join(f"é u{i}@example.org" for i in range(20_000)),
    ]
    assert [kind for kind, *_ in find_reference_spans(texts[0])] == [
        "phone",
        "card",
        "ip",
    ]
    assert sanitize_texts(spark, texts) == [
        "🙂 [PHONE] \ufeff世 [IP]",
        *texts[1:3],
        "[EMAIL]",
        " ".join(["é [EMAIL]"] * 20_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitize_texts(spark, []) == []


def test_query_matches_reference_on_sample_corpus(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for doc_id, text, *_ in read_table_rows(data_dir, "documents"):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows_equal(queries.personal_data(spark, data_dir).drop("spans"), expected)
