"""All credentials here are fake or are the published test vectors for their formats."""

import base64
import hashlib
import random
import re
import time
import zlib

import pytest

from snapshot_lake.llm import checksums, queries
from snapshot_lake.llm.secret_rules import GENERIC_RULES, RULES, Rule
from snapshot_lake.llm.secret_scan import Scanner, find_secrets, redact_secrets
from tests.llm.corpora import by_row, create_docs_df, generate_edge_case_docs
from tests.support import data_dir, collect_sorted_rows

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
TEXT_FRAGMENTS = [
    *[
        "password",
        "PassWD",
        "secre",
        "token",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "AKIA",
        "akia",
        "Z9" * 4,
    ],
    *[
        "=",
        ":",
        " ",
        " = ",
        '"',
        "'",
        "x",
        "abc",
        "0123456789ab",
        "f" * 11,
        "é",
        "😀",
        "\n",
        "\x81",
        "İ",
    ],
]


def find_reference_spans(text):
    """Return the expected spans for the generic rules using plain regex searches over the full text."""
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, min_length)) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_base_n(value, alphabet, width):
    return "".join(
        alphabet[value // len(alphabet) ** place % len(alphabet)]
        for place in reversed(range(width))
    )


def base62_token(prefix, body="MadeUpForTheTests0123456789xyz"):
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)


def wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum), checksums.BASE58, 111)


def make_pem_block(label, body):
    return f"-----BEGIN {label}-----\n{body}\n-----END {label}-----"


SERVICE_TOKEN_PREFIX = "glsa_" + "MadeUp00" * 4
DER = base64.b64encode(b"\x30\x81\x90" + bytes(0x90)).decode()
# For each kind: a valid value and a substitution that invalidates it. 0x21CF02 is the CRC-24 of "123456789".
VALIDATED_SECRET_CASES = {
    "github_token": (base62_token("ghp_"), "Made", "Mode"),
    "npm_token": (base62_token("npm_"), "xyz", "xzy"),
    "grafana_token": (
        f"{SERVICE_TOKEN_PREFIX}_{zlib.crc32(SERVICE_TOKEN_PREFIX.encode()).to_bytes(4, 'little').hex()}",
        "Up",
        "Un",
    ),
    "wallet_key": (wallet_key(), "xprv", "yprv"),
    "age_key": (
        "AGE-SECRET-KEY-1GFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPQ4EGAEX",
        "GFPQ",
        "GFPP",
    ),
    "web_token": ("eyJhbGciOiJIUzI1NiJ9.e30.MadeUpSignatureForTests", "bGci", "bGxi"),
    "private_key": (make_pem_block("RSA PRIVATE KEY", DER), "AAAA", ""),
    "pgp_key": (
        make_pem_block("PGP PRIVATE KEY BLOCK", "Version: 1\n\nMTIzNDU2Nzg5\n=Ic8C"),
        "MTIz",
        "MTIy",
    ),
}


def test_generic_spans_match_reference_regexes():
    rng = random.Random(1)
    scanner = Scanner(GENERIC_RULES)
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30)))
        spans = [span[:3] for span in scanner.scan(text)]
        assert spans == find_reference_spans(text), text
        seen_kinds.update(kind for kind, _, _ in spans)
    assert seen_kinds == set(REFERENCE_PATTERNS)


@pytest.mark.parametrize("kind", VALIDATED_SECRET_CASES)
def test_secret_is_reported_only_if_validation_passes(kind):
    value, old, new = VALIDATED_SECRET_CASES[kind]
    scanner = Scanner(RULES)
    (span,) = scanner.scan(f"é😀 {value}, ")
    assert (span.kind, span.start, span.end, span.is_checked) == (
        kind,
        3,
        3 + len(value),
        True,
    )
    assert scanner.scan(f"é😀 {value.replace(old, new, 1)}, ") == []


def test_patterns_are_evaluated_only_at_keywords_and_once_per_hex_run():
    text = "plain words " * 1000 + "Token " + "ab" * 5000
    assert sorted(Scanner(RULES).hits(text)) == [(12_000, 0), (12_006, 2)]


@pytest.mark.parametrize(
    "piece",
    ["eyJ", "eyJa.", "token", "token=", "AKIA", "ghp_", "-----BEGIN PRIVATE KEY-----"],
)
def test_repeated_keywords_do_not_cause_quadratic_scan_time(piece):
    start_time = time.process_time()
    Scanner(RULES).scan(piece * 200_000)
    assert time.process_time() - start_time < 10


def test_find_secrets_handles_edge_cases_and_column_name_collisions(spark):
    rng = random.Random(2)
    docs = [
        *generate_edge_case_docs(rng),
        (1, "é" * 500_000 + "passwd: hunter22"),
        *[(2, "AKIA" + "Q" * 16)] * 2,
    ]
    docs_df = create_docs_df(spark, docs, secrets=["mine"] * len(docs))
    actual = [
        [tuple(span.values())[:3] for span in spans]
        for (spans,) in by_row(find_secrets(docs_df), "secrets")
    ]
    assert actual == [find_reference_spans(text) for _, text in docs]
    assert find_secrets(docs_df.limit(0)).collect() == []


def test_redaction_masks_values_and_preserves_key_names(spark):
    token = base62_token("ghp_")
    custom_rule = Rule("ticket", ("tkt-",), r"tkt-[0-9]{4}")
    texts = [f'token = "{"ab" * 15}", {token}!', "tkt-1234 tkt-12", None, ""]
    redacted_df = redact_secrets(
        create_docs_df(spark, enumerate(texts)), [*RULES, custom_rule], "#"
    )
    assert by_row(redacted_df, "redacted_text") == [
        ('token = "#", #!',),
        ("# tkt-12",),
        (None,),
        ("",),
    ]


def test_leaked_secrets_query_matches_reference_regexes(spark):
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, data_dir("sf0.01"), "documents"), "doc_id", "text"
    ):
        spans = find_reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                len(spans),
            )
        )
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_rows(queries.leaked_secrets(spark, data_dir("sf0.01")))
        == expected
    )
