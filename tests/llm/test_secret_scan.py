"""All keys, tokens and passwords here are synthetic test data: valid formats filled with random or fixed bytes."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dayshelf.llm import queries
from dayshelf.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_secrets
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_edge_case_rows,
    add_conflicting_columns,
    write_tables,
)

RANDOM_BYTES = random.Random(8).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + content


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


ALGORITHM = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, RANDOM_BYTES(129)) for _ in range(8)),
    ),
    "dsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, RANDOM_BYTES(128)) for _ in range(5)),
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, RANDOM_BYTES(32)),
        encode_der(0xA0, encode_der(6, RANDOM_BYTES(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM,
        encode_der(4, encode_der(4, RANDOM_BYTES(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RANDOM_BYTES(200)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(
        encode_ssh_strings(b"ssh-ed25519", RANDOM_BYTES(32)), RANDOM_BYTES(136)
    ),
}
KEY_ENCODERS = [
    lambda key: base64.b64encode(key).decode(),
    lambda key: base64.urlsafe_b64encode(key).decode().rstrip("="),
    lambda key: "\r\n  ".join(textwrap.wrap(base64.b64encode(key).decode(), 64)),
    lambda key: "\\n".join(textwrap.wrap(base64.b64encode(key).decode(), 64)),
    lambda key: key.hex(),
    lambda key: key.hex(":").upper(),
]


def find_validated_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text)
        if kind not in PATTERN_KINDS
    ]


def make_jwt(header, signature_size):
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        RANDOM_BYTES(signature_size),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.A | re.I)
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


@given(
    st.lists(
        st.sampled_from(
            [
                "ToKen",
                "toKen",
                "api_key",
                "=",
                ": '",
                " ",
                "🙂",
                "AKIA",
                "0123456",
                "abcdef01",
            ]
        )
    )
)
def test_pattern_kinds_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        span for span in find_secrets(text) if span.kind in PATTERN_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize("spell", KEY_ENCODERS)
@pytest.mark.parametrize("kind", KEYS)
def test_detects_exact_key_span_in_every_encoding(kind, spell):
    encoded_key = spell(KEYS[kind])
    for prefix, suffix in (
        ("🙂 -----BEGIN KEY-----\n", "\n-----END KEY-----"),
        ('"\\n', "\nMore words"),
        ("", ""),
    ):
        assert find_validated_secrets(prefix + encoded_key + suffix) == [
            (kind, encoded_key)
        ]


@pytest.mark.parametrize("spell", KEY_ENCODERS)
def test_public_and_malformed_keys_fail_validation(spell):
    public_key = encode_der(0x30, ALGORITHM, encode_der(3, RANDOM_BYTES(33)))
    wrong_inner_length = KEYS["ec_key"].replace(
        b"\xa0\x0a\x06\x08", b"\xa0\x0a\x06\x09"
    )
    for data in (
        public_key,
        wrong_inner_length,
        KEYS["rsa_key"][:-9],
        KEYS["openssh_key"][:-9],
        b"\x30\x82" + RANDOM_BYTES(900),
    ):
        assert find_validated_secrets(spell(data)) == []


def test_jwt_requires_signing_algorithm_and_matching_signature_length():
    signed_token = make_jwt({"alg": "HS256"}, 32)
    assert find_validated_secrets(f"Bearer {signed_token}.") == [
        ("signed_token", signed_token)
    ]
    for header, signature_size in (
        ({"alg": "HS256"}, 40),
        ({"alg": "none"}, 32),
        ({"alg": ["HS256"]}, 32),
        ({"typ": "x"}, 32),
    ):
        assert find_validated_secrets(make_jwt(header, signature_size)) == []


def test_detects_basic_auth_credentials():
    encoded = base64.b64encode(b"nobody:made-up").decode()
    assert find_validated_secrets(
        f"Authorization: Basic {encoded}, Basic instructions"
    ) == [("basic_auth", encoded)]


def test_edge_case_rows(spark, tmp_path):
    signed_token = make_jwt({"alg": "ES256"}, 64)
    rows = generate_edge_case_rows() + [
        (100, f"é🙂 PASSWORD = '{'ab01' * 5}' AKIA{'Z' * 14} {signed_token}")
    ]
    report_df = queries.secret_spans(spark, write_tables(tmp_path, documents=rows))
    assert [dtype for _, dtype in report_df.dtypes] == ["bigint"] * 4 + ["string"] * 2

    def build_expected_row(doc_id, text):
        spans = reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        token_suffix = (
            f",signed_token:{text.index(signed_token)}:{len(text)}"
            if doc_id == 100
            else ""
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans + token_suffix,
        )

    assert to_multiset(report_df.collect()) == to_multiset(
        build_expected_row(*row) for row in rows
    )


def test_empty_table_and_conflicting_columns(spark):
    assert scan_secrets(create_df(spark, [])).collect() == []
    (row,) = scan_secrets(
        add_conflicting_columns(create_df(spark, [(1, "text")]), "secrets")
    ).collect()
    assert row.secrets == [] and row.row == "mine"
