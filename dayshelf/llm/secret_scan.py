"""Credential detection using regex patterns, plus decoding and structural validation for keys and tokens."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from dayshelf.llm import key_formats
from dayshelf.llm.batches import with_arrow_columns

# Secret kinds detected by regex alone, as (pattern, capture group, minimum length of that group).
PATTERN_KINDS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

_JWT_PATTERN = re.compile(r"(?a)(e(?<![\w-]e)[wy][\w-]{10,}+)\.[\w-]*+\.([\w-]{40,})")
_PADDING_PATTERN = re.compile("={0,2}")
_BASIC_AUTH_PATTERN = re.compile(r"Basic +([A-Za-z0-9+/]{8,}={0,2})")


class Span(NamedTuple):
    """A detected secret's kind and location, as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


class _Encoding(NamedTuple):
    """A binary-to-text encoding and its decoder.

    ``opening`` matches the start of a key, and ``run`` matches encoded characters after any line breaks.
    """

    opening: re.Pattern
    run: re.Pattern
    bits_per_digit: int
    decode: Callable[[str], bytes]


# A DER key starts with the byte 0x30 ("M" in base64), and an OpenSSH key with its magic bytes. Line breaks may be
# literal or escaped, as in JSON strings.
_ENCODINGS = (
    _Encoding(
        re.compile(
            r"M(?<![A-Za-mo-z0-9+/]M)[B-I][A-Za-z0-9+/_-]{22}|b3BlbnNzaC1rZXktdjE"
        ),
        re.compile(r"(?:[ \t]*(?:[\r\n]|\\[rn])[ \t]*)*+([A-Za-z0-9+/_-]{1,4096})"),
        6,
        key_formats.from_base64,
    ),
    _Encoding(
        re.compile(
            r"30(?<![0-9A-Fa-f]30)(?:[: ]?[0-9A-Fa-f]{2}){11}|6[Ff][: ]?70[: ]?65[: ]?6[Ee]"
        ),
        re.compile(r"(?:[\s:]|\\[rn])*+([0-9A-Fa-f]{1,4096})"),
        4,
        lambda digits: bytes.fromhex(digits[: len(digits) // 2 * 2]),
    ),
)


def scan_secrets(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add a ``secrets`` column with the spans that :func:`find_secrets` detects in the full ``text``.

    Null and empty texts have no spans, and long texts are not truncated. Rows are scanned independently, so duplicate
    rows and null ids are preserved and empty input gives empty output. The columns in ``keep`` (default: all) are
    passed through, but an existing ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> list[list[list[Span]]]:
        return [[find_secrets(text or "") for text in texts.to_pylist()]]

    return with_arrow_columns(
        docs,
        scan_batch,
        "secrets array<struct<kind: string, start: long, end: long>>",
        keep=keep,
    )


def find_secrets(text: str) -> list[Span]:
    """Return all secret spans, sorted by start offset. Spans of different kinds may overlap.

    On ties, regex-only matches come first, in :data:`PATTERN_KINDS` order, followed by validated secrets.

    The following kinds are reported only after being decoded and parsed: ``rsa_key``, ``dsa_key``, ``ec_key``,
    ``pkcs8_key``, ``encrypted_key`` and ``openssh_key`` (in base64 or hex, with or without PEM headers);
    ``signed_token``; and ``basic_auth``.
    """
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERN_KINDS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    for encoding in _ENCODINGS:
        spans += _find_private_keys(text, encoding)
    spans += (
        Span("signed_token", *m.span())
        for m in _JWT_PATTERN.finditer(text)
        if key_formats.is_signed_token(m[1], m[2])
    )
    spans += (
        Span("basic_auth", *m.span(1))
        for m in _BASIC_AUTH_PATTERN.finditer(text)
        if key_formats.is_basic_credential(m[1])
    )
    return sorted(spans, key=lambda span: span.start)


def _find_private_keys(text: str, encoding: _Encoding) -> Iterator[Span]:
    position = 0
    while prefix_match := encoding.opening.search(text, position):
        position = prefix_match.start() + 1
        runs = _read_encoded_runs(text, prefix_match.start(), encoding)
        if key_match := key_formats.match_private_key(
            encoding.decode("".join(run[1] for run in runs))
        ):
            kind, size_bytes = key_match
            remaining_chars = -(-8 * size_bytes // encoding.bits_per_digit)
            for run in runs:
                position = run.start(1) + min(remaining_chars, len(run[1]))
                remaining_chars = remaining_chars - len(run[1])
                if remaining_chars <= 0:
                    break
            position = _PADDING_PATTERN.match(text, position).end()
            yield Span(kind, prefix_match.start(), position)


def _read_encoded_runs(text: str, position: int, encoding: _Encoding) -> list[re.Match]:
    """Read runs of encoded characters from ``position`` until they cover the key size declared in the header."""
    runs, header, bits_read = [], "", 0
    while bits_read < 8 * key_formats.read_declared_key_size(
        encoding.decode(header)
    ) and (run := encoding.run.match(text, position)):
        runs.append(run)
        position = run.end()
        header = (header + run[1])[:16]
        bits_read = bits_read + len(run[1]) * encoding.bits_per_digit
    return runs
