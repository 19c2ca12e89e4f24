"""Recognises private keys and signed tokens by their structure. Public keys and certificates are not secrets."""

import base64
import binascii
import json
import re

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED = 0x20
# The largest DER element with a two-byte length, seven times the size of a 16,384-bit RSA key.
_MAX_KEY_BYTES = 4 + 0xFFFF
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = bytes.fromhex("2a864886f70d0105"), bytes.fromhex(
    "2a864886f70d010c01"
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518, 8037 and 8812).
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | {
    f"{scheme}{bits}": range(128, 2049)
    for scheme in ("RS", "PS")
    for bits in (256, 384, 512)
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, ignoring padding and a trailing character that doesn't complete a byte."""
    unpadded = text.replace("=", "")
    try:
        return base64.b64decode(
            unpadded[: len(unpadded) - (len(unpadded) % 4 == 1)] + "==", altchars=b"-_"
        )
    except binascii.Error:
        return b""


def read_declared_key_size(header: bytes) -> int:
    """Return the key size in bytes declared by ``header``: 0 if it isn't a key, or the maximum if undetermined."""
    if len(header) < 7 or _OPENSSH_MAGIC.startswith(header):
        return _MAX_KEY_BYTES
    try:
        tag, start, end = _parse_der_element(header, 0, _MAX_KEY_BYTES)
    except ValueError:
        return 0
    has_key_prefix = header[start : start + 3] in (b"\2\1\0", b"\2\1\1") or header[
        start : start + 1
    ] == bytes([_SEQUENCE])
    return end if tag == _SEQUENCE and has_key_prefix else 0


def match_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and length of the private key at the start of ``data``, or ``None`` if there isn't one."""
    try:
        return (
            _match_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _match_der_key(data)
        )
    except (IndexError, ValueError):
        return None


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether the header is a JSON object naming a signing algorithm that matches the signature's length."""
    try:
        fields = json.loads(from_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and len(
        from_base64(signature)
    ) in _SIGNATURE_BYTES.get(algorithm, ())


def is_basic_credential(text: str) -> bool:
    """Return whether the text decodes to an HTTP basic authentication ``user:password`` pair."""
    return (
        len(text) % 4 == 0
        and re.fullmatch(rb"[\w.@+-]+:[\x21-\x7e]+", from_base64(text)) is not None
    )


def _match_der_key(data: bytes) -> tuple[str, int] | None:
    tag, start, end = _parse_der_element(data, 0, len(data))
    if tag != _SEQUENCE:
        return None
    pending = [(start, end)]
    while pending:
        pending += (
            span
            for tag, *span in _parse_der_children(data, *pending.pop())
            if tag & _DER_CONSTRUCTED
        )

    fields = _parse_der_children(data, start, end)
    tags = [field[0] for field in fields]
    values = [data[field_start:field_end] for _, field_start, field_end in fields]
    has_version = tags[0] == _INTEGER and values[0] in (b"\0", b"\1")
    if has_version and tags[:9] == [_INTEGER] * 9 and len(values[1]) >= 32:
        return "rsa_key", end
    if has_version and tags == [_INTEGER] * 6 and len(values[1]) >= 64:
        return "dsa_key", end
    if (
        has_version
        and tags[1:3] == [_SEQUENCE, _OCTETS]
        and values[1][0] == _OID
        and len(values[2]) >= 16
    ):
        return "pkcs8_key", end
    if (
        has_version
        and tags[1] == _OCTETS
        and 20 <= len(values[1]) <= 72
        and set(tags[2:]) <= {0xA0, 0xA1}
    ):
        return "ec_key", end
    if (
        tags == [_SEQUENCE, _OCTETS]
        and values[0][0] == _OID
        and values[0][2:].startswith(_PBE_OID_PREFIXES)
    ):
        return "encrypted_key", end
    return None


def _parse_der_element(data: bytes, position: int, limit: int) -> tuple[int, int, int]:
    """Return a DER element's tag and the start and end of its content, which must not extend past ``limit``."""
    tag = data[position]
    size = data[position + 1]
    start = position + 2
    if size > 0x80:
        size, start = (
            int.from_bytes(data[start : start + size - 0x80]),
            start + size - 0x80,
        )
    if data[position + 1] == 0x80 or start + size > limit:
        raise ValueError("an element doesn't fit its parent")
    return tag, start, start + size


def _parse_der_children(
    data: bytes, start: int, end: int
) -> list[tuple[int, int, int]]:
    children = []
    while start < end:
        children.append(_parse_der_element(data, start, end))
        start = children[-1][2]
    return children


def _match_openssh_key(data: bytes) -> tuple[str, int] | None:
    """Match the OpenSSH key layout: cipher, KDF name, KDF options, key count, public keys and private section."""
    position = len(_OPENSSH_MAGIC)
    for _ in range(3):
        position = _skip_string(data, position, len(data))
    n_keys = int.from_bytes(data[position : position + 4])
    position = position + 4
    for _ in range(n_keys):
        field_start = position + 4
        position = _skip_string(data, position, len(data))
        while field_start < position:
            field_start = _skip_string(data, field_start, position)
    end = _skip_string(data, position, len(data))
    private_bytes = end - position - 4
    return (
        ("openssh_key", end)
        if n_keys and private_bytes and private_bytes % 8 == 0
        else None
    )


def _skip_string(data: bytes, position: int, limit: int) -> int:
    end = position + 4 + int.from_bytes(data[position : position + 4])
    if end > limit:
        raise ValueError("a string doesn't fit its parent")
    return end
