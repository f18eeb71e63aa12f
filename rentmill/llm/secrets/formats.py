"""Structural validation of keys and tokens that a regex alone cannot reliably identify."""

import base64
import json
import re

# DER tags (X.690).
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
DER_CONSTRUCTED_BIT = 0x20
# OID prefixes for password-based encryption in PKCS #5 and PKCS #12.
ENCRYPTION_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

OPENSSH_MAGIC = b"openssh-key-v1\x00"
# OpenPGP (RFC 9580): the secret-key packet type and the public-key algorithm ids.
PGP_SECRET_KEY = 5
PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# Signature sizes in bytes for each JWT signing algorithm (RFC 7518 and RFC 8037).
SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{prefix}{bits}": range(128, 1025)
        for prefix in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}

_HEX = re.compile(r"(?:[0-9a-fA-F]{2})+")


def decode(encoded: str) -> bytes:
    """Decode hex, falling back to base64. Return empty bytes if the input is neither."""
    digits = encoded.removeprefix("0x")
    return bytes.fromhex(digits) if _HEX.fullmatch(digits) else decode_base64(encoded)


def decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, with optional padding. Return empty bytes if invalid."""
    unpadded = encoded.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def is_signed_jwt(header: str, claims: str, signature: str) -> bool:
    """Check for a known header algorithm, a matching signature length and JSON object claims."""
    algorithm = (_decode_json_object(header) or {}).get("alg")
    return (
        isinstance(algorithm, str)
        and len(decode_base64(signature)) in SIGNATURE_SIZES.get(algorithm, ())
        and _decode_json_object(claims) is not None
    )


def is_private_key(content: bytes) -> bool:
    """Return whether ``content`` is a complete private key in DER, OpenSSH or OpenPGP format."""
    return _is_der_key(content) or _is_openssh_key(content) or _is_pgp_key(content)


def _decode_json_object(encoded: str) -> dict | None:
    try:
        value = json.loads(decode_base64(encoded))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _parse_der_elements(content: memoryview) -> list[tuple[int, memoryview]] | None:
    """Parse DER (tag, body) pairs, or return None if they do not span ``content`` exactly."""
    elements, offset = [], 0
    while offset + 2 <= len(content):
        tag = content[offset]
        length = content[offset + 1]
        offset = offset + 2
        if length >= 0x80:
            width = length - 0x80
            if not 1 <= width <= 4:
                return None
            length = int.from_bytes(content[offset : offset + width])
            offset = offset + width
        elements.append((tag, content[offset : offset + length]))
        offset += length
    return elements if offset == len(content) else None


def _has_valid_der_nesting(content: memoryview) -> bool:
    stack = [content]
    while stack:
        elements = _parse_der_elements(stack.pop())
        if elements is None:
            return False
        stack.extend(body for tag, body in elements if tag & DER_CONSTRUCTED_BIT)
    return True


def _is_der_key(content: bytes) -> bool:
    if content[:1] != bytes([SEQUENCE]) or not _has_valid_der_nesting(
        memoryview(content)
    ):
        return False
    (_, body), *trailing = _parse_der_elements(memoryview(content))
    fields = _parse_der_elements(body)
    if trailing or len(fields) < 2:
        return False
    tags = [tag for tag, _ in fields]
    version = bytes(fields[0][1])
    if tags == [SEQUENCE, OCTETS]:  # Encrypted PKCS #8: scheme, key.
        return _parse_object_id(fields[0][1]).startswith(ENCRYPTION_SCHEMES)
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:  # PKCS #8: version, algorithm, key.
        return version in (b"\x00", b"\x01") and bool(_parse_object_id(fields[1][1]))
    if tags[:2] == [INTEGER, OCTETS]:  # SEC 1: version, scalar.
        return version == b"\x01" and 20 <= len(fields[1][1]) <= 72
    # PKCS #1 has a version and eight integers; DSA has a version and five.
    return version in (b"\x00", b"\x01") and (
        tags[:9] == [INTEGER] * 9 or tags == [INTEGER] * 6
    )


def _parse_object_id(algorithm: memoryview) -> bytes:
    fields = _parse_der_elements(algorithm)
    return bytes(fields[0][1]) if fields and fields[0][0] == OBJECT_ID else b""


def _is_openssh_key(content: bytes) -> bool:
    """Check the OpenSSH layout: cipher, KDF, KDF options, key count, public key and private key."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(content[offset : offset + 4])
        return offset

    if not content.startswith(OPENSSH_MAGIC):
        return False
    offset = skip_strings(len(OPENSSH_MAGIC), 3)
    return int.from_bytes(content[offset : offset + 4]) == 1 and skip_strings(
        offset + 4, 2
    ) == len(content)


def _is_pgp_key(content: bytes) -> bool:
    """Check for a leading secret-key packet and packet lengths that span ``content`` exactly."""
    offset = 0
    while offset + 6 < len(content) and content[offset] & 0x80:
        tag, start, length = _parse_pgp_packet(content, offset)
        if offset == 0:
            header = content[start : start + 6].ljust(6, b"\x00")
            if (
                tag != PGP_SECRET_KEY
                or header[0] not in (4, 5, 6)
                or header[5] not in PGP_ALGORITHMS
            ):
                return False
        offset = start + length
    return 0 < offset == len(content)


def _parse_pgp_packet(content: bytes, offset: int) -> tuple[int, int, int]:
    """Return the type, body offset and body length of the packet at ``offset``."""
    tag_byte = content[offset]
    length_byte = content[offset + 1]
    if not tag_byte & 0x40:
        start = offset + 1 + (1 << (tag_byte & 3))
        return tag_byte >> 2 & 15, start, int.from_bytes(content[offset + 1 : start])
    if length_byte < 192:
        return tag_byte & 63, offset + 2, length_byte
    if length_byte < 224:
        return (
            tag_byte & 63,
            offset + 3,
            ((length_byte - 192) << 8) + content[offset + 2] + 192,
        )
    return tag_byte & 63, offset + 6, int.from_bytes(content[offset + 2 : offset + 6])
