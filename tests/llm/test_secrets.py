"""Test secret detection by pattern and by structure, including rejection of false positives.

All credentials and keys here are synthetic test data and grant no access.
"""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rentmill.llm.secrets.formats import is_private_key
from tests.llm.corpus import query_corpus, documents

random_bytes = random.Random(1).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def b64(content: bytes) -> str:
    return base64.b64encode(content).decode()


def encode_pem(label: str, content: bytes, headers: str = "", trailer: str = "") -> str:
    body = headers + base64.encodebytes(content).decode() + trailer
    return f"-----BEGIN {label}-----\n{body}-----END {label}-----"


def wrapped(encoded: str, line_break: str = "\n") -> str:
    return line_break.join(textwrap.wrap(encoded, 64))


def token(algorithm: str, signature_length: int) -> str:
    parts = [
        json.dumps({"alg": algorithm}).encode(),
        b'{"sub": "nobody"}',
        random_bytes(signature_length),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


ALGORITHM = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
RSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(64)) for _ in range(8))
)
PKCS8 = encode_der(
    0x30,
    encode_der(2, b"\0"),
    ALGORITHM,
    encode_der(4, encode_der(4, random_bytes(32))),
)
EC_PRIVATE_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, random_bytes(32)),
    encode_der(0xA0, encode_der(6, random_bytes(8))),
)
ENCRYPTED = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(4, random_bytes(64)),
)
PUBLIC = encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(33)))
SSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + (1).to_bytes(4)
)
OPENSSH = SSH_HEADER + encode_ssh_strings(random_bytes(51), random_bytes(136))
PGP = (
    b"\x94\x46\x04"
    + random_bytes(4)
    + b"\x16"
    + random_bytes(64)
    + b"\xcd\x08"
    + b"somebody"
)
AWS_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"

VALID_SECRETS = [
    ("private_key", encode_pem("RSA PRIVATE KEY", RSA)),
    ("private_key", encode_pem("PRIVATE KEY", PKCS8).replace("\n", "\\n")),
    ("private_key", encode_pem("EC PRIVATE KEY", EC_PRIVATE_KEY).replace("\n", " ")),
    ("private_key", encode_pem("ENCRYPTED PRIVATE KEY", ENCRYPTED)),
    (
        "private_key",
        encode_pem("RSA PRIVATE KEY", random_bytes(64), "DEK-Info: AES-128-CBC,00\n\n"),
    ),
    ("private_key", encode_pem("OPENSSH PRIVATE KEY", OPENSSH)),
    (
        "private_key",
        encode_pem("PGP PRIVATE KEY BLOCK", PGP, "Comment: test\n\n", "=abcd\n"),
    ),
    ("private_key", b64(PKCS8)),
    ("private_key", EC_PRIVATE_KEY.hex().upper()),
    ("private_key", wrapped(b64(RSA))),
    ("private_key", wrapped(b64(OPENSSH), "\r\n    ")),
    ("private_key", wrapped(RSA.hex().upper(), "\\n")),
    ("encoded", wrapped(b64(encode_pem("RSA PRIVATE KEY", RSA).encode()))),
    ("signed_token", token("HS256", 32)),
    ("signed_token", token("RS256", 256)),
    ("encoded", b64(b"db password = not-a-real-one")),
    ("encoded", b64(b64(AWS_ACCESS_KEY_ID.encode()).encode())),
]
NON_SECRETS = [
    encode_pem("PUBLIC KEY", PUBLIC),
    encode_pem("RSA PRIVATE KEY", RSA[:-1]),
    encode_pem("PRIVATE KEY", PKCS8.replace(b"\x06\x03", b"\x06\x04")),
    encode_pem("OPENSSH PRIVATE KEY", OPENSSH + b"\0"),
    encode_pem("PGP PUBLIC KEY BLOCK", b"\x98" + PGP[1:]),
    "-----BEGIN PRIVATE KEY-----\nyour key goes here\n-----END PRIVATE KEY-----",
    token("HS256", 31),
    token("none", 32),
    b64(random_bytes(300)),
    wrapped(b64(random_bytes(30_000))),
    wrapped(b64(RSA[:-1])),
    b64(b"an ordinary sentence, encoded"),
    "Basic training for all",
]


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignment_matches = re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span()) for m in assignment_matches if len(m[2]) >= 6]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from([RSA, PKCS8, OPENSSH, PGP]),
    st.integers(0, 60),
    st.binary(max_size=20),
)
def test_key_parsers_do_not_raise_on_corrupt_keys(key, prefix_length, suffix):
    assert is_private_key(key[:prefix_length] + suffix) in (True, False)
