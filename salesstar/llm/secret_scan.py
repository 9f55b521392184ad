"""Secrets in texts: assignments, access key ids, long hex strings, private keys and signed tokens.

Encoded candidates are decoded before they are reported.  A key must be a
well-formed nested structure whose lengths add up and which starts like one
of the private key formats; a signed token must have a header that names its
algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from salesstar.llm.spans import Span, find_in_texts
from salesstar.llm.text import slices

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "signed_token")
MASK = "[secret]"

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CASED_HEX = re.compile(r"[0-9A-F]{16,}+"), re.compile(r"[0-9A-Fa-f]{16,}+")
# Inside strings of JSON or source code, line breaks are written as \n and slashes may be as \/.
_ENCODED = re.compile(r"(?:(?<=\\)[nrt])?([A-Za-z0-9+/_-]{40,}+={0,2})")
_WRAPPED = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"((?:(?:\s|\\+[nrt])*+[A-Za-z0-9-]++:\x20[^\n\\]*+)*+)"  # header lines, if any
    r"((?:[A-Za-z0-9+/=\s]|\\+[nrt/])++)"
    r"-----END [A-Z ]*PRIVATE KEY-----"
)
_SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")

# DER tags, and the name an OpenSSH key file starts with.
_INTEGER, _OCTETS, _SEQUENCE = 0x02, 0x04, 0x30
_OPENSSH = b"openssh-key-v1\0"


def _decode(text: str) -> bytes:
    text = text.rstrip("=").translate({45: "+", 95: "/"})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except (binascii.Error, ValueError):
        return b""


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the value that begins at ``at``, if its length fits."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or start + n > len(data):
            return None
        size, start = int.from_bytes(data[start : start + n], "big"), start + n
    return (tag, start, start + size) if start + size <= len(data) else None


def is_private_key(data: bytes) -> bool:
    """A sequence that fills ``data``, begins with version 0 or 1, and goes on as a key format does."""
    if data.startswith(_OPENSSH):
        return True
    outer = _element(data, 0)
    if not outer or outer[0] != _SEQUENCE or outer[2] != len(data):
        return False
    parts, at = [], outer[1]
    while at < outer[2]:
        part = _element(data, at)
        if not part:
            return False
        parts.append(part)
        at = part[2]
    if len(parts) < 2 or parts[0][0] != _INTEGER or data[parts[0][1] : parts[0][2]] not in (b"\0", b"\1"):
        return False
    tags = [p[0] for p in parts]
    numbers = (len(parts) == 6 or len(parts) >= 9) and set(tags[:9]) == {_INTEGER}  # DSA: version and five, RSA: and eight
    wrapped = tags[1:3] == [_SEQUENCE, _OCTETS]
    curve = tags[1] == _OCTETS and parts[1][2] - parts[1][1] >= 16
    return numbers or wrapped or curve


def _is_hex_key(text: str) -> bool:
    return len(text) % 2 == 0 and text.startswith("30") and is_private_key(bytes.fromhex(text))


def is_signed_token(token: str) -> bool:
    """Whether the first part decodes to a header that names an algorithm."""
    try:
        header = json.loads(_decode(token.split(".", 1)[0]))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[Span]:
    """Spans of one text by start, then by kind in the order of ``KINDS``."""
    found: list[Span] = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), 0.8) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span(), 0.9) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    for m in _HEX.finditer(text):
        found.append(("hex", *m.span(), 0.6))
        if _is_hex_key(m[0]):
            found.append(("private_key", *m.span(), 1.0))
    cased = {m.span() for rule in _CASED_HEX for m in rule.finditer(text) if not m[0].islower() and _is_hex_key(m[0])}
    found += [("private_key", *span, 1.0) for span in cased if ("private_key", *span, 1.0) not in found]
    if "-----BEGIN" in text:
        for m in _WRAPPED.finditer(text):
            body = _decode(re.sub(r"\s+|\\+[nrt]|\\+", "", m[2]))
            sealed = "ENCRYPTED" in m[1] and len(body) >= 16 and len(body) % 8 == 0  # whole cipher blocks, no structure to see
            if sealed or is_private_key(body):
                found.append(("private_key", *m.span(), 1.0))
    for m in _ENCODED.finditer(text):
        if m[1].startswith(("M", "b3BlbnNzaC1rZXktdjE")) and is_private_key(_decode(m[1])):
            found.append(("private_key", *m.span(1), 1.0))
    if "eyJ" in text:
        found += [("signed_token", *m.span(), 1.0) for m in _SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and its spans of secrets (kind, start, end, score) for every row.

    A null or empty text has no spans.  Repeated rows give repeated results,
    a null id stays null, an empty table gives an empty result.
    """
    return find_in_texts(docs, find_secrets, id_col, text_col)


def mask(text: str) -> str:
    """The text with every secret replaced by ``MASK``; overlapping spans become one."""
    out, at = [], 0
    for _, start, end, _ in find_secrets(text):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def mask_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with secrets masked in ``text_col``.

    ``length_col``, if given, is set to the new number of characters of the
    texts that changed.  Null texts stay null.
    """
    names = docs.columns
    at = names.index(text_col)
    length = names.index(length_col) if length_col else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            columns, texts = list(batch.columns), batch.column(at).to_pylist()
            masked = [t and mask(t) for t in texts]
            columns[at] = pa.array(masked, batch.column(at).type)
            if length is not None:
                old = columns[length].to_pylist()
                sizes = [n if m == t else len(m) for n, m, t in zip(old, masked, texts)]
                columns[length] = pa.array(sizes, columns[length].type)
            yield pa.record_batch(columns, names=names)

    return docs.mapInArrow(run, docs.schema)
