"""Checksum and structure validators that distinguish real credentials from false positives."""

from __future__ import annotations

import base64
import hashlib
import json
import string
import zlib

# Encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Bech32 generator coefficients (BIP 173), and the OpenPGP CRC-24 initial value and polynomial (RFC 4880).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
_CRC24_START = 0xB704CE
_CRC24_POLYNOMIAL = 0x1864CFB


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def _decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, allowing whitespace and missing padding. Return ``b""`` if malformed."""
    try:
        return base64.urlsafe_b64decode(text + "==")
    except ValueError:
        return b""


def has_base62_crc(token: str) -> bool:
    """Check that the last six characters of a ``prefix_BODYCHECKSUM`` token are the body's CRC-32 in Base62."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def has_hex_crc(token: str) -> bool:
    """Check that a ``payload_checksum`` token ends with the payload's CRC-32 in little-endian hex."""
    payload, _, checksum = token.rpartition("_")
    return zlib.crc32(payload.encode()).to_bytes(4, "little").hex() == checksum


def has_base58_check(token: str) -> bool:
    """Validate a Base58Check token: its last four bytes must equal the first four of the payload's double SHA-256."""
    value = _decode_base_n(token, BASE58)
    raw = bytes(len(token) - len(token.lstrip("1"))) + value.to_bytes(
        (value.bit_length() + 7) // 8
    )
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def has_bech32_check(token: str) -> bool:
    """Validate the Bech32 checksum of a ``prefix1data`` token."""
    prefix, _, data = token.lower().rpartition("1")
    codes = prefix.encode()
    checksum = 1
    for symbol in [
        *(code >> 5 for code in codes),
        0,
        *(code & 31 for code in codes),
        *map(BECH32.index, data),
    ]:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ symbol
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (high_bits >> bit & 1)
    return checksum == 1


def has_armour_crc(body: str) -> bool:
    """Validate an OpenPGP ASCII armour body: Base64 lines followed by ``=`` and the CRC-24 of the decoded data."""
    data, _, checksum = body.rpartition("=")
    crc = _CRC24_START
    for byte in _decode_base64(data):
        crc ^= byte << 16
        for _ in range(8):
            crc = crc << 1 ^ _CRC24_POLYNOMIAL * (crc >> 23)
    return crc.to_bytes(3) == _decode_base64(checksum)


def has_key_framing(body: str) -> bool:
    """Check that a Base64 body encodes an OpenSSH key, or a DER sequence whose declared length matches its size."""
    raw = _decode_base64(body)
    if len(raw) < 2 or raw[0] != 0x30:
        return raw.startswith(b"openssh-key-v1\0")
    header_length = 2 + max(0, raw[1] - 0x80)
    return len(raw) - header_length == (
        int.from_bytes(raw[2:header_length]) if header_length > 2 else raw[1]
    )


def has_signed_header(token: str) -> bool:
    """Check that a JWT header decodes to a JSON object with an ``alg`` field."""
    try:
        header = json.loads(_decode_base64(token.partition(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header
