"""Secret detection rules: the trigger keywords, regex pattern and validation check for each kind of secret."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from snapshot_lake.llm import checksums

MIN_HEX_RUN_LENGTH = 24


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    ``pattern`` is only matched where one of the ASCII ``keywords`` starts (case-insensitive). A rule without keywords
    is matched where a run of at least ``MIN_HEX_RUN_LENGTH`` lowercase hex digits starts. The secret value is the named
    group ``value`` if defined, otherwise the whole match. It must have at least ``min_length`` characters and pass
    ``check``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    check: Callable[[str], bool] | None = None


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?<![\w-]){pattern}(?!\w)"


# Secrets identified only by their context or character set.
GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", (), r"[0-9a-f]+", min_length=MIN_HEX_RUN_LENGTH),
)

# Published token formats with an embedded checksum or a structure that can be validated.
CHECKED_RULES = (
    Rule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        _with_word_boundaries(r"gh[pousr]_[A-Za-z0-9]{36}"),
        check=checksums.has_base62_crc,
    ),
    Rule(
        "npm_token",
        ("npm_",),
        _with_word_boundaries(r"npm_[A-Za-z0-9]{36}"),
        check=checksums.has_base62_crc,
    ),
    Rule(
        "grafana_token",
        ("glsa_",),
        _with_word_boundaries(r"glsa_[A-Za-z0-9]{32}_[0-9a-f]{8}"),
        check=checksums.has_hex_crc,
    ),
    Rule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        _with_word_boundaries(rf"[xyzt]prv[{checksums.BASE58}]{{107}}"),
        check=checksums.has_base58_check,
    ),
    Rule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        _with_word_boundaries(rf"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}"),
        check=checksums.has_bech32_check,
    ),
    Rule(
        "web_token",
        ("eyJ",),
        _with_word_boundaries(r"eyJ[\w-]++\.[\w-]++\.[\w-]{16,}+"),
        check=checksums.has_signed_header,
    ),
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ((?:[A-Z]++ )?PRIVATE KEY)-----(?P<value>[A-Za-z0-9+/=\s]++)-----END \1-----",
        check=checksums.has_key_framing,
    ),
    Rule(
        "pgp_key",
        ("-----BEGIN PGP",),
        r"-----BEGIN (PGP PRIVATE KEY BLOCK)-----\s++(?:\w{1,40}: [^\n]{0,200}\n){0,10}"
        r"(?P<value>[A-Za-z0-9+/=\s]++)-----END \1-----",
        check=checksums.has_armour_crc,
    ),
)

RULES = GENERIC_RULES + CHECKED_RULES
