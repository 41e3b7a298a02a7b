"""Synthetic annotated sentences for training the PII tagger when no hand-labelled data is available.

Every value is randomly generated in a common format; none comes from a real person.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

from snapshot_lake.llm.pii_patterns import Span

# Template placeholders: D is a digit, N a digit from 2 to 9, O an octet, H a hexadecimal digit, K a letter or digit,
# W a word, T a top-level domain and Y a year. Each PII kind maps to its templates and its typical context prefixes.
_PII_TEMPLATES = {
    "email": (
        ["W@W.T", "W.W@W.T", "W.DD@WD.W.T", "W_WDD@W-W.T", "W+W@W.W.T"]
        + ["W [at] W [dot] T", "W.W(at)W.T", "W @ W.T", "W at W dot T"],
        ["email:", "contact", "write to"],
    ),
    "ip": (
        [
            "O.O.O.O",
            "HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
            "DDDD:HHH::HHHH:H",
            "HHHH::HHHH:HHH:HHHH:HHHH",
        ],
        ["host", "ip", "from address"],
    ),
    "card": (
        [
            "D" * 16,
            "D" * 15,
            "DDDD DDDD DDDD DDDD",
            "DDDD-DDDD-DDDD-DDDD",
            "DDDD.DDDD.DDDD.DDDD",
            "DDDD DDDDDD DDDDD",
        ],
        ["card", "visa", "card number:"],
    ),
    "phone": (
        [
            "+D (DDD) DDD-DDDD",
            "+DD DD DDDD DDDD",
            "(NDD) DDD-DDDD",
            "NDD-DDD-DDDD",
            "NDD.DDD.DDDD",
        ]
        + ["0D DD DD DD DD", "0DD DDDD DDDD", "0DDDD DDDDDD"],
        ["call", "phone:", "tel.", "fax"],
    ),
    "ssn": (["DDD-DD-DDDD"], ["ssn", "social security number"]),
    "secret": (
        ["H" * 32, "H" * 40, "H" * 64, "K" * 24, "K" * 40, "WWW"],
        ['token = "', "api_key=", "secret: ", "password: '", "Bearer ", 'key = "'],
    ),
}
_NON_PII_TEMPLATES = [
    *(
        "N",
        "ND",
        "NDD",
        "Y",
        "NDDDD",
        "NDDDDDD",
        "D.D",
        "D.DD",
        "N,DDD",
        "N,DDD,DDD.DD",
        "N DDD DDD",
        "ND%",
        "$ND.DD",
    ),
    *(
        "Y-0N-1D",
        "1D/0N/Y",
        "1D.0N.Y",
        "1D:3D",
        "1D:2D:4D",
        "Y-Y",
        "NDD-NDD",
        "ND ND ND ND",
        "Y Y Y Y",
        "(Y)",
        "[ND]",
    ),
    *(
        "version D.D",
        "version N",
        "vD.D.D",
        "W-W D.D",
        "NDD.NDD.NDD.NDD.NDD",
        "WD",
        "W-DD",
        "NDW",
        "@W",
        "W @ ND",
    ),
    *(
        "ISBN 978-D-DD-DDDDDD-D",
        "commit " + "H" * 40,
        "sha256 " + "H" * 64,
        "checksum: " + "H" * 32,
        "#HHHHHH",
    ),
    *(
        "D.DDDDDDDDDDDDDDD",
        "W.T/W/NDDD",
        "+ND",
        "-N.DD",
        "N + N = ND",
        "order NDDDDDDDD",
        "W at ND",
        "W dot W",
    ),
    *(
        "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
        "Y-0N-1D 1D:2D:4D.DDDDDD",
        "1D:2D:4D.DDD",
        "NDD,ND,NDDD,N,NDDDD,NDD,ND",
    ),
]


def generate_examples(
    count: int = 4000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``(text, spans)`` examples that mix filler words, PII and hard negatives (PII-like numbers and codes)."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = _random_filler(rng), []
        for _ in range(rng.choice([1, 1, 1, 2])):
            if rng.random() < 0.45:
                text += _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
            else:
                kind = rng.choice(list(_PII_TEMPLATES))
                templates, prefixes = _PII_TEMPLATES[kind]
                value = _fill_template(rng.choice(templates), rng)
                if kind == "secret":
                    # A purely alphabetic value only counts as a secret in an assignment.
                    text += rng.choice(
                        [
                            p
                            for p in prefixes
                            if not (value.isalpha() and p.strip().isalpha())
                        ]
                    )
                elif rng.random() < 0.3:
                    text += rng.choice(prefixes) + " "
                spans.append(Span(kind, len(text), len(text) + len(value)))
                text += value
            text += rng.choice(
                [
                    "",
                    "",
                    "",
                    ".",
                    ",",
                    rng.choice(string.punctuation) * rng.randint(1, 3),
                ]
            )
            text += " " + _random_filler(rng)
        yield text.upper() if rng.random() < 0.1 else text, spans


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _random_filler(rng: random.Random) -> str:
    suffixes = ["", "", "", "", ",", ".", rng.choice("!#$%&*|") * rng.randint(1, 3)]
    return "".join(
        f"{_random_word(rng)}{rng.choice(suffixes)} " for _ in range(rng.randint(0, 3))
    )


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "D": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "O": lambda: str(rng.randint(0, 255)),
        "H": lambda: rng.choice(string.hexdigits[:16]),
        "K": lambda: rng.choice(string.ascii_letters + string.digits),
        "W": lambda: _random_word(rng),
        "T": lambda: rng.choice(["com", "org", "net", "de", "fr", "es"]),
        "Y": lambda: str(rng.randint(1900, 2030)),
    }
    literal, rest = (
        (template[:4], template[4:]) if template.startswith("ISBN") else ("", template)
    )
    return literal + "".join(
        generators[symbol]() if symbol in generators else symbol for symbol in rest
    )
