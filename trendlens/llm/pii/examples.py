"""Generates labelled PII training examples from an unlabelled corpus.

Standard-format values in an excerpt are labelled by pattern matching. To cover other formats,
synthetic values are inserted between words, along with hard negatives that only resemble PII.
"""

import random
import re
import string

from trendlens.llm.pii.patterns import Span, luhn_remainder, find_standard_spans

# Placeholders: # is a digit, X a hex digit, B an integer below 256 and W a word from the text.
_PII_TEMPLATES = {
    "email": [
        "W@W.com",
        "W.W##@W.W.org",
        "W [at] W [dot] com",
        "W.W[at]W[.]net",
        "W_W(at)W.de",
        "W## (at) W (dot) org",
        "W.W @ W.com",
    ],
    "ip": [
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "2XXX:XXXX:XXX:XXXX:XXXX:XXXX:XX:XXXX",
        "2XXX:XXX:XXXX::XXXX:XXX",
    ],
    "card": [separator.join(["####"] * 4) for separator in ("", " ", "-", ".")],
    "phone": [
        "+# (###) ###-####",
        "+## ## ########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0###/#######",
    ],
    None: [
        "####-##-##",
        "##.##.####",
        "##/##/#### ##:##",
        "##:##:##",
        "####",
        "#########",
        "#,###,###.##",
        "#.##.#",
        "(####)",
        "[W]",
        "(W)",
        "@W",
        "W.W",
        "https://W.com/W?id=####",
        '"' + "X" * 32 + '"',
    ],
}
_WORDS_BETWEEN = 7


def generate_labelled_example(
    excerpt: str, rng: random.Random
) -> tuple[str, list[Span]]:
    """Insert synthetic values between the excerpt's words and return the text and its PII spans."""
    words = re.findall(r"[^\W\d_]{2,10}", excerpt) or ["name"]
    text, spans = "", []
    for chunk in re.findall(rf"(?:\S+\s+){{1,{_WORDS_BETWEEN}}}", f"{excerpt} ") or [
        ""
    ]:
        spans += [
            Span(kind, len(text) + start, len(text) + end)
            for kind, start, end in find_standard_spans(chunk)
        ]
        text += chunk
        kind = rng.choice([*_PII_TEMPLATES, None])
        value = _generate_synthetic_value(kind, words, rng)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", " ", " ", ", ", ". ", "\n"])
    return text, spans


def _generate_synthetic_value(
    kind: str | None, words: list[str], rng: random.Random
) -> str:
    choices = {"#": string.digits, "X": "0123456789abcdef", "B": range(256), "W": words}
    template = rng.choice(_PII_TEMPLATES[kind])
    value = "".join(
        str(rng.choice(choices[char])) if char in choices else char for char in template
    )
    if kind == "card":
        return value[:-1] + str(
            -luhn_remainder(re.sub(r"\D", "", value[:-1]) + "0") % 10
        )
    return value
