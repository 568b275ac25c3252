"""Helpers for building small synthetic test corpora."""

import random

import numpy as np

# Three synthetic languages with distinct syllables: two in Latin script and one in Cyrillic.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "na", "pe", "ro", "si"],
    "bb": ["sch", "ung", "eit", "zwe", "ürf", "ach", "ver", "öld"],
    "cc": ["да", "не", "ко", "ли", "ст", "во", "пр", "ый"],
}


def generate_text(seed: int, word_count: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(word_count)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering nulls, blanks, ties, duplicates, extreme IDs, special characters and long texts."""
    page = "\n".join(generate_text(seed, 15) for seed in range(5))
    long_text = "\n".join(generate_text(seed, 50) for seed in range(100, 2100))
    return [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\r\n\x0b\x0c"),
        (None, None),
        (5, page),
        (5, page),
        (5, generate_text(7, 70)),
        (None, page),
        (None, generate_text(8, 60)),
        (-(2**63), page.upper()),
        (2**63 - 1, page + " tail"),
        (6, page.replace(" ", " \t")),
        (7, page),
        (8, "one"),
        (9, "ONE"),
        (10, "É\u00a0é \x00 \x1c 😀 \u2003 日本語 a\x85b <|endoftext|> \ufeff"),
        (11, "12 34 !?"),
        (12, long_text),
        (13, long_text + "\nend"),
        (14, "x" * 30_000),
        (15, "ab cd " * 400),
        (16, "cd ab " * 300),
    ]


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()
