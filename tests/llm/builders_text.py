"""Rows for the training-text tests."""

import random

DOCS = "doc_id long, text string, lang string, source string, failed string"


def prose(seed, size):
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(size))
