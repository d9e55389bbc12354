"""Small corpora for the tests. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, block string, set long, place string"


def words(n: int, seed: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choice("abcdefgh") for _ in range(chance.randint(2, 7))) for _ in range(n)]


def odd_documents() -> list[tuple]:
    """NULLs, empty and long texts, copies, near copies, repeated rows and ids, shared passages."""
    base, shared = words(120, 1), " ".join(words(90, 2))
    near = base[:60] + ["changed"] + base[61:]
    texts = [
        (1, " ".join(base)), (2, " ".join(base)), (3, " ".join(near)), (4, None), (5, ""), (6, " \n\t "), (7, "one two"), (8, "One  two"),
        (9, shared + " " + " ".join(words(50, 3))), (10, " ".join(words(50, 4)) + " " + shared), (11, " ".join(words(20_000, 5))),
        (12, "It's 12 o'clock:\n\n  naïve café — 東京 😀"), (12, "another text of this id"), (None, "no id"), (13, "twice"), (13, "twice"), (14, "aaaa" * 300),
    ]
    return [(i, t, None if i == 4 else f"s{(i or 0) % 3}", "b", 1, "p") for i, t in texts]
