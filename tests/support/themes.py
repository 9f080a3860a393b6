"""Synthetic texts drawn from three themes with disjoint vocabularies."""

import random

THEMES = [
    {f"{stem}{letter}" for letter in "abcdefghij"} for stem in ("bank", "farm", "ship")
]


def make_themed_texts(count: int, seed: int = 0) -> list[str]:
    """Generate texts where text ``n`` uses theme ``n % 3`` and all contain ``everywhere``."""
    rng = random.Random(seed)
    word_lists = (
        rng.choices(rng.sample(sorted(THEMES[n % 3]), 7), k=150) for n in range(count)
    )
    return [" ".join([*words, "everywhere"]) for words in word_lists]
