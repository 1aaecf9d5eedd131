import random

import pytest


@pytest.fixture
def prose():
    """Invented sentences from a fixed seed."""
    def make(words, seed=0):
        dice = random.Random(seed)
        return " ".join("".join(dice.choice(("ka", "lo", "mi", "ten", "sur", "vo")) for _ in range(dice.randint(1, 4))) for _ in range(words))

    return make
