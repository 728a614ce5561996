import numpy as np
import pytest

from shelfcast.llm import quality


@pytest.mark.parametrize("letters, joint", [("天地玄黄宇宙洪荒日月盈昃", ""), ("天地玄黄宇宙洪荒日月盈昃", "，"), ("กขคงจฉชซญดตถ", ""), ("abcdefghijkl", ""), ("abcdefghijkl", ".")])
@pytest.mark.parametrize("size", [12, 60])
def test_text_without_spaces_is_judged_by_content(letters, joint, size):
    """Made-up texts of random words; those graded 0 or 1 have one telling word in their middle."""
    if size == 12 and letters[0] == "a":
        pytest.skip("short Latin runs are words")
    draw = np.random.default_rng(5)

    def text(grade):
        words = ["".join(draw.choice(list(letters[4:]), 4)) for _ in range(size)]
        if grade < 2:
            words[size // 2] = letters[2 * grade:2 * grade + 2] * 2
        return joint.join(words)

    grades = np.arange(600) % 3
    slots = quality.WordSlots()
    found = [sorted(slots.of_text(text(g))) for g in grades]
    model = quality.fit_ordinal(np.concatenate(found), np.array([len(f) for f in found]), grades)
    scores = quality.WordSlots(model.weights)
    toxic, clean = ([scores.score(text(g)) for _ in range(20)] for g in (0, 2))
    assert max(toxic) < min(clean)
