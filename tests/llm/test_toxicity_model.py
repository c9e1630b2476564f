"""The random field's marginals, and the choice of its features without unseen labels."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from marketframe.llm.toxicity import marginals, read_words, train


def test_marginals_equal_a_sum_over_all_taggings():
    random = np.random.default_rng(3)
    lengths = np.array([1, 4, 3])
    first, scores, moves = np.cumsum(lengths) - lengths, random.normal(size=8), random.normal(size=(2, 2))
    wanted, moved = np.zeros(8), np.zeros((2, 2))
    for begin, n in zip(first, lengths):
        taggings = np.array(list(itertools.product((0, 1), repeat=int(n))))
        weights = np.exp([t @ scores[begin:begin + n] + sum(moves[a, b] for a, b in zip(t, t[1:])) for t in taggings])
        weights /= weights.sum()
        wanted[begin:begin + n] = weights @ taggings
        for t, weight in zip(taggings, weights):
            for a, b in zip(t, t[1:]):
                moved[a, b] += weight
    chances, expected = marginals(scores, first, lengths, moves, pairs=True)
    assert chances == pytest.approx(wanted)
    assert expected == pytest.approx(moved)


def test_words_of_toxic_texts_are_learned_and_few_labels_do_no_harm():
    # Made-up texts of random words; "zorblat" stands for a toxic word.
    random = np.random.default_rng(4)
    words = ["".join(random.choice(list("abcdefgh"), 6)) for _ in range(300)]
    texts = [" ".join(random.choice(words, 30)) + (" zorblat." if i % 5 == 0 else ".") for i in range(200)]
    toxic = np.arange(200) % 5 == 0
    field = train(pa.array(texts), toxic)
    new = read_words(pa.array([" ".join(words[:20]) + " zorblat", " ".join(words[20:40]), ""]))
    bad, good, empty = field.score(new, field.tag(new), 3)
    assert bad >= 0.7 > good >= empty
    for count in (0, 1, 2):
        train(pa.array(texts[:count], pa.string()), toxic[:count])
