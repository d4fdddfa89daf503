"""Texts become the ids of the vocabulary's usual split pattern, without extra cost for rare words."""

import random
import time

import pytest

from verdant.llm import jobs, tokens

USUAL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.Tokenizer(jobs.vocabulary())


@pytest.fixture(scope="module")
def usual(tokenizer):
    import tiktoken

    return tiktoken.Encoding("usual", pat_str=USUAL, mergeable_ranks=tokenizer.encoding._mergeable_ranks, special_tokens={})


def test_pieces_are_those_of_the_usual_pattern(tokenizer, usual):
    made = random.Random(1)
    signs = ["'s", "'ll", "'", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "a", "é", "1", "٣", "!", "-", "漢"]
    for _ in range(20_000):
        text = "".join(made.choices(signs, k=made.randint(0, 9)))
        assert tokenizer.encode(text).tolist() == usual.encode_ordinary(text)


def test_rare_words_cost_no_more_than_others(tokenizer, usual):
    made = random.Random(1)

    def seconds(encode):
        # Words made up for the test; hardly any comes twice.
        text = " ".join("".join(made.choices("abcdeorst", k=9)) for _ in range(50_000))
        start = time.process_time()
        encode(text)
        return time.process_time() - start

    assert min(seconds(tokenizer.encode) for _ in range(5)) < 2 * min(seconds(usual.encode_ordinary) for _ in range(5))
