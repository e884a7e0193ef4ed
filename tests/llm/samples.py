"""Synthetic texts that cover tokenizer and splitter edge cases."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n ",
    "a",
    "it's  two   spaces,and.. 'll\n\n\nend \n",
    "no\u00a0 \u00a0break\u2003 é, été. 中文，句子。 😀👍🏽 𐍈",
    "<s></s><unk> <|endoftext|> <0x41> a<|endoftext|>.",
    "\x00\x01 \ufeff\r\n" + " " * 70 + "x",
    "a" * 3001,
    "ab" * 700 + "==========" * 40,
]


def random_texts(count, alphabet, max_length, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def random_words(count, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def shingles(text, width=5):
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    }
