"""The tokenization automaton against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest

from ledgerloom.llm import merge_automaton

ODD = [None, "", " ", "\n\n", "a", "it's", "IT'LL", "<|endoftext|>", "a<|startoftext|>b <|endoftext|>", "été.", "İ.", "Σσς", "\x1cx\x85y z", "ha" * 3000, "1234 5,6.7", "...,", "日本\U0001f600"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equals_the_library_both_ways(spark, path):
    from tokenizers import Tokenizer

    chance = random.Random(5)
    parts = list("aaeehhttssinno'.,! \n\té́ß0<|>") + ["the", "ing", "'s", "<|endoftext|>"]
    texts = ODD + ["".join(chance.choices(parts, k=chance.randint(1, 60))) for _ in range(2000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    found = {r.k: r.found for r in rows.select("k", merge_automaton.tokenized("text", path).alias("found")).collect()}
    library = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (found[k].ids, found[k].decoded) == (ids, library.decode(ids, skip_special_tokens=False)), text


def test_equal_parts_merge_from_the_left():
    automaton = merge_automaton.Automaton({"a": 0, "aa": 1, "aaaa": 2, "b": 3, "ab": 4}, [("a", "a"), ("aa", "aa"), ("a", "b")])
    assert automaton.encode("a" * 7 + "b") == [2, 1, 4]


def test_a_symbol_outside_the_vocabulary_is_an_error():
    with pytest.raises(ValueError, match="lacks a symbol"):
        merge_automaton.Automaton({"a": 0}, []).encode("ab")
