"""Small texts and helpers that several tests share. The texts are made up."""

import string

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

#: Null and empty texts, white space only, one word, repeats of id and text, a null id, other alphabets, a long word.
ODD_TEXTS = [(1, None), (2, ""), (3, " \t\n "), (4, "word"), (5, "Word"), (6, "one two three four five six"),
             (6, "one two three four five six"), (6, "other text under the same id"), (None, "one two three four five six"),
             (7, "señal éàü 漢字 😀 x y"), (8, "a" * 50_000), (9, "b c " * 5_000)]


def lower_ascii(text):
    return (text or "").translate(_LOWER)
