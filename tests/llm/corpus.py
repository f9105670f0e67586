"""Synthetic test documents. Words are built from random syllables, and the toxic words are fictitious."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
TOXIC_WORDS = ("blorg", "snarfle", "zibbick", "gruntwax")
_SYLLABLES = "ta ri mo ne su ka le do pi an ër vé the on".split()
_rng = random.Random(0)
VOCABULARY = sorted(
    {"".join(_rng.choices(_SYLLABLES, k=_rng.randint(1, 4))) for _ in range(6000)}
)


def random_words(rng, count):
    return rng.choices(VOCABULARY, k=count)


def random_prose(rng, n_words):
    """Generate random text with one sentence per line."""
    lines = []
    while n_words > 0:
        length = min(rng.randint(6, 14), n_words)
        lines.append(" ".join(random_words(rng, length)).capitalize() + ".")
        n_words -= length
    return "\n".join(lines)


def junk(rng, n_words):
    words = random_words(rng, n_words)
    return rng.choice(
        [
            " ".join(word.upper() + "!!" for word in words),
            " ".join(word + rng.choice(["###", "$$$", "***"]) for word in words),
            " | ".join(words),
        ]
    )


def insert_toxic_words(rng, text):
    words = text.split(" ")
    for toxic_word in rng.choices(TOXIC_WORDS, k=3):
        words.insert(
            rng.randrange(len(words)),
            rng.choice([toxic_word, f"{toxic_word.capitalize()}!"]),
        )
    return " ".join(words)


def make_labelled_rows(count, seed=0):
    """Generate (doc_id, text, source, quality, toxic) rows."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        quality = rng.random() < 0.75
        toxic = rng.random() < 0.2
        n_words = rng.randint(30, 200)
        text = random_prose(rng, n_words) if quality else junk(rng, n_words)
        rows.append(
            (
                doc_id,
                insert_toxic_words(rng, text) if toxic else text,
                rng.choice("aaabc"),
                int(quality),
                int(toxic),
            )
        )
    return rows


LONG_TEXT = random_prose(random.Random(1), 60_000)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "a"),
    (4, LONG_TEXT, "b"),
    (5, "same row, twice", "b"),
    (5, "same row, twice", "b"),
    (6, "Ünï cödé　 😀😀 ภาษาไทย don't <|endoftext|> 12 345\x00 \n\n  end ", ""),
    (7, "a" * 5000 + " " * 300 + "-" * 700, "a"),
    (None, "a row without an id", "a"),
    (-8, "word", "a"),
]
