"""Texts and documents that are made up for the tests."""

from random import Random

_SYLLABLES = "ka lo mi ne ru sa ti vo ze bé dü fa".split()


def words(seed: int, num_words: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace `num_replacements` randomly chosen words with unique tokens."""
    tokens = text.split()
    for index in Random(seed).sample(range(len(tokens)), num_replacements):
        tokens[index] = f"edit{seed}at{index}"
    return " ".join(tokens)


VERY_LONG = generate_text(0, 150_000)
EDGE_CASE_TEXTS = [
    "",
    " ",
    "one",
    "  two  spaces \t\n\r\n and more kinds   ",
    "it's we'll 'll ''s 1234567890 3.14",
    "<|endoftext|> a  <|endoftext|><|endoftext <s> </s> <unk> <0x41>",
    "Éé ß İ é ﬁ 😀👩‍👩‍👧 中文没有空格 \U0010ffff � \x00\x1c\x85",
    " " * 700 + "x" + "\n" * 300,
    "a" * 3000 + " " + "ab" * 900 + "!" * 500,
]

# Columns after the third collide with names used by the operators, or are hard to quote.
CONFLICTING_COLUMNS = (
    "id key row kept score size copies rate count keep_id n_tokens `a.b`".split()
)
EDGE_CASE_SCHEMA = "doc_id bigint, text string, source string, " + ", ".join(
    f"{name} string" for name in CONFLICTING_COLUMNS
)
EDGE_CASE_ROWS = [
    (*row, *CONFLICTING_COLUMNS)
    for row in [
        (1, None, "a"),
        (2, "", None),
        (3, " \n", "a"),
        (4, "the same", "b"),
        (5, "the same", "a"),
        (5, "the same", "a"),
        (None, "the same", "b"),
        (None, "nameless", None),
        (6, "one of two texts", "b"),
        (6, "under one id", "b"),
        (-(2**63), VERY_LONG, "c"),
        (2**63 - 1, VERY_LONG + " more", "c"),
    ]
]
