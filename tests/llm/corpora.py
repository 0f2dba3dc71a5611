"""Synthetic text generators for tests."""

from random import Random

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "é🛒  x　\x00 y",
    "a" * 3000,
    "so on " * 500,
]


def words(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdeéfgh", k=rng.randint(2, 12))) for _ in range(count)
    ]


def make_random_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    tokens = text.split(" ")
    for position in Random(seed).sample(range(len(tokens)), n_edits):
        tokens[position] = f"new{seed}x{position}"
    return " ".join(tokens)


def make_corpus_with_duplicates() -> dict[int, str | None]:
    """Build a corpus with repeated edge cases, exact and near duplicates, a very long text and a common passage."""
    passage = make_random_text(40, 1)
    long_text = make_random_text(60_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text[150_000:290_000], 25, 3),
    ]
    texts += [
        f"{make_random_text(20, n)} {passage}\n{make_random_text(20, -n - 1000)}"
        for n in range(10, 50)
    ]
    texts += [
        replace_random_words(make_random_text(200, 4), n % 5, n) for n in range(15)
    ]
    texts += [
        passage.replace(" ", " \t"),
        f"{make_random_text(30, 5)} and {make_random_text(30, 5)}",
    ]
    Random(0).shuffle(texts)
    return {(index - 20) * 10**15: text for index, text in enumerate(texts)}
