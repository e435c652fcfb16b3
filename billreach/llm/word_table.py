"""Tokenize each distinct word once and join the results back by position."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

class WordTable(dict):
    """What a tokenizer gives for each distinct word.

    The table starts anew when it would hold over ``limit`` words, so its
    memory is bounded however many words a partition has.
    """

    def __init__(self, make: Callable[[list[str]], Iterable], limit: int = 400_000):
        super().__init__()
        self.make, self.limit = make, limit

    def learn(self, words: set[str]) -> None:
        """Make sure that the table holds these words."""
        new = words.difference(self)
        if len(self) + len(new) > self.limit:
            self.clear()
            new = words
        new = list(new)
        self.update(zip(new, self.make(new)))


def in_portions(texts: Iterable[str | None], characters: int = 1_000_000) -> Iterator[list[str]]:
    """Texts in order, null as empty, in lists of about so many characters."""
    portion, held = [], 0
    for text in texts:
        portion.append(text or "")
        held += len(text or "")
        if held >= characters:
            yield portion
            portion, held = [], 0
    if portion:
        yield portion
