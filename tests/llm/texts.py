"""Test helpers for generating synthetic text and edge-case document rows."""

import random
import re

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"
TEXT = "doc_id bigint, text string"
PAGE = "page_id bigint, url string, html string"
ITEM = "item_id bigint, text string"
LABEL = "doc_id bigint, quality int, toxic int"

SYLLABLES = {
    "en": "th er on an re he in ed ing ble".split(),
    "de": "sch ung ein keit ü ä ber en ge zu".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

# Column names that the jobs use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row key host lines words kept size rate draw version starts cut main template best digest "
    "payload first_copy set_id fold a.b"
).split()


class TextGenerator:
    """Generates reproducible random words and edits from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, count: int, lang: str = "en") -> list[str]:
        return [
            "".join(self.random.choices(SYLLABLES[lang], k=self.random.randint(1, 5)))
            for _ in range(count)
        ]

    def text(self, count: int, lang: str = "en") -> str:
        return " ".join(self.words(count, lang))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with random word substitutions, deletions or insertions."""
        words = text.split(" ")
        for _ in range(num_edits):
            position = self.random.randrange(len(words) + 1)
            num_deleted, num_inserted = self.random.choice([(1, 1), (1, 0), (0, 1)])
            words[position : position + num_deleted] = self.words(num_inserted)
        return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_texts() -> list[str | None]:
    """Return edge-case texts, including null, blank, Unicode, repetitive and very long ones."""
    generator = TextGenerator(0)
    return [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "word",
        "WORD\n",
        "12 34 --",
        "ÄÖ äö İ     \x00 \x1c 😀 " + generator.text(60),
        "x" * 5000 + " " + "x" * 4999,
        "again " * 300,
        "again " * 200,
        "\n".join(["one line of text that comes back", "", " "] * 9),
        "\r\n".join(generator.text(100) for _ in range(300)),
    ]


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Return the (id, text) rows plus edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    (first_id, first_text), (_, second_text) = rows[:2]
    edge_case_rows = list(enumerate(edge_case_texts(), start=10**12))
    return [
        *rows,
        *edge_case_rows,
        rows[0],
        (first_id, second_text),
        (None, first_text),
        (None, None),
    ]
