"""Synthetic test documents. The junk text and unusual characters are intentional."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.sources.literals import literal_frame

Document = tuple[int | None, str | None]

# Column names that conflict with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "text_hash",
    "findings",
    "statistics",
    "fingerprint",
    "lines",
    "runs",
    "start",
    "ids",
    "n_words",
    "n_tokens",
    "kept",
    "score",
    "count",
    "odd.name",
)
# Text fragments that tokenizers and word splitters often handle differently.
EDGE_CASE_FRAGMENTS = (
    *"ab Z09'.,!<|>\n\t\r\x0b\x0c\x00\x1c\x85\xa0  　​̸́éßΣİ中。🙂",
    "'s",
    "'re",
    "  ",
    " the",
    "<|endoftext|>",
    "<|startoftext|>",
)


def generate_prose(word_count: int, seed: int) -> str:
    """Generate a mix of random words and stop words, with ten words per sentence and thirty per line."""
    rng = random.Random(seed)
    parts = []
    for i in range(word_count):
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        word = (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else random_word
        )
        parts += [
            word.capitalize() if i % 10 == 0 else word,
            {9: ". ", 19: ". ", 29: ".\n"}.get(i % 30, " "),
        ]
    return "".join(parts).rstrip()


def make_tricky_text(fragment_count: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=fragment_count))


def make_edge_case_documents() -> list[Document]:
    """Return nulls, blanks, exact and near duplicates, shared passages, duplicate rows and IDs, and a very long text."""
    passage = generate_prose(120, 1)
    duplicate_text = generate_prose(600, 2)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\n "),
        (4, "One"),
        (5, "one  TWO"),
        (6, make_tricky_text(400, 3)),
        (7, duplicate_text),
        (8, duplicate_text),
        (9, duplicate_text.replace(" the ", " thee ", 1)),
        (10, f"{generate_prose(90, 4)}\n{passage}\n{generate_prose(60, 5)}"),
        (11, f"{passage}\n\n{generate_prose(200, 6)}"),
        (12, f"{generate_prose(70, 7)} {' '.join(passage.split()[5:70])}"),
        (13, "again " * 90),
        (14, "tick tock\n" * 60),
        (15, generate_prose(40_000, 8)),
        (16, "x" * 3000),
        (17, generate_prose(100, 9)),
        (17, generate_prose(100, 9)),
        (18, generate_prose(100, 10)),
        (18, f"{generate_prose(100, 11)}\n{passage}"),
        (None, generate_prose(100, 12)),
        (None, duplicate_text),
        (None, None),
        (-5, generate_prose(55, 13)),
        (2**62, generate_prose(35, 14)),
    ]


def table(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with the standard metadata columns (some null) and ``CONFLICTING_COLUMNS``."""
    df = literal_frame(spark, documents, "doc_id long, text string")
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    return df.withColumns(
        metadata_columns | {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )
