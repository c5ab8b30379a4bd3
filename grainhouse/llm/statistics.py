"""Text statistics used by the quality rules and the quality classifier."""

import string
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainhouse.llm.arrays import lengths_to_offsets, count_between, pack_binary
from grainhouse.llm.documents import prepare_texts
from grainhouse.llm.tasks import batched_arrow_udf, map_texts
from grainhouse.llm.words import PORTION_BYTES, Words, iter_word_chunks

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has twice or more",
    "n_lines": "lines with a word",
    "n_letters": "the letters A-Z and a-z, and all characters beyond ASCII",
    "n_capitals": "the letters A-Z",
    "n_digits": "the digits 0-9",
    "n_exclamations": "exclamation marks",
    "n_plain_words": "words with a letter other than A-Z, and no digit or symbol",
    "n_letterless_words": "words without a letter",
    "n_stop_words": "words among STOP_WORDS",
    "n_distinct_words": "different words",
    "n_echoed_words": "words that equal the word before",
    "n_sentences": "words that end in a full stop, question mark or exclamation mark",
}
SYMBOLS = "#*$%&|<>"
# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    de la le et les un une du en que qui dans pour est pas par sur au
    el y los las del se por con para una no al es
""".split()

_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)
_SMALL, _CAPITAL, _DIGIT, _SYMBOL, _SENTENCE_END, _CONTINUATION = (
    1 << bit for bit in range(6)
)
_WINDOWS_AT_ONCE = 1 << 18


def document_statistics(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``statistics``, a struct of the counts in ``STATISTICS``."""
    counts = map_texts(
        prepare_texts(documents),
        lambda batch: [batch["doc_id"], *count_statistics(batch["text"]).flatten()],
        f"doc_id long, {_SCHEMA}",
        PORTION_BYTES,
    )
    return counts.select("doc_id", F.struct(*STATISTICS).alias("statistics"))


def text_statistics(text: Column) -> Column:
    """Return the :func:`document_statistics` struct as a column expression. All counts are 0 for a null text."""
    return batched_arrow_udf(count_statistics, _SCHEMA, PORTION_BYTES)(text)


def share(statistics: Column, numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts, treating a zero denominator as 1."""
    return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))


def count_statistics(column: pa.Array) -> pa.StructArray:
    """Compute the ``STATISTICS`` for each text in a column."""
    counts, encoded_words = _count_and_encode_words(column)
    counts |= _vocabulary_counts(encoded_words, counts["n_words"]) | _line_counts(
        column
    )
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in STATISTICS], list(STATISTICS)
    )


def _count_and_encode_words(
    column: pa.Array,
) -> tuple[dict[str, np.ndarray], pa.DictionaryArray]:
    """Sum the additive counts over each text's chunks, and dictionary-encode all words in first-seen order."""
    counts, word_arrays = {}, []
    for _, words in iter_word_chunks(column):
        counts = {
            name: counts.get(name, 0) + count
            for name, count in _character_counts(words).items()
        }
        word_arrays.append(pack_binary(words.spaced, words.spaced_bounds))
    return counts, pa.concat_arrays(word_arrays).dictionary_encode()


def _build_byte_class_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[0x80:0xC0], table[0xC0:] = _CONTINUATION, _SMALL
    for characters, byte_class in (
        (string.ascii_lowercase, _SMALL),
        (string.ascii_uppercase, _CAPITAL),
        (string.digits, _DIGIT),
        (SYMBOLS, _SYMBOL),
        (".?!", _SENTENCE_END),
    ):
        table[list(characters.encode())] = byte_class
    return table


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    byte_classes = _build_byte_class_table().take(words.spaced)
    text_bounds = words.spaced_bounds[words.first]
    word_flags = np.bitwise_or.reduceat(byte_classes, words.spaced_bounds[:-1])
    count_bytes = partial(count_between, bounds=text_bounds)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(text_bounds)
        - words.counts
        - count_bytes(byte_classes == _CONTINUATION),
        "n_symbols": count_bytes(byte_classes == _SYMBOL),
        "n_letters": count_bytes(byte_classes & (_SMALL | _CAPITAL) != 0),
        "n_capitals": count_bytes(byte_classes == _CAPITAL),
        "n_digits": count_bytes(byte_classes == _DIGIT),
        "n_exclamations": count_bytes(words.spaced == ord("!")),
        "n_plain_words": words.count_per_text(
            word_flags & (_SMALL | _DIGIT | _SYMBOL) == _SMALL
        ),
        "n_letterless_words": words.count_per_text(
            word_flags & (_SMALL | _CAPITAL) == 0
        ),
        "n_sentences": words.count_per_text(
            byte_classes[words.spaced_bounds[1:] - 2] == _SENTENCE_END
        ),
    }


def _vocabulary_counts(
    encoded_words: pa.DictionaryArray, word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Count repeated, stop and distinct words per text. Dictionary codes make word and trigram comparisons exact."""
    is_stop_word = pc.is_in(
        encoded_words.dictionary,
        pa.array([f"{word} " for word in STOP_WORDS], pa.large_binary()),
    )
    codes = encoded_words.indices.to_numpy()
    per_text_codes = (
        codes
        if len(word_counts) == 1
        else _encode_pairs(np.repeat(np.arange(len(word_counts)), word_counts), codes)
    )
    is_repeated_trigram = _is_repeated(
        per_text_codes[:-2], per_text_codes[1:-1], per_text_codes[2:]
    )
    in_repeated_trigram = np.zeros(len(codes), bool)
    for offset in range(3):
        in_repeated_trigram[
            offset : offset + len(is_repeated_trigram)
        ] |= is_repeated_trigram
    count_words = partial(count_between, bounds=lengths_to_offsets(word_counts))
    sentinel = np.int32(-1)
    return {
        "n_repeat_words": count_words(in_repeated_trigram),
        "n_stop_words": count_words(is_stop_word.to_numpy(zero_copy_only=False)[codes]),
        "n_distinct_words": count_words(
            np.diff(np.maximum.accumulate(per_text_codes), prepend=sentinel) > 0
        ),
        "n_echoed_words": count_words(np.diff(per_text_codes, prepend=sentinel) == 0),
    }


def _is_repeated(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows of codes that occur more than once.

    Large inputs are bucketed by row sum, since equal rows have equal sums.
    """
    is_duplicate = np.zeros(len(columns[0]), bool)
    buckets = [slice(None)]
    if (n_buckets := len(is_duplicate) // _WINDOWS_AT_ONCE + 1) > 1:
        bucket_ids = (sum(columns) % n_buckets).astype(np.min_scalar_type(n_buckets))
        buckets = (
            np.flatnonzero(bucket_ids == bucket_id) for bucket_id in range(n_buckets)
        )
    for row_indices in buckets:
        codes = reduce(_encode_pairs, (column[row_indices] for column in columns))
        is_duplicate[row_indices] = (np.bincount(codes) > 1)[codes]
    return is_duplicate


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of codes in first-seen order."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _line_counts(column: pa.Array) -> dict[str, list[int]]:
    contents = column.cast(pa.large_binary()).to_pylist()
    lines_per_text = [
        [line for line in (content or b"").split(b"\n") if line.strip()]
        for content in contents
    ]
    return {
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    }
