"""Language-independent style features for text spans."""

import numpy as np

from tillroll.llm import arrays
from tillroll.llm.texts import (
    ALPHANUMERIC,
    UPPERCASE,
    DIGITS,
    NOT_SPACE,
    Texts,
    byte_set,
)

_PUNCTUATION = byte_set(b".,;:'\"()?-")
_OTHER_SYMBOLS = NOT_SPACE & ~ALPHANUMERIC & ~_PUNCTUATION
_BYTE_CLASSES = UPPERCASE, DIGITS, _PUNCTUATION, _OTHER_SYMBOLS


def compute_style_features(texts: Texts, starts: np.ndarray) -> np.ndarray:
    """Compute seven ratios for each span delimited by ``starts``, which must begin with 0.

    Byte ratios: uppercase letters, digits, punctuation and other symbols. Word ratios: words with a
    non-alphanumeric first byte, repeats of the previous word, and repeats of any earlier word.
    """
    sizes = np.diff(starts, append=len(texts.data))
    byte_class_counts = [
        texts.count(byte_class, starts) for byte_class in _BYTE_CLASSES
    ]
    words = texts.words()
    word_counts = np.diff(
        np.searchsorted(words.starts, starts), append=len(words.starts)
    )
    span_ids = np.repeat(np.arange(len(starts)), word_counts)
    hashes = texts.hashes(words)
    unflagged_span_ids = (
        span_ids[ALPHANUMERIC[texts.data[words.starts]]],
        span_ids[arrays.find_runs(span_ids, hashes)[0]],
        arrays.distinct_per_row(span_ids, hashes)[0],
    )
    flagged_word_counts = [
        word_counts - np.bincount(ids, minlength=len(starts))
        for ids in unflagged_span_ids
    ]
    return np.concatenate(
        [byte_class_counts / sizes, flagged_word_counts / np.maximum(word_counts, 1)]
    ).T
