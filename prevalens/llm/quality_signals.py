"""Text signals for the quality classifier: labelling function votes and hashed features for the scorer."""

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from prevalens.llm.bytewise import (
    GOLDEN_RATIO_64,
    NON_SPACE_MASK,
    TextBatch,
    distinct,
    mix64,
)

GOOD, JUNK = 1, -1

# Byte classes. Non-ASCII bytes count as lowercase letters, so that other scripts are treated as prose.
SPACE, SMALL, CAPITAL, DIGIT, FULL_STOP, EXCLAMATION, PAUSE, SYMBOL = range(8)
_CLASS_CHARACTERS = {
    SPACE: string.whitespace,
    SMALL: string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    CAPITAL: string.ascii_uppercase,
    DIGIT: string.digits,
    FULL_STOP: ".",
    EXCLAMATION: "!?",
    PAUSE: ",;:'\"()-",
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            byte_class
            for byte_class, chars in _CLASS_CHARACTERS.items()
            if chr(byte) in chars
        ),
        SYMBOL,
    )
    for byte in range(256)
)
_CLASS_COUNT = 8

# The most common function words (stop words) in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for with as was on "
    "der die und den von zu das mit sich des auf ist "
    "de la le et les en un du une que est pour "
    "el y los se del las por con"
)

# Feature vector layout: word hash buckets, word shape hash buckets, byte classes, two repetition ratios.
_WORD_SLOTS, _SHAPE_SLOTS = 256, 512
FEATURE_COUNT = _WORD_SLOTS + _SHAPE_SLOTS + _CLASS_COUNT + 2
# Smoothing terms added to ratio denominators, so that very short texts produce only weak signals.
_PRIOR_WORDS, _PRIOR_BYTES = 8, 48


class QualitySignals:
    """Quality statistics over the full text of each document in a batch. Words are whitespace-delimited."""

    def __init__(self, data: Sequence[bytes]):
        texts = TextBatch([*data, FUNCTION_WORDS.encode()])
        spans = texts.words(NON_SPACE_MASK)
        hashes, function_word_hashes = np.split(
            texts.hashes(spans.starts, spans.ends), spans.bounds[-2:-1]
        )
        starts = spans.starts[: len(hashes)]
        ends = spans.ends[: len(hashes)]
        byte_classes = np.frombuffer(texts.raw.translate(_BYTE_TO_CLASS), np.uint8)
        first_class = byte_classes[starts]
        last_class = byte_classes[ends - 1]
        second_last_class = np.where(
            ends - starts > 1, byte_classes[ends - 2], np.uint8(SPACE)
        )

        self.words = spans.counts()[:-1]
        self._owners = spans.owners()[: len(hashes)]
        self._hashes = hashes
        self._shapes = (
            first_class.astype(np.uint64) * _CLASS_COUNT + second_last_class
        ) * _CLASS_COUNT + last_class
        class_counts = [
            np.bincount(byte_classes[start:end], minlength=_CLASS_COUNT)
            for start, end in zip(texts.starts, texts.ends)
        ][:-1]
        self.byte_shares = np.array(class_counts) / (
            (texts.ends - texts.starts)[:-1, None] + _PRIOR_BYTES
        )

        has_previous_word = np.append(False, self._owners[1:] == self._owners[:-1])[
            : len(hashes)
        ]
        self.stutter = self._share(has_previous_word & (hashes == np.roll(hashes, 1)))
        self.function_words = self._share(
            np.isin(hashes.astype(np.uint16), function_word_hashes.astype(np.uint16))
        )
        self.shouted = self._share(
            (first_class == CAPITAL)
            & (ends - starts > 2)
            & (byte_classes[starts + 1] == CAPITAL)
        )
        self.wordless = self._share(
            (first_class > DIGIT)
            & (last_class > DIGIT)
            & ((second_last_class > DIGIT) | (second_last_class == SPACE))
        )
        self.symbol_ends = self._share(last_class == SYMBOL)
        self.doubled_marks = self._share(
            (last_class == second_last_class)
            & ((last_class == EXCLAMATION) | (last_class == SYMBOL))
        )
        self.sentence_ends = self._share(
            (second_last_class == SMALL)
            & ((last_class == FULL_STOP) | (last_class == EXCLAMATION))
        )
        # Vocabulary size grows roughly as the square root of word count (Heaps' law) and plateaus in very long texts.
        self.variety = self._count_distinct(
            hashes, np.ones(len(hashes), bool)
        ) / np.sqrt(self.words.clip(1, 10_000))
        is_trigram_end = has_previous_word & np.roll(has_previous_word, 1)
        trigram_hashes = mix64(mix64(np.roll(hashes, 2)) + np.roll(hashes, 1)) + hashes
        self.echo = self._share(is_trigram_end) - self._count_distinct(
            trigram_hashes, is_trigram_end
        ) / (self.words + _PRIOR_WORDS)

    def features(self) -> np.ndarray:
        """Return one row per text: sqrt-scaled hashed word, hashed shape and byte class frequencies, plus repetition ratios."""
        word_freqs = self._hashed_shares(self._hashes, _WORD_SLOTS)
        shape_freqs = self._hashed_shares(
            mix64(self._shapes + GOLDEN_RATIO_64), _SHAPE_SLOTS
        )
        scaled_freqs = np.sqrt(
            np.hstack([word_freqs / 16, shape_freqs, self.byte_shares])
        )
        return np.column_stack([scaled_freqs, self.stutter, self.echo]).astype(
            np.float32
        )

    def _share(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self._owners[mask], minlength=len(self.words)) / (
            self.words + _PRIOR_WORDS
        )

    def _count_distinct(self, hashes: np.ndarray, mask: np.ndarray) -> np.ndarray:
        keys = self._owners << 40 | (hashes >> np.uint64(24)).view(np.int64)
        return np.bincount(distinct(keys[mask]) >> 40, minlength=len(self.words))

    def _hashed_shares(self, hashes: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_indices = self._owners * num_buckets + (
            hashes & np.uint64(num_buckets - 1)
        ).view(np.int64)
        counts = np.bincount(
            flat_indices, minlength=len(self.words) * num_buckets
        ).reshape(-1, num_buckets)
        return counts / (self.words[:, None] + _PRIOR_WORDS)


class LabellingFunction(NamedTuple):
    """A heuristic that emits ``vote`` for texts matching the ``applies`` predicate and abstains otherwise."""

    name: str
    vote: int
    applies: Callable[[QualitySignals], np.ndarray]


LABELLING_FUNCTIONS = (
    LabellingFunction("many symbols", JUNK, lambda s: s.byte_shares[:, SYMBOL] > 0.06),
    LabellingFunction(
        "few letters", JUNK, lambda s: s.byte_shares[:, DIGIT:].sum(axis=1) > 0.22
    ),
    LabellingFunction("words end in symbols", JUNK, lambda s: s.symbol_ends > 0.2),
    LabellingFunction("marks in place of words", JUNK, lambda s: s.wordless > 0.2),
    LabellingFunction("doubled marks", JUNK, lambda s: s.doubled_marks > 0.2),
    LabellingFunction("shouting", JUNK, lambda s: s.shouted > 0.35),
    LabellingFunction("stutter", JUNK, lambda s: s.stutter > 0.25),
    LabellingFunction("repeated phrases", JUNK, lambda s: s.echo > 0.35),
    LabellingFunction(
        "narrow vocabulary", JUNK, lambda s: (s.words >= 20) & (s.variety < 2)
    ),
    LabellingFunction(
        "no trace of prose",
        JUNK,
        lambda s: (s.words >= 50) & (s.function_words + s.sentence_ends < 0.02),
    ),
    LabellingFunction(
        "function words", GOOD, lambda s: (s.function_words > 0.12) & (s.stutter < 0.1)
    ),
    LabellingFunction(
        "sentences", GOOD, lambda s: (s.sentence_ends > 0.02) & (s.sentence_ends < 0.25)
    ),
    LabellingFunction(
        "plain letters",
        GOOD,
        lambda s: (s.byte_shares[:, SMALL] > 0.5) & (s.byte_shares[:, SYMBOL] < 0.01),
    ),
    LabellingFunction(
        "varied wording",
        GOOD,
        lambda s: (s.words >= 20) & (s.echo < 0.1) & (s.wordless < 0.1),
    ),
)


def votes(
    signals: QualitySignals, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labeller: ``GOOD``, ``JUNK`` or 0 (abstain)."""
    return np.column_stack(
        [labeller.applies(signals) * labeller.vote for labeller in labellers]
    ).astype(np.int8)
