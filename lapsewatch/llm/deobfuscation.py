"""Text deobfuscation with a noisy channel model.

Writers evade filters by replacing letters with look-alikes, spacing them out or repeating them. Each observed
character therefore has several candidates, each with a cost. Viterbi decoding finds the path through that lattice
that minimises the sum of channel and character language model costs.
"""

import math
import unicodedata
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    desc,
    explode,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    sequence,
    split,
    sqrt,
    substring,
)

from lapsewatch.llm.arrays import members, find_run_boundaries
from lapsewatch.llm.staging import store
from lapsewatch.llm.words import Words, byte_lengths, map_texts
from lapsewatch.sources.scratch import scratch_scope

ORDER = 5

# Maps digits, symbols and Cyrillic homoglyphs to the Latin letters they may represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "у": "y",
    "х": "x",
}

# Channel costs, as negative natural log probabilities.
SUBSTITUTION_COST = 2.0
JOIN_COST = 1.0
DOUBLING_COST = 7.0
STRETCH_COST = 0.5
BREAK_COST = 1.5

_BREAK = " "
_SEPARATORS = " .-_"
_BEAM_WIDTH = 14.0
_PRIOR_COUNT = 4.0
_UNSEEN_LETTERS = 26
_MAX_CACHE_SIZE = 200_000
_PUNCTUATION = "\"'()[]{}<>.,;:?*#%&_-–—…«»“”‘’¿¡"


@scratch_scope()
def character_counts(texts: DataFrame, max_grams: int = 200_000) -> dict[str, float]:
    """Count the most frequent character n-grams of the unobfuscated words in `text`, padding each word with spaces.

    Each word is weighted by the square root of its frequency so that a few function words do not dominate.
    """
    tokens = texts.select(
        explode(split(make_valid_utf8("text"), r"\s+")).alias("token")
    )
    # Aggregate first so that each distinct token is lowercased and trimmed only once.
    word = btrim(lower("token"), lit(_PUNCTUATION + "!")).alias("word")
    word_counts = (
        store(tokens.groupBy("token").count())
        .groupBy(word)
        .agg(F.sum("count").alias("count"))
    )
    clean_words = word_counts.where(
        col("word").rlike(r"^(?=[\p{L}\p{M}]{1,64}$)(?!.*(.)\1\1)")
    )
    padded = concat(lit(_BREAK), "word", lit(_BREAK))
    ngrams = (
        clean_words.withColumn("last", explode(sequence(lit(2), length(padded))))
        .withColumn("length", explode(sequence(lit(1), least("last", lit(ORDER)))))
        .groupBy(
            substring(padded, col("last") - col("length") + 1, col("length")).alias(
                "gram"
            )
        )
        .agg(F.sum(F.round(sqrt("count"))).alias("weight"))
    )
    return dict(
        store(ngrams)
        .orderBy(desc("weight"), length("gram"), "gram")
        .limit(max_grams)
        .collect()
    )


class Deobfuscator:
    """Deobfuscates text using a character language model built from `character_counts`."""

    def __init__(self, counts: Mapping[str, float]):
        self.counts = counts
        self._costs, self._decoded = {}, {}
        self._n_characters = (
            sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1)
            + _UNSEEN_LETTERS
        )
        double_letters = [
            2 * ngram for ngram in counts if len(ngram) == 1 and ngram.isalpha()
        ]
        self._ambiguous = "|".join(
            [
                r"[^\pL\pM]",
                r"\p{Latin}\p{Cyrillic}|\p{Cyrillic}\p{Latin}",
                *double_letters,
            ]
        )

    def restore(self, text: Column) -> Column:
        """Return the most likely deobfuscated words, lowercased and joined by spaces. Null is treated as empty."""
        return map_texts(self.restore_slice, make_valid_utf8(text), "string")

    def restore_slice(self, texts: pa.Array) -> pa.Array:
        """Run `restore` on an Arrow array within a task. Each distinct word is decoded once, and only if ambiguous."""
        words = Words.of(texts)
        codes, distinct = words.coded()
        distinct = pc.utf8_rtrim(
            pc.utf8_ltrim(pc.utf8_lower(distinct), _PUNCTUATION), _PUNCTUATION + "!"
        )
        is_ambiguous = pc.match_substring_regex(distinct, self._ambiguous)
        decoded = pa.array(
            map(self.decode, distinct.filter(is_ambiguous).to_pylist()), pa.string()
        )
        restored = [pc.replace_with_mask(distinct, is_ambiguous, decoded)]

        # Decode runs of three or more single characters together. The first token gets the result; drop the rest.
        is_single_char = (pc.utf8_length(distinct).to_numpy() <= 1)[codes]
        bounds = find_run_boundaries(members(words.counts)[0], is_single_char)
        codes, decoded_runs = codes.copy(), [""]
        for run in np.flatnonzero(is_single_char[bounds[:-1]] & (np.diff(bounds) >= 3)):
            start, stop = bounds[run : run + 2]
            codes[start:stop] = len(distinct)
            codes[start] += len(decoded_runs)
            decoded_runs.append(
                self.decode(" ".join(words.flat[start:stop].to_pylist()).lower())
            )
        restored = pa.concat_arrays([*restored, pa.array(decoded_runs, pa.string())])
        return (
            Words(restored.take(codes), words.counts)
            .where((byte_lengths(restored) > 0)[codes])
            .joined()
        )

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a lowercase span."""
        if span not in self._decoded:
            if len(self._decoded) >= _MAX_CACHE_SIZE:
                self._decoded.clear()
            self._decoded[span] = self._viterbi(span)
        return self._decoded[span] if len(span) <= 64 else self._decoded.pop(span)

    def _viterbi(self, span: str) -> str:
        """Run Viterbi decoding with beam pruning.

        Each state is a suffix of the current word and maps to its best cost and path, stored as a linked list.
        """
        states = {_BREAK: (0.0, None)}
        for position in range(len(span) + 1):
            candidates = (
                _get_char_candidates(span, position)
                if position < len(span)
                else [(_BREAK, 0.0)]
            )
            is_unambiguous = len(states) == len(candidates) == 1
            next_states = {}
            for history, (path_cost, path) in states.items():
                for letter, cost in candidates:
                    cost += path_cost
                    if not letter or letter == history == _BREAK:
                        state, next_path = history, path
                    else:
                        state = (
                            _BREAK
                            if letter == _BREAK
                            else (history + letter)[1 - ORDER :]
                        )
                        next_path = letter, path
                        if not is_unambiguous:
                            cost += self._costs.get(history + letter) or self._cost(
                                history + letter
                            )
                    if state not in next_states or cost < next_states[state][0]:
                        next_states[state] = cost, next_path
            states = next_states
            if len(states) > 2:
                beam_cutoff = min(cost for cost, _ in states.values()) + _BEAM_WIDTH
                states = {
                    state: best
                    for state, best in states.items()
                    if best[0] <= beam_cutoff
                }
        letters, path = [], states[_BREAK][1]
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters)).strip()

    def _cost(self, ngram: str) -> float:
        """Return the cost of an n-gram's last character, smoothing each order towards the next lower one."""
        probability = (self.counts.get(ngram[-1], 0) + 1) / self._n_characters
        for start in range(len(ngram) - 2, -1, -1):
            ngram_count = self.counts.get(ngram[start:], 0)
            history_count = self.counts.get(ngram[start:-1], 0)
            probability = (ngram_count + _PRIOR_COUNT * probability) / (
                history_count + _PRIOR_COUNT
            )
        if len(self._costs) >= _MAX_CACHE_SIZE:
            self._costs.clear()
        self._costs[ngram] = -math.log(probability)
        return self._costs[ngram]


def _get_char_candidates(span: str, position: int) -> list[tuple[str, float]]:
    """Return (candidate, channel cost) pairs for the character at `position`. An empty candidate deletes it."""
    character = span[position]
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        candidates = [(character, 0.0)]
    elif character.isdigit():
        candidates = [(_BREAK, BREAK_COST + SUBSTITUTION_COST)]
    else:
        candidates = [
            (_BREAK, BREAK_COST),
            ("", JOIN_COST + SUBSTITUTION_COST * (character in LOOKALIKES)),
        ]
    if character in LOOKALIKES:
        candidates += [(letter, SUBSTITUTION_COST) for letter in LOOKALIKES[character]]
    if span[max(position - 2, 0) : position].rstrip(_SEPARATORS).endswith(character):
        window = span[max(position - 4, 0) : position + 3]
        is_elongated = 3 * character in "".join(
            char for char in window if char not in _SEPARATORS
        )
        candidates.append(("", STRETCH_COST if is_elongated else DOUBLING_COST))
    return candidates
