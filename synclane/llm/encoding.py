"""Texts to token ids with a public tokenizer, at corpus speed.

Words repeat, so a worker encodes the words of many texts once and remembers those that came back lately.
That gives the ids of encoding whole texts because the tokenizers used here never join text across white
space, nor ASCII letters and digits with the punctuation after them: a text may be cut before a single space and
before the punctuation at the end of a word.  A text with white space before a space is encoded whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space followed by a space; RE2 knows ASCII white space only, so the rest is listed.
SPACE_RUN = r"[\s\v\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] "
# The punctuation at the end of a word, after a letter or digit.
_TAIL = r"([A-Za-z0-9])([!-/:-@\[-`{-~]+)$"
_LETTERS = r"^\p{L}+$"
_RECENT_WORDS = 150_000
_TEXTS_AT_ONCE, _ENCODED_AT_ONCE = 2_000, 1_000


class RecentWords:
    """What was worked out for the words of late, in bounded memory.

    Once ``size`` words are held, those not asked for since the last time that happened are forgotten.
    """

    def __init__(self, size: int = _RECENT_WORDS):
        self.size = size
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def look_up(self, words: list[str], work_out: Callable[[list[str]], list[bytes]]) -> list[bytes]:
        """The value of each of ``words``, which are all different; ``work_out`` makes those of new ones."""
        found = [*map(self.recent.get, words)]
        missing = [k for k, value in enumerate(found) if value is None]
        for k in missing:
            found[k] = self.older.get(words[k])
        new = [k for k in missing if found[k] is None]
        for k, value in zip(new, work_out([words[k] for k in new])):
            found[k] = value
        if len(self.recent) >= self.size:
            self.recent, self.older = {}, self.recent
        self.recent.update((words[k], found[k]) for k in missing)
        return found


class WordEncoder:
    """Encodes texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words = RecentWords()
        capitals = " ".join(ascii_uppercase)
        self.folds_case = self._ids([capitals]) == self._ids([capitals.lower()])
        # Tokens that only stand at the start of a word, or only at its end, tell joined words apart.
        tokens = self.tokenizer.get_vocab()
        self.at_end = any(t.endswith("</w>") for t in tokens)
        self.edges = np.zeros(max(tokens.values()) + 1, bool)
        self.edges[[i for t, i in tokens.items() if (t.endswith("</w>") if self.at_end else t.startswith("\u0120"))]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        ids = []
        for i in range(0, len(texts), _ENCODED_AT_ONCE):  # the library's results are large until their ids are taken
            encoded = self.tokenizer.encode_batch_fast(texts[i:i + _ENCODED_AT_ONCE], add_special_tokens=False)
            ids += [array("I", e.ids).tobytes() for e in encoded]
        return ids

    def _new_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space in front.  Words of letters are encoded together, which takes half the time."""
        letters = pc.match_substring_regex(pa.array(words, pa.string()), _LETTERS).to_numpy(zero_copy_only=False)
        ids: list[bytes] = [b""] * len(words)
        joined, single = np.flatnonzero(letters).tolist(), np.flatnonzero(~letters).tolist()
        for i in range(0, len(joined), _ENCODED_AT_ONCE):
            some = joined[i:i + _ENCODED_AT_ONCE]
            together = self._ids([" " + " ".join([words[k] for k in some])])[0]
            edges = np.flatnonzero(self.edges[np.frombuffer(together, np.uint32)])
            if len(edges) != len(some):  # a letter whose lower case is more than letters
                single += some
                continue
            cuts = (4 * (edges + self.at_end)).tolist()
            bounds = [0, *cuts] if self.at_end else [*cuts, len(together)]
            for k, a, b in zip(some, bounds, bounds[1:]):
                ids[k] = together[a:b]
        for k, found in zip(single, self._ids([f" {words[k]}" for k in single])):
            ids[k] = found
        return ids

    def _words(self, words: pa.Array) -> pa.Array:
        """The ids of each word with a space in front."""
        stems = pc.replace_substring_regex(pc.ascii_lower(words) if self.folds_case else words, _TAIL, r"\1")
        left = pc.binary_length(words).to_numpy() - pc.binary_length(stems).to_numpy()  # bytes of ASCII, so characters too
        stems = stems.dictionary_encode()
        known = self.words.look_up(stems.dictionary.to_pylist(), self._new_words)
        cut = pa.array(left > 0)
        tails = pc.if_else(cut, pc.replace_substring_regex(words, f"^(?s:.*){_TAIL}", r"\2"), "").dictionary_encode()
        tail_ids = self._ids(tails.dictionary.to_pylist())
        return pc.binary_join_element_wise(*(pa.array(ids, pa.large_binary()).take(part.indices) for ids, part in (
            (known, stems), (tail_ids, tails))), pa.scalar(b"", pa.large_binary()))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a NULL text has none."""
        for i in range(0, len(texts), _TEXTS_AT_ONCE):
            yield from self._encode(pc.fill_null(texts.slice(i, _TEXTS_AT_ONCE), ""))

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        whole = pc.match_substring_regex(texts, SPACE_RUN).to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        bounds = np.asarray(cut.offsets)
        words = cut.flatten().dictionary_encode()
        # A text's first word has no space in front; all words after it keep theirs.
        codes, lead = words.indices.to_numpy(), bounds[:-1] - bounds[0]
        first = pc.take(words.dictionary, pa.array(codes[lead])).dictionary_encode()
        codes = codes.copy()
        codes[lead] = first.indices.to_numpy() + len(words.dictionary)
        ids = pa.concat_arrays([self._words(words.dictionary), pa.array(self._ids(first.dictionary.to_pylist()), pa.large_binary())])
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[:len(ids) + 1] // 4
        begins, sizes = ends[:-1], np.diff(ends)
        flat = np.frombuffer(data, np.uint32, ends[-1]) if ends[-1] else np.zeros(0, np.uint32)
        long_texts = iter(self._ids(pc.filter(texts, pa.array(whole)).to_pylist()))
        for k, (a, b) in enumerate(zip(lead, bounds[1:] - bounds[0])):
            if whole[k]:
                yield np.frombuffer(next(long_texts), np.uint32)
                continue
            used = codes[a:b]
            length = sizes[used]
            ends = np.cumsum(length)
            yield flat[np.repeat(begins[used] - ends + length, length) + np.arange(ends[-1])]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(path)


def tokenizer_file(name: str) -> str:
    """A file in the folder named by TOKENIZER_DIR, which must be at the same place on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
