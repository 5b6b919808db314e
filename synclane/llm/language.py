"""Language identification by how likely each language writes a text's words.

Every language has a probability for each piece of a fixed public vocabulary.  A word can be cut into pieces in
many ways; its probability is the sum over all of them, found by a forward pass.  The probabilities start from
equal ones and are fitted by counting pieces over all cuts, each as likely as it is (expectation maximisation).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from synclane.llm.encoding import tokenizer_file
from synclane.llm.samples import fold
from synclane.llm.tables import read_table

#: Piece probabilities are fitted on this many documents of each language at most.
SAMPLE_PER_LANGUAGE = 300
ROUNDS = 3
#: Longer words are learned in parts of this many characters.  They are scored whole: the forward pass goes on from part to
#: part, and its sums are rescaled in between.
LONGEST_WORD = 24
#: The share of probability for characters and pieces not seen in a language.
UNSEEN = 1e-6
UNKNOWN = "und"
_WORD_START = "▁"
_TEXTS_AT_ONCE, _WORDS_AT_ONCE, _REMEMBERED_WORDS = 2_000, 20_000, 400_000


def vocabulary(path: str) -> dict[str, int]:
    """The pieces of a sentencepiece model, numbered from 1; 0 stands for a character without a piece."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return {p: i for i, p in enumerate(pieces, 1)}


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """For each word its text's number and its own, and the words: runs of letters in lower case."""
    cut = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}]+")
    words = cut.flatten().dictionary_encode()
    return np.repeat(np.arange(len(texts)), np.diff(np.asarray(cut.offsets))), words.indices.to_numpy(), words.dictionary.to_pylist()


def has_letter(word: str) -> bool:
    """Whether a word is more than marks, such as those that some emoji end with."""
    return any(c.isalpha() for c in word)


def stretches(word: str) -> list[str]:
    """The word in parts of LONGEST_WORD characters; an empty word is one part."""
    return [word[a:a + LONGEST_WORD] for a in range(0, max(1, len(word)), LONGEST_WORD)]


@dataclass
class Model:
    pieces: dict[str, int]
    languages: list[str]
    probability: np.ndarray  # piece by language
    known: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.reach = max(map(len, self.pieces), default=1)

    def cuts(self, words: list[str], done: int = 0) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray]:
        """For each end and start of a piece the words that have one there and the pieces; and the words' lengths.

        Pieces that end in the first ``done`` characters are left out.
        """
        found = defaultdict(lambda: ([], []))
        sizes = np.zeros(len(words), np.int64)
        for k, word in enumerate(words):
            sizes[k] = len(word)
            for end in range(done + 1, len(word) + 1):
                for start in range(max(0, end - self.reach), end):
                    piece = self.pieces.get(word[start:end])
                    if piece is None and end - start == 1:
                        piece = 0
                    if piece is not None:
                        at, which = found[end, start]
                        at.append(k)
                        which.append(piece)
        return [(end, start, np.array(at), np.array(which)) for (end, start), (at, which) in sorted(found.items())], sizes

    def forward(self, cuts: list, n: int, longest: int, before: np.ndarray | None = None) -> np.ndarray:
        """Probability of the first characters of each word, by their number and by language.  ``before`` holds those
        already known, from the first character on."""
        sums = np.zeros((longest + 1, n, len(self.languages)))
        if before is None:
            sums[0] = 1
        else:
            sums[1:len(before) + 1] = before
        for end, start, at, which in cuts:
            sums[end, at] += sums[start, at] * self.probability[which]
        return sums

    def _sum_all_cuts(self, words: list[str]) -> np.ndarray:
        """log P(word) by language, over all ways to cut each word into pieces."""
        logs = np.zeros((len(words), len(self.languages)))
        sizes = np.array([len(w) for w in words])
        short = np.flatnonzero(sizes <= LONGEST_WORD + 1)
        if len(short):
            cuts, ends = self.cuts([words[k] for k in short])
            logs[short] = np.log(self.forward(cuts, len(short), ends.max())[ends, np.arange(len(short))])
        # Of the part before, a long word needs the last characters that a piece can reach back to.
        rest = np.flatnonzero(sizes > LONGEST_WORD + 1)
        before = np.zeros((self.reach, len(rest), len(self.languages)))
        before[-1:] = 1
        start = 0
        while len(rest):
            parts = [" " * max(0, self.reach - start) + words[k][max(0, start - self.reach):start + LONGEST_WORD] for k in rest]
            cuts, ends = self.cuts(parts, self.reach)
            sums = self.forward(cuts, len(rest), ends.max(), before)
            last = sums[ends, np.arange(len(rest))]
            logs[rest] += np.log(last)
            start += LONGEST_WORD
            more = sizes[rest] > start
            before = (sums[-self.reach:] / last)[:, more]
            rest = rest[more]
        return logs.astype(np.float32)

    def log_likelihood(self, words: list[str]) -> np.ndarray:
        """log P(word) by language."""
        new = [w for w in words if w not in self.known]
        fresh = {}
        for i in range(0, len(new), _WORDS_AT_ONCE):
            some = new[i:i + _WORDS_AT_ONCE]
            fresh.update(zip(some, self._sum_all_cuts([_WORD_START + w for w in some])))
        found = np.array([fresh[w] if w in fresh else self.known[w] for w in words]).reshape(len(words), len(self.languages))
        for word in new[:max(0, _REMEMBERED_WORDS - len(self.known))]:
            self.known[word] = fresh[word]
        return found

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; UNKNOWN and 0 for a text without letters."""
        names, scores = [], []
        for i in range(0, len(texts), _TEXTS_AT_ONCE):
            part = texts.slice(i, _TEXTS_AT_ONCE)
            of, word, words = words_of(part)
            logs = self.log_likelihood(words)
            worded = np.array([has_letter(w) for w in words], bool)
            logs[~worded] = 0
            total = np.stack([np.bincount(of, weights=column[word], minlength=len(part)) for column in logs.T], axis=1)
            letters = np.bincount(of, weights=worded[word], minlength=len(part)) > 0
            share = np.exp(total - total.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            names += [self.languages[k] if some else UNKNOWN for k, some in zip(share.argmax(axis=1), letters)]
            scores.append(np.where(letters, share.max(axis=1), 0.0))
        return names, np.concatenate(scores) if scores else np.empty(0)


def fit(counts: dict[str, dict[str, int]], pieces: dict[str, int]) -> Model:
    """Fit piece probabilities on how often each language has each word."""
    languages = sorted(counts)
    words = sorted({part for of in counts.values() for w in of if has_letter(w) for part in stretches(w)})
    number = {w: k for k, w in enumerate(words)}
    often = np.zeros((len(words), len(languages)))
    for k, language in enumerate(languages):
        for word, n in counts[language].items():
            if has_letter(word):
                for part in stretches(word):
                    often[number[part], k] += n
    model = Model(pieces, languages, np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1)))
    for _ in range(ROUNDS):
        expected = np.zeros_like(model.probability)
        for i in range(0, len(words), _WORDS_AT_ONCE):
            some = words[i:i + _WORDS_AT_ONCE]
            cuts, sizes = model.cuts([_WORD_START + w for w in some])
            ahead = model.forward(cuts, len(some), sizes.max())
            back = np.zeros_like(ahead)
            back[sizes, np.arange(len(some))] = often[i:i + len(some)] / ahead[sizes, np.arange(len(some))]
            for end, start, at, which in sorted(cuts, key=lambda c: -c[0]):
                through = model.probability[which] * back[end, at]
                np.add.at(expected, which, ahead[start, at] * through)
                back[start, at] += through
        model.probability = (1 - UNSEEN) * expected / np.maximum(expected.sum(axis=0), 1e-300) + UNSEEN / len(expected)
    return model


def train(docs: DataFrame, pieces: dict[str, int], doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> Model | None:
    """Fit on the documents with a language, of each those whose ids have the smallest hashes; None without any."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & F.col(doc_id).isNotNull())
    first = Window.partitionBy(lang).orderBy(F.xxhash64(doc_id), doc_id)
    chosen = known.select(doc_id, lang).withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE_PER_LANGUAGE)
    words = F.split(F.lower(text), r"[^\p{L}\p{M}]+")
    rows = (docs.select(doc_id, text).join(F.broadcast(chosen.select(doc_id, lang).distinct()), doc_id)
            .select(F.col(lang).alias("lang"), F.explode(words).alias("word")).groupBy("lang", "word").count().toPandas())
    counts = {language: dict(zip(of["word"], of["count"])) for language, of in rows.groupby("lang")}
    return fit(counts, pieces) if counts else None


def identify(docs: DataFrame, model: Model | None, text: str = "text"):
    """A column with the language (``lang``) of ``text`` and how probable it is among those learned (``score``)."""
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def languages(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            names, scores = shared.value.predict(part)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])
    return languages(F.col(text).cast("string"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned without the held-out fifth."""
    docs = read_table(spark, base_dir, "documents")
    model = train(docs.where(fold("doc_id", 5) != 0), vocabulary(tokenizer_file("piece_bpe_32k.model")))
    found = docs.select("doc_id", identify(docs, model).alias("found"))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
