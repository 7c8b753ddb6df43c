"""Language of documents whose words may switch between languages.

A conditional random field labels every word; a document takes the language of
most of its words. The field learns from documents of one known language and
from word sequences that change from one language to another on the way."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Workspace
from ..sources.tables import read_table
from . import crf
from .held_out import held_out, sampled_by

# Documents to learn from, shared out equally among the languages, and the number up
# to which each language gives documents however many languages there are.
MOST_DOCS, LANGUAGE_DOCS = 2_500, 50
# Word sequences taken of each document, and words of a sequence.
DOC_SEQUENCES, SEQUENCE_WORDS = 2, 32
# Words per language in the lexicon. Scores (words times languages) that a task
# remembers, and that it works out at once; words that it remembers, which take more
# memory than their scores if there are few languages.
LEXICON_WORDS, CACHED_SCORES, BATCH_SCORES, CACHED_WORDS = 300, 4_000_000, 800_000, 150_000
# A word, or a piece of a longer run of characters: some scripts put no spaces between words.
WORD = re.compile(r"\S{1,20}")


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, int]


def words_of(text: str) -> list[str]:
    """All words of a text that have a letter, in lower case; long ones in pieces."""
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def cut(words: list[str], length: int = SEQUENCE_WORDS) -> list[list[str]]:
    return [words[i:i + length] for i in range(0, len(words), length)]


def some_of(parts: list[list[str]], text: str) -> list[list[str]]:
    """DOC_SEQUENCES of a text's word sequences, or all if there are fewer; each
    is as likely as any other, and the same text always gives the same ones."""
    by_chance = np.random.default_rng(crc32(text.encode("utf-8", "replace"))).permutation(len(parts))
    return [parts[i] for i in sorted(by_chance[:DOC_SEQUENCES])]


def word_sequences(docs: DataFrame) -> pd.DataFrame:
    """lang, line: a few word sequences from all over each document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for lang, text in zip(pdf["lang"], pdf["text"]):
                rows += [(lang, " ".join(ws)) for ws in some_of(cut(words_of(text)), text)]
            yield pd.DataFrame(rows, columns=["lang", "line"])

    return docs.select("lang", "text").mapInPandas(run, "lang string, line string").toPandas()


def learn(docs: DataFrame) -> LanguageModel | None:
    """A model of every language in `docs` (doc_id, text, lang) that has a
    document with a letter; None if there is none. About MOST_DOCS documents are
    used, or up to LANGUAGE_DOCS of each language if that is more."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    found = word_sequences(sampled_by(usable, "lang", MOST_DOCS, LANGUAGE_DOCS))
    if not len(found):
        return None
    found = found.sort_values(["lang", "line"], ignore_index=True)
    languages = sorted(found["lang"].unique())
    lines = [(line.split(), languages.index(lang)) for lang, line in zip(found["lang"], found["line"])]
    counts: dict[int, Counter] = defaultdict(Counter)
    for words, label in lines:
        counts[label].update(set(words))
    lexicon = {w: k for k in counts for w, n in counts[k].most_common(LEXICON_WORDS)
               if n > 2 * sum(counts[j][w] for j in counts if j != k)}
    order = np.random.default_rng(5).permutation(len(lines))
    sequences = [(ws, [k] * len(ws)) for ws, k in lines]
    for i, j in zip(order[::4], order[1::4]):  # code-switched: the first half of one, the second of another
        (a, x), (b, y) = lines[i], lines[j]
        a, b = a[:(len(a) + 1) // 2], b[len(b) // 2:]
        sequences.append((a + b, [x] * len(a) + [y] * len(b)))
    weights, transitions = crf.fit(sequences, len(languages), lexicon)
    return LanguageModel(languages, weights.astype(np.float32), transitions, lexicon)


class WordLabels:
    """Sums, per document, the label probabilities of its words."""

    def __init__(self, model: LanguageModel):
        self.model, self.at, self.scores = model, {}, np.zeros((0, len(model.languages)), np.float32)

    def ids(self, words: list[list[str]]) -> np.ndarray:
        if self.scores.size > CACHED_SCORES or len(self.at) > CACHED_WORDS:
            self.at, self.scores = {}, self.scores[:0]
        new = list(set().union(*words).difference(self.at))
        self.at.update(zip(new, range(len(self.at), len(self.at) + len(new))))
        self.scores = np.concatenate([self.scores, crf.word_scores(new, self.model.weights, self.model.lexicon)])
        return np.array([i for ws in words for i in map(self.at.__getitem__, ws)], np.int64)

    def shares(self, words: list[list[str]]) -> np.ndarray:
        """(documents, languages): the share of each language in a document's words."""
        n = np.array([len(ws) for ws in words])
        out = np.zeros((len(words), len(self.model.languages)))
        if not n.sum():
            return out
        ids = self.ids(words)
        doc = np.repeat(np.arange(len(words)), n)
        place = np.arange(len(ids)) - np.repeat(np.cumsum(n) - n, n)
        row = np.cumsum((place % SEQUENCE_WORDS) == 0) - 1  # a document's words fill rows of their own
        scores = np.zeros((row[-1] + 1, SEQUENCE_WORDS, out.shape[1]))
        real = np.zeros(scores.shape[:2], bool)
        scores[row, place % SEQUENCE_WORDS], real[row, place % SEQUENCE_WORDS] = self.scores[ids], True
        p, _, _ = crf.marginals(scores, real, self.model.transitions)
        owner = doc[(place % SEQUENCE_WORDS) == 0]
        np.add.at(out, owner, p.sum(1))
        return out / np.maximum(n, 1)[:, None]


def labelled(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """`docs` with lang_pred and score, the share of the text's words in that
    language. Whole texts are read; words without a letter have no say. A text
    that is NULL or has no letter is `und` with score 0, as is every text
    without a model. Repeated rows are judged alike, and an empty table stays empty.
    All columns of `docs` stay as they are; it must have a column `text` (a field of
    a struct will do), and none called lang_pred or score."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = WordLabels(model) if model else None
        most = BATCH_SCORES // len(model.languages) if model else 0
        for texts in batches:
            label, score = np.full(len(texts), "und", object), np.zeros(len(texts))
            held, size, first = [], 0, 0
            for i, text in enumerate(texts):
                held.append(words_of(text.as_py() or ""))
                size += len(held[-1])
                if tagger and (size > most or i == len(texts) - 1):
                    share = tagger.shares(held)
                    some = share.sum(1) > 0
                    label[first:i + 1][some] = np.array(model.languages, object)[share.argmax(1)][some]
                    score[first:i + 1] = np.minimum(share.max(1), 1.0)
                    held, size, first = [], 0, i + 1
            yield pa.StructArray.from_arrays([pa.array(label, pa.string()), pa.array(score)], ["lang_pred", "score"])

    tag = F.arrow_udf(run, "lang_pred string, score double")
    return docs.withColumn("tagged", tag(text)).select(*docs.columns, "tagged.lang_pred", "tagged.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the rows that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn(docs.where(~held_out()))
    return labelled(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
