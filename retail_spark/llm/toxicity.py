"""Toxicity scores that see through disguised spelling.

Writers hide insults as ``1d10t``, ``l o s e r`` or ``scuuuum``. A noisy-channel
decoder restores them: every suspicious string opens a lattice of the letters
each sign may stand for and of shorter repetitions, and the Viterbi path under a
letter trigram model is the restored word. In strings written letter by letter the
lattice also ends and starts words, which known words guide. A logistic regression then scores the
restored text by the words and word beginnings in it that mark toxic documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.llm import textblocks as tb
from retail_spark.llm.bitmaps import is_marked, marked
from retail_spark.session import checkpointed

#: Letters that a sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e",
}
SLOTS = 1 << 18
VOCABULARY_PARTS = 1 << 20
"""The decoder knows words that make up at least this part of all, so at most as many."""
ID_BITS = 1 << 26
PREFIX_BYTES = (4, 5, 6)
LETTERS = tb.LETTER_OR_DIGIT.copy()
LETTERS[48:58] = 0

_SIGNS = re.escape("".join(STANDS_FOR))
_SPACED = rf"(?:[a-z{_SIGNS}][ ._*-]{{1,2}}){{3,}}[a-z{_SIGNS}](?![^\W_])"
_MIXED = rf"[a-z]*(?:[a-z][{_SIGNS}]+(?=[a-z])|[{_SIGNS}]+[a-z])[a-z{_SIGNS}]*"
_STRETCHED = r"[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*"
_DISGUISED = re.compile(rf"(?<![\w{_SIGNS}])(?:{_SPACED}|{_MIXED}|{_STRETCHED})")
_WORD = re.compile(r"(?<![^\W_])[a-z]{1,30}(?![^\W_])")
_SEPARATORS = " ._*-"
_REMEMBERED = 40
"""Longest string whose decoding is kept for the next time."""
SPELLED, SHORTENED = 3.0, 4.0
"""What a word that the corpus lacks, and a letter run cut short, cost in a spaced string."""


def _written(path: tuple | None) -> str:
    """The text of a path of (path before, letters)."""
    parts = []
    while path:
        path, letters = path
        parts.append(letters)
    return "".join(reversed(parts))


class Decoder:
    """Viterbi decoding of disguised words under letter trigrams and known words."""

    def __init__(self, counts: np.ndarray, words: dict[str, int] | None = None):
        """``counts[a, b, c]``: trigrams of letters a-z; 0 is a word's edge. ``words``: how often each occurs."""
        counts = counts + 0.05
        self.cost = -np.log(counts / counts.sum(axis=2, keepdims=True))
        total = sum((words or {}).values())
        self.words = {word: float(np.log(total / n)) for word, n in (words or {}).items()}
        self.beginnings = {word[:n] for word in self.words for n in range(1, len(word) + 1)}
        self.known: dict[str, str] = {}

    def word(self, noisy: str) -> str:
        if noisy in self.known:
            return self.known[noisy]
        spaced = any(c in _SEPARATORS for c in noisy)
        found = self._decode_spaced(noisy) if spaced else self._decode(noisy)
        if len(noisy) <= _REMEMBERED:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[noisy] = found
        return found

    def _decode(self, noisy: str) -> str:
        paths = {(0, 0): (0.0, None)}
        for sign, run in groupby(noisy):
            count = len(list(run))
            choices = STANDS_FOR.get(sign, sign)
            longer: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for letter in choices:
                code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                for repeat in {1, min(count, 2)}:
                    for (a, b), (cost, path) in paths.items():
                        for _ in range(repeat):
                            cost += self.cost[a, b, code]
                            a, b = b, code
                        if (a, b) not in longer or cost < longer[a, b][0]:
                            longer[a, b] = (cost, (path, letter * repeat))
            paths = longer
        return _written(min(((cost + self.cost[a, b, 0], path) for (a, b), (cost, path) in paths.items()), key=lambda x: x[0])[1])

    def _decode_spaced(self, noisy: str) -> str:
        """Restore the words of a string written letter by letter, and the breaks between them.

        A state is the beginning of a known word, or the last two letters of a spelled one.
        """
        start = {"": (0.0, None), (0, 0): (SPELLED, None)}
        paths = start
        for sign, run in groupby(c for c in noisy if c not in _SEPARATORS):
            count, after = len(list(run)), {}
            for done in range(1, count + 1):
                paths = self._step(paths, STANDS_FOR.get(sign, sign))
                if done == count or done <= 2:
                    for state, (cost, path) in paths.items():
                        cost += SHORTENED * (done < count)
                        if state not in after or cost < after[state][0]:
                            after[state] = (cost, path)
            paths = after
        return _written(self._ended(paths)[1]).strip()

    def _ended(self, paths: dict) -> tuple[float, tuple | None]:
        """The cheapest path whose last word ends here."""
        ends = ((cost + (self.words.get(state, np.inf) if isinstance(state, str) else self.cost[(*state, 0)]), path) for state, (cost, path) in paths.items())
        return min(ends, key=lambda x: x[0])

    def _step(self, paths: dict, letters: str) -> dict:
        """Add one letter to every path, in its last word or in a new one."""
        started = paths
        if "" not in paths:
            cost, path = self._ended(paths)
            started = {"": (cost, (path, " ")), (0, 0): (cost + SPELLED, (path, " "))}
        longer: dict = {}
        for letter in letters:
            code = ord(letter) - 96
            for states in (paths, started) if started is not paths else (paths,):
                for state, (cost, path) in states.items():
                    if isinstance(state, str):
                        state += letter
                        if state not in self.beginnings:
                            continue
                    else:
                        cost += self.cost[(*state, code)]
                        state = (state[1], code)
                    if state not in longer or cost < longer[state][0]:
                        longer[state] = (cost, (path, letter))
        return longer

    def text(self, text: str) -> str:
        """The text with its disguised words restored; others stay as they are."""
        return _DISGUISED.sub(lambda m: self.word(m[0]), text)


def plain_words(texts: list[str]) -> Counter[str]:
    """How often each word of letters a-z occurs undisguised."""
    counts = Counter()
    for text in texts:
        counts.update(_WORD.findall(_DISGUISED.sub(" ", text)))
    return counts


def letter_trigrams(texts: list[str]) -> np.ndarray:
    """How often letters a-z follow each other in words, edges counting as 0."""
    codes = np.zeros(256, np.int32)
    codes[97:123] = np.arange(1, 27)
    counts = np.zeros(27**3)
    for block in tb.blocks(pa.array(texts, pa.string())):
        data = np.concatenate([[0], codes[block.data]])
        data = data[np.concatenate([[True], (data[1:] > 0) | (data[:-1] > 0)])]
        edges = np.repeat(data, 1 + (data == 0))  # two edges between words
        counts += np.bincount(edges[:-2] * 729 + edges[1:-1] * 27 + edges[2:], minlength=27**3)
    return counts.reshape(27, 27, 27)


def word_slots(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """For each block of texts: first text, owners and slots of words and word starts."""
    for block in tb.blocks(pa.array(texts, pa.string())):
        table, sums = tb.words(block, LETTERS), block.prefix_hashes()
        owners, slots = [], []
        for n in (*PREFIX_BYTES, None):
            long = np.ones(len(table.starts), bool) if n is None else table.ends - table.starts >= n
            ends = table.ends if n is None else table.starts + n
            hashes = tb.span_hashes(sums, table.starts[long], ends[long])
            slots.append((tb.mix(hashes + np.uint64(n or 0)) % np.uint64(SLOTS)).astype(np.int64))
            owners.append(table.owners()[long])
        yield block.first, np.concatenate(owners), np.concatenate(slots), len(block)


def telling_slots(seen: np.ndarray, totals: np.ndarray, columns: int) -> np.ndarray:
    """The slots whose share of documents differs most between the labels.

    ``seen[label, slot]`` counts the documents with a slot, ``totals`` all documents of a label.
    """
    share = (seen + 0.5) / (totals[:, None] + 1)
    spread = np.sqrt((share * (1 - share) / (totals[:, None] + 1)).sum(axis=0))
    return np.argsort(-np.abs(share[1] - share[0]) / spread, kind="stable")[:columns]


@dataclass
class ToxicityModel:
    decoder: Decoder
    column: np.ndarray
    """For each slot, its column in ``weights``, or -1."""
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray, columns: int = 512) -> ToxicityModel:
        """Learn from a few lower-cased texts in memory and their labels, 0 or 1; ``fit_toxicity`` learns from tables."""
        decoder = Decoder(letter_trigrams(texts), {word: n for word, n in plain_words(texts).items() if n > 1})
        texts = [decoder.text(x) for x in texts]
        present = []
        seen = np.zeros((2, SLOTS))
        for first, owners, slots, _ in word_slots(texts):
            pairs = np.unique((owners + first) * SLOTS + slots)
            present.append(pairs)
            for label in (0, 1):
                seen[label] += np.bincount(pairs[labels[pairs // SLOTS] == label] % SLOTS, minlength=SLOTS)
        totals = np.bincount(labels, minlength=2)
        chosen = telling_slots(seen, totals, columns)
        column = np.full(SLOTS, -1, np.int16)
        column[chosen] = np.arange(columns)
        model = cls(decoder, column, np.zeros(columns), 0.0)
        pairs = np.concatenate([x[column[x % SLOTS] >= 0] for x in present])
        matrix = np.zeros((len(texts), columns), np.float32)
        matrix[pairs // SLOTS, column[pairs % SLOTS]] = 1
        balance = np.where(labels == 1, 0.5 / max(1, totals[1]), 0.5 / max(1, totals[0]))
        speed = np.zeros(columns + 1)
        for _ in range(400):  # accelerated gradient steps
            ahead = model.weights + 0.9 * speed[:-1], model.bias + 0.9 * speed[-1]
            error = (1 / (1 + np.exp(-(matrix @ ahead[0] + ahead[1]))) - labels) * balance
            slope = np.append(matrix.T @ error + 1e-5 * ahead[0], error.sum())
            speed = 0.9 * speed - 4 * slope
            model.weights = model.weights + speed[:-1]
            model.bias += speed[-1]
        return model

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probabilities, from 0 to 1, that lower-cased texts are toxic."""
        sums = np.full(len(texts), self.bias)
        for first, owners, slots, _ in word_slots([self.decoder.text(x) for x in texts]):
            columns = self.column[slots]
            pairs = np.unique((owners[columns >= 0] + first) * len(self.weights) + columns[columns >= 0])
            np.add.at(sums, pairs // len(self.weights), self.weights[pairs % len(self.weights)])
        return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


Batches = Iterator[pa.RecordBatch]


def _labelled(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``id`` and ``text`` with each ``label`` they have in ``known``."""
    kind = texts.schema["id"].dataType.simpleString()
    return _label_reader(texts, known)(lambda batches: batches, f"id {kind}, text string, label int")


def _label_reader(texts: DataFrame, known: DataFrame) -> Callable[[Callable[[Batches], Batches], str], DataFrame]:
    """Applies functions to the rows of ``id`` and ``text`` with each ``label`` they have in ``known``.

    Labels are attached in the same step that a function runs in, so a task needs one Python process, not two.
    Two bitmaps of hashed ids, one for each label, tell the label of most texts where
    they stand. A join of ids alone finds where the bitmaps mislead: ids without a
    label, or with several. Only texts in such slots are moved to be joined.
    """
    context = texts.sparkSession.sparkContext
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_BITS)).alias("slot")
    texts = texts.where("id is not null").select("*", slot)
    sent = [context.broadcast(marked(known.where(F.col("label") == x).select(slot), ID_BITS)) for x in (0, 1)]

    def guesses(slots: np.ndarray) -> list[np.ndarray]:
        return [is_marked(x.value, slots) for x in sent]

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean, toxic = guesses(batch["slot"].to_numpy())
            yield batch.filter(pa.array(clean | toxic))

    kind = texts.schema["id"].dataType.simpleString()
    once = known.groupBy("id").count().where("count = 1")
    misled = texts.select("id", "slot").mapInArrow(likely, f"id {kind}, slot long").join(once, "id", "left_anti")
    unsure = context.broadcast(marked(misled.select("slot"), ID_BITS))

    def split(sure: bool) -> Callable[[Batches], Batches]:
        def read(batches: Batches) -> Batches:
            for batch in batches:
                slots = batch["slot"].to_numpy()
                clean, toxic = guesses(slots)
                doubtful = (clean & toxic) | is_marked(unsure.value, slots)
                labels = pa.array(toxic.astype(np.int32))
                found = pa.record_batch([batch["id"], batch["text"], labels], ["id", "text", "label"])
                yield found.filter(pa.array((clean | toxic) & (doubtful != sure)))

        return read

    schema = f"id {kind}, text string, label int"
    joined = checkpointed(texts.mapInArrow(split(False), schema).drop("label").join(known, "id"))
    joined = joined.select("id", "text", "label")

    def apply(function: Callable[[Batches], Batches], schema: str) -> DataFrame:
        sure = texts.mapInArrow(lambda batches: function(split(True)(batches)), schema)
        return sure.union(joined.mapInArrow(function, schema))

    return apply


def _fit_decoder(read: Callable[[Callable[[Batches], Batches], str], DataFrame]) -> Decoder:
    """A decoder that knows the letters and words of all texts that ``read`` applies functions to."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, letters = Counter(), np.zeros(27**3)
            for part in tb.parts(batch):
                found = part["text"].to_pylist()
                words.update(plain_words(found))
                letters += letter_trigrams(found).reshape(-1)
            used = np.flatnonzero(letters)
            yield pa.record_batch([pa.array([*words], pa.string()), pa.nulls(len(words), pa.int32()), pa.array([*words.values()], pa.int64())], names)
            yield pa.record_batch([pa.nulls(len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(letters[used].astype(np.int64))], names)

    names = ["word", "letters", "n"]
    counts = read(count, "word string, letters int, n long").groupBy("word", "letters").agg(F.sum("n").alias("n"))
    counts = checkpointed(counts)
    total = counts.where("word is not null").agg(F.sum("n")).first()[0] or 0
    words = counts.where((F.col("n") > 1) & (F.col("n") * VOCABULARY_PARTS >= total)).where("word is not null").toArrow()
    letters, trigrams = counts.where("letters is not null").toArrow(), np.zeros(27**3)
    trigrams[letters["letters"].to_numpy()] = letters["n"].to_numpy()
    return Decoder(trigrams.reshape(27, 27, 27), dict(zip(words["word"].to_pylist(), words["n"].to_pylist())))


def fit_toxicity(documents: DataFrame, labels: DataFrame, document_id: str = "doc_id", text: str = "text", label: str = "toxic", columns: int = 512) -> ToxicityModel | None:
    """Learn from the whole texts of all documents that are labelled 0 or 1.

    Both labels weigh the same, however many documents have them. None if there
    are no documents of one label.
    """
    known = labels.select(F.col(document_id).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    known = known.withColumn("id", F.col("id").cast(documents.schema[document_id].dataType))
    texts = documents.select(F.col(document_id).alias("id"), F.lower(F.coalesce(text, F.lit(""))).alias("text"))
    labelled = _label_reader(texts, known)
    decoder = _fit_decoder(labelled)
    sent = documents.sparkSession.sparkContext.broadcast(decoder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in tb.parts(batch)):
            for first, owners, slots, size in word_slots([sent.value.text(x) for x in part["text"].to_pylist()]):
                pairs = np.unique(owners * SLOTS + slots)
                bounds = np.searchsorted(pairs, np.arange(size + 1) * SLOTS).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(bounds), pa.array((pairs % SLOTS).astype(np.int32)))
                yield pa.record_batch([part["label"][first : first + size], found], ["label", "slots"])

    present = checkpointed(labelled(read, "label int, slots array<int>"))
    totals = np.zeros(2)
    for row in present.groupBy("label").count().collect():
        totals[row["label"]] = row["count"]
    if not totals.all():
        return None
    # At most SLOTS rows, whatever the size of the corpus.
    counts = present.select("label", F.explode("slots").alias("slot")).groupBy("slot").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).toArrow()
    seen = np.zeros((2, SLOTS))
    seen[1, counts["slot"].to_numpy()] = counts["toxic"].to_numpy()
    seen[0, counts["slot"].to_numpy()] = counts["n"].to_numpy() - counts["toxic"].to_numpy()
    chosen = telling_slots(seen, totals, columns)

    weight = F.when(F.col("label") == 1, 0.5 / totals[1]).otherwise(0.5 / totals[0])
    rows = present.select("label", F.col("slots").cast("array<string>").alias("slots"), (weight * totals.sum()).alias("weight"))
    vectors = CountVectorizerModel.from_vocabulary([str(x) for x in chosen], "slots", "features").transform(rows)
    fitted = LogisticRegression(maxIter=50, regParam=1e-5, standardization=False, weightCol="weight").fit(vectors.select("label", "features", "weight"))
    column = np.full(SLOTS, -1, np.int16)
    column[chosen] = np.arange(len(chosen))
    return ToxicityModel(decoder, column, fitted.coefficients.toArray(), fitted.intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, to every row.

    A null text counts as empty. Without a model every score is 0. A column of
    the name ``score`` is replaced; all others are kept.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop(score)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(len(batch))
            if sent.value:
                texts = ([(x or "").lower() for x in part[text].to_pylist()] for part in tb.parts(batch))
                scores = np.concatenate([scores[:0], *map(sent.value.scores, texts)])
            yield pa.record_batch([*batch.columns, pa.array(scores)], [*batch.schema.names, score])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(read, f"{schema}, `{score}` double")
