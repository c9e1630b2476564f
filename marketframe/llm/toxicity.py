"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents are labelled, so words get their labels first: a word form, or the first letters
of one, that occurs nearly only in toxic documents marks its words there as toxic.  A few documents
are enough, so that words of a language with few toxic texts count too; the field's weights, which
rare words move less, and the document curve decide how much.  The field is trained on sentences of those words with two tags.  It sees a word as its
form and its first letters, so it also tags forms that no training document held.

Scoring runs forward and backward over every sentence.  The words' marginals add up to the
expected number of toxic words, which a logistic curve fitted on the training documents turns into
the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.shingles import run_hashes, runs, shingle_sets, text_bytes
from marketframe.llm.tables import load, text_chunks

# Bounds of the training sample: documents of each label, and bytes of a document that can enter it.
TOXIC_ROWS = 3000
CLEAN_ROWS = 6000
LONGEST_BYTES = 20_000
PREFIXES = (4, 5, 6)
LONGEST_SENTENCE = 64
TEXTS_AT_ONCE = 500
# Words take about 27 times the space of their text while it is scored.
BYTES_AT_ONCE = 1 << 20
TAGGED = 0.5
REJECTED = 0.7
STEPS = 80
# Evidence a feature may lack to rule out chance among all features (natural logarithm).  The training
# texts choose among these, each part of them scored by a field that has not seen it.
LENIENCES = (0, 2, 4)
PARTS = 2
_codes = np.arange(256)
IS_LETTER = (_codes >= 128) | ((_codes | 32) >= ord("a")) & ((_codes | 32) <= ord("z"))
IS_STOP = np.isin(_codes, list(b".!?\n"))


@dataclass
class Words:
    """The words of some texts: features (words x kinds), byte spans, text and sentence of each."""

    features: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray  # first word of each sentence
    lengths: np.ndarray  # words of each sentence


def read_words(texts: pa.Array) -> Words:
    """Cut texts into words of letters, and those into sentences of at most ``LONGEST_SENTENCE`` words."""
    raw, bounds = text_bytes(texts)
    starts, ends = runs(IS_LETTER[raw], bounds)
    kinds = [run_hashes(raw, starts, ends) ^ np.uint64(1)]
    kinds += [run_hashes(raw, starts, ends, n) + np.uint64(n) for n in PREFIXES]
    text = np.searchsorted(bounds, starts, side="right") - 1
    stops = np.cumsum(IS_STOP[raw], dtype=np.int64)[starts] if len(starts) else starts
    new = np.append(True, (text[1:] != text[:-1]) | (stops[1:] != stops[:-1]))[:len(starts)]
    begun = np.flatnonzero(new)
    place = np.arange(len(starts)) - np.repeat(begun, np.diff(np.append(begun, len(starts))))
    first = np.flatnonzero(place % LONGEST_SENTENCE == 0)
    return Words(np.stack(kinds, axis=1), starts, ends, text, first, np.diff(np.append(first, len(starts))))


def marginals(scores: np.ndarray, first: np.ndarray, lengths: np.ndarray, moves: np.ndarray,
              pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag for each word, by forward and backward passes over all sentences.

    ``scores`` are log odds of the words alone and ``moves[i, j]`` the log weight of tag j after i.
    With ``pairs``, also the expected number of each move.
    """
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    odds, move = np.exp(np.clip(scores, -30, 30)), np.exp(moves)
    ahead = np.empty(len(scores))  # probability of the toxic tag given the words so far
    back = np.ones((len(scores), 2))  # weight of the words that follow, for either tag
    longest = int(lengths.max(initial=0))
    for t in range(longest):
        at = first[:int(np.searchsorted(-lengths, -t))] + t  # sentences with more than t words
        toxic, clean = odds[at], np.ones(len(at))
        if t:
            p = ahead[at - 1]
            toxic, clean = toxic * ((1 - p) * move[0, 1] + p * move[1, 1]), (1 - p) * move[0, 0] + p * move[1, 0]
        ahead[at] = toxic / (toxic + clean)
    moved = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = first[:int(np.searchsorted(-lengths, -t))] + t
        clean, toxic = back[at, 0], back[at, 1] * odds[at]
        b0, b1 = move[0, 0] * clean + move[0, 1] * toxic, move[1, 0] * clean + move[1, 1] * toxic
        if pairs:
            p = ahead[at - 1]
            joint = np.stack([(1 - p) * move[0, 0] * clean, (1 - p) * move[0, 1] * toxic,
                              p * move[1, 0] * clean, p * move[1, 1] * toxic])
            moved += (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        back[at - 1, 0], back[at - 1, 1] = b0 / (b0 + b1), b1 / (b0 + b1)
    toxic, clean = ahead * back[:, 1], (1 - ahead) * back[:, 0]
    return toxic / (toxic + clean), moved


@dataclass
class Field:
    """A trained field: known features in ascending order with their weights, and the document curve."""

    known: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self) -> None:
        # A bit for each known feature's low bits rules out most words before the exact search.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known & np.uint64((1 << 20) - 1)] = True

    def places(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``features`` that hold known ones, and which those are."""
        flat = features.ravel()
        at = np.flatnonzero(self.maybe[flat & np.uint64((1 << 20) - 1)])
        which = np.minimum(np.searchsorted(self.known, flat[at]), len(self.known) - 1)
        same = self.known[which] == flat[at] if len(self.known) else np.zeros(0, bool)
        return at[same] // features.shape[1], which[same]

    def tag(self, words: Words) -> np.ndarray:
        """Probability that each word is toxic."""
        word, which = self.places(words.features)
        scores = self.bias + np.bincount(word, self.weights[which], len(words.text))
        return marginals(scores, words.first, words.lengths, self.moves)[0]

    def score(self, words: Words, chances: np.ndarray, texts: int) -> np.ndarray:
        """Score of each text from its words' chances."""
        return 1 / (1 + np.exp(-(self.slope * amount(words, chances, texts) + self.offset)))


def amount(words: Words, chances: np.ndarray, texts: int) -> np.ndarray:
    """Logarithm of the expected toxic words of each text, the many unlikely ones left out."""
    return np.log(0.01 + np.bincount(words.text, np.where(chances > 0.1, chances, 0), texts))


def indicators(texts: pa.Array, toxic: np.ndarray, lenience: float) -> np.ndarray:
    """Features found nearly only in toxic texts, and in enough of them that few are there by chance."""
    parts = []
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        words = read_words(texts.slice(start, TEXTS_AT_ONCE))
        order = np.lexsort((words.features.ravel(), text := np.repeat(words.text, words.features.shape[1])))
        name, text = words.features.ravel()[order], text[order]
        once = np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1]))[:len(name)]
        parts.append(_count(name[once], np.ones(int(once.sum())), toxic[start + text[once]]))
    names, count, hits = _count(*(np.concatenate(column) for column in zip(*parts)))
    share, base = hits / count, np.clip(toxic.mean(), 1e-6, 1 - 1e-6)
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = count * (np.nan_to_num(share * np.log(share / base)) + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - base))))
    return names[(share > 0.9) & (evidence > np.log(len(names) + 1) - lenience)]


def _count(names: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    names, at = np.unique(names, return_inverse=True)
    return names, np.bincount(at, texts), np.bincount(at, toxic)


def _different(texts: pa.Array) -> np.ndarray:
    """Which texts hold words and are no near copy of an earlier one."""
    seen: set[int] = set()
    keep = np.zeros(len(texts), bool)
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        for i, s in enumerate(shingle_sets(texts.slice(start, TEXTS_AT_ONCE)), start):
            # Four parts of the hash range: near copies agree on the smallest shingle of at least one.
            marks = {int(part[0]) for k in range(4) if len(part := s[(s & np.uint64(3)) == k])}
            keep[i] = bool(marks) and not marks & seen
            seen |= marks
    return keep


def train(texts: pa.Array, toxic: np.ndarray) -> Field:
    """Fit the field on labelled texts; near copies of an earlier text are left out."""
    keep = _different(texts)
    texts, toxic = texts.filter(pa.array(keep)), toxic[keep].astype(float)
    part = np.arange(len(texts)) % PARTS

    def loss(lenience: float) -> float:
        """Logarithmic loss over all parts, each scored by a field trained on the others."""
        total = 0.0
        for unseen in (part == k for k in range(PARTS)):
            field, wanted = _train(texts.filter(pa.array(~unseen)), toxic[~unseen], lenience), toxic[unseen]
            p = np.clip(_scores(field, texts.filter(pa.array(unseen))), 1e-6, 1 - 1e-6)
            total -= float(np.log(np.where(wanted > 0, p, 1 - p)).sum())
        return total

    return _train(texts, toxic, min(LENIENCES, key=loss) if toxic.sum() >= PARTS else LENIENCES[0])


def _scores(field: Field, texts: pa.Array) -> np.ndarray:
    scores = [np.empty(0)]
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        words = read_words(part := texts.slice(start, TEXTS_AT_ONCE))
        scores.append(field.score(words, field.tag(words), len(part)))
    return np.concatenate(scores)


def _train(texts: pa.Array, toxic: np.ndarray, lenience: float) -> Field:
    marks = indicators(texts, toxic, lenience) if len(texts) else np.empty(0, np.uint64)
    field = Field(marks, np.zeros(len(marks)), -8.0, np.zeros((2, 2)), 0.0, -4.0)
    if not len(marks):
        return field
    # All sentences with a marked word, and about three times as many of the others.
    random, offset = np.random.default_rng(0), 0
    word, which, tags, lengths = [], [], [], []
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        words = read_words(texts.slice(start, TEXTS_AT_ONCE))
        at, mark = field.places(words.features)
        sentence = np.repeat(np.arange(len(words.first)), words.lengths)
        chosen = np.zeros(len(words.first), bool)
        chosen[sentence[at]] = True
        chosen |= random.random(len(chosen)) < (3 * np.count_nonzero(chosen) + 50) / len(chosen)
        used = chosen[sentence]
        tag = np.zeros(len(used), bool)
        tag[at] = toxic[start + words.text[at]] > 0
        word.append((np.cumsum(used) - 1)[at] + offset)
        which.append(mark)
        tags.append(tag[used])
        lengths.append(words.lengths[chosen])
        offset += len(tags[-1])
    field.bias, field.weights, field.moves = _ascend(*map(np.concatenate, (word, which, tags, lengths)), len(marks))
    amounts = []
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        words = read_words(part := texts.slice(start, TEXTS_AT_ONCE))
        amounts.append(amount(words, field.tag(words), len(part)))
    field.slope, field.offset = _curve(np.concatenate(amounts), toxic)
    return field


def _ascend(word: np.ndarray, which: np.ndarray, tags: np.ndarray, lengths: np.ndarray,
            marks: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, feature weights and moves that make the tags likely; ``word`` has the feature ``which``."""
    first = np.cumsum(lengths) - lengths
    follows = np.ones(len(tags), bool)
    follows[first] = False
    after = np.flatnonzero(follows)
    moved = np.bincount(tags[after - 1] * 2 + tags[after], minlength=4)
    weights, speed = np.zeros(marks + 5), np.full(marks + 5, 1e-6)
    weights[0] = -8.0
    for _ in range(STEPS):  # each weight has its own step size
        scores = weights[0] + np.bincount(word, weights[5:][which], len(tags))
        chances, expected = marginals(scores, first, lengths, weights[1:5].reshape(2, 2), pairs=True)
        missing = tags - chances
        slope = np.concatenate([[missing.sum()], moved - expected.ravel(), np.bincount(which, missing[word], marks)])
        slope -= 0.1 * weights
        speed += slope ** 2
        weights += slope / np.sqrt(speed)
    return float(weights[0]), weights[5:], weights[1:5].reshape(2, 2)


def _curve(amounts: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly damped logistic fit, by Newton steps."""
    design, curve = np.stack([amounts, np.ones(len(amounts))], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        curve = curve + np.linalg.solve(hessian, design.T @ (toxic - p) - 0.05 * curve)
    return float(curve[0]), float(curve[1])


def fit(docs: DataFrame, labels: DataFrame, allowed: Column | None = None) -> Field:
    """Train on a bounded sample of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` covers.

    The sample holds different texts in the order of their hashes.  ``allowed`` restricts the
    labels that may be learned from.  Without any usable label, every text scores low.
    """
    usable = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    usable = (usable.filter(allowed) if allowed is not None else usable).select("doc_id", "toxic")
    short = F.octet_length("text") <= LONGEST_BYTES
    marks = docs.filter(short).select("doc_id", F.xxhash64("text").alias("mark"))
    texts = (marks.join(usable, "doc_id").groupBy("mark").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")))
    sample = None
    for toxic, rows in ((1, TOXIC_ROWS), (0, CLEAN_ROWS)):
        part = texts.filter(F.col("toxic") == toxic).orderBy("mark").limit(rows)
        sample = part if sample is None else sample.union(part)
    # At most TOXIC_ROWS + CLEAN_ROWS short rows, so both the broadcast and the texts are bounded.
    found = (docs.filter(short).join(F.broadcast(sample.select("doc_id", "toxic", "mark")), "doc_id")
             .select("mark", "text", "toxic").dropDuplicates(["mark"]).toArrow().sort_by("mark"))
    texts = pa.concat_arrays(found["text"].chunks) if found.num_rows else pa.array([], pa.string())
    return train(texts, found["toxic"].to_numpy())


def score_documents(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, ``score`` and toxic ``spans`` (start and end character) of every whole text.

    Null and empty texts have no words and get the lowest score.  Repeated rows are scored alike.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, limit=BYTES_AT_ONCE):
            texts = batch.column("text")
            words = read_words(texts)
            chances = shared.value.tag(words)
            raw, bounds = text_bytes(texts)
            spans: list[list[dict]] = [[] for _ in range(len(texts))]
            for i in np.flatnonzero(chances >= TAGGED):
                begin = bounds[words.text[i]]
                start = len(raw[begin:words.starts[i]].tobytes().decode())
                length = len(raw[words.starts[i]:words.ends[i]].tobytes().decode())
                spans[words.text[i]].append({"start": start, "end": start + length})
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": shared.value.score(words, chances, len(texts)),
                                   "spans": pa.array(spans, kind)})

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(score, "doc_id long, score double, spans array<struct<start:int,end:int>>")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure the scores on."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def fit_corpus(spark: SparkSession, data_dir: str) -> Field:
    """The field trained on the labelled documents that are not held out."""
    return fit(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"), ~held_out())


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document in the ``documents`` table, learned from the ``labels`` table."""
    scored = score_documents(load(spark, data_dir, "documents"), fit_corpus(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECTED).cast("int").alias("predicted"), "spans")
