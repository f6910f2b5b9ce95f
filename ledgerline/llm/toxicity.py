"""Toxicity scores from the nearest labelled examples."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import bound_batches, read_table, written

# Labelled rows that the index is built from, chosen by a hash of their id.
MAX_EXAMPLES = 20_000

# A term tells toxic from other texts if its likelihood ratio reaches this;
# chance gets there about once in ten million terms.
MIN_RATIO = 30.0

# Examples of one label are near copies if they share this much of their words.
COPY_SIMILARITY = 0.8

STEM_LETTERS = range(4, 9)

NEIGHBOURS = 15
BLOCK = 64
THRESHOLD = 0.7
EDGES = ".,;:!?\"'()[]{}*#$%&|<>-_"

# Words whose terms a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000


def terms_of(word: str) -> list[str]:
    """A word without outer punctuation, and its beginnings, which inflected forms share."""
    bare = word.strip(EDGES)
    return [bare, *(f"{bare[:n]}*" for n in STEM_LETTERS if len(bare) >= n)] if bare else []


class Vocabulary:
    """Turns texts into unit TF-IDF vectors over the telling terms."""

    def __init__(self, idf: dict[str, float]) -> None:
        self.numbers = {term: i for i, term in enumerate(sorted(idf))}
        self.idf = np.array([idf[t] for t in sorted(idf)])
        self.names = sorted(idf)
        self.known: dict[str, list[int]] = {}

    def vector(self, text: str | None) -> tuple[tuple[int, ...], np.ndarray]:
        """Term numbers in order, and their weights; both empty where no term occurs."""
        counts: Counter = Counter()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word, n in Counter((text or "").lower().split()).items():
            numbers = self.known.get(word)
            if numbers is None:
                numbers = self.known[word] = [self.numbers[t] for t in terms_of(word) if t in self.numbers]
            for i in numbers:
                counts[i] += n
        terms = tuple(sorted(counts))
        weights = np.array([1 + np.log(counts[i]) for i in terms]) * self.idf[list(terms)] if terms else np.empty(0)
        return terms, weights / np.linalg.norm(weights) if terms else weights


class BlockMaxIndex:
    """Inverted index over example vectors whose postings know the largest weight of each block.

    Examples with the same leading terms lie side by side, so that a search
    finds its best examples in few blocks and can skip the others.
    """

    def __init__(self, vectors: list[tuple[tuple[int, ...], np.ndarray]]) -> None:
        leading = [tuple(terms[i] for i in np.argsort(-weights, kind="stable")) for terms, weights in vectors]
        self.examples = np.array(sorted(range(len(vectors)), key=leading.__getitem__), dtype=int)
        self.blocks = -(-len(vectors) // BLOCK)
        postings: dict[int, list[tuple[int, float]]] = {}
        for place, example in enumerate(self.examples):
            for term, weight in zip(*vectors[example]):
                postings.setdefault(term, []).append((place, weight))
        self.postings = {}
        for term, entries in postings.items():
            at, weight = np.array([e for e, _ in entries]), np.array([w for _, w in entries])
            blocks, starts = np.unique(at // BLOCK, return_index=True)
            self.postings[term] = at, weight, blocks, np.append(starts, len(at)), np.maximum.reduceat(weight, starts)

    def nearest(self, terms: tuple[int, ...], weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine, exactly, best first; only those above 0.

        Blocks are scored in the order of what they can reach at most, until
        no block left can beat the ``k``-th best example.
        """
        bounds = np.zeros(self.blocks)
        held = [(self.postings[t], w) for t, w in zip(terms, weights) if t in self.postings]
        for (_, _, blocks, _, most), w in held:
            bounds[blocks] += w * most
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        best, scores = np.empty(0, int), np.empty(0)
        step = 4
        for start in range(0, len(order), step):
            if len(scores) == k and scores[-1] > bounds[order[start]] + 1e-12:
                break
            for block in order[start : start + step]:
                own = np.zeros(BLOCK)
                for (at, weight, blocks, starts, _), w in held:
                    i = np.searchsorted(blocks, block)
                    if i < len(blocks) and blocks[i] == block:
                        part = slice(starts[i], starts[i + 1])
                        own[at[part] - block * BLOCK] += w * weight[part]
                some = np.flatnonzero(own)
                best, scores = np.append(best, self.examples[some + block * BLOCK]), np.append(scores, own[some])
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
        return best, scores


def vote(labels: np.ndarray, scores: np.ndarray) -> float:
    """Share of toxic labels among the neighbours, each counted by its closeness; 0 without neighbours."""
    weights = 1 / (1.1 - np.minimum(scores, 1.0))
    return float((weights * labels).sum() / weights.sum()) if len(labels) else 0.0


def calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A rising step curve from votes to the share of toxic examples (isotonic regression)."""
    table = pd.DataFrame({"vote": votes, "label": labels}).groupby("vote")["label"].agg(["sum", "count"])
    pools: list[list[float]] = []
    for at, (toxic, count) in zip(table.index, table.to_numpy(float)):
        pools.append([at, toxic, count])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, toxic, count = pools.pop()
            pools[-1][1] += toxic
            pools[-1][2] += count
    return np.array([p[0] for p in pools]), np.array([(p[1] + 0.1) / (p[2] + 0.2) for p in pools])


class ToxicityModel:
    """Labelled examples, their index and the calibration of votes."""

    def __init__(self, vocabulary: Vocabulary, ids: list, texts: list[str], labels: list[int]) -> None:
        self.vocabulary, self.ids, self.labels = vocabulary, ids, np.array(labels, dtype=float)
        vectors = [vocabulary.vector(text) for text in texts]
        self.index = BlockMaxIndex(vectors)
        # Votes on examples come from the half that does not hold them.
        votes = np.zeros(len(ids))
        for half in (0, 1):
            other = BlockMaxIndex(vectors[1 - half :: 2])
            for i in range(half, len(ids), 2):
                near, scores = other.nearest(*vectors[i])
                votes[i] = vote(self.labels[1 - half :: 2][near], scores)
        self.votes, self.shares = calibration(votes, self.labels) if len(ids) else (np.zeros(1), np.zeros(1))
        self.scored: dict = {}

    def score(self, text: str | None) -> tuple[float, list, list[str]]:
        """Probability of being toxic, the ids of the three nearest examples, and the telling terms found."""
        terms, weights = self.vocabulary.vector(text)
        key = terms, weights.round(6).tobytes()
        if key not in self.scored:
            if len(self.scored) > REMEMBERED_WORDS:
                self.scored.clear()
            near, scores = self.index.nearest(terms, weights)
            step = max(0, int(np.searchsorted(self.votes, vote(self.labels[near], scores), side="right")) - 1)
            self.scored[key] = float(self.shares[step]), [self.ids[i] for i in near[:3]], [self.vocabulary.names[t] for t in terms]
        return self.scored[key]


def telling_terms(examples: DataFrame) -> Vocabulary:
    """Terms found mostly in toxic examples, and far more often than chance allows, with their IDF."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[toxic].update({t for word in set((text or "").lower().split()) for t in terms_of(word)})
            yield pd.DataFrame([(term, toxic, n) for toxic, c in counts.items() for term, n in c.items()], columns=["term", "toxic", "n"])

    rows, toxic_rows = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = min(max(toxic_rows / max(1, rows), 1e-9), 1 - 1e-9)
    sums = examples.select("text", "toxic").mapInPandas(run, "term string, toxic int, n bigint").groupBy("term")
    sums = sums.agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("hits"), F.sum("n").alias("n"))
    rate = F.col("hits") / F.col("n")
    surprise = lambda part, base: F.when(part > 0, part * F.log(part / base)).otherwise(0.0)
    ratio = 2 * F.col("n") * (surprise(rate, share) + surprise(1 - rate, 1 - share))
    chosen = sums.where((rate >= 0.5) & (rate > share) & (ratio >= MIN_RATIO)).collect()
    return Vocabulary({r.term: float(np.log((1 + rows) / (1 + r.n)) + 1) for r in chosen})


def without_copies(examples: pd.DataFrame) -> pd.DataFrame:
    """Drop examples whose words are nearly those of one with a smaller id."""
    kept: list[set[str]] = []
    seen: set[frozenset[str]] = set()
    stays = []
    for text in examples.sort_values(["doc_id", "text"])["text"]:
        words = frozenset(text.lower().split())
        new = words not in seen and all(len(words & k) < COPY_SIMILARITY * len(words | k) for k in kept)
        seen.add(words)
        stays.append(new)
        if new:
            kept.append(words)
    return examples.sort_values(["doc_id", "text"])[stays]


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Build a model from at most ``max_examples`` rows of ``labels`` (``doc_id, toxic``) and their texts.

    Of near copies with the same label one becomes an example; otherwise the
    words of a text that was copied often would pass for telling terms. Texts
    are compared if they share their three smallest word hashes.
    """
    drawn = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    hashes = F.transform(F.array_distinct(F.split(F.lower("text"), r"\s+")), lambda word: F.xxhash64(word))
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    signed = texts.withColumn("signature", F.slice(F.array_sort(hashes), 1, 3))
    groups = signed.groupBy("signature", "toxic").applyInPandas(lambda rows: without_copies(rows[["doc_id", "text", "toxic"]]), texts.select("doc_id", "text", "toxic").schema)
    examples = written(groups, "toxicity-examples")
    vocabulary = telling_terms(examples)
    telling = vocabulary.names

    # The driver needs only the words that have a telling term.
    @F.pandas_udf("string")
    def condensed(texts: pd.Series) -> pd.Series:
        wanted = set(telling)
        return texts.map(lambda text: " ".join(w for w in (text or "").lower().split() if not wanted.isdisjoint(terms_of(w))))

    # Votes are calibrated between alternate examples, so their order must not depend on how ids were given.
    rows = examples.select("doc_id", condensed("text").alias("text"), "toxic", F.xxhash64("doc_id").alias("place")).toPandas().sort_values(["place", "text"])
    return ToxicityModel(vocabulary, rows["doc_id"].tolist(), rows["text"].tolist(), rows["toxic"].tolist())


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, nearest, terms)`` for every row of ``docs``.

    ``score`` is the calibrated probability that the text is toxic; ``nearest``
    are the closest examples and ``terms`` the telling terms in the text.
    Null and empty texts, and texts without such terms, get the share of toxic
    examples among texts without them. Repeated rows are scored alike; other
    columns are ignored; an empty table gives an empty table.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [shared.value.score(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [r[0] for r in rows], "nearest": [r[1] for r in rows], "terms": [r[2] for r in rows]})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {ids}, score double, nearest array<{ids}>, terms array<string>")


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and evidence of every document, learnt from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    scores = toxicity_scores(docs, model)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "nearest", "terms")
