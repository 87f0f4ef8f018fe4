"""Toxicity scores from how well two zstandard dictionaries compress a text's windows.

One dictionary is trained on windows that toxic texts use far more often, the other on windows of
ordinary text.  A window is a word between spaces.  How short each dictionary makes it sorts the
window into a cell; labelled texts show how much more often toxic texts fill each cell.  A text's
score is calibrated from the cells of all its windows.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from math import exp, log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tessera.llm.frames import add_columns, stored, utf8
from tessera.llm.licences import licence_words

LEVEL = 6
#: A window is compressed with a few repeats: alone it would be too short for any compression.
REPEATS = 4
REMEMBERED = 1_000_000
#: Windows a text is credited with from the start, which steadies the rates of short texts.
PRIOR_WINDOWS = 20
Cell = tuple[int, int, int]


def dictionary(windows: dict[bytes, int], size: int) -> bytes:
    """A dictionary trained on windows, each as often as given."""
    drawn = [w for w, times in sorted(windows.items()) for _ in range(times)]
    np.random.default_rng(3).shuffle(drawn)
    samples = [b" " + b"  ".join(drawn[i : i + 8]) + b" " for i in range(0, len(drawn), 8)]
    try:
        return zstandard.train_dictionary(size, samples, k=16, d=6, level=3).as_bytes()
    except zstandard.ZstdError:  # too few windows to choose from: all of them make the dictionary
        return b" " + b"  ".join(sorted(windows)) + b" "


@dataclass
class CompressionScorer:
    """Both dictionaries, the weight of each cell and the two numbers that calibrate a score."""

    toxic: bytes
    ordinary: bytes
    weights: dict[Cell, float] = field(default_factory=dict)
    slope: float = 1.0
    shift: float = 0.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_tools", "_cells")}

    def _compressors(self) -> tuple[zstandard.ZstdCompressor, ...]:
        if not hasattr(self, "_tools"):
            data = [zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in (self.toxic, self.ordinary)]
            for d in data:
                d.precompute_compress(level=LEVEL)
            self._tools = tuple(zstandard.ZstdCompressor(LEVEL, dict_data=d, write_content_size=False) for d in data)
            self._cells: dict[bytes, Cell] = {}
        return self._tools

    def cell(self, word: bytes) -> Cell:
        """(word length, compressed length with the toxic dictionary, what the ordinary one needs more)."""
        toxic, ordinary = self._compressors()
        window = (b" " + word + b" ") * REPEATS
        short = len(toxic.compress(window))
        found = (min(len(word), 24), min(short, 48), max(-8, min(8, len(ordinary.compress(window)) - short)))
        if len(self._cells) < REMEMBERED:
            self._cells[word] = found
        return found

    def cells(self, text: bytes) -> Counter[Cell]:
        self._compressors()
        get, make = self._cells.get, self.cell
        return Counter([get(w) or make(w) for w in licence_words(text)])

    def evidence(self, cells: Counter[Cell]) -> float:
        """The log rate of windows in cells that toxic texts fill more often, weighted by how much."""
        total = sum(self.weights.get(c, 0.0) * n for c, n in cells.items())
        return log(total / (sum(cells.values()) + PRIOR_WINDOWS) + 1e-3)

    def score(self, text: bytes) -> float:
        return 1 / (1 + exp(-max(-60.0, min(60.0, self.slope * self.evidence(self.cells(text)) + self.shift))))


def calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through (value, label) pairs, by Newton steps."""
    x = np.stack([values, np.ones(len(values))], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (labels - p) - 1e-3 * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def labelled_sample(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample_rows: int = 12000
) -> DataFrame:
    """At most ``sample_rows`` random labelled texts, for :func:`fit_scorer`, written once.

    The labels are drawn before any text is read.  So few of them fit into every task, and the texts
    are picked where they lie instead of being shuffled.  Labels other than 0 and 1 are not drawn.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select(key, label)
    share = min(1.0, sample_rows / max(usable.count(), 1))
    drawn = usable.sample(share, seed=17).limit(sample_rows)
    return stored(docs.select(key, text).join(F.broadcast(drawn), key).select(text, label), "labelled-texts")


def fit_scorer(
    labelled: DataFrame, text: str = "text", label: str = "toxic",
    toxic_windows: int = 2000, ordinary_windows: int = 4000, least_texts: int = 3, least_ratio: float = 8.0,
) -> CompressionScorer:
    """Learn a scorer from a bounded number of texts with a 0/1 label, as :func:`labelled_sample` gives them.

    Their windows and cells are counted by Spark; what reaches the driver are the chosen windows, the
    cells' rates and one number for each text.  Without any toxic text, every score is close to 0.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(text, F.col(label).cast("int").alias("toxic"))

    def distinct_words(batches):
        for batch in batches:
            lists = [sorted(set(licence_words(t))) for t in utf8(batch.column(0))]
            owners = np.repeat(np.arange(len(lists)), [len(w) for w in lists])
            words = pa.array([w for own in lists for w in own], pa.binary())
            yield pa.RecordBatch.from_arrays([words, batch.column(1).take(pa.array(owners))], names=["word", "toxic"])

    sizes = dict(rows.groupBy("toxic").count().collect())
    toxic_rows, other_rows = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    words = rows.mapInArrow(distinct_words, "word binary, toxic int").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    telling = F.col("bad") / toxic_rows > least_ratio * (F.col("good") + 1) / other_rows
    bad = words.where(F.col("bad") >= least_texts).where(telling).orderBy(F.desc("bad"), "word").limit(toxic_windows).collect()
    good = words.where(F.col("good") / other_rows >= 0.8 * F.col("bad") / toxic_rows)
    good = good.orderBy(F.desc("good"), "word").limit(ordinary_windows).collect()
    bad_windows = {bytes(r["word"]): r["bad"] for r in bad} or {b"-": 1}
    good_windows = {bytes(r["word"]): min(r["good"], 40) for r in good} or {b"-": 1}
    size = sum(len(w) + 2 for w in bad_windows)
    scorer = CompressionScorer(dictionary(bad_windows, max(1024, size)), dictionary(good_windows, 16384))

    def cell_rates(batches):
        for batch in batches:
            found = []
            for data, toxic in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                cells = scorer.cells(data)
                share = 1 / (sum(cells.values()) + PRIOR_WINDOWS)
                found += [(*cell, toxic, min(n, 5) * share) for cell, n in cells.items()]
            kinds = [pa.int32()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], kind) for i, kind in enumerate(kinds)], names=["a", "b", "c", "toxic", "rate"])

    rates = rows.mapInArrow(cell_rates, "a int, b int, c int, toxic int, rate double").groupBy("a", "b", "c").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("rate")).otherwise(0.0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("rate")).otherwise(0.0)).alias("good"),
    ).collect()
    for a, b, c, bad_rate, good_rate in rates:
        weight = log((bad_rate / toxic_rows + 1e-4) / (good_rate / other_rows + 1e-4))
        if weight > 1:
            scorer.weights[a, b, c] = weight

    def evidence(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([scorer.evidence(scorer.cells(t)) for t in utf8(batch.column(0))], pa.float64())]

    pairs = add_columns(rows, [StructField("evidence", DoubleType())], evidence, drop=(text,)).toArrow()
    if len(pairs):
        scorer.slope, scorer.shift = calibrate(pairs.column("evidence").to_numpy(), pairs.column("toxic").to_numpy())
    else:
        scorer.shift = -6.0
    return scorer


def score_toxicity(docs: DataFrame, scorer: CompressionScorer, text: str = "text") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1: the calibrated chance that a text is toxic.

    Only the text counts, all of it.  Null and empty texts get the score of a text without evidence.
    Repeated rows get equal scores; an input column named ``score`` is replaced.
    """
    column = docs.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([scorer.score(t) for t in utf8(batch.column(column))], pa.float64())]

    return add_columns(docs, [StructField("score", DoubleType())], compute)
