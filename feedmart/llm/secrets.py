"""Finding secrets in texts: passwords, tokens and keys.

Patterns find secrets of known shapes.  Every other long string is a candidate that a small
convolutional network over characters judges by its own look and the text around it.  The network
learns from labelled findings, its scores are calibrated on findings that it did not learn from, and its
threshold is the highest that still finds a given share of the secrets among these.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.stored import stored

# Kinds in the order in which spans with one start are listed; the network's own come last.
BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "learned"]
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
BEFORE, AFTER = 24, 8  # characters around a candidate that the network sees

WIDTH, FILTERS = 5, 24  # characters under a filter, and number of filters
WINDOW = 96  # characters that are judged at once; longer strings have several windows
# Printable ASCII characters, each inside and around a candidate, and one symbol for all others.
SYMBOLS = 2 * 96
UNIT = 1 << 32  # weights are added up in whole parts of one
FINDINGS = "array<struct<kind:string,start:int,end:int,before:string,own:string,after:string>>"


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(place of the kind, start, end) of the secrets that patterns find, in code points."""
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    out += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return [(start, end, BASE_KINDS[kind]) for start, kind, end in sorted(out)]


def other_candidates(text: str, found: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """Long strings with a digit that touch none of the spans in `found`, which is sorted by start."""
    at, reach = 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(found) and found[at][0] < m.end():
            reach = max(reach, found[at][1])
            at += 1
        if reach <= m.start() and any(map(m[0].__contains__, "0123456789")):
            yield m.start(), m.end()


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, findings): pattern spans and candidates of every whole text, with the text around them."""
    names = ["kind", "start", "end", "before", "own", "after"]
    kind = pa.list_(pa.struct(list(zip(names, [pa.string(), pa.int32(), pa.int32(), *[pa.string()] * 3], strict=True))))

    def findings(text: str) -> list[dict]:
        known = pattern_spans(text)
        spans = [*known, *((start, end, None) for start, end in other_candidates(text, known))]
        return [dict(zip(names, (k, a, b, text[max(0, a - BEFORE):a], text[a:b], text[b:b + AFTER]), strict=True)) for a, b, k in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([findings(t.as_py() or "") for t in batch.column("text")], kind)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["doc_id", "findings"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, f"doc_id long, findings {FINDINGS}")


def encode_windows(findings: list[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of each window (row), and where each finding's windows start.  Findings are (before, own, after)."""
    rows, starts = [], []
    for before, own, after in findings:
        codes = np.frombuffer((before + own + after).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        codes = np.where((codes >= 32) & (codes < 127), codes - 31, 0)
        codes[len(before):len(before) + len(own)] += SYMBOLS // 2
        starts.append(len(rows))
        for at in range(0, max(1, len(codes) - WIDTH + 1), WINDOW - WIDTH + 1):
            part = codes[at:at + WINDOW]
            rows.append(np.pad(part, (0, WINDOW - len(part))))
    return np.array(rows, np.int64).reshape(-1, WINDOW), np.array(starts, np.int64)


@dataclass
class Network:
    """One layer of filters over characters, the strongest response of each, and a weighted sum of these."""

    filters: np.ndarray  # place under the filter, symbol, filter
    bias: np.ndarray
    weights: np.ndarray
    shift: float
    slope: float = 1.0      # calibration: probability = sigmoid(slope * score + offset)
    offset: float = 0.0
    threshold: float = 1.0  # least probability of a secret

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each window, and where it is."""
        steps = windows.shape[1] - WIDTH + 1
        sums = sum(self.filters[k][windows[:, k:k + steps]] for k in range(WIDTH))
        at = sums.argmax(axis=1)
        return np.take_along_axis(sums, at[:, None], 1)[:, 0] + self.bias, at

    def scores(self, findings: list[tuple[str, str, str]], step: int = 512) -> np.ndarray:
        """Uncalibrated scores; a finding of several windows has the strongest responses of all."""
        out = []
        for first in range(0, len(findings), step):
            windows, starts = encode_windows(findings[first:first + step])
            strongest = np.concatenate([self.responses(windows[i:i + step])[0] for i in range(0, len(windows), step)])
            out.append(np.maximum(np.maximum.reduceat(strongest, starts), 0) @ self.weights + self.shift)
        return np.concatenate(out) if out else np.zeros(0)

    def probabilities(self, findings: list[tuple[str, str, str]]) -> np.ndarray:
        return sigmoid(self.slope * self.scores(findings) + self.offset)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_network() -> Network:
    rng = np.random.default_rng(0)
    return Network(rng.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), 0.0)


def train_network(net: Network, findings: list[tuple[str, str, str]], labels: np.ndarray, share: float, passes: int, rate: float = 0.01, batch: int = 64) -> Network:
    """The network after some passes of Adam over labelled findings.

    Both labels weigh the same in total if `share` of all findings are secrets.  Every other finding is shown
    without the text around it, so that secrets are known by their own look too.
    """
    rng = np.random.default_rng(0)
    blind = [("", own, "") if i % 2 else (before, own, after) for i, (before, own, after) in enumerate(findings)]
    windows, starts = encode_windows(blind)
    windows = windows[starts]  # the first window of each finding is enough to learn from
    net = Network(net.filters.copy(), net.bias.copy(), net.weights.copy(), net.shift)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    values = [net.filters, net.bias, net.weights, np.array([net.shift])]
    means, squares, turn = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for first in range(0, len(order), batch):
            own, turn = order[first:first + batch], turn + 1
            strongest, at = net.responses(windows[own])
            active = np.maximum(strongest, 0)
            slope = (sigmoid(active @ net.weights + values[3][0]) - labels[own]) * importance[own] / len(own)
            back = slope[:, None] * net.weights * (strongest > 0)
            filters = np.zeros_like(net.filters)
            for k in range(WIDTH):
                np.add.at(filters[k], (np.take_along_axis(windows[own], at + k, 1), np.arange(FILTERS)), back)
            for value, mean, square, step in zip(values, means, squares, (filters, back.sum(axis=0), active.T @ slope, slope.sum(keepdims=True)), strict=True):
                mean += 0.1 * (step - mean)
                square += 0.001 * (step ** 2 - square)
                value -= rate * mean / (1 - 0.9 ** turn) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-8)
    net.shift = float(values[3][0])
    return net


def train_together(findings: DataFrame, parts: int, share: float, passes: int = 12) -> Network:
    """A network trained on all findings, which column `part` deals to tasks.

    In each pass every task improves the network on its own findings; the mean of the results starts the next pass.
    """
    net = new_network()
    for _ in range(1 if parts == 1 else passes):
        weights = findings.groupBy("part").applyInArrow(_improve(net, share, passes if parts == 1 else 1), "i int, value long")
        # whole numbers, as their sums don't depend on the order of the tasks
        sums = weights.groupBy("i").agg(F.sum("value").alias("value"), F.count("*").alias("n")).collect()
        mean = np.array([r.value / r.n / UNIT for r in sorted(sums, key=lambda r: r.i)])
        filters, bias, last, shift = np.split(mean, np.cumsum([net.filters.size, FILTERS, FILTERS]))
        net = Network(filters.reshape(net.filters.shape), bias, last, float(shift[0]))
    return net


def _improve(net: Network, share: float, passes: int) -> Callable[[pa.Table], pa.Table]:

    def improve(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("secret", "ascending")])
        rows = list(zip(*(table.column(name).to_pylist() for name in ("before", "own", "after")), strict=True))
        own = train_network(net, rows, table.column("secret").to_numpy().astype(float), share, passes)
        values = np.concatenate([own.filters.ravel(), own.bias, own.weights, [own.shift]])
        return pa.table({"i": np.arange(len(values), dtype=np.int32), "value": np.rint(values * UNIT).astype(np.int64)})

    return improve


def calibrate(net: Network, scores: np.ndarray, labels: np.ndarray, counts: np.ndarray, recall: float) -> Network:
    """Fit probabilities to the scores of findings that the network has not seen, and take the highest threshold with this recall.

    `counts` says how many findings have each score and label.
    """
    slope, offset, secrets = 1.0, 0.0, (counts * labels).sum()
    # Targets just inside 0 and 1 keep the fit finite if the scores part the labels.
    targets = np.where(labels == 1, (secrets + 1) / (secrets + 2), 1 / (counts.sum() - secrets + 2))
    for _ in range(50):
        p = sigmoid(slope * scores + offset)
        w, columns = counts * np.maximum(p * (1 - p), 1e-6), np.column_stack([scores, np.ones_like(scores)])
        change = np.linalg.solve((columns * w[:, None]).T @ columns + 1e-3 * np.eye(2), columns.T @ (counts * (p - targets)))
        slope, offset = slope - change[0], offset - change[1]
    net.slope, net.offset = max(slope, 0.0), offset
    order = np.argsort(scores)
    passed = np.cumsum((counts * labels)[order])
    least = scores[order][np.searchsorted(passed, int((1 - recall) * secrets), side="right")]
    net.threshold = float(sigmoid(net.slope * least + net.offset))
    return net


def count_scores(net: Network, findings: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(scores, labels, counts) of all findings; scores are rounded down to steps of 1/256."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch.column(name).to_pylist() for name in ("before", "own", "after")), strict=True))
            steps = np.floor(np.clip(net.scores(rows), -1000, 1000) * 256).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column("secret")], names=["step", "secret"])

    rows = findings.select("before", "own", "after", "secret").mapInArrow(score, "step long, secret int").groupBy("step", "secret").count().orderBy("step", "secret").collect()
    steps, labels, counts = np.array(rows, float).T
    return steps / 256, labels, counts


def learn_secrets(findings: DataFrame, each: int = 8192, recall: float = 0.98) -> Network | None:
    """A network from all findings with the columns before, own, after and secret (0 or 1); repeated ones count once.

    A quarter of each label is kept back for calibration, and tasks learn from about `each` of the others at a time.
    None if either label has fewer than 20.
    """
    known = findings.where("own is not null and secret in (0, 1)").select(
        F.coalesce("before", F.lit("")).alias("before"), "own", F.coalesce("after", F.lit("")).alias("after"), F.col("secret").cast("int"))
    known = stored(known.distinct().withColumn("place", F.xxhash64("own", "before", "after")), "secret-findings")
    counts = {r.secret: r["count"] for r in known.groupBy("secret").count().collect()}
    if min(counts.get(label, 0) for label in (0, 1)) < 20:
        return None
    total = counts[0] + counts[1]
    parts = -(-total // each)
    # a rare label is numbered in one go, so that some of its findings are on either side
    block = F.when(F.col("secret") == 1, F.pmod("place", F.lit(-(-counts[1] // each)))).otherwise(F.pmod("place", F.lit(-(-counts[0] // each))))
    nth = F.row_number().over(Window.partitionBy("secret", "block").orderBy("place", "own", "before", "after"))
    split = stored(known.withColumn("block", block).withColumn("back", nth % 4 == 1).withColumn("part", F.pmod(F.xxhash64("place"), F.lit(parts))), "secret-findings")
    shown = split.where("not back").withColumn("own", F.substring("own", 1, WINDOW))
    net = train_together(shown.select("part", "place", "before", "own", "after", "secret"), parts, counts[1] / total)
    return calibrate(net, *count_scores(net, split.where("back")), recall)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, spans) of every row: the secrets in each whole text by start, then kind.

    `labelled` holds findings for `learn_secrets`.  Without it, what the patterns find in the documents
    counts as secret and their other long strings do not.  If these are too few to learn from, only
    the patterns count.  Null and empty texts have no spans; repeated rows stay.
    """
    found = stored(find_candidates(docs), "secret-candidates")
    if labelled is None:
        each = found.select(F.explode("findings").alias("f"))
        labelled = each.select("f.before", "f.own", "f.after", F.col("f.kind").isNotNull().cast("int").alias("secret"))
    shared = docs.sparkSession.sparkContext.broadcast(learn_secrets(labelled))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            rows = batch.column("findings").to_pylist()
            others = [(f["before"], f["own"], f["after"]) for row in rows for f in row if f["kind"] is None]
            chances = iter(net.probabilities(others) if net else [0.0] * len(others))
            out = []
            for row in rows:
                spans = [(f["start"], f["kind"] or "learned", f["end"], 1.0 if f["kind"] else float(next(chances))) for f in row]
                kept = [s for s in spans if s[1] != "learned" or net and s[3] >= net.threshold]
                out.append([dict(kind=k, start=a, end=b, score=p) for a, k, b, p in sorted(kept, key=lambda s: (s[0], KINDS.index(s[1])))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, kind)], names=["doc_id", "spans"])

    return found.mapInArrow(judge, "doc_id long, spans array<struct<kind:string,start:int,end:int,score:double>>")
