"""Language of a text from a bidirectional gated recurrent network over its bytes.

One recurrent layer reads the lower-cased text forwards, another backwards, and
their states give every position a probability for each language; the mean over
all positions of a document is its prediction.  The network is trained in NumPy by
backpropagation through time on blocks of ``BLOCK`` bytes from a bounded sample of
labelled texts.

To read many positions at once, a longer text is cut into spans of ``SPAN`` bytes.
Each layer begins ``LEAD`` bytes before its span, so that its state at the cut is
that of the whole text but for what the network has forgotten by then.

A null text and a text without any letter are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gearshift.llm.sampling import texts_of_every_label
from gearshift.llm.text import bounded_slices, text_bytes
from gearshift.session import ship_package

BLOCK = 64
SPAN, LEAD = 512, 128
HIDDEN = 8
UNKNOWN = "und"
RESULT = "struct<language: string, score: double>"


@dataclass
class ByteNetwork:
    """Weights for both directions (first axis): reset gate, update gate and candidate side by side."""

    languages: list[str]
    inputs: np.ndarray     # 2 x 256 x 3H, one row per byte, biases included
    recurrent: np.ndarray  # 2 x H x 3H
    output: np.ndarray     # 2H+1 x languages, last row the bias

    def states(self, blocks: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Hidden states (position, direction, block, H) of blocks given as (position, block) bytes."""
        h = self.recurrent.shape[1]
        length, count = blocks.shape
        state, out = np.zeros((2, count, h), np.float32), np.empty((length, 2, count, h), np.float32)
        for t in range(length):
            x = np.stack([self.inputs[0][blocks[t]], self.inputs[1][blocks[length - 1 - t]]])
            u = state @ self.recurrent
            gates = x[..., :2 * h] + u[..., :2 * h]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            new = np.tanh(x[..., 2 * h:] + gates[..., :h] * u[..., 2 * h:])
            if trace is not None:
                trace.append((state, gates, new, u[..., 2 * h:]))
            state = new + gates[..., h:] * (state - new)
            out[t, 0], out[length - 1 - t, 1] = state[0], state[1]
        return out

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Per position and block, the probability of each language."""
        h = self.recurrent.shape[1]
        score = states[:, 0] @ self.output[:h] + states[:, 1] @ self.output[h:2 * h] + self.output[-1]
        np.exp(np.minimum(score, 60), out=score)
        score /= score.sum(axis=-1, keepdims=True)
        return score

    def read(self, blocks: np.ndarray, real: np.ndarray, lead: int) -> np.ndarray:
        """The same probabilities as (position, language, block), for prediction only.

        ``lead`` positions on either side of a block only prepare the states;
        positions that aren't ``real`` leave the state empty, and those that are
        real in no block are passed over.  Features are rows here and buffers are reused; gates are written with
        exponentials, which NumPy computes faster than hyperbolic tangents.
        """
        h, (length, count) = self.recurrent.shape[1], blocks.shape
        scale, used = np.repeat(np.array([-1, -1, -2], np.float32), h), real.any(axis=1)
        score = np.empty((length - 2 * lead, len(self.languages), count), np.float32)
        score[:] = self.output[-1][:, None]
        x, u = np.empty((3 * h, count), np.float32), np.empty((3 * h, count), np.float32)
        with np.errstate(over="ignore"):
            for side, order in enumerate((range(length - lead), range(length - 1, lead - 1, -1))):
                inputs = np.ascontiguousarray((self.inputs[side] * scale).T)
                recurrent = np.ascontiguousarray((self.recurrent[side] * scale).T)
                output = np.ascontiguousarray(self.output[side * h:(side + 1) * h].T)
                state, gates, new = np.zeros((h, count), np.float32), u[:2 * h], u[2 * h:]
                for t in filter(used.__getitem__, order):
                    np.take(inputs, blocks[t], axis=1, out=x, mode="clip")
                    np.matmul(recurrent, state, out=u)
                    gates += x[:2 * h]
                    np.exp(gates, out=gates)
                    gates += 1
                    np.reciprocal(gates, out=gates)
                    new *= gates[:h]
                    new += x[2 * h:]
                    np.exp(new, out=new)
                    new += 1
                    np.divide(2, new, out=new)
                    new -= 1
                    state -= new
                    state *= gates[h:]
                    state += new
                    state *= real[t]
                    if lead <= t < length - lead:
                        score[t - lead] += output @ state
        np.exp(np.minimum(score, 60, out=score), out=score)
        score /= score.sum(axis=1, keepdims=True)
        return score


def cut(data: np.ndarray, offsets: np.ndarray, size: int = BLOCK, lead: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes as (position, block), the real positions of each block, and each document's first block.

    A block has ``size`` bytes and up to ``lead`` more of its document on either side.
    """
    sizes = np.diff(offsets)
    pieces = -(-sizes // size)
    first = np.append(0, np.cumsum(pieces))
    begin = np.repeat(offsets[:-1] - size * first[:-1], pieces) + size * np.arange(first[-1])
    at = begin + np.arange(-lead, size + lead)[:, None]
    real = (at >= np.repeat(offsets[:-1], pieces)) & (at < np.repeat(offsets[1:], pieces))
    blocks = np.full(at.shape, 32, np.uint8)
    blocks[real] = data[at[real]]
    return blocks, real, first


def _gradients(net: ByteNetwork, blocks: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean log-likelihood over all positions, by backpropagation through time."""
    h, (length, count) = net.recurrent.shape[1], blocks.shape
    trace: list = []
    states = net.states(blocks, trace)
    error = -net.probabilities(states)
    error[:, np.arange(count), truth] += 1
    error /= length * count
    flat = states.transpose(0, 2, 1, 3).reshape(-1, 2 * h)
    flat_error = error.reshape(-1, error.shape[-1])
    output = np.vstack([flat.T @ flat_error, flat_error.sum(axis=0)])
    from_output = np.stack([error @ net.output[:h].T, (error @ net.output[h:2 * h].T)[::-1]], axis=1)
    carried, recurrent = np.zeros((2, count, h), np.float32), np.zeros_like(net.recurrent)
    to_input = np.empty((length, 2, count, 3 * h), np.float32)
    for t in range(length - 1, -1, -1):
        before, gates, new, inner = trace[t]
        reset, update = gates[..., :h], gates[..., h:]
        grad = carried + from_output[t]
        to_new = grad * (1 - update) * (1 - new * new)
        to_gates = np.concatenate([to_new * inner, grad * (before - new)], axis=-1) * gates * (1 - gates)
        back = np.concatenate([to_gates, to_new * reset], axis=-1)
        recurrent += before.transpose(0, 2, 1) @ back
        carried = grad * update + back @ net.recurrent.transpose(0, 2, 1)
        to_input[t] = np.concatenate([to_gates, to_new], axis=-1)
    inputs = np.zeros_like(net.inputs)
    for side, order in enumerate((blocks, blocks[::-1])):
        rows = np.argsort(order.ravel(), kind="stable")
        values, first = np.unique(order.ravel()[rows], return_index=True)
        inputs[side][values] = np.add.reduceat(to_input[:, side].reshape(-1, 3 * h)[rows], first)
    return [inputs, recurrent, output.astype(np.float32)]


def fit_network(texts: pa.Array, labels: np.ndarray, steps: int = 350, batch: int = 192, seed: int = 7) -> ByteNetwork:
    """Train with Adam on random blocks, equally many of each language."""
    languages = sorted(set(labels.tolist()))
    rng = np.random.default_rng(seed)
    shapes = [(2, 256, 3 * HIDDEN), (2, HIDDEN, 3 * HIDDEN), (2 * HIDDEN + 1, max(len(languages), 1))]
    weights = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
    net = ByteNetwork(languages, *weights)
    if len(languages) < 2:
        return net
    blocks, real, first = cut(*text_bytes(texts))
    label = np.repeat(np.searchsorted(languages, labels.astype(str)), np.diff(first))
    whole = np.flatnonzero(real.all(axis=0))
    pools = [p if len(p) else np.flatnonzero(label == k) for k in range(len(languages))
             if len(p := whole[label[whole] == k]) or (label == k).any()]
    mean, power = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(p, batch // len(pools) + 1) for p in pools])
        rate = 0.02 * (1 - step / (steps + 1))
        for k, grad in enumerate(_gradients(net, blocks[:, chosen], label[chosen])):
            mean[k] += 0.1 * (grad - mean[k])
            power[k] += 0.01 * (grad * grad - power[k])
            weights[k] += rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(power[k] / (1 - 0.99**step)) + 1e-8)
    return net


def _predict(column: pa.Array, net: ByteNetwork) -> pa.Array:
    data, offsets = text_bytes(column)
    blocks, real, first = cut(data, offsets, SPAN, LEAD)
    total = np.zeros((len(column), len(net.languages)))
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        per_block = np.zeros((blocks.shape[1], len(net.languages)))
        width = max(32, 1024 * 8 // max(8, len(net.languages)))
        by_size = np.argsort(real.sum(axis=0), kind="stable")  # blocks of like size pass over the same positions
        for a in range(0, blocks.shape[1], width):
            part = by_size[a:a + width]
            chance = net.read(blocks[:, part], real[:, part], LEAD)
            chance *= real[LEAD:-LEAD, None, part]
            per_block[part] = chance.sum(axis=0).T
        total[filled] = np.add.reduceat(per_block, first[filled])
    best = total.argmax(axis=1)
    score = total.max(axis=1) / np.maximum(np.diff(offsets), 1)
    return pa.StructArray.from_arrays(
        [pa.array(np.array(net.languages, object)[best], pa.string()), pa.array(np.minimum(score, 1.0))],
        ["language", "score"])


def language(text: Column, net: ByteNetwork) -> Column:
    """Struct of ``language`` and ``score`` (0 to 1) of a text column."""
    nothing = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if not net.languages:
        return nothing

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.concat_arrays([_predict(part, net) for part in bounded_slices(column, 1 << 19)])

    found = F.arrow_udf(run, RESULT).asNondeterministic()(F.lower(text))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(nothing)


def train(docs: DataFrame, sample: int = 250, total: int = 16_000) -> ByteNetwork:
    """Fit on up to ``sample`` texts of every value of lang; null lang is no label.

    All languages together get about ``total`` texts, which bounds the
    driver's memory: with many of them each has an equal share, at least one.
    """
    ship_package(docs.sparkSession)
    labels = docs.where("lang is not null and text is not null").select("doc_id", F.col("lang").alias("label"))
    share = max(1, total // max(1, labels.select("label").distinct().count()))
    texts, known = texts_of_every_label(docs.select("doc_id", F.lower("text").alias("text")), labels, min(sample, share))
    return fit_network(texts, known)
