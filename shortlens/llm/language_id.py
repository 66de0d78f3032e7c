"""Language identification with a byte convolutional network.

A text is read as bytes in windows of fixed length.  Filters two to four bytes
wide slide over the embedded bytes, each reports its strongest match in the
window, and a softmax turns these matches into language probabilities.  The
network is trained in numpy on labelled texts; in Spark, every task applies it
to batches of windows and averages them over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortlens.llm.common import binary_values, read_table, split_bucket

TEXTS_PER_LANGUAGE = 500    # labelled texts used at most, picked by the hash of their id
WINDOWS_PER_TEXT = 6        # training windows of one text at most, spread over it
WINDOW = 256                # bytes
WIDEST = 4
FILTERS = {2: 16, 3: 24, 4: 24}
DEPTH = 8                   # numbers that stand for a byte
BATCH_WINDOWS = 256
EPOCHS = 8
RATE = 3e-3
UNKNOWN = "und"

# Letters keep the languages apart, so A-Z is folded and every other ASCII byte
# is a blank.  Zero fills up short windows.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes) -> bool:
    return _LETTER.search(text) is not None or (not text.isascii() and any(map(str.isalpha, text.decode(errors="ignore"))))


def text_windows(texts: list) -> tuple:
    """Windows that cover all bytes of all ``texts``, the number of the text
    that each is from, and how many bytes it adds.  Neighbours overlap, so that
    every place of a filter is in one of them."""
    import numpy as np

    step = WINDOW - WIDEST + 1
    lengths = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(1, -(-(lengths - WIDEST + 1) // step))
    owner = np.repeat(np.arange(len(texts)), counts)
    begins = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(texts).translate(_FOLDED) + bytes(WINDOW), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[starts[owner] + begins]
    left = lengths[owner] - begins
    windows = np.where(np.arange(WINDOW) < left[:, None], windows, 0).astype(np.uint8)
    return windows, owner, np.minimum(left, step)


@dataclass
class ByteNetwork:
    """``filters`` holds one column per filter over ``WIDEST`` embedded bytes;
    narrower ones have zeros at the end."""

    languages: list
    embedding: object
    filters: object
    bias: object
    weights: object
    offset: object

    def matches(self, windows, places: bool = False):
        """The strongest match of every filter in every window, and where."""
        import numpy as np

        n, per_phase = len(windows), WINDOW // WIDEST
        flat = np.zeros((n * WINDOW + WIDEST) * DEPTH, np.float32)
        flat[:n * WINDOW * DEPTH] = self.embedding[windows.reshape(-1)].reshape(-1)
        best = where = None
        # Places that lie WIDEST bytes apart do not overlap: the rows of one
        # matrix, without copying.
        for phase in range(WIDEST):
            rows = flat[phase * DEPTH:(phase + n * WINDOW) * DEPTH].reshape(-1, WIDEST * DEPTH)
            found = (rows @ self.filters).reshape(n, per_phase, -1)
            if phase:
                found = found[:, :-1]   # the last row runs into the next window
            if places:
                at = found.argmax(axis=1)
                top = np.take_along_axis(found, at[:, None], axis=1)[:, 0]
                at = at * WIDEST + phase
                where = at if where is None else np.where(top > best, at, where)
            else:
                top = found.max(axis=1)
            best = top if best is None else np.maximum(best, top)
        return best, where

    def probabilities(self, windows):
        import numpy as np

        return np.concatenate([
            _softmax(np.maximum(self.matches(windows[i:i + BATCH_WINDOWS])[0] + self.bias, 0) @ self.weights + self.offset)
            for i in range(0, len(windows), BATCH_WINDOWS)])


def _softmax(scores):
    import numpy as np

    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train_network(windows, labels, languages: list, epochs: int = EPOCHS) -> ByteNetwork:
    """Fit by Adam on byte ``windows`` with the numbers of their ``languages``.

    Windows of all languages weigh the same in total, and a third of those seen
    are cut short, so that short texts are learned too."""
    import numpy as np

    rng = np.random.default_rng(0)
    mask = np.concatenate([np.repeat(np.arange(WIDEST) < width, DEPTH)[:, None].repeat(count, axis=1)
                           for width, count in FILTERS.items()], axis=1)
    n_filters = mask.shape[1]
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    net = ByteNetwork(languages, draw(256, DEPTH, scale=0.5), draw(*mask.shape, scale=0.3) * mask,
                      np.zeros(n_filters, np.float32), draw(n_filters, len(languages), scale=0.1),
                      np.zeros(len(languages), np.float32))
    names = ("embedding", "filters", "bias", "weights", "offset")
    mean, square = ({name: np.zeros_like(getattr(net, name)) for name in names} for _ in range(2))
    importance = (len(labels) / (len(languages) * np.bincount(labels, minlength=len(languages)).clip(1)))[labels]
    steps = epochs * -(-len(labels) // BATCH_WINDOWS)
    done = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH_WINDOWS):
            chosen = order[at:at + BATCH_WINDOWS]
            x, y, n = windows[chosen].copy(), labels[chosen], len(chosen)
            short = np.where(rng.random(n) < 1 / 3, rng.integers(8, WINDOW, n), WINDOW)
            x[np.arange(WINDOW) >= short[:, None]] = 0

            top, where = net.matches(x, places=True)
            active = np.maximum(top + net.bias, 0)
            error = _softmax(active @ net.weights + net.offset)
            error[np.arange(n), y] -= 1
            error *= (importance[chosen] / n)[:, None]
            back = (error @ net.weights.T) * (active > 0)
            # Only the place of its strongest match moves a filter.
            seen = np.pad(x, ((0, 0), (0, WIDEST)))[np.arange(n)[:, None, None], where[:, :, None] + np.arange(WIDEST)]
            embedded = net.embedding[seen].reshape(n, n_filters, -1)
            to_bytes = (back[:, :, None] * net.filters.T).reshape(-1, DEPTH)
            gradients = {
                "embedding": np.stack([np.bincount(seen.reshape(-1), to_bytes[:, d], 256) for d in range(DEPTH)], axis=1),
                "filters": np.einsum("nf,nfd->df", back, embedded) * mask, "bias": back.sum(axis=0),
                "weights": active.T @ error, "offset": error.sum(axis=0)}
            done += 1
            rate = RATE * (1 - done / (steps + 1))
            for name, gradient in gradients.items():
                mean[name] = 0.9 * mean[name] + 0.1 * gradient
                square[name] = 0.999 * square[name] + 0.001 * gradient ** 2
                change = mean[name] / (1 - 0.9 ** done) / (np.sqrt(square[name] / (1 - 0.999 ** done)) + 1e-8)
                setattr(net, name, (getattr(net, name) - rate * change).astype(np.float32))
    return net


def fit_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """Learn from at most ``texts_per_language`` rows of ``docs`` (``doc_id``,
    ``text``, ``lang``) for each language.  Rows without an id, a language or a
    letter teach nothing; without any others there is no network."""
    import numpy as np

    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    # One row per language, each of which the network has an output for anyway.
    sizes = F.broadcast(labelled.groupBy(F.col("lang").alias("label")).agg(F.count("*").alias("texts")))
    # About twice the wanted rows have a hash below this share; only they are
    # ranked, so a frequent language does not meet whole in one task.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    few = labelled.select(F.col("doc_id").alias("picked_id"), "lang", place.alias("place")).join(
        sizes, F.col("lang") == F.col("label")).where(F.col("place") <= F.lit(2.0 * texts_per_language * (1 << 40)) / F.col("texts"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("place", "picked_id"))
    picked = few.withColumn("rank", rank).where(F.col("rank") <= texts_per_language).select("picked_id", "label").distinct()
    sample = labelled.join(F.broadcast(picked), (F.col("doc_id") == F.col("picked_id")) & (F.col("lang") == F.col("label")))

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts = [t if has_letter(t) else b"" for t in binary_values(batch.column("text"))]
            windows, owner, sizes = text_windows(texts)
            first = np.searchsorted(owner, owner)
            count = np.bincount(owner, minlength=len(texts))[owner]
            place = np.arange(len(owner)) - first
            spread = place * WINDOWS_PER_TEXT // count != (place - 1) * WINDOWS_PER_TEXT // count
            kept = np.flatnonzero((sizes > 0) & (spread | (count <= WINDOWS_PER_TEXT)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").take(pa.array(owner[kept])), pa.array([w.tobytes() for w in windows[kept]], pa.binary())],
                names=["label", "window"])

    # At most WINDOWS_PER_TEXT windows of every picked text.
    found = sample.select("label", "text").mapInArrow(cut, "label string, window binary").toArrow().sort_by(
        [("label", "ascending"), ("window", "ascending")])
    if not found.num_rows:
        return None
    languages, labels = np.unique(np.array(found.column("label").to_pylist(), object), return_inverse=True)
    windows = np.frombuffer(b"".join(found.column("window").to_pylist()), np.uint8).reshape(-1, WINDOW)
    return train_network(windows, labels, languages.tolist())


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its ``score`` (0 to 1, the mean probability
    over the bytes of the text) for every row.

    A null text, a text without a letter, and every text if there is no
    network, is ``und`` with score 0.  Repeated rows give repeated results;
    other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def identify(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        net = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [t or b"" for t in binary_values(part.column("text"))]
                known = np.flatnonzero([net is not None and has_letter(t) for t in texts])
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if len(known):
                    sums = np.zeros((len(texts), len(net.languages)))
                    for numbers, group in _bounded(known, texts):
                        windows, owner, sizes = text_windows(group)
                        np.add.at(sums, numbers[owner], net.probabilities(windows) * sizes[:, None])
                    shares = sums[known] / sums[known].sum(axis=1, keepdims=True)
                    scores[known] = shares.max(axis=1)
                    for i, best in zip(known, shares.argmax(axis=1)):
                        names[i] = net.languages[best]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names), pa.array(scores)],
                                                 names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double")


def _bounded(known, texts: list, size: int = 1 << 20) -> Iterator[tuple]:
    """The ``known`` texts in groups of about ``size`` bytes, each as text
    numbers and bytes.  Longer texts come in parts that overlap like windows."""
    import numpy as np

    step = (WINDOW - WIDEST + 1) * (size // WINDOW)
    numbers, group, held = [], [], 0
    for i in known:
        for at in range(0, max(1, len(texts[i]) - WIDEST + 1), step):
            part = texts[i][at:at + step + WIDEST - 1]
            numbers.append(i)
            group.append(part)
            held += len(part)
            if held >= size:
                yield np.array(numbers), group
                numbers, group, held = [], [], 0
    if group:
        yield np.array(numbers), group


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = split_bucket("doc_id", 4) == 2
    network = fit_languages(docs.where(~held_out))
    return identify_languages(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
