"""Scoring of texts with a hidden Markov language model.

The model walks through hidden states, one per token.  A state prefers some
word classes: the most frequent words, the more the larger the vocabulary, are
classes of their own, all others are classed by their ending.  Within its class a word is as likely as its smoothed
count says.  Baum-Welch training computes, in every partition, how often each
state is expected to meet each class and to follow each other state; Spark
sums these counts over all partitions, and the sums give the next model.  The
scaled forward recursion then yields the exact probability of each text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlens.llm.common import binary_values, read_table, split_bucket, written

STATES = 8
ROUNDS = 5
WORDS_PER_CLASS = 16      # of so many distinct training words, one is a class of its own
OWN_CLASSES = 16_000      # at most, as every task holds the emissions of all classes
ENDING_CLASSES = 2_048    # classes of all other words
CARRIED_WORDS = 300_000   # most frequent words whose counts every task holds
PIECE = 512               # tokens of a text that are walked through at once
PIECE_TOKENS = 250_000    # tokens of pieces that are trained on at once
REMEMBERED_WORDS = 1_000_000
PRIOR = 100.0             # tokens of average text added to what a state emits
END = b""                 # the token after the last word


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each lower-cased ``word`` occurs in ``text``; the empty word
    stands for the ends of texts."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def rows(counts):
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in binary_values(batch.column("text")):
                counts.update((text or b"").lower().split())
                counts[END] += 1
                if len(counts) > REMEMBERED_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon(dict):
    """Numbers words; ``classes`` and ``logs`` hold, by number, the class and
    the log10 of the count plus one, as far as the count is carried.  The first
    ``own`` words are classes of their own."""

    def __init__(self, carried: list, own: int):
        import math

        super().__init__((word, i) for i, (word, _) in enumerate(carried))
        self.carried = len(carried)
        self.words = [word for word, _ in carried]
        self.logs = [math.log10(n + 1) for _, n in carried]
        self.n_own = own
        self.own = {word: i for i, word in enumerate(self.words[:own])}
        self.classes = [self.class_of(word) for word in self.words]

    def class_of(self, word: bytes) -> int:
        found = self.own.get(word)
        if found is None:
            found = self.n_own + zlib.crc32(word.rstrip(b".,;:!?")[-3:]) % ENDING_CLASSES
        return found

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words)
        self.words.append(word)
        self.classes.append(self.class_of(word))
        self.logs.append(0.0)
        return number

    def trim(self) -> None:
        """Forget words that are not carried, if they are too many."""
        if len(self.words) > self.carried + REMEMBERED_WORDS:
            for word in self.words[self.carried:]:
                del self[word]
            for column in (self.words, self.classes, self.logs):
                del column[self.carried:]


def class_sequences(docs: DataFrame, carried, own: int) -> DataFrame:
    """Every text as the ``classes`` of its tokens (16-bit numbers), with the
    ``logs`` and number of its carried words (``n_carried``) and a list of its
    ``other`` words with their numbers.  ``carried`` is a broadcast list, whose
    first ``own`` words are classes of their own."""

    def encode(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        lexicon = Lexicon(carried.value, own)
        other_type = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int32())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                columns = [[], [], [], [], []]
                for text in binary_values(part.column("text")):
                    lexicon.trim()
                    words = (text or b"").lower().split()
                    words.append(END)
                    numbers = np.fromiter(map(lexicon.__getitem__, words), np.int64, len(words))
                    seen, times = np.unique(numbers, return_counts=True)
                    split = int(np.searchsorted(seen, lexicon.carried))
                    logs = sum(lexicon.logs[i] * n for i, n in zip(seen[:split].tolist(), times.tolist()))
                    classes = np.array([lexicon.classes[i] for i in seen.tolist()], np.uint16)
                    row = (len(words), classes[np.searchsorted(seen, numbers)].tobytes(), logs, int(times[:split].sum()),
                           [{"word": lexicon.words[i], "times": n}
                            for i, n in zip(seen[split:].tolist(), times[split:].tolist())])
                    for column, value in zip(columns, row):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"),
                     *(pa.array(c, t) for c, t in zip(columns, (
                         pa.int64(), pa.binary(), pa.float64(), pa.int64(), other_type)))],
                    names=["doc_id", "held_out", "n_tokens", "classes", "logs", "n_carried", "other"])

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        encode, "doc_id long, held_out boolean, n_tokens long, classes binary, logs double, n_carried long, "
                "other array<struct<word: binary, times: int>>")


def _tables(sequences: list) -> Iterator[tuple]:
    """Sequences as columns, longest first, in tables of ``PIECE`` steps: which
    sequences are in the table, their classes, and how many of them last beyond
    each step.  A long sequence does not widen the tables of short ones."""
    import numpy as np

    order = np.argsort([-len(s) for s in sequences], kind="stable")
    lengths = np.array([len(sequences[i]) for i in order])
    for at in range(0, int(lengths[0]), PIECE):
        lasting = np.searchsorted(-lengths, -np.arange(at, min(at + PIECE, int(lengths[0]))), "left")
        table = np.zeros((len(lasting), lasting[0]), np.uint16)
        for column in range(lasting[0]):
            part = sequences[order[column]][at:at + PIECE]
            table[:len(part), column] = part
        yield order[:lasting[0]], table, lasting


class Scratch(dict):
    """Arrays by name that are used again and again: getting fresh memory for
    them would take longer than the work in them."""

    def array(self, name: str, shape: tuple):
        import numpy as np

        size = int(np.prod(shape))
        if len(self.get(name, ())) < size:
            self[name] = np.zeros(size, np.float32)
        return self[name][:size].reshape(shape)


def expected_counts(sequences: list, begins, start, usual, steps, emits, scratch: Scratch | None = None):
    """Baum-Welch counts of ``sequences`` of at most ``PIECE`` classes: of
    first states, of steps between states, and of classes met in each state.

    Those that are not marked in ``begins`` go on with a text: they are in a
    state as it is ``usual``, and do not count as first."""
    import numpy as np

    (order, seen, lasting), = _tables(sequences)
    begins = np.asarray(begins)[order, None]
    steps = steps.astype(np.float32)
    ones = np.ones((len(start), 1), np.float32)
    # All arrays are by step, sequence and state, and are filled in place.
    scratch = Scratch() if scratch is None else scratch
    likely, forward, chances = (scratch.array(name, (*seen.shape, len(start))) for name in ("likely", "forward", "chances"))
    scales = scratch.array("scales", (*seen.shape, 1))
    np.take(emits.astype(np.float32, copy=False), seen, axis=0, out=likely, mode="clip")
    for t, n in enumerate(lasting):
        now = forward[t, :n]
        if t:
            np.matmul(forward[t - 1, :n], steps, out=now)
        else:
            now[:] = np.where(begins, start, usual)
        now *= likely[t, :n]
        np.matmul(now, ones, out=scales[t, :n])
        now /= scales[t, :n]
    later = np.ones_like(likely[0])
    for t in range(len(lasting) - 1, -1, -1):
        n = lasting[t]
        np.multiply(forward[t, :n], later[:n], out=chances[t, :n])
        weighed = likely[t, :n]
        weighed *= later[:n]
        weighed /= scales[t, :n]
        likely[t, n:] = 0
        np.matmul(weighed, steps.T, out=later[:n])
    flat = lambda x: x.reshape(-1, len(start))
    moved = steps * (flat(forward[:-1]).T @ flat(likely[1:]))
    inside = np.arange(seen.shape[1]) < lasting[:, None]
    classes, met = seen[inside], chances[inside]
    met = np.stack([np.bincount(classes, met[:, s], len(emits)) for s in range(len(start))], axis=1)
    return (chances[0] * begins).sum(axis=0), moved, met


def sequence_log10(sequences: list, start, steps, emits):
    """log10 of the probability of each whole sequence.  The states that a long
    one has reached are carried from table to table."""
    import numpy as np

    found = np.zeros(len(sequences))
    states = np.empty((len(sequences), len(start)))
    states[:] = start
    spare, scale, ones = np.empty_like(states), np.empty((len(sequences), 1)), np.ones((len(start), 1))
    first = True
    for rows, seen, lasting in _tables(sequences):
        total = np.zeros((len(rows), 1))
        for t, n in enumerate(lasting):
            if not first:
                np.matmul(states[:n], steps, out=spare[:n])
                states, spare = spare, states
            first = False
            now = states[:n]
            now *= emits[seen[t, :n]]
            np.matmul(now, ones, out=scale[:n])
            now /= scale[:n]
            total[:n] += np.log10(scale[:n])
        found[rows] += total[:, 0]
    return found


def _pieces(batches: Iterator) -> Iterator[tuple[list, list]]:
    """Lists of sequences of at most ``PIECE`` classes, and whether each begins
    a text."""
    import numpy as np

    held, begins, size = [], [], 0
    for batch in batches:
        for data in batch.column("classes"):
            classes = np.frombuffer(data.as_buffer(), np.uint16)
            for at in range(0, len(classes), PIECE):
                held.append(classes[at:at + PIECE])
                begins.append(at == 0)
                size += len(held[-1])
                if size > PIECE_TOKENS:
                    yield held, begins
                    held, begins, size = [], [], 0
    if held:
        yield held, begins


def train_states(sequences: DataFrame, frequency, rounds: int = ROUNDS):
    """Baum-Welch over ``classes`` of all rows.  ``frequency`` is the overall
    share of each class.  Returns start, step and emission probabilities.

    Each state begins near the classes of one text.  Without texts the states
    stay alike."""
    import numpy as np

    classes = len(frequency)
    seeds = sequences.where("n_tokens >= 100").select("classes").orderBy(F.xxhash64("classes")).limit(STATES).collect()
    emits = np.tile(frequency[:, None], (1, STATES))
    for state, row in enumerate(seeds):
        own = np.bincount(np.frombuffer(row["classes"], np.uint16), minlength=classes)
        emits[:, state] = (own / own.sum() + frequency) / 2
    start = usual = np.full(STATES, 1 / STATES)
    steps = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    spark = sequences.sparkSession
    for _ in range(rounds):
        model = spark.sparkContext.broadcast([x.astype(np.float32) for x in (start, usual, steps, emits)])

        def count(batches: Iterator, model=model) -> Iterator:
            import pyarrow as pa

            total, scratch = np.zeros(STATES + STATES * STATES + classes * STATES), Scratch()
            for pieces, begins in _pieces(batches):
                total += np.concatenate([x.ravel() for x in expected_counts(pieces, begins, *model.value, scratch)])
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

        # One number per state and class, whatever the size of the corpus.
        sums = sequences.select("classes").mapInArrow(count, "cell long, n double").groupBy("cell").agg(
            F.sum("n").alias("n")).toArrow()
        if not sums.num_rows:
            break
        total = np.zeros(STATES + STATES * STATES + classes * STATES)
        total[sums.column("cell").to_numpy()] = sums.column("n").to_numpy()
        first, moved, met = np.split(total, [STATES, STATES + STATES * STATES])
        start = (first + 1) / (first + 1).sum()
        steps = moved.reshape(STATES, STATES) + 1
        steps /= steps.sum(axis=1, keepdims=True)
        met = met.reshape(classes, STATES)
        usual = (met.sum(axis=0) + 1) / (met.sum() + STATES)
        emits = met + PRIOR * frequency[:, None]
        emits /= emits.sum(axis=0)
    return start, steps, emits


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``, ``held_out``)
    that are not held out, and score all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` and ``n_known`` (tokens,
    and those that training texts hold), ``train_tokens``, ``base_score`` (the
    log10 probability under smoothed word counts alone) and ``score`` (that
    under the hidden Markov model).  A null or blank text is the end token
    alone.  Other columns are ignored."""
    import numpy as np

    spark = docs.sparkSession
    counts = written(word_counts(docs.where(~F.col("held_out"))), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, distinct = int(totals[0]), int(totals[1])
    own = min(OWN_CLASSES, distinct // WORDS_PER_CLASS)
    n_classes = own + ENDING_CLASSES
    carried = counts.orderBy(F.desc("n"), "word").limit(CARRIED_WORDS).toArrow()
    shared = spark.sparkContext.broadcast(
        list(zip(carried.column("word").to_pylist(), carried.column("n").to_pylist())))

    def classify(batches: Iterator) -> Iterator:
        import pyarrow as pa

        lexicon = Lexicon(shared.value[:own], own)
        for batch in batches:
            classes = [lexicon.class_of(w) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(classes, pa.int64()), batch.column("n")], names=["class", "n"])

    by_class = counts.mapInArrow(classify, "class long, n long").groupBy("class").agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    tokens, words = np.zeros(n_classes), np.zeros(n_classes)
    tokens[by_class.column("class").to_numpy()] = by_class.column("n").to_numpy()
    words[by_class.column("class").to_numpy()] = by_class.column("words").to_numpy()

    sequences = written(class_sequences(docs, shared, own).withColumn("row", F.monotonically_increasing_id()), "class-sequences")
    frequency = (tokens + 1) / (tokens + 1).sum()
    start, steps, emits = train_states(sequences.where(~F.col("held_out")), frequency)
    # A word's share of its class is (count + 1) / (tokens + words + 1).
    model = spark.sparkContext.broadcast((start, steps, emits / (tokens + words + 1)[:, None]))

    def forward(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                found = sequence_log10([np.frombuffer(x.as_buffer(), np.uint16) for x in part.column("classes")], *model.value)
                rest = [c for c in part.schema.names if c != "classes"]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), pa.array(found, pa.float64())],
                                                 names=[*rest, "walk"])

    walked = sequences.select("row", "doc_id", "held_out", "n_tokens", "logs", "n_carried", "classes").mapInArrow(
        forward, "row long, doc_id long, held_out boolean, n_tokens long, logs double, n_carried long, walk double")
    other = sequences.select("row", F.explode("other").alias("x")).select("row", "x.word", "x.times").join(
        counts, "word").groupBy(F.col("row").alias("of")).agg(
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("other_logs"), F.sum("times").alias("n_other"))
    logs = F.col("logs") + F.coalesce("other_logs", F.lit(0.0))
    return walked.join(other, F.col("row") == F.col("of"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_carried") + F.coalesce("n_other", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(train_tokens + distinct + 1.0))).alias("base_score"),
        (logs + F.col("walk")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long"), "text", (split_bucket("doc_id", 7) == 2).alias("held_out"))
    return score_texts(docs)
