"""Passages that repeat across a corpus, by a sparse suffix array.

Of all suffixes (the text from one word on) only those at minimiser positions are kept: where
the hash of the next 25 words, the seed, is the smallest of 26 neighbouring ones. Each run of 50
words has one such position, and equal runs have the same.

Suffixes with a seed of their own are dropped. Those that agree in the 25 words on either side of
the seed too form one class, so a passage costs no more comparisons for having many copies. The
classes are sorted by the words after their seed, neighbours are compared, and each match is
extended to the left and to the right. Where a seed has more classes than are compared (a phrase
that many different texts share), the runs of 50 words around it are hashed and counted instead.

Either way a class ends up with two sets of runs, kept as bits: those that stand elsewhere, and
those that stand earlier. They hold for all its members, and overlapping runs make a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.llm.storage import read_table, saved
from leadframe.llm.words import Words, mix, shingle_hashes, text_slices

MIN_WORDS = 50
SEED_WORDS = 25
# Words known on each side of a seed; bit i of a set stands for the run that starts i words before the seed.
SIDE = MIN_WORDS - SEED_WORDS
REACH = SIDE + 1
# Classes of one seed that are compared with each other; more are counted by the hashes of their runs.
MOST_COMPARED = 64

_BITS = np.int64(1) << np.arange(REACH, dtype=np.int64)
_HASH = np.dtype("<u4")
# Stand for missing words before and after a text.
_MARGIN = mix(np.arange(1, 2 * SIDE + 1, dtype=np.uint64))
_LAST_ID = (1 << 63) - 1

_PLACE = "document long, version long, word int"
_SUFFIX = f"seed long, context long, n long, runs long, {_PLACE}, after binary, before binary"
_MARKS = "seed long, context long, elsewhere long, earlier long, first_id long, occurrences long"


def minimisers(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that are the (leftmost) smallest of some REACH neighbouring hashes, and the runs that each stands for.

    A run belongs to one position only, which depends on nothing but its own words.
    """
    smallest = np.lib.stride_tricks.sliding_window_view(hashes, REACH).argmin(axis=1)
    at, first, count = np.unique(smallest + np.arange(len(smallest)), return_index=True, return_counts=True)
    return at, _runs_within(at - first, SIDE - (at - first - count + 1))


def _identified(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """document, version, ``columns``: rows that share a doc_id but not their text are told apart; those without one come last."""
    document = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    return docs.select(document.alias("document"), F.xxhash64("text").alias("version"), *columns)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The kept suffixes of each text: seed, hash of the words around it, place and runs."""
    for batch in batches:
        documents, versions = (batch.column(k).to_numpy() for k in (0, 1))
        found = []
        for row, data, rows in text_slices(batch.column(2)):
            words = Words(data, rows)
            for i, (a, b) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist())):
                if b - a >= MIN_WORDS:
                    hashes = shingle_hashes(np.concatenate([_MARGIN[:SIDE], words.hashes[a:b], _MARGIN[SIDE:]]), SEED_WORDS)
                    at, runs = minimisers(hashes[SIDE:-SIDE])
                    context = mix(mix(hashes[at]) + mix(hashes[at + SIDE] + mix(hashes[at + SIDE + SEED_WORDS])))
                    found.append((hashes[at + SIDE].view(np.int64), context.view(np.int64), np.full(len(at), documents[row + i]),
                                  np.full(len(at), versions[row + i]), at.astype(np.int32), runs))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["seed", "context", "document", "version", "word", "runs"])


def _runs_within(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The runs inside a stretch that reaches ``left`` words before the seed and ``right`` words beyond it."""
    return np.maximum((np.int64(2) << left) - (np.int64(1) << (SIDE - right)), 0)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around the wanted seeds of a text: those after it, and those before it, nearest first."""
    for batch in batches:
        documents, versions, wanted = (batch.column(k).to_pylist() for k in (0, 1, 3))
        out: list[tuple] = []
        for row, data, rows in text_slices(batch.column(2)):
            words = Words(data, rows)
            short = (words.hashes >> np.uint64(32)).astype(_HASH)
            for i, (a, b) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist())):
                text = short[a:b]
                for s in wanted[row + i]:
                    at = s["word"]
                    out.append((s["seed"], s["context"], s["n"], s["runs"], documents[row + i], versions[row + i], at,
                                text[at + SEED_WORDS : at + MIN_WORDS].tobytes(), text[max(0, at - SIDE) : at][::-1].tobytes()))
        if out:
            types = [pa.int64()] * 6 + [pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], [f.split()[0] for f in _SUFFIX.split(", ")])


def _side(column: pd.Series, filling: int) -> np.ndarray:
    """One row of words per suffix; missing ones differ from those of every other row."""
    out = np.repeat((np.arange(len(column), dtype=np.int64) * 2 + filling + (1 << 33))[:, None], SIDE, axis=1)
    for i, content in enumerate(column):
        words = np.frombuffer(content, _HASH)
        out[i, : len(words)] = words
    return out


def _equal_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two rows share from the start on."""
    different = a != b
    return np.where(different.any(axis=1), different.argmax(axis=1), SIDE)


def _marked(rows: pd.DataFrame) -> pd.DataFrame:
    """Compares each suffix with its neighbours in sorted order that have the same seed."""
    seed, n, own, document, version, word = (rows[c].to_numpy() for c in ("seed", "n", "runs", "document", "version", "word"))
    after, before = _side(rows["after"], 0), _side(rows["before"], 1)
    elsewhere, earlier, first = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), document.copy()
    count = np.repeat(n[:, None], REACH, axis=1)
    for distance in range(1, MOST_COMPARED):
        i = np.flatnonzero(seed[distance:] == seed[:-distance]) + distance
        if not len(i):
            break
        runs = own[i] & _runs_within(_equal_words(before[i], before[i - distance]), _equal_words(after[i], after[i - distance]))
        i, runs = i[runs > 0], runs[runs > 0]
        j = i - distance
        i_later = (document[j] < document[i]) | (document[j] == document[i]) & ((version[j] < version[i]) | (version[j] == version[i]) & (word[j] < word[i]))
        shared = (runs[:, None] & _BITS) > 0
        for x, y, later in ((i, j, i_later), (j, i, ~i_later)):
            elsewhere[x] |= runs
            earlier[x] |= np.where(later, runs, 0)
            first[x] = np.minimum(first[x], document[y])
            count[x] += shared * n[y][:, None]
    return pd.DataFrame({"seed": seed, "context": rows["context"], "elsewhere": elsewhere, "earlier": earlier, "first_id": first,
                         "occurrences": count.max(axis=1)})


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Marks sorted suffixes; those of the last seed wait for the next frame."""
    rest = None
    for frame in frames:
        rows = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if len(rows):
            whole = rows["seed"] != rows["seed"].iloc[-1]
            rest = rows[~whole]
            yield _marked(rows[whole].reset_index(drop=True))
    if rest is not None:
        yield _marked(rest.reset_index(drop=True))


def _hashed_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each run of 50 words around a seed."""
    for frame in frames:
        sides = []
        for column in ("after", "before"):
            words, hashes = _side(frame[column], 0).astype(np.uint64), [np.zeros(len(frame), np.uint64)]
            for k in range(SIDE):
                hashes.append(mix(hashes[-1] + words[:, k] + np.uint64(1)))
            sides.append(hashes)
        places = frame[["seed", "context", "n", "document", "version", "word"]]
        for i, bit in enumerate(_BITS):
            has = (frame["runs"] & bit) > 0
            run = mix(sides[0][SIDE - i] + mix(sides[1][i] + np.uint64(i)))
            yield places[has].assign(run=run[has].view(np.int64), bit=bit)


def _mark_by_runs(suffixes: DataFrame) -> DataFrame:
    """The marks of :func:`_marked` for seeds with any number of classes."""
    runs = saved(suffixes.mapInPandas(_hashed_runs, f"seed long, context long, n long, {_PLACE}, run long, bit long"), "passage-runs")
    place = F.struct("document", "version", "word")
    counted = saved(runs.groupBy("seed", "run").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.sum("n").alias("occurrences")).where(
        "first < last").select("seed", "run", "first", "occurrences"), "repeated-runs")
    return runs.join(counted, ["seed", "run"]).groupBy("seed", "context").agg(
        F.bit_or("bit").alias("elsewhere"), F.bit_or(F.when(F.col("first") < place, F.col("bit")).otherwise(0)).alias("earlier"),
        F.min("first.document").alias("first_id"), F.max("occurrences").alias("occurrences"))


def _passages(docs: DataFrame) -> DataFrame:
    """The passages of :func:`repeated_passages` by document and version."""
    docs = _identified(docs, "text")
    places = saved(docs.mapInArrow(_places, f"seed long, context long, {_PLACE}, runs long"), "suffixes")
    seeds = saved(places.groupBy("seed").agg(F.count("*").alias("n"), (F.min("context") < F.max("context")).alias("varied")).where("n > 1").drop("n"), "shared-seeds")
    places = saved(places.join(seeds, "seed"), "shared-suffixes")
    place = F.struct("document", "version", "word")
    classes = saved(places.groupBy("seed", "context", "varied").agg(F.count("*").alias("n"), F.first("runs").alias("runs"), F.min(place).alias("first")), "suffix-classes")

    # The first member of each class stands for it; its text gives the words around the seed.
    varied = classes.where("varied")
    wanted = varied.groupBy("first.document", "first.version").agg(F.collect_list(F.struct("seed", "context", "n", "runs", "first.word")).alias("wanted"))
    once = docs.join(saved(wanted, "wanted-suffixes"), ["document", "version"]).dropDuplicates(["document", "version"])
    suffixes = saved(once.select("document", "version", "text", "wanted").mapInArrow(_suffixes, _SUFFIX), "class-words")
    many = saved(varied.groupBy("seed").agg(F.count("*").alias("n")).where(F.col("n") > MOST_COMPARED).select("seed"), "frequent-seeds")
    compared = suffixes.join(many, "seed", "left_anti").repartition("seed").sortWithinPartitions("seed", "after", "before").mapInPandas(_compare, _MARKS)
    marks = saved(compared.unionByName(_mark_by_runs(suffixes.join(many, "seed", "left_semi"))), "suffix-marks")

    classes = saved(classes.join(marks, ["seed", "context"], "left").where((F.col("n") > 1) | (F.col("elsewhere") > 0)).select(
        "seed", "context", "first", F.col("n").alias("copies"), F.coalesce("elsewhere", F.lit(0)).alias("elsewhere"), F.coalesce("earlier", F.lit(0)).alias("earlier"),
        F.coalesce("first_id", "first.document").alias("first_id"), F.greatest("occurrences", "n").alias("occurrences")), "repeated-suffixes")
    # Later members repeat the first one in all their runs; the first one may repeat other classes.
    opens = F.col("first") == place
    earlier = F.when(opens, F.col("earlier")).otherwise(F.col("runs"))
    opened = F.when(opens, F.when(F.col("copies") > 1, F.col("runs")).otherwise(F.col("elsewhere")).bitwiseAND(F.bitwise_not("earlier"))).otherwise(0)
    found = places.join(classes, ["seed", "context"]).select(
        "document", "version", F.struct("word", earlier.alias("earlier"), opened.alias("opened"), "first_id", "occurrences").alias("suffix"))
    return saved(found.groupBy("document", "version").agg(F.collect_list("suffix").alias("suffixes")).mapInPandas(
        _joined, "document long, version long, first_word int, last_word int, n_words int, first_id long, occurrences long, removable boolean"), "repeated-passages")


def _joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Overlapping runs of one document and kind as one passage."""
    for frame in frames:
        out = []
        for document, version, suffixes in zip(frame["document"], frame["version"], frame["suffixes"]):
            word, earlier, opened, first_id, occurrences = (np.array([s[k] for s in suffixes]) for k in ("word", "earlier", "opened", "first_id", "occurrences"))
            for removable, runs in ((False, opened), (True, earlier)):
                suffix, before = np.nonzero(runs[:, None] & _BITS)
                if len(suffix):
                    start = word[suffix] - before
                    order = np.argsort(start)
                    start, suffix = start[order], suffix[order]
                    cuts = np.flatnonzero(np.append(True, np.diff(start) > MIN_WORDS))
                    ends = start[np.append(cuts[1:], len(start)) - 1] + MIN_WORDS - 1
                    for row in zip(start[cuts], ends, np.minimum.reduceat(first_id[suffix], cuts), np.maximum.reduceat(occurrences[suffix], cuts)):
                        out.append((document, version, *row[:2], row[1] - row[0] + 1, *row[2:], removable))
        yield pd.DataFrame(out, columns=["document", "version", "first_word", "last_word", "n_words", "first_id", "occurrences", "removable"])


def _doc_id(document: str) -> Column:
    return F.when(F.col(document) < _LAST_ID, F.col(document))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage: doc_id, first_word, last_word, n_words, first_id, occurrences, removable.

    ``docs`` has doc_id and text; other columns are ignored. Words are lower-cased (A-Z)
    runs without ASCII white space, counted from 0. A passage has 50 words or more that
    also stand elsewhere in the corpus, in the same document or in another one.
    ``removable`` passages repeat an earlier one (smaller doc_id, then earlier in the text),
    so the corpus loses nothing without them; the others are first occurrences, and the two
    kinds may overlap. first_id is the smallest doc_id that shares 50 words of the passage;
    occurrences says how often its most frequent 50 words occur. Null, empty and shorter texts
    have no passages. Rows without a doc_id count as the last ones. Rows that share a doc_id
    are documents of their own where their texts differ; repeated rows count as occurrences,
    but are all first ones. An empty table gives no rows.
    """
    return _passages(docs).select(_doc_id("document").alias("doc_id"), "first_word", "last_word", "n_words",
                                  _doc_id("first_id").alias("first_id"), "occurrences", "removable")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """The repeated passages of all ``documents``."""
    return repeated_passages(read_table(spark, root, "documents"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that repeat an earlier one; n_chars, if there, counts the new text.

    Every row stays, if only with an empty text. White space before a removed passage goes with it.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, removed in zip(texts, spans):
            if text is None or removed is None:
                out.append(text)
                continue
            raw = text.encode()
            words = Words(*next(iter(text_slices(pa.array([text]))))[1:])
            keep, at = [], 0
            for span in sorted(removed, key=lambda s: s["first_word"]):
                keep.append(raw[at : words.ends[span["first_word"] - 1] if span["first_word"] else 0])
                at = int(words.ends[span["last_word"]])
            out.append(b"".join([*keep, raw[at:]]).decode())
        return pd.Series(out, dtype=object)

    removed = saved(_passages(docs).where("removable").groupBy("document", "version").agg(
        F.collect_list(F.struct("first_word", "last_word")).alias("removed")), "removable-passages")
    # The row travels as one column, so that its names can't clash with these.
    rows = _identified(docs, F.struct("*").alias("row"))
    text = cut("row.text", "removed")
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.coalesce(F.char_length(text), F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType))
    return rows.join(removed, ["document", "version"], "left").select(row.alias("row")).select("row.*")
