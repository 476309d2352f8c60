"""Score texts with a language model: self-attention over subword ids, and word counts over the whole corpus.

The attention model reads and predicts every subword. It gives the chance that a word of some class comes next; the
word is then either taken whole, by its count in all training documents, where an unseen one counts as seen
once, or spelled subword by subword. Documents are read in blocks, each with a vocabulary of its own: counts
are summed over blocks by word and go back to the blocks that hold the word, so no task ever needs all words.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cxlens.llm.attention import CLASSES, END, STARTS, AttentionModel, batches, group_others, group_starts
from cxlens.llm.batches import stored, utf8
from cxlens.llm.bpe import PIECES
from cxlens.session import run_folder

# A block ends when it holds so many different words.
BLOCK_WORDS = 300_000

# Training steps on the sample before the tasks go on with all documents.
FIRST_STEPS = 100

# The chance that a word is spelled subword by subword, not taken whole by its count.
SPELLED = 0.1

# Weights are averaged in slices of this size.
SLICE = 4096

ENCODED = ("block long, doc_id long, held_out boolean, ids binary, word binary, place int, trained long, class int, "
           "pieces binary, begin binary, weights array<float>, positions long")
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def rank_text(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A subword rank file's text; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="ascii") as file:
        return file.read()


@lru_cache(maxsize=2)
def subwords(ranks: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and for each id whether it begins a word. The last id is the end of a text."""
    pairs = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines())}
    begins = np.zeros(max(pairs.values()) + 2, bool)
    begins[[number for piece, number in pairs.items() if piece.startswith(b" ")]] = begins[-1] = True
    return tiktoken.Encoding("subwords", pat_str=PIECES, mergeable_ranks=pairs, special_tokens={}), begins


def spell(ranks: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The subword ids of all words in a row, and where each word begins."""
    encoding, begins = subwords(ranks)
    ids = np.array(encoding.encode_ordinary(" " + b" ".join(words).decode()) if words else [], np.int64)
    at = np.flatnonzero(begins[ids])
    if len(at) != len(words):  # A space went together with one of a word's own, such as a no-break space.
        each = [encoding.encode_ordinary(" " + word.decode()) for word in words]
        ids, at = np.array([*chain.from_iterable(each)]), np.cumsum([0, *map(len, each)])[:-1]
    return ids, at


def spelled(numbers: np.ndarray, begin: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``spell``, for words given by number: word n has the ids from ``begin[n]`` up to ``begin[n + 1]`` of ``pieces``."""
    first = begin[numbers]
    size = begin[numbers + 1] - first
    at = np.cumsum(size) - size
    return pieces[np.arange(size.sum()) + np.repeat(first - at, size)].astype(np.int64), at


def id_classes(ranks: str, texts: list[list[bytes]]) -> np.ndarray:
    """The class of every subword id, from a sample of texts; ids not in it join the last class of their kind."""
    begins = subwords(ranks)[1]
    classes = np.where(begins, STARTS - 1, CLASSES - 1)
    spellings = [spell(ranks, words) for words in texts if words]
    if spellings:
        others = np.concatenate([np.delete(ids, at) for ids, at in spellings])
        for found in (group_starts([ids[at] for ids, at in spellings]), group_others(others)):
            classes[list(found)] = list(found.values())
    classes[-1] = END
    return classes


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


class BlockEncoder:
    """Numbers the words of a block of documents and trains a copy of the attention model on their subwords.

    Word 0 is the end of a text.
    """

    def __init__(self, ranks: str, classes: np.ndarray, weights: np.ndarray, square: np.ndarray):
        self._ranks, self._classes, self._end = ranks, classes, len(classes) - 1
        self._model, self._seen = AttentionModel(classes, weights, square), np.zeros(len(classes), np.int64)
        self.clear()

    def clear(self) -> None:
        self.places: dict[bytes, int] = defaultdict(count(1).__next__)
        self._pieces, self._begin, self._trained = np.array([self._end], np.min_scalar_type(self._end)), np.array([0, 1], np.int32), np.zeros(1, np.int64)

    def add(self, texts: list[bytes], held_out: np.ndarray) -> list[np.ndarray]:
        """The numbers of each text's words, end included."""
        number = self.places.__getitem__
        found = [np.fromiter(chain(map(number, words), (0,)), np.int32, len(words) + 1) for words in map(words_of, texts)]
        new, at = spell(self._ranks, [*islice(self.places, len(self._begin) - 2, None)])
        self._begin = np.concatenate([self._begin[:-1], len(self._pieces) + at, [len(self._pieces) + len(new)]]).astype(np.int32)
        self._pieces = np.concatenate([self._pieces, new.astype(self._pieces.dtype)])
        self._trained = np.pad(self._trained, (0, len(self.places) + 1 - len(self._trained)))
        learned = [numbers for numbers, out in zip(found, held_out, strict=True) if not out]
        if learned:
            numbers = np.concatenate(learned)
            self._trained += np.bincount(numbers, minlength=len(self._trained))
            ids = spelled(numbers, self._begin, self._pieces)[0]
            self._seen += np.bincount(ids, minlength=len(self._seen))
            for read, wanted in batches(np.split(ids, np.flatnonzero(ids == self._end)[:-1] + 1), self._end):
                self._model.train(read, wanted)
        return found

    def vocabulary(self) -> dict[str, pa.Array]:
        n = len(self.places)
        return {"word": pa.array(list(self.places), pa.binary()), "place": pa.array(np.arange(1, n + 1, dtype=np.int32)),
                "trained": pa.array(self._trained[1:]), "class": pa.array(self._classes[self._pieces[self._begin[1:-1]]].astype(np.int32))}

    def spelling(self) -> dict[str, pa.Array]:
        return {"pieces": pa.array([self._pieces.tobytes()], pa.binary()), "begin": pa.array([self._begin.tobytes()], pa.binary())}

    def weights(self) -> dict[str, pa.Array]:
        """The trained weights and each id's share of the subwords read, in slices."""
        read = self._seen.sum()
        line = np.concatenate([self._model.flat, self._seen / max(1, read)]).astype(np.float32)
        slices = [line[k:k + SLICE] for k in range(0, len(line), SLICE)]
        return {"place": pa.array(np.arange(len(slices), dtype=np.int32)), "weights": pa.array(slices), "positions": pa.array(np.full(len(slices), read))}


def encode_blocks(docs: DataFrame, ranks: str, classes: np.ndarray, model: AttentionModel) -> DataFrame:
    """Four kinds of rows, see ``ENCODED``: documents as word numbers, blocks' words, their spelling, trained weights."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, classes, model.flat, model.square))
    schema = to_arrow_schema(StructType.fromDDL(ENCODED))

    def rows(block: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        columns = columns | {"block": pa.array(np.full(size, block))}
        return pa.RecordBatch.from_arrays(
            [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)

    def run(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, documents = BlockEncoder(*shared.value), TaskContext.get().partitionId() << 32, 0
        for batch in incoming:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                ids = encoder.add(part.column(2).to_pylist(), part.column(1).to_pylist())
                yield rows(block, {"doc_id": part.column(0), "held_out": part.column(1), "ids": pa.array([x.tobytes() for x in ids], pa.binary())})
                documents += len(ids)
                if len(encoder.places) >= BLOCK_WORDS:
                    yield rows(block, encoder.vocabulary())
                    yield rows(block, encoder.spelling())
                    encoder.clear()
                    block, documents = block + 1, 0
        if documents:
            yield rows(block, encoder.vocabulary())
            yield rows(block, encoder.spelling())
        yield rows(block, encoder.weights())

    return docs.mapInArrow(run, ENCODED)


def average(copies: pa.Table) -> pa.Table:
    """One slice of the weights, averaged over all copies by the subwords they read."""
    weights = copies["weights"].combine_chunks().flatten().to_numpy().reshape(len(copies), -1)
    mean = np.average(weights, 0, copies["positions"].to_numpy())
    return pa.table({"place": copies["place"][:1], "weights": pa.array([mean.astype(np.float32)])})


def score(docs: DataFrame, held_out: Column, ranks: str, sample_documents: int = 1000) -> DataFrame:
    """The base-10 log probability of every whole text, its words lower-cased (A-Z) and one end after them.

    Learns from the rows where ``held_out`` is false. Returns ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``, one row per input row. ``n_known`` counts tokens seen in training, ``train_tokens`` all
    training tokens, and ``base_score`` is the text's log probability by smoothed word counts alone. A null
    text is empty and has only its end; other columns are ignored.

    ``score`` is by the attention model over subword ids, where a known word can also come whole, by its count.

    Classes of subwords and first weights come from ``sample_documents`` training documents. From there every task
    trains a copy on all its training documents, and the copies are averaged by the subwords they read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "lm-scoring")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), utf8(docs["text"]).alias("text"))
    chosen = docs.where(~held_out & docs["doc_id"].isNotNull()).select(F.col("doc_id").cast("long").alias("chosen")).orderBy(
        F.xxhash64("chosen"), "chosen").limit(sample_documents)
    sample = [words_of(r[0]) for r in rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen")).orderBy("doc_id").select("text").collect()]
    classes = id_classes(ranks, sample)
    end, model = len(classes) - 1, AttentionModel(classes)
    # A small sample is read again and again, until the first weights have had enough steps.
    drawn = list(batches((np.append(spell(ranks, words)[0], end) for words in sample if words), end))
    for _ in range(-(-FIRST_STEPS // len(drawn)) if drawn else 0):
        for read, wanted in drawn:
            model.train(read, wanted)

    encoded = stored(encode_blocks(rows, ranks, classes, model), f"{folder}/encoded")
    same = Window.partitionBy("word")
    counted = stored(
        encoded.where("word is not null").select(
            "block", "place", "class", "trained", F.sum("trained").over(same).alias("total"),
            (F.row_number().over(same.orderBy("block")) == 1).alias("first")), f"{folder}/counted")
    sizes, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for k, size, kind in counted.groupBy("class").agg(F.sum("trained"), F.count(F.when(F.expr("first and total > 0"), 1))).collect():
        sizes[k], kinds[k] = size, kind
    sizes[END] = encoded.where("ids is not null and not held_out").count()
    kinds[END] = min(1, sizes[END])
    trained = encoded.where("positions > 0").select("place", "weights", "positions").groupBy("place").applyInArrow(
        average, "place int, weights array<float>").orderBy("place").collect()
    line = np.concatenate([r[1] for r in trained]).astype(np.float32) if trained else np.append(model.flat, np.zeros(len(classes), np.float32))
    weights, shares = np.split(line, [len(model.flat)])
    # Within its class an id's chance is by how often it was read; ids never read count as a millionth of all.
    usual = shares.astype(float) + 1e-6
    usual = np.log(usual / np.bincount(classes, usual)[classes])
    schema = to_arrow_schema(StructType.fromDDL(SCORES))

    def score_block(texts: pa.Table, words: pa.Table) -> pa.Table:
        spelling = texts.filter(pc.is_valid(texts["pieces"]))
        pieces = np.frombuffer(spelling["pieces"][0].as_py(), np.min_scalar_type(end))
        begin, texts = np.frombuffer(spelling["begin"][0].as_py(), np.int32), texts.filter(pc.is_valid(texts["ids"]))
        order = np.argsort(words["place"].to_numpy())
        total = np.append(sizes[END], words["total"].to_numpy()[order])
        kind = np.append(END, words["class"].to_numpy()[order])
        base = np.log10((total + 1) / (sizes.sum() + kinds.sum() + 1))
        counted_word = np.log((1 - SPELLED) * (total + 1) / (sizes + kinds + 1)[kind])
        attention, found = AttentionModel(classes, weights), []
        for k in range(0, len(texts), 256):
            numbers = [np.frombuffer(x.as_py(), np.int32) for x in texts["ids"].slice(k, 256)]
            lengths = np.array([*map(len, numbers)])
            first, numbers = np.cumsum(lengths) - lengths, np.concatenate(numbers)
            ids, at = spelled(numbers, begin, pieces)
            chance, start = np.concatenate(
                [attention.log_chances(*x) for x in batches(np.split(ids, at[first[1:]]), end)], 1).astype(float)
            chance, start = chance + usual[ids], start[at]
            # A spelled word is over when the next one begins; nothing comes after the end of a text.
            over = np.where(numbers == 0, 0, np.append(start[1:], 0))
            whole = np.add.reduceat(chance, at) + over
            listed = counted_word[numbers] + chance[at] - usual[ids[at]]
            score = np.logaddexp(listed, np.log(SPELLED) + whole) - start
            found.append([lengths, *(np.add.reduceat(x, first) for x in ((total[numbers] > 0).astype(int), base[numbers], score / np.log(10)))])
        lengths, seen, plain, score = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table([texts["doc_id"], texts["held_out"], lengths, seen, np.full(len(texts), int(sizes.sum())), plain, score], schema=schema)

    texts = encoded.where("ids is not null or pieces is not null").select("block", "doc_id", "held_out", "ids", "pieces", "begin")
    return texts.groupBy("block").cogroup(counted.select("block", "place", "class", "total").groupBy("block")).applyInArrow(score_block, SCORES)
