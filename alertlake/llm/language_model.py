"""Score texts by prediction by partial matching (PPM), beside a plain word-frequency score.

The model is the trie of all byte contexts of up to ``ORDER`` bytes in the training texts, with the count of every
byte that follows them. A byte is predicted from the longest known context. If it never followed that context, an
escape probability is paid and the next shorter context is asked, where the bytes already ruled out are excluded.
The escape probability is the number of different followers over the number of followers plus that number.

Both the trie and the vocabulary grow with the corpus, so no task holds either. Documents are dealt into blocks. A
block asks for the words and contexts it contains, each once, and gets their values back before it is scored. A word
found in every document thus costs one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.llm.storage import stored
from alertlake.llm.text import Bytes, binary_texts, column, slices, text_hash

ORDER = 4
# Text scored together, and the part of it whose bytes are held as numbers at a time.
BLOCK_BYTES = 12 << 20
PART_BYTES = 1 << 20
TRIE_SHARDS = 512

# Bytes that UTF-8 never uses: one stands before each text, one is predicted after its end.
START, END = 0xFE, 0xFF
SYMBOLS = 255  # what can be predicted: every byte but START


def score(docs: DataFrame, learn: Column, text: str = "text", carry: Sequence[str] = ("doc_id",),
          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document with its log10 probability under models trained on the documents where ``learn`` holds.

    Result: ``document`` (the carried columns), n_tokens, n_known, train_tokens, base_score and score. ``score`` covers
    the text's bytes and its end. ``base_score`` is the add-one smoothed frequency of its words, lower-cased in A-Z and
    cut at ASCII white space, and of one end token. A null text is empty; it still has its end. If nothing is learned,
    every byte is equally likely.
    """
    total = docs.agg(F.sum(F.octet_length(column(text).cast("string")))).first()[0] or 0
    blocks = total // block_bytes + 1
    rows = docs.select(
        F.struct(*[column(c) for c in carry]).alias("document"), F.coalesce(learn, F.lit(False)).alias("learn"),
        column(text).cast("string").alias("text"),
        F.pmod(F.xxhash64(text_hash(text), *[column(c).cast("string") for c in carry]), F.lit(blocks)).alias("block"),
    )
    asked = stored(
        rows.select("block", "learn", "text").groupBy("block").applyInArrow(_keys, "block long, word string, gram long, n long"),
        "language_model",
    )
    words = asked.where("word is not null").select("block", "word", "n")
    grams = asked.where("gram is not null").select("block", "gram", "n")

    # Words of a single block are counted there; only those of several blocks need their total brought back.
    same = Window.partitionBy("word")
    shared = stored(
        words.select("*", F.sum("n").over(same).alias("total"), F.count(F.lit(1)).over(same).alias("blocks"),
                     F.min("block").over(same).alias("first_block")).where("blocks > 1"),
        "language_model",
    )
    train_tokens, known_rows = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    repeated, several = shared.agg(F.count_if(F.col("n") > 0), F.count_if(F.expr("total > 0 and block = first_block"))).first()
    vocabulary = known_rows - repeated + several

    values = grams.join(code_lengths(grams.groupBy("gram").agg(F.sum("n").alias("n"))), "gram")
    answers = shared.select("block", "word", F.lit(None).cast("long").alias("gram"), F.col("total").cast("double").alias("value")).union(
        values.select("block", F.lit(None).cast("string"), "gram", "value")
    )
    kind = rows.schema["document"].dataType.simpleString()
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda texts, known: _scored(texts, known, train_tokens, vocabulary),
        f"document {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def code_lengths(grams: DataFrame) -> DataFrame:
    """(gram, value): log10 probability of a gram's last byte after the ``ORDER`` bytes before it.

    ``grams`` (gram, n) holds every gram to be valued once, with its count in the training texts, which may be zero.
    Grams that share their last two context bytes are valued together; shorter contexts fit a table of 65,536 counts.
    """
    pairs = np.zeros(1 << 16)
    last = F.col("gram").bitwiseAND(F.lit(0xFFFF))
    for pair, n in grams.where("n > 0").groupBy(last.alias("pair")).agg(F.sum("n")).collect():
        pairs[pair] = n
    near = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))
    shards = grams.withColumn("shard", F.pmod(F.xxhash64(near), F.lit(TRIE_SHARDS)))

    def value(table: pa.Table) -> pa.Table:
        found = log_probabilities(table.column("gram").to_numpy(), table.column("n").to_numpy(), pairs.reshape(256, 256))
        return pa.table({"gram": table.column("gram"), "value": found})

    return shards.groupBy("shard").applyInArrow(value, "gram long, value double")


def log_probabilities(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log10 probability of each gram's last byte, for grams that hold all followers of their last two context bytes.

    ``counts`` are the grams' counts in the training texts and ``pairs[a, b]`` counts byte b after byte a there.
    """
    odds, open_ = np.ones(len(grams)), np.ones(len(grams), bool)

    def ask(n: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> None:
        """Predict the grams still open from a context with these followers, less those already ruled out."""
        known, escaped = open_ & (n > 0), open_ & (n == 0) & (kinds > 0)
        odds[known] *= n[known] / (total + kinds)[known]
        odds[escaped] *= kinds[escaped] / (total + kinds)[escaped]
        open_[known] = False

    longer = None  # followers of the contexts one byte longer, their contexts, each gram's context, how many there are
    for size in range(ORDER, 1, -1):
        keys, key_of = np.unique(grams & _low_bytes(size + 1), return_inverse=True)
        contexts, context_of = np.unique(keys >> 8, return_inverse=True)
        n, gram_context = np.bincount(key_of, weights=counts, minlength=len(keys)), context_of[key_of]
        total = np.bincount(context_of, weights=n, minlength=len(contexts))[gram_context]
        kinds = np.bincount(context_of, weights=n > 0, minlength=len(contexts))[gram_context]
        if longer is not None:
            ruled_out = n[np.searchsorted(keys, longer[0] & _low_bytes(size + 1))]
            total, kinds = _less(total, kinds, ruled_out, longer)
        ask(n[key_of], total, kinds)
        longer = keys[n > 0], context_of[n > 0], gram_context, len(contexts)

    before, byte = (grams >> 8) & 0xFF, grams & 0xFF
    follows, single = pairs > 0, pairs.sum(axis=0)
    ruled_out = pairs[(longer[0] >> 8) & 0xFF, longer[0] & 0xFF]
    ask(pairs[before, byte], *_less(pairs.sum(axis=1)[before], follows.sum(axis=1)[before], ruled_out, longer))
    ask(single[byte], single.sum() - (follows @ single)[before], np.count_nonzero(single) - follows.sum(axis=1)[before])
    odds[open_] /= max(SYMBOLS - np.count_nonzero(single), 1)
    return np.log10(odds)


def _low_bytes(size: int) -> int:
    return (1 << 8 * size) - 1


def _less(total: np.ndarray, kinds: np.ndarray, ruled_out: np.ndarray, longer: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Totals without the followers that the longer context has ruled out."""
    _, context_of, gram_context, size = longer
    return (total - np.bincount(context_of, weights=ruled_out, minlength=size)[gram_context],
            kinds - np.bincount(context_of, minlength=size)[gram_context])


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The texts' words in order, as codes: (codes, text of each, distinct words)."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string())))
    words, parents = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    return coded.indices.to_numpy(), parents[filled.to_numpy(zero_copy_only=False)], coded.dictionary


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts and their ends, each with the ``ORDER`` bytes before it, and the number in each text."""
    flat = Bytes(texts)
    sizes = np.diff(flat.offsets)
    padded = np.full(len(flat.data) + (ORDER + 1) * len(sizes), START, np.uint8)
    padded[np.arange(len(flat.data)) + np.repeat(np.arange(len(sizes)) * (ORDER + 1) + ORDER, sizes)] = flat.data
    padded[np.cumsum(sizes + ORDER + 1) - 1] = END
    grams = np.zeros(len(padded) - ORDER, np.int64)
    for k in range(ORDER + 1):
        grams |= padded[ORDER - k: len(padded) - k].astype(np.int64) << (8 * k)
    return grams[padded[ORDER:] != START], sizes + 1


def _word_counts(table: pa.Table, texts: pa.Array, learn: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of a block and their counts in its training texts; the word "" is the end token."""
    found, done = [pa.table({"word": pa.array([""], pa.large_string()), "n": pa.array([float(learn.sum())])})], 0
    for _, part in slices(table, texts, PART_BYTES):
        codes, parents, words = _words(part)
        counts = np.bincount(codes, weights=learn[done + parents], minlength=len(words))
        found.append(pa.table({"word": words, "n": pa.array(counts, pa.float64())}))
        done += len(part)
    merged = pa.concat_tables(found).group_by("word").aggregate([("n", "sum")]).combine_chunks()
    return merged.column("word").combine_chunks().cast(pa.string()), merged.column("n_sum").to_numpy().copy()


def _keys(table: pa.Table) -> pa.Table:
    """The distinct words and grams of a block with their counts in its training texts."""
    learn = table.column("learn").to_numpy()
    texts = binary_texts(table.column("text").combine_chunks())
    words, counts = _word_counts(table, texts, learn)
    found, done = [], 0
    for _, part in slices(table, texts, PART_BYTES):
        grams, sizes = _grams(part)
        coded = pa.array(grams).dictionary_encode()
        weights = np.repeat(learn[done: done + len(part)], sizes)
        found.append((coded.dictionary.to_numpy(), np.bincount(coded.indices.to_numpy(), weights=weights)))
        done += len(part)
    grams, places = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    gram_counts = np.bincount(places, weights=np.concatenate([f[1] for f in found]))
    return pa.table({
        "block": pa.array(np.full(len(counts) + len(grams), table.column("block")[0].as_py(), np.int64)),
        "word": pa.concat_arrays([words, pa.nulls(len(grams), pa.string())]),
        "gram": pa.concat_arrays([pa.nulls(len(counts), pa.int64()), pa.array(grams)]),
        "n": pa.array(np.concatenate([counts, gram_counts]).astype(np.int64)),
    })


def _scored(table: pa.Table, answers: pa.Table, train_tokens: int, vocabulary: int) -> pa.Table:
    """Score the texts of a block from the values it asked for."""
    texts = binary_texts(table.column("text").combine_chunks())
    names, counts = _word_counts(table, texts, table.column("learn").to_numpy())
    shared = answers.filter(pc.is_valid(answers.column("word")))
    counts[pc.index_in(shared.column("word").combine_chunks(), value_set=names).to_numpy()] = shared.column("value").to_numpy()
    end = counts[pc.index(names, "").as_py()]
    costs = np.log10((np.append(counts, end) + 1) / (train_tokens + vocabulary + 1))

    valued = answers.filter(pc.is_valid(answers.column("gram")))
    grams_known, values = valued.column("gram").combine_chunks(), valued.column("value").to_numpy()
    tokens, known, base, scores = [], [], [], []
    for _, part in slices(table, texts, PART_BYTES):
        codes, parents, words = _words(part)
        place, many = pc.index_in(words.cast(pa.string()), value_set=names).to_numpy()[codes], len(part)
        tokens.append(np.bincount(parents, minlength=many) + 1)
        known.append(np.bincount(parents[counts[place] > 0], minlength=many) + int(end > 0))
        base.append(np.bincount(parents, weights=costs[place], minlength=many) + costs[-1])
        grams, sizes = _grams(part)
        found = values[pc.index_in(pa.array(grams), value_set=grams_known).to_numpy()]
        scores.append(np.add.reduceat(found, np.cumsum(sizes) - sizes))
    return pa.table({
        "document": table.column("document"), "n_tokens": pa.array(np.concatenate(tokens)), "n_known": pa.array(np.concatenate(known)),
        "train_tokens": pa.array(np.full(len(texts), train_tokens, np.int64)),
        "base_score": pa.array(np.concatenate(base)), "score": pa.array(np.concatenate(scores)),
    })
