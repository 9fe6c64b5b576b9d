"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents longer than a sequence fill whole sequences first. What is left of them, and every shorter document, is
dealt at random into groups of bounded size. Each group is packed by itself with first-fit decreasing; a tournament
tree over the free space of the group's sequences finds the first one with room in logarithmic time.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm.storage import stored
from alertlake.llm.text import binary_texts, column, slices, text_hash

# Remainders packed together on average: at 2,048 tokens of four bytes, a group holds 32 MB at most.
GROUP_ROWS = 4096

# Words whose ids each worker remembers, in each of two generations.
KNOWN_WORDS = 250_000

# Apostrophes are left out: tokenizers may keep them with the letters that follow.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "\xaa\xb5\xba")
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
PLAIN_WORD = re.compile(f"([{LETTERS}]*)([{re.escape(SIGNS)}]*)")

PIECES = "doc_id {0}, row_hash long, start long, length long, doc_tokens long, ids binary"


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048,
    doc_id: str = "doc_id", text: str = "text", group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Cut every document into pieces and place each piece in a sequence of at most ``length`` tokens.

    ``tokenizer`` is the path of a Hugging Face ``tokenizers`` file that drops white space; its text reaches executors
    with the tasks. Each document is its ids followed by ``end_id``; a null or empty text is ``end_id`` alone.
    Result, one row per piece: doc_id, start, length, doc_tokens, ids (little-endian unsigned 32-bit), sequence_id and
    offset. Pieces of one sequence follow each other without gaps. Repeated rows are packed as often as they occur.
    """
    with open(tokenizer, encoding="utf-8") as file:
        rules = file.read()
    kind = docs.select(column(doc_id)).schema[0].dataType.simpleString()
    rows = docs.select(column(doc_id).alias("doc_id"), text_hash(text).alias("row_hash"), column(text).cast("string").alias("text"))
    schema = PIECES.format(kind)
    pieces = stored(rows.mapInArrow(lambda batches: _tokenized(batches, rules, end_id, length), schema), "packing")

    rest = pieces.where(F.col("length") < length)
    groups = max(1, -(-rest.count() // group_rows))
    dealt = rest.withColumn("group", F.pmod(F.xxhash64("doc_id", "row_hash", F.monotonically_increasing_id()), F.lit(groups)))
    packed = dealt.groupBy("group").applyInArrow(
        lambda table: _packed(table, length), f"{schema}, sequence_id long, offset long"
    )
    # Even numbers are full sequences, odd ones come from the groups.
    full = pieces.where(F.col("length") == length).select(
        "*", (F.monotonically_increasing_id() * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.union(full).drop("row_hash")


def _tokenized(batches: Iterator[pa.RecordBatch], rules: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    encode = _word_encoder(rules)
    for batch in batches:
        for rows, texts in slices(batch, binary_texts(batch.column("text"))):
            source, starts, sizes, totals, parts = [], [], [], [], []
            for row, ids in enumerate(_document_ids(texts, encode)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), length):
                    part = ids[start: start + length]
                    source.append(row)
                    starts.append(start)
                    sizes.append(len(part))
                    totals.append(len(ids))
                    parts.append(part.tobytes())
            taken = pa.array(source, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(taken), rows.column("row_hash").take(taken), pa.array(starts, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()), pa.array(parts, pa.binary())],
                ["doc_id", "row_hash", "start", "length", "doc_tokens", "ids"],
            )


def _document_ids(texts: pa.Array, encode) -> Iterator[np.ndarray]:
    """Token ids of each text. Tokens never cross white space, so each distinct word is encoded once."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    words = pc.list_flatten(split).dictionary_encode()
    known = encode(words.dictionary.to_numpy(zero_copy_only=False).tolist())
    sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
    ids = np.frombuffer(b"".join(known), np.uint32)
    firsts = np.cumsum(sizes) - sizes
    codes = words.indices.to_numpy()
    bounds = np.asarray(split.offsets) - np.asarray(split.offsets)[0]
    for low, high in zip(bounds[:-1], bounds[1:]):
        used = codes[low:high]
        counts = sizes[used]
        ends = np.cumsum(counts)
        yield ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts[used] - (ends - counts), counts)]


_ENCODERS: dict[str, object] = {}


def _word_encoder(rules: str):
    """A function from words to their ids as bytes. It lives as long as the Python worker and remembers recent words."""
    if rules in _ENCODERS:
        return _ENCODERS[rules]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(rules)
    model, spelling = tokenizer.model, _plain_spelling(tokenizer)
    recent: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    def part(text: str) -> bytes:
        return array("I", [p.id for p in model.tokenize(text.translate(spelling))]).tobytes()

    endings: dict[str, bytes] = {}

    def ending(signs: str) -> bytes:
        if signs not in endings:
            if len(endings) > 10_000:
                endings.clear()
            endings[signs] = part(signs)
        return endings[signs]

    def plain(word: str) -> bytes | None:
        """Ids of a word of Latin letters followed by signs, either of which may be missing; None for any other word."""
        found = spelling and PLAIN_WORD.fullmatch(word)
        return part(found[1]) + ending(found[2]) if found else None

    def encode(words: list[str]) -> list[bytes]:
        nonlocal recent, older
        found = list(map(recent.get, words))
        for i in [i for i, ids in enumerate(found) if ids is None]:
            ids = older.get(words[i])
            found[i] = plain(words[i]) if ids is None else ids
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, code in zip(others, tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)):
            found[i] = array("I", code.ids).tobytes()
        if len(recent) > KNOWN_WORDS:
            recent, older = {}, recent
        recent.update(zip(words, found))
        return found

    _ENCODERS[rules] = encode
    return encode


def _plain_spelling(tokenizer) -> dict[int, str]:
    """How the vocabulary spells each Latin letter and sign; empty if the tokenizer treats such words in another way.

    Letters and the signs after them must reach the vocabulary as two whole parts, each character by itself. Such words
    can skip the tokenizer's text rules, which cost several times as much as the look-up itself.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    if any(PLAIN_WORD.fullmatch(t.content) for t in tokenizer.get_added_tokens_decoder().values()):
        return {}

    def parts(text: str) -> list[str]:
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    spelling = {ord(c): "".join(parts(c)) for c in LETTERS + SIGNS}
    whole = [LETTERS.translate(spelling), SIGNS.translate(spelling)]
    return spelling if parts(LETTERS + SIGNS) == whole else {}


def _packed(table: pa.Table, length: int) -> pa.Table:
    """One group's pieces with their places: the longest first, each into the first sequence with room for it."""
    sizes = table.column("length").to_numpy()
    order = np.argsort(-sizes, kind="stable")
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [length] * (2 * leaves)  # each inner node has the most room of the two below it
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for piece in order.tolist():
        size, node = int(sizes[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        sequence[piece], offset[piece] = node - leaves, length - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    first = int(table.column("group")[0].as_py()) << 31
    out = table.drop_columns(["group"])
    return out.append_column("sequence_id", pa.array((first + sequence) * 2 + 1)).append_column("offset", pa.array(offset))
