"""How the tokens of two tokenizers line up in a corpus.

Both tokenizers cut the same bytes of a text into tokens. A token of one is linked with every token
of the other that it overlaps, and between two places where tokens of both end lies a group. How many
links of the corpus hold a pair of tokens shows which tokens stand for each other.

Each text is aligned once, however many documents have it, and its links count once for each of them.
Neither tokenizer joins a word and the space before it to what comes earlier, so a block of texts
needs only its distinct words aligned. The counts of the pairs go back to each block once.

A text has no tokens if it is null, empty or no valid UTF-8, or if the tokens of either tokenizer don't
have its exact bytes, as where a text holds the sign that a tokenizer writes for a space. Repeated rows
are documents of their own.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from relayline.deploy import ship_package
from relayline.llm.joins import with_found
from relayline.llm.storage import stored
from relayline.sources.tables import read_table

#: Bytes of text that are aligned at once. A longer text makes a block of its own.
BLOCK_BYTES = 3 << 20

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_TEXT = "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
BLOCK_SCHEMA = (
    f"block long, texts array<struct<{_TEXT}>>, words array<int>, word_ends array<int>,"
    " links array<long>, link_ends array<int>, pairs array<struct<pair long, links long>>"
)

#: What byte-level vocabularies are merged within: words, numbers and signs with the space before them.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORDS_AT_ONCE = 8192
_SPACE_SIGN = "▁"
_WORD_START = re.compile(r"(?<=\S) (?=\S)")


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1 letters stand
    for themselves, the others follow from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the runs of values that end at ``ends``."""
    totals = np.concatenate([[0], np.cumsum(values)])[ends]
    return np.diff(totals, prepend=0)


class _Side:
    """The tokens of one tokenizer: their bytes, and their ids as they are shown in a group, where
    ``closing`` follows the last one."""

    def __init__(self, tokens: list[bytes], closing: str) -> None:
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._data = np.frombuffer(b"".join(tokens), np.uint8)
        self._names = [f"{i}{mark}" for i in range(len(tokens)) for mark in (",", closing)]

    def spells(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the tokens of each word have its exact bytes."""
        lengths = self.sizes[ids]
        ends = np.cumsum(lengths)
        right = _sums(lengths, np.cumsum(counts)) == sizes
        if not right.all():
            # Words of another length are left out, so the bytes of the others stay in step.
            kept = np.repeat(right, counts)
            right[right] = self.spells(ids[kept], counts[right], data[np.repeat(right, sizes)], sizes[right])
            return right
        at = np.arange(len(data)) + np.repeat(self._starts[ids] - (ends - lengths), lengths)
        return _sums(self._data[at] != data, np.cumsum(sizes)) == 0

    def names(self, ids: np.ndarray, last: np.ndarray) -> Iterator[str]:
        return map(self._names.__getitem__, (2 * ids + last).tolist())


class Alignment(NamedTuple):
    """Aligned words: whether the tokens have a word's bytes, the numbers of tokens and groups, the groups as
    text with a semicolon after each, and all links, which end for a word where ``link_ends`` says."""

    whole: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    shown: list[str]
    links: np.ndarray
    link_ends: np.ndarray


class Tokenizers:
    """A byte-level tokenizer (A) and a piece tokenizer that adds the first space itself (B)."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        letters = _byte_of_letter()
        known = json.loads(byte_level)["model"]["vocab"]
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in known.items() if letters.keys() >= set(token)}
        # The ids of byte-level vocabularies follow the order of merges, so they serve as ranks.
        self._a = Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=pieces)
        vocabulary = {i: token for token, i in ranks.items()}
        self._side_a = _Side([vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)], "|")
        self._side_b = _Side([self._piece_bytes(i) for i in range(self._b.get_piece_size())], ";")

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace(_SPACE_SIGN, " ").encode()

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers and their numbers in each word."""
        found = ([], [], [], [])
        for start in range(0, len(words), _WORDS_AT_ONCE):
            part = words[start : start + _WORDS_AT_ONCE]
            ids_a = [self._a.encode_ordinary(" " + word) for word in part]
            for k, ids in ((0, ids_a), (2, self._b.encode(part, num_threads=1))):
                counts = np.fromiter(map(len, ids), np.int64, len(ids))
                found[k].append(np.fromiter(chain.from_iterable(ids), np.int64, int(counts.sum())))
                found[k + 1].append(counts)
        return tuple(np.concatenate(x or [np.empty(0, np.int64)]) for x in found)

    def align(self, words: list[str]) -> Alignment:
        """Words that stand after a space each."""
        texts = [b" " + w.encode() for w in words]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        data = np.frombuffer(b"".join(texts), np.uint8)
        ids_a, n_a, ids_b, n_b = self._encode(words)
        whole = self._side_a.spells(ids_a, n_a, data, sizes) & self._side_b.spells(ids_b, n_b, data, sizes)
        ids_a, ids_b = ids_a[np.repeat(whole, n_a)], ids_b[np.repeat(whole, n_b)]
        n_a, n_b = n_a * whole, n_b * whole
        ends_a, ends_b = np.cumsum(self._side_a.sizes[ids_a]), np.cumsum(self._side_b.sizes[ids_b])
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        met = np.append(ends[1:] == ends[:-1], False)
        # Between two ends of any tokens lies one link: one token of each tokenizer covers those bytes.
        either, both = ends[~met], ends[met]
        links = ids_a[np.searchsorted(ends_a, either)] << 32 | ids_b[np.searchsorted(ends_b, either)]
        last = np.cumsum(sizes * whole)
        group_ends = np.searchsorted(both, last, "right")

        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        names = [*self._side_a.names(ids_a, ends_a == both[group_a]), *self._side_b.names(ids_b, ends_b == both[group_b])]
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        names = list(map(names.__getitem__, order.tolist()))
        bounds = [0, *np.cumsum(n_a + n_b).tolist()]
        shown = ["".join(names[a:b]) for a, b in zip(bounds, bounds[1:])]
        return Alignment(whole, n_a, n_b, np.diff(group_ends, prepend=0), shown, links, np.searchsorted(either, last, "right"))


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def _decoded(raw: bytes) -> str | None:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return None


def _aligned_block(number: int, texts: list[tuple[bytes, int, bytes]], tokenizers: Tokenizers) -> dict:
    """The row that describes a block of texts, each given with its key and number of copies."""
    parts, counts, decoded = [], [], []
    for _, _, raw in texts:
        text = _decoded(raw)
        found = _WORD_START.split(text or "")
        decoded.append(text is not None)
        parts.extend(found)
        counts.append(len(found))
    known = {word: k for k, word in enumerate(dict.fromkeys(parts))}
    words, ends = np.fromiter(map(known.__getitem__, parts), np.int32, len(parts)), np.cumsum(counts)
    found = tokenizers.align(list(known))
    whole = (_sums(~found.whole[words], ends) == 0) & decoded
    sizes = np.diff(ends, prepend=0)
    kept = np.repeat(whole, sizes)
    n_links = np.diff(found.link_ends, prepend=0)
    measures = [np.where(whole, _sums(x[words], ends), 0).tolist() for x in (found.n_a, found.n_b, found.n_groups, n_links)]
    starts = (ends - sizes).tolist()
    listed = words.tolist()
    hashes = [
        hashlib.sha256("".join([found.shown[w] for w in listed[a:b]])[:-1].encode()).hexdigest() if ok else ""
        for a, b, ok in zip(starts, ends.tolist(), whole)
    ]
    copies = np.repeat(np.array([x[1] for x in texts], np.int64), sizes)
    uses = np.zeros(len(known), np.int64)
    np.add.at(uses, words[kept], copies[kept])
    pairs, which = np.unique(found.links, return_inverse=True)
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, which, np.repeat(uses, n_links))
    names = ("key", "copies", *MEASURES, "groups_sha256")
    rows = zip([x[0] for x in texts], [x[1] for x in texts], *measures, hashes)
    return {
        "block": number,
        "texts": [dict(zip(names, row)) for row in rows],
        "words": words[kept], "word_ends": np.cumsum(np.where(whole, sizes, 0)),
        "links": found.links, "link_ends": found.link_ends,
        "pairs": [{"pair": p, "links": n} for p, n in zip(pairs.tolist(), counts.tolist()) if n],
    }


def aligned_texts(texts: DataFrame, byte_level_file: str, piece_file: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Distinct texts in blocks, each with its measures and its links.

    ``texts`` has the columns key, copies and text. The tokenizers' files are read on the Spark driver, so
    executors don't need them.
    """
    ship_package(texts.sparkSession)
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        definitions = texts.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    schema = to_arrow_schema(DataType.fromDDL(BLOCK_SCHEMA))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*definitions.value)
        number = TaskContext.get().partitionId() << 32
        block, size = [], 0

        def built() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_aligned_block(number, block, tokenizers)], schema)

        for batch in batches:
            rows = (batch.column(c) for c in ("key", "copies", "text"))
            for key, copies, text in zip(*rows):
                block.append((key.as_py(), copies.as_py(), text.as_py()))
                size += len(block[-1][2])
                if size >= block_bytes:
                    yield built()
                    number, block, size = number + 1, [], 0
        if block:
            yield built()

    return texts.select("key", "copies", F.col("text").cast("binary").alias("text")).mapInArrow(align, BLOCK_SCHEMA)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """pair, how many links of the corpus hold it, and whether no other pair with its B token has more."""
    counts = blocks.select(F.inline("pairs")).groupBy("pair").agg(F.sum("links").alias("count"))
    token_b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(token_b)))


def text_measures(blocks: DataFrame) -> DataFrame:
    """Each distinct text's measures, with n_best and count_sum, which compare its links with the
    corpus."""
    asked = blocks.select(F.col("block").alias("asked_by"), F.explode("pairs.pair").alias("pair"))
    counts = asked.join(pair_counts(blocks), "pair")
    measured = DataType.fromDDL(f"{_TEXT}, n_best long, count_sum long")
    names = measured.names

    def measure(block: pa.Table, counts: pa.Table) -> pa.Table:
        pairs = counts.column("pair").to_numpy()
        order = np.argsort(pairs)
        words, word_ends, links, link_ends = (
            block.column(c).combine_chunks().values.to_numpy() for c in ("words", "word_ends", "links", "link_ends")
        )
        # Links of texts without tokens may have no count, and no text asks for them.
        place = np.searchsorted(pairs[order], links)
        place = np.append(order, -1)[place]
        found = []
        for column in ("best", "count"):
            values = np.append(counts.column(column).to_numpy().astype(np.int64), 0)
            found.append(_sums(_sums(values[place], link_ends)[words], word_ends))
        texts = block.column("texts").combine_chunks().values
        columns = [texts.field(k) for k in range(texts.type.num_fields)]
        return pa.table([*columns, *map(pa.array, found)], names=names)

    return blocks.drop("pairs").groupBy("block").cogroup(counts.groupBy("asked_by")).applyInArrow(measure, measured)


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """doc_id and the measures of every document's text."""
    docs = docs.select("doc_id", F.col("text").cast("string"))
    filled = docs.where("text <> ''")
    key = F.unhex(F.sha2("text", 256)).alias("key")
    texts = filled.groupBy("text").agg(F.count("*").alias("copies")).select(key, "copies", "text")
    blocks = stored(aligned_texts(texts, byte_level_file, piece_file), "alignments")
    measured = stored(text_measures(blocks), "measures")
    numbers = [*MEASURES, "n_best", "count_sum"]
    found = with_found(filled.select("doc_id", key), measured, ["key"], "copies")
    none = [F.lit(0).cast("long").alias(c) for c in numbers]
    return found.select("doc_id", *numbers, "groups_sha256").unionByName(
        docs.where("text is null or text = ''").select("doc_id", *none, F.lit("").alias("groups_sha256"))
    )


def document_alignments(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document of the corpus with the measures of its alignment. ``tokenizer_dir`` defaults to the
    environment's ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_documents(read_table(spark, tables, "documents"), *files)
