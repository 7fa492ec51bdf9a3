"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers cut a text's bytes into ranges.  Where a range of each ends at
the same byte, the texts so far are equal, so these shared ends cut both id
lists into groups that cover the same bytes.  They are found by intersecting two
dictionaries from cumulative end to index.  The last tokens of a group end
together and are linked; over a corpus, the number of links of a pair tells how
well the two ids correspond.

Two linked tokens end at one byte, so the shorter one's bytes end the longer
one.  A token has no more endings than bytes, so there are never more linked
pairs than bytes in both vocabularies.  That bound holds for any corpus and
lets the pair counts be sent to every task.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import run_dir
from .common import read_table

FILE_A = "byte_bpe_50k.json"
FILE_B = "piece_bpe_32k.model"

#: The characters of Unicode's White_Space property, in a character class.
SPACE = " \\t\\n\\r\\x0b\\x0c\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: The same without blank and line feed, which alone always start new tokens after a word.
OTHER_SPACE = SPACE.removeprefix(" \\t\\n") + "\\t"
#: White space and the word behind it.  Plain words end before a punctuation mark, so that they are
#: met again with other marks.  No token of either kind reaches across these borders.
STRETCH = re.compile(f"[ \\n]?[A-Za-z]+(?=[.,;:!?])|[{SPACE}]*[^{SPACE}]+(?:[{OTHER_SPACE}][{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")
BORDER = re.compile(f"(?<=[^{SPACE}])[ \\n]")
MARK = re.compile("[A-Za-z][.,;:!?]")

#: Characters of a long text that are looked at together.
BLOCK = 1_000_000
#: Different stretches, and characters in them, after which a worker forgets those it has seen.
REMEMBERED = 100_000
REMEMBERED_CHARS = 16_000_000
#: Links that are counted together.
COUNTED = 1_000_000

#: Characters of written groups after which a task hands them on.
HANDED_ON = 4_000_000

ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"


def align(a_bytes: list[int], b_bytes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Cut two token lists over the same bytes into the smallest groups that cover equal ranges.

    Takes the tokens' lengths.  Returns each group's end in bytes and how many
    tokens of either list lie before it.
    """
    ends_a = dict(zip(accumulate(a_bytes), range(1, len(a_bytes) + 1), strict=True))
    ends_b = dict(zip(accumulate(b_bytes), range(1, len(b_bytes) + 1), strict=True))
    ends = sorted(ends_a.keys() & ends_b.keys())
    return ends, [*map(ends_a.__getitem__, ends)], [*map(ends_b.__getitem__, ends)]


def stretches(text: str) -> Iterator[list[str]]:
    """The text in stretches that both tokenizers encode independently, some at a time."""
    at = 0
    while at < len(text):
        border = BORDER.search(text, at + BLOCK)
        end = border.start() if border else len(text)
        yield STRETCH.findall(text, at, end)
        at = end


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: visible Latin-1 stands for itself, the rest follow from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Encodes stretches with both tokenizers and remembers how their tokens align.

    Send it to tasks by broadcast.  The tasks of a worker process then share
    what it remembers, and it is freed when the worker turns to other work.
    """

    def __init__(self, file_a: str, file_b: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.files = file_a, file_b
        self.a, self.b = Tokenizer.from_str(file_a), SentencePieceProcessor(model_proto=file_b)
        self.a.encode_special_tokens = True
        letters, b = _byte_letters(), self.b
        self.bytes_a = [bytes(letters[c] for c in t) if set(t) <= letters.keys() else t.encode()
                        for t in map(self.a.id_to_token, range(self.a.get_vocab_size()))]
        self.bytes_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i)
                        else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())]
        for t in self.bytes_b:
            word = t.decode("utf-8", "replace")
            if BORDER.search(word) or MARK.search(word) or "\n" in word[1:]:
                raise ValueError(f"token {word!r} of the second tokenizer joins a word to what follows it")
        self.sizes_a, self.sizes_b = [*map(len, self.bytes_a)], [*map(len, self.bytes_b)]
        self.blank = b.piece_to_id("▁")
        #: A pair of linked ids is kept as one number: the first id times this plus the second.
        self.radix = b.get_piece_size()
        #: The type of such a number, of four bytes if all pairs fit them, else eight.
        self.code = "I" if len(self.sizes_a) * self.radix <= 1 << 32 else "q"
        self.forget()

    def __reduce__(self) -> tuple:
        return Aligner, self.files

    def forget(self) -> None:
        #: Per stretch its numbers of tokens, its groups as text and its links; None if the bytes differ.
        self.known: dict[str, tuple[int, int, str, bytes] | None] = {}
        self.chars = 0

    def full(self) -> bool:
        return len(self.known) > REMEMBERED or self.chars > REMEMBERED_CHARS

    def _encode(self, some: list[str]) -> tuple[list[int], list[int]]:
        """The ids of some stretches, one after the other, under both tokenizers."""
        plain = [s for s in some if s[0] == " " and s[1:].isalpha()]
        # Words behind blanks never join, so they are encoded as one text.
        text = "".join(plain)
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids if plain else []
        b = self.b.encode(text[1:]) if plain else []
        for s in some[len(plain):]:
            a += self.a.encode(s, add_special_tokens=False).ids
            # The second tokenizer puts a blank before whatever it encodes, but not before nothing.
            b += (self.b.encode(s[1:]) or [self.blank]) if s[0] == " " else self.b.encode("a" + s)[1:]
        return a, b

    def _learn(self, new: list[str]) -> None:
        """Encode new stretches and align them all at once, as if they were one text."""
        new = sorted(new, key=lambda s: s[0] != " " or not s[1:].isalpha())
        (a, b), raw = self._encode(new), [s.encode() for s in new]
        if not b"".join(raw) == b"".join([self.bytes_a[i] for i in a]) == b"".join([self.bytes_b[i] for i in b]):
            if len(new) > 1:
                half = len(new) // 2
                self._learn(new[:half])
                self._learn(new[half:])
            else:
                self.known[new[0]] = None
            return
        ends, to_a, to_b = align([self.sizes_a[i] for i in a], [self.sizes_b[i] for i in b])
        text_a, text_b = [*map(str, a)], [*map(str, b)]
        groups = [f"{text_a[i] if j - i == 1 else ','.join(text_a[i:j])}|{text_b[k] if m - k == 1 else ','.join(text_b[k:m])}"
                  for i, j, k, m in zip([0, *to_a], to_a, [0, *to_b], to_b, strict=False)]
        links = array(self.code, [a[i - 1] * self.radix + b[j - 1] for i, j in zip(to_a, to_b, strict=True)]).tobytes()
        size = len(links) // len(ends)
        after = dict(zip(ends, range(1, len(ends) + 1), strict=True))
        at, at_a, at_b = 0, 0, 0
        for stretch, end in zip(new, accumulate(map(len, raw)), strict=True):
            to = after[end]
            i, j = to_a[to - 1], to_b[to - 1]
            self.known[stretch] = i - at_a, j - at_b, ";".join(groups[at:to]), links[size * at:size * to]
            at, at_a, at_b = to, i, j
        self.chars += sum(map(len, new))

    def aligned(self, text: str) -> tuple[int, int, int, str, bytes]:
        """The last columns of ``ALIGNED`` for one text."""
        out, n_a, n_b = ([], []), 0, 0
        for some in stretches(" " + text):
            if new := [*set(some).difference(self.known)]:
                self._learn(new)
            parts = [*map(self.known.__getitem__, some)]
            if None in parts:
                return 0, 0, 0, "", b""
            some_a, some_b, groups, links = zip(*parts, strict=True)
            n_a, n_b = n_a + sum(some_a), n_b + sum(some_b)
            out[0].append(";".join(groups))
            out[1].append(b"".join(links))
        links = b"".join(out[1])
        return n_a, n_b, len(links) // array(self.code).itemsize, ";".join(out[0]), links


def _numbers(links: pa.Array, code: str) -> tuple[np.ndarray, np.ndarray]:
    """All rows' links as one array, which shares the column's memory, and where each row's begin and end."""
    _, ends, data = links.cast(pa.large_binary()).buffers()
    ends = np.frombuffer(ends or b"", np.int64)[links.offset:links.offset + len(links) + 1] // np.dtype(code).itemsize
    return np.frombuffer(data or b"", code, ends[-1] if len(links) else 0), ends


def count_links(batches: Iterator[pa.RecordBatch], code: str) -> Iterator[pa.RecordBatch]:
    """Pairs and how often they occur in ``links``, the first column; some at a time, so a pair may come again."""
    for batch in batches:
        links, ends = _numbers(batch.column(0), code)
        for at in range(int(ends[0]) if len(ends) else 0, len(links), COUNTED):
            pair, n = np.unique(links[at:at + COUNTED], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int64)), pa.array(n)], ["pair", "n"])


def linked_pairs(aligned: DataFrame, code: str, radix: int) -> DataFrame:
    """Every linked pair of ids with its number of links ``n``, and whether it is its second id's ``best``.

    ``pair`` is the first id times ``radix`` plus the second.  Ties are all best.
    """
    top = F.max("n").over(Window.partitionBy(F.col("pair") % radix))
    return (aligned.select("links").mapInArrow(lambda batches: count_links(batches, code), "pair bigint, n bigint")
            .groupBy("pair").agg(F.sum("n").alias("n"))
            .withColumn("best", F.col("n") == top))


def align_documents(docs: DataFrame, file_a: str, file_b: bytes) -> DataFrame:
    """Align the tokens of every text under two tokenizers.

    ``file_a`` is the content of a byte-level BPE file, ``file_b`` that of a
    SentencePiece model, which puts a blank before a text; the first one is given
    the same blank.  Returns per row of ``docs``, repeats included: ``doc_id``,
    the numbers of tokens (``n_a``, ``n_b``), groups and links, ``n_best`` (links
    of a pair that no other of its second id outnumbers), ``count_sum`` (the
    links' pair counts, summed) and ``groups``, written as ``a1,a2|b1;a3|b2``.
    A text that is null or empty, or that a tokenizer does not give back byte
    for byte, has no tokens: zeros and an empty ``groups``.  Long texts are read
    in blocks; ``groups`` is about four times as long as its text.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "token_alignment")
    aligner = Aligner(file_a, file_b)
    sent, code, radix = spark.sparkContext.broadcast(aligner), aligner.code, aligner.radix

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, names = sent.value, [c.split()[0] for c in ALIGNED.split(", ")]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            doc_ids, texts = batch.columns
            rows, chars = [], 0
            for done, text in enumerate(texts, 1):
                if aligner.full():
                    aligner.forget()
                text = text.as_py()
                rows.append(aligner.aligned(text) if text else (0, 0, 0, "", b""))
                chars += len(rows[-1][-2])
                if chars > HANDED_ON or done == len(texts):
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids[done - len(rows):done], *map(pa.array, zip(*rows, strict=True), types)], names)
                    rows, chars = [], 0

    (docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(describe, ALIGNED)
     .write.option("compression", "zstd").parquet(path))
    aligned = spark.read.schema(ALIGNED).parquet(path)
    pairs = linked_pairs(aligned, code, radix).orderBy("pair").toPandas()
    counts = spark.sparkContext.broadcast([pairs[c].to_numpy() for c in pairs])

    @F.arrow_udf("n_best bigint, count_sum bigint")
    def rated(links: pa.Array) -> pa.Array:
        (pair, n, best), (numbers, ends) = counts.value, _numbers(links, code)
        at = (np.searchsorted(pair, numbers[i:j]) for i, j in pairwise(ends))
        sums = np.array([(best[i].sum(), n[i].sum()) for i in at], np.int64).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["n_best", "count_sum"])

    return (aligned.withColumn("r", rated("links"))
            .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "r.*", "groups"))


def tokenizer_files(folder: str | None = None) -> tuple[str, bytes]:
    """The contents of the two tokenizer files in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, FILE_A), encoding="utf-8") as a, open(os.path.join(folder, FILE_B), "rb") as b:
        return a.read(), b.read()


def aligned_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of every document align under a byte-level and a SentencePiece tokenizer."""
    found = align_documents(read_table(spark, source_dir, "documents"), *tokenizer_files(tokenizer_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        digest.alias("groups_sha256"))
