"""Reading corpus tables and encoding texts into token ids."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"

#: Characters of texts that are split into words together.
TOGETHER = 4_000_000
#: Distinct pieces of words after which a worker starts a new dictionary; it still looks into the previous one.
REMEMBERED_PIECES = 200_000

#: Letters that have one letter as lower case and no other composed form, and marks that begin no special token.
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ſ"
MARKS = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
PLAIN_WORD = f"^[{LATIN}]*[{re.escape(MARKS)}]*$"
PLAIN_PIECE = re.compile(f"[{LATIN}]*|[{re.escape(MARKS)}]*")


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: visible Latin-1 for itself, the rest from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + k for k, b in enumerate(hidden)}


LETTERS = byte_letters()


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the corpus tables in ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def row_key() -> list[Column]:
    """Columns ``_id`` and ``_text_hash`` that find a document's row again.

    Rows that share both are repeats of one document.
    """
    return [F.col("doc_id").alias("_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text_hash")]


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content, to send to tasks.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, one word at a time.

    Valid for tokenizers that ignore case, never join text across a space or
    line break, split letters from punctuation and spell bytes as letters, as
    ``word_bpe_49k.json`` does.  Texts are split together, and each of
    their different words is looked at once.  The pieces of a word, such as its
    letters and a comma, have mostly been seen before, so their ids come from a
    dictionary.

    Send it to tasks by broadcast.  Each worker process then fills one
    dictionary for all its tasks and frees it when it turns to other work.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        self.file, self.tokenizer = tokenizer, Tokenizer.from_str(tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return WordEncoder, (self.file,)

    def _encode(self, piece: str) -> bytes:
        t, split = self.tokenizer, [piece]
        if not PLAIN_PIECE.fullmatch(piece):
            if any(s in piece for s in self.special):
                return array("I", t.encode(piece, add_special_tokens=False).ids).tobytes()
            split = [p for p, _ in t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(piece))]
        elif not piece.isascii():
            split = [piece.encode().decode("latin-1").translate(LETTERS)]
        return array("I", [i.id for p in split for i in t.model.tokenize(p)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = self.older.get(piece) or self._encode(piece)
        return ids

    def _together(self, texts: list[str]) -> list[bytes]:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        if len(self.pieces) > REMEMBERED_PIECES:
            self.older, self.pieces = self.pieces, {}
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        # Two pieces a word: letters and the marks behind them, or any other word and nothing.
        word, plain = coded.dictionary, pc.match_substring_regex(coded.dictionary, PLAIN_WORD)
        pieces = pa.concat_arrays([
            pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(word, MARKS)), word),
            pc.if_else(plain, pc.replace_substring_regex(word, f"^[{LATIN}]+", ""), "")]).dictionary_encode()
        known = pa.array(map(self._piece, pieces.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary())
        ids = known.take(pa.array(pieces.indices.to_numpy().reshape(2, -1).T[coded.indices.to_numpy()].ravel()))
        # The ids of all words lie one after the other, so those of a text are one range.
        _, ends, data = ids.buffers()
        ends, data = np.frombuffer(ends, np.int64)[2 * words.offsets.to_numpy()].tolist(), memoryview(data or b"")
        return [bytes(data[i:j]) for i, j in pairwise(ends)]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; none for a null or empty one."""
        some, chars = [], 0
        for text in texts:
            some.append(text or "")
            chars += len(some[-1])
            if chars > TOGETHER:
                yield from self._together(some)
                some, chars = [], 0
        if some:
            yield from self._together(some)

    def encode(self, text: str | None) -> bytes:
        """The ids of one text."""
        return next(self.encode_all([text]))
