"""Byte-pair encoding and decoding with a given vocabulary, in batched NumPy rounds.

Texts are split into words; each distinct word is encoded once per task and
kept. The symbols of all new words of a batch lie in one flat array. In each
round, every adjacent pair looks up its merge rank by binary search over the
sorted pair keys, and each word merges its lowest-ranked pair, until no word
has a pair left.

Vocabulary files are in the JSON format of the ``tokenizers`` library: byte-level
BPE with an end-of-word suffix, Unicode NFC, lower case, special tokens matched
in the raw text. Null texts are empty; an empty text has no tokens and decodes
to an empty text. Repeated rows are encoded alike.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from shelfcast.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Characters of text whose words are held at once.
PIECE_CHARS = 2_000_000
#: Characters of the encoded words that a task keeps; the table starts anew when full.
CACHED_CHARS = 3_000_000
#: Latin to Cyrillic, punctuation, kana, ideographs, hangul and older symbols: here all versions of the Unicode tables agree.
STABLE_TEXT = ("\x00-\u036e\u0391-\u0527\u0905-\u0939\u1e00-\u1eff\u2010-\u205e\u20a0-\u20b5\u2190-\u23e8\u2500-\u26ff"
               "\u3000-\u3029\u3041-\u3096\u30a1-\u30fe\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uffbe\U0001f300-\U0001f320\U0001f600-\U0001f640")
UNSTABLE = re.compile(f"[^{STABLE_TEXT}]")
SPACED = regex.compile(r"\S+")
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@cache
def library_splitter(pattern: str) -> tuple[normalizers.Normalizer, pre_tokenizers.PreTokenizer]:
    return (normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]),
            pre_tokenizers.Split(Regex(pattern), "removed", invert=True))


def library_words(pattern: str, text: str) -> list[str]:
    """Words of a text without spaces by the ``tokenizers`` library, whose tables of letters, cases and accents are its own."""
    normalizer, splitter = library_splitter(pattern)
    return [word for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]


class BpeTokenizer:
    """Encodes texts to token ids and back."""

    def __init__(self, definition: dict):
        model, suffix = definition["model"], definition["model"]["end_of_word_suffix"] or ""
        vocabulary = model["vocab"]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.tokens = {i: t for t, i in (vocabulary | self.special).items()}
        self.inner = np.array([vocabulary[letters[b]] for b in range(256)], dtype=np.int64)
        self.last = np.array([vocabulary[letters[b] + suffix] for b in range(256)], dtype=np.int64)
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]], dtype=np.int64)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks, self.merged = keys[order], order, pairs[order, 2]
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.pattern = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word_pattern = regex.compile(self.pattern)
        self.known: dict[str, tuple[int, ...]] = {}
        self.known_chars = 0

    @classmethod
    def load(cls, path: str) -> BpeTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def words(self, text: str) -> list[str]:
        """Normalised words and special tokens of a text, in order."""
        found, start = [], 0
        for special in self.special_pattern.finditer(text):
            found += self._plain_words(text[start:special.start()])
            found.append(special[0])
            start = special.end()
        return found + self._plain_words(text[start:] if start else text)

    def _plain_words(self, text: str) -> list[str]:
        if not UNSTABLE.search(text):
            return self._stable_words(text)
        stretches = SPACED.findall(text)
        return list(chain.from_iterable(
            library_words(self.pattern, s) if UNSTABLE.search(s) else self._stable_words(s) for s in stretches))

    def _stable_words(self, text: str) -> list[str]:
        # Each character is lowered by itself, so a capital sigma that ends a word doesn't become a final one.
        return self.word_pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that aren't known yet, all at once."""
        if self.known_chars > CACHED_CHARS:
            self.known.clear()
            self.known_chars = 0
        if not self.known:
            self.known.update({t: (i,) for t, i in self.special.items()})
        new = sorted(set(words).difference(self.known))
        if new:
            self.known_chars += sum(map(len, new))
            self.known.update(zip(new, self._merge([w.encode("utf-8", "surrogatepass") for w in new])))

    def _merge(self, words: list[bytes]) -> Iterator[tuple[int, ...]]:
        lengths = np.array([len(w) for w in words])
        symbols = self.inner[np.frombuffer(b"".join(words), dtype=np.uint8)]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[np.frombuffer(bytes(w[-1] for w in words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_owners = [], []
        while len(symbols):
            rank, merged = self._ranks(symbols, owner)
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            finished = best == NO_RANK
            if finished.any():
                done_symbols.append(symbols[finished])
                done_owners.append(owner[finished])
            chosen = (rank == best) & ~finished
            # Of overlapping pairs (aaa), the first, third ... merge.
            place = np.arange(len(symbols))
            run = np.maximum.accumulate(np.where(chosen & ~np.concatenate([[False], chosen[:-1]]), place, 0))
            chosen &= (place - run) % 2 == 0
            symbols = np.where(chosen, merged, symbols)
            stay = ~finished & ~np.concatenate([[False], chosen[:-1]])
            symbols, owner = symbols[stay], owner[stay]
        owner = np.concatenate(done_owners)
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate(done_symbols)[order].tolist()
        stops = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        return (tuple(ids[a:b]) for a, b in zip([0, *stops], stops))

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the pair that each symbol forms with the next one of its word, and what they merge to."""
        keys = np.append(symbols[:-1] << 32 | symbols[1:], -1)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == keys) & np.append(owner[:-1] == owner[1:], False)
        return np.where(known, self.pair_ranks[at], NO_RANK), self.merged[at]

    def encode(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """Token ids of each text; the words of about ``PIECE_CHARS`` characters are held at once."""
        held, size = [], 0
        for text in texts:
            held.append(self.words(text or ""))
            size += len(text or "")
            if size >= PIECE_CHARS:
                yield from self._ids(held)
                held, size = [], 0
        yield from self._ids(held)

    def _ids(self, texts: list[list[str]]) -> Iterator[list[int]]:
        self.learn(chain.from_iterable(texts))
        return (list(chain.from_iterable(map(self.known.__getitem__, words))) for words in texts)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens in their vocabulary form with a space between: the file names no decoder that would join them."""
        return " ".join(map(self.tokens.__getitem__, ids))


def load_tokenizer(folder: str | None = None) -> BpeTokenizer:
    """The word-level vocabulary of a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return BpeTokenizer.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def token_digests(tokenizer: BpeTokenizer, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode and decode Arrow batches of ``doc_id, text``."""
    written = {i: str(i) for i in tokenizer.tokens}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids_sha256, decoded_sha256, kept = [], [], [], []
            for ids in tokenizer.encode(text.as_py() for text in batch.column("text")):
                counts.append(len(ids))
                ids_sha256.append(hashlib.sha256(" ".join(map(written.__getitem__, ids)).encode()).hexdigest())
                decoded_sha256.append(hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())
                if with_ids:
                    kept.append(np.array(ids, dtype=np.int32))
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                       "ids_sha256": pa.array(ids_sha256, pa.string()), "decoded_sha256": pa.array(decoded_sha256, pa.string())}
            if with_ids:
                columns["token_ids"] = pa.array(kept, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return run


def tokenize_documents(documents: DataFrame, tokenizer: BpeTokenizer, with_ids: bool = True) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if wanted, ``token_ids`` of every document.

    The second digest is that of the text decoded from the ids, so a later
    reader can check what it decodes itself.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        token_digests(tokenizer, with_ids), schema + (", token_ids array<int>" if with_ids else ""))


def decode_tokens(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``decoded``, the text of the ``token_ids`` column; null ids have none."""

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(lambda row: None if row is None else tokenizer.decode(row.tolist()))

    return documents.withColumn("decoded", decoded("token_ids"))


def bpe_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document of ``data_dir`` and decode it again: token counts and digests of both."""
    return tokenize_documents(read_table(spark, data_dir, "documents"), load_tokenizer(), with_ids=False)
