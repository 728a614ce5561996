"""SentencePiece encoding and decoding that keeps the place of every piece in the source text.

A text is normalised first: at each place the longest entry of the model's
compiled character map applies, and every byte of the result keeps the offset of
the source bytes it came from. The normalised text is cut where no piece can
reach across, the parts are merged pair by pair, best score first, and each piece
is projected back to the source bytes it covers. Equal parts are merged once per task.

Works with BPE models that write unknown characters as byte pieces. Null texts are
empty; an empty text has no pieces beside the begin and end ids and decodes to an
empty text. Repeated rows are encoded alike.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
from collections.abc import Callable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from shelfcast.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: The visible mark that models write for a space; normalised texts hold a space instead.
SPACE_MARK = "▁"
#: Bytes of parts that a task keeps with their pieces; the table starts anew when full.
KEPT_BYTES = 20_000_000
#: Characters up to which looking for the best pair anew is faster than keeping open pairs in a heap; the pieces are the same.
SHORT_PART = 60
NO_RANK = float("inf")
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# A byte that is no part of a character becomes one replacement character.
codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class CharacterMap:
    """The compiled character map: a double-array trie over source bytes, then the texts that its values point to."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.texts = compiled[4 + size:]
        self.starts = re.compile(self._start_pattern(), re.DOTALL)

    def _step(self, place: int, byte: int) -> tuple[int, int | None] | None:
        """Follow one byte from a node: the next node, and the value if an entry ends there."""
        unit = self.units[place ^ byte] if place ^ byte < len(self.units) else 0
        if unit & 0x800000FF != byte:
            return None
        below = place ^ byte ^ self._offset(unit)
        return below, self.units[below] & 0x7FFFFFFF if unit >> 8 & 1 else None

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)

    def _start_pattern(self) -> bytes:
        """Matches wherever an entry may begin, by its first two bytes, so that other text is passed over at once."""
        seconds: dict[bytes, list[int]] = {}
        for first in range(256) if self.units else ():
            found = self._step(self._offset(self.units[0]), first)
            if found:
                node, value = found
                after = b"" if value is not None else bytes(b for b in range(256) if self._step(node, b))
                seconds.setdefault(after, []).append(first)

        def any_of(members: bytes) -> bytes:
            return b"[" + b"".join(b"\\x%02x" % b for b in members) + b"]" if members else b""

        # The mark itself stands for a space in every model.
        return b"|".join([SPACE_MARK.encode(), *(any_of(bytes(firsts)) + any_of(after) for after, firsts in seconds.items())])

    def longest(self, text: bytes, start: int) -> tuple[bytes, int] | None:
        """What the longest entry at ``start`` becomes, and where it ends."""
        found = None
        if self.units:
            node = self._offset(self.units[0])
            for end in range(start, len(text)):
                step = self._step(node, text[end])
                if step is None:
                    break
                node, value = step
                if value is not None:
                    found = self.texts[value:self.texts.index(b"\0", value)], end + 1
        if found is None and text.startswith(SPACE_MARK.encode(), start):
            found = b" ", start + 3
        return found


class PieceEncoder:
    """Encodes texts to piece ids and back."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        trainer, self.rules = proto.trainer_spec, proto.normalizer_spec
        kinds = {piece.type for piece in proto.pieces}
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only BPE models with byte pieces and without user-defined or unused pieces can be read")
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.add_prefix, self.one_space = self.rules.add_dummy_prefix, self.rules.remove_extra_whitespaces
        del self.rules
        self.begin, self.end = trainer.bos_id, trainer.eos_id
        pieces = [(piece.piece.replace(SPACE_MARK, " "), piece.type, piece.score) for piece in proto.pieces]
        self.ids = {text: i for i, (text, kind, _) in enumerate(pieces) if kind == NORMAL}
        self.ranks = {text: -pieces[i][2] for text, i in self.ids.items()}
        self.byte_ids = [0] * 256
        self.written = []
        for i, (text, kind, _) in enumerate(pieces):
            if kind == BYTE:
                self.byte_ids[int(text[3:5], 16)] = i
            self.written.append({NORMAL: text.encode(), UNKNOWN: trainer.unk_surface.encode(), CONTROL: b"",
                                 BYTE: bytes([int(text[3:5], 16)]) if kind == BYTE else b""}[kind])
        self.spaced = {i for text, i in self.ids.items() if text.startswith(" ")}
        crossing = any(re.search("[^ ] ", text) for text in self.ids)
        self.parts = re.compile(b".+" if crossing else b" *[^ ]+| +", re.DOTALL)
        self.known: dict[bytes, tuple[bytes, bytes]] = {}
        self.known_bytes = 0

    @classmethod
    def load(cls, path: str) -> PieceEncoder:
        with open(path, "rb") as file:
            return cls(file.read())

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray | None]:
        """The normalised text, and the source offset of each of its bytes and of its end; ``None`` where nothing moved but for the prefix."""
        result, offsets, done = [], [], 0
        start = self.map.starts.search(text)
        while start:
            found = self.map.longest(text, start.start())
            if found:
                new, end = found
                result += [text[done:start.start()], new]
                offsets += [np.arange(done, start.start()), np.full(len(new), start.start())]
                done = end
            start = self.map.starts.search(text, found[1] if found else start.start() + 1)
        plain = b"".join([*result, text[done:]])
        source = np.concatenate([*offsets, np.arange(done, len(text) + 1)]) if done else None
        if self.one_space and (plain[:1] == b" " or plain[-1:] == b" " or b"  " in plain):
            space = np.frombuffer(plain, np.uint8) == 32
            last = len(plain) - len(plain.rstrip(b" "))
            kept = ~(space & np.concatenate([[True], space[:-1]]))
            kept[len(plain) - last:] = False
            source = np.arange(len(text) + 1) if source is None else source
            plain, source = bytes(np.frombuffer(plain, np.uint8)[kept]), np.append(source[:-1][kept], source[len(plain) - last])
        if self.add_prefix and plain:
            plain, source = b" " + plain, None if source is None else np.concatenate([source[:1], source])
        return plain, source

    def _merge(self, part: str) -> list[str]:
        """Pieces and single characters of a part: the pair whose union has the best score merges first, then the leftmost."""
        return self._merge_short(part) if len(part) <= SHORT_PART else self._merge_long(part)

    def _merge_short(self, part: str) -> list[str]:
        rank_of, symbols = self.ranks.get, list(part)
        ranks = [rank_of(a + b, NO_RANK) for a, b in zip(part, part[1:])] + [NO_RANK]
        while (best := min(ranks)) != NO_RANK:
            i = ranks.index(best)
            symbols[i] = union = symbols[i] + symbols.pop(i + 1)
            del ranks[i]
            ranks[i] = rank_of(union + symbols[i + 1], NO_RANK) if i + 1 < len(symbols) else NO_RANK
            if i:
                ranks[i - 1] = rank_of(symbols[i - 1] + union, NO_RANK)
        return symbols

    def _merge_long(self, part: str) -> list[str]:
        symbols, after, before = list(part), list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        ranks, size = self.ranks, len(part)
        open_pairs = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(part, part[1:])) if a + b in ranks]
        heapq.heapify(open_pairs)
        while open_pairs:
            _, left, union = heapq.heappop(open_pairs)
            right = after[left]
            if right == size or symbols[left] + symbols[right] != union or not symbols[left]:
                continue
            symbols[left], symbols[right] = union, ""
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if (new := union + symbols[following]) in ranks:
                    heapq.heappush(open_pairs, (ranks[new], left, new))
            previous = before[left]
            if previous >= 0 and (new := symbols[previous] + union) in ranks:
                heapq.heappush(open_pairs, (ranks[new], previous, new))
        return [symbol for symbol in symbols if symbol]

    def _encode_part(self, part: bytes) -> tuple[bytes, bytes]:
        """Ids of a part and the normalised bytes that each of them takes, packed; of an unknown character's bytes the last takes all."""
        ids, sizes = [], []
        for piece in self._merge(part.decode("utf-8", "each_byte")):
            known = self.ids.get(piece)
            if known is not None:
                ids.append(known)
                sizes.append(len(self.written[known]))
            else:
                ids += [self.byte_ids[b] for b in piece.encode()]
                sizes += [0] * (len(piece.encode()) - 1) + [len(piece.encode())]
        return pack(f"<{len(ids)}I", *ids), pack(f"<{len(ids)}I", *sizes)

    def _encoded(self, text: bytes, which: int) -> bytes:
        """Packed ids (0) or sizes (1) of a normalised text."""
        parts = self.parts.findall(text)
        known, packed = self.known, []
        for part in parts:
            found = known.get(part)
            if found is None:
                found = self._encode_part(part)
                self.known_bytes += 10 * len(part) + 200
                if self.known_bytes > KEPT_BYTES * 10:
                    known.clear()
                    self.known_bytes = 0
                known[part] = found
            packed.append(found[which])
        return b"".join(packed)

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a text, with the begin and end ids."""
        inner = self._encoded(self.normalise(text)[0], 0)
        return np.concatenate([[self.begin], np.frombuffer(inner, "<u4"), [self.end]]).astype("<u4")

    def spans(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First source byte of each id and the byte after its last.

        The begin and end ids take no bytes, and of a character written as byte pieces the last takes all.
        """
        plain, source = self.normalise(text)
        if source is None:
            source = np.concatenate([[0] * (len(plain) > len(text)), np.arange(len(text) + 1)]).astype(np.int64)
        stops = np.cumsum(np.frombuffer(self._encoded(plain, 1), "<u4"), dtype=np.int64)
        edges = source[np.concatenate([[0], stops])]
        return np.concatenate([edges[:1], edges]), np.concatenate([edges[:1], edges[1:], edges[-1:]])

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; begin and end ids write nothing, and the space put before a text is taken off again."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "each_byte")
        first = next((i for i in ids if self.written[i]), None)
        return text[1:] if (self.add_prefix or self.one_space) and first in self.spaced else text


def load_encoder(folder: str | None = None) -> PieceEncoder:
    """The piece model of a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return PieceEncoder.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def piece_digests(encoder: PieceEncoder, with_pieces: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode and decode Arrow batches of ``doc_id, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids_sha256, decoded_sha256, kept = [], [], [], []
            for text in batch.column("text"):
                source = text.as_py() or b""
                ids = encoder.encode(source)
                counts.append(len(ids))
                ids_sha256.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded_sha256.append(hashlib.sha256(encoder.decode(ids.tolist()).encode()).hexdigest())
                if with_pieces:
                    kept.append((ids.astype(np.int32), *encoder.spans(source)))
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                       "ids_sha256": pa.array(ids_sha256, pa.string()), "decoded_sha256": pa.array(decoded_sha256, pa.string())}
            for i, (name, kind) in enumerate(PIECE_COLUMNS.items() if with_pieces else ()):
                columns[name] = pa.array([row[i] for row in kept], pa.list_(kind))
            yield pa.RecordBatch.from_pydict(columns)

    return run


PIECE_COLUMNS = {"piece_ids": pa.int32(), "starts": pa.int64(), "stops": pa.int64()}


def encode_documents(documents: DataFrame, encoder: PieceEncoder, with_pieces: bool = True) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document and, if wanted, its pieces.

    These are ``piece_ids`` and the source bytes, from ``starts`` up to ``stops``, that each covers.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        piece_digests(encoder, with_pieces), schema + (", piece_ids array<int>, starts array<long>, stops array<long>" if with_pieces else ""))


def piece_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document of ``data_dir`` into pieces and decode it again: token counts and digests of both."""
    return encode_documents(read_table(spark, data_dir, "documents"), load_encoder(), with_pieces=False)
