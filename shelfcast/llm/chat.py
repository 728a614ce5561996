"""Chat turns as training text, with typed content parts.

A turn is written as ``<|turn|>role<|text|>body<|end|>``. Its content is an
array of typed parts; a visitor flattens them into the body: text as it is,
images, audio and documents as placeholders in their order, with a record of
what each refers to and how many tokens it expands to. Control strings inside
texts get a backslash after their first character, so no text can end a turn,
and reading back takes it away again.

The loss mask is the span of the body in an assistant's turn (code points from
the start of the turn). Turns are formatted row by row, so the turns of one
very long conversation are spread over all tasks; only the digests of a whole
conversation read its turns one after another, as a stream.

Null texts and roles are empty. Turns are ordered by turn number, nulls first,
ties by role and text; repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows < or [ in a control string of this template or of other common ones.
CONTROL_REST = r"(?=\||/?s>|/?INST\])"
#: Type of the ``parts`` column that the formatter takes.
PARTS_TYPE = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
#: Sides of an image patch in pixels, audio tokens a second, tokens a document page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 12.5, 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL_REST, "$1$2")


class PartVisitor:
    """What stands in the text for each kind of part, its reference and its token count.

    A kind without a method of its own is visited as text. Subclass to add kinds
    or to count tokens another way.
    """

    kinds = ("image", "audio", "document")

    def visit(self, part: Column) -> Column:
        shown = self.text(part)
        for kind in self.kinds:
            shown = F.when(part["kind"] == kind, getattr(self, kind)(part)).otherwise(shown)
        return shown

    def text(self, part: Column) -> Column:
        return self._shown(escape(F.coalesce(part["text"], F.lit(""))), F.lit(None), F.lit(None), F.lit(0))

    def image(self, part: Column) -> Column:
        patches = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
        return self._attached("image", part, patches)

    def audio(self, part: Column) -> Column:
        return self._attached("audio", part, F.ceil(part["seconds"] * AUDIO_RATE))

    def document(self, part: Column) -> Column:
        return self._attached("document", part, part["pages"] * PAGE_TOKENS)

    def _attached(self, kind: str, part: Column, tokens: Column) -> Column:
        return self._shown(F.lit(f"<|{kind}|>"), F.lit(kind), part["ref"], F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)))

    @staticmethod
    def _shown(shown: Column, kind: Column, ref: Column, tokens: Column) -> Column:
        return F.struct(shown.alias("shown"), kind.cast("string").alias("kind"), ref.cast("string").alias("ref"),
                        tokens.cast("long").alias("tokens"))


def join_texts(parts: Column, kinds: tuple[str, ...]) -> Column:
    """Parts with neighbouring texts made one, so that no control string forms where two of them meet."""

    def is_text(part: Column) -> Column:
        return ~F.coalesce(part["kind"].isin(*kinds), F.lit(False))

    def add(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        both = last.withField("text", F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit(""))))
        return F.when((F.size(done) > 0) & is_text(last) & is_text(part), F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(both))).otherwise(
            F.concat(done, F.array(part)))

    several = F.aggregate(parts, F.slice(parts, 1, 0), add)
    return F.when(F.size(parts) > 1, several).otherwise(parts)


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """``conv_id, turn, formatted, loss_start, loss_end, attachments, attachment_tokens`` of each row.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (``PARTS_TYPE``).
    ``attachments`` lists ``kind``, ``ref`` and ``tokens`` in the order of their placeholders.
    """
    visitor = visitor or PartVisitor()
    parts = F.transform(join_texts(F.coalesce("parts", F.array()), visitor.kinds), visitor.visit)
    start = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    shown = turns.select("conv_id", "turn", "role", parts.alias("shown"), start.alias("start"))
    body = F.array_join(F.transform("shown", lambda p: p["shown"]), "")
    attached = F.filter("shown", lambda p: p["kind"].isNotNull())
    trained = F.col("role") == "assistant"
    return shown.select(
        "conv_id", "turn", F.concat("start", body, F.lit(END)).alias("formatted"),
        F.when(trained, F.char_length("start")).alias("loss_start"),
        F.when(trained, F.char_length("start") + F.char_length(body)).alias("loss_end"),
        F.transform(attached, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"),
                                                 p["tokens"].alias("tokens"))).alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda total, p: total + p["tokens"]).alias("attachment_tokens"),
    )


def text_parts(text: Column) -> Column:
    """Plain text as a ``parts`` array of one text part."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages")))


def read_turns(formatted: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, trained_text, formatted_chars`` read back from formatted turns."""
    whole = F.col("formatted")
    role_end = F.instr(whole, TEXT)
    role = F.substring(whole, F.lit(len(TURN) + 1), role_end - len(TURN) - 1)
    text_start = role_end + len(TEXT)
    text = F.substring(whole, text_start, F.char_length(whole) - len(END) - text_start + 1)
    trained = F.substring(whole, F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.select("conv_id", "turn", unescape(role).alias("role"), unescape(text).alias("text"),
                            unescape(trained).alias("trained_text"),
                            F.char_length(whole).cast("long").alias("formatted_chars"))


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from sorted turns; only running digests are held."""
    current, turns = None, None
    for batch in batches:
        done = []
        for conv, role, text, trained, chars in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if turns is None or conv != current:
                if turns is not None:
                    done.append(_row(current, counts, turns, loss))
                current, counts, turns, loss = conv, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
            turns.update(f"{role}\n{text}\n".encode())
            counts[0] += 1
            counts[2] += chars
            if trained is not None:
                loss.update(trained.encode())
                counts[1] += len(trained)
        yield pa.RecordBatch.from_pylist(done, schema=DIGESTS)
    if turns is not None:
        yield pa.RecordBatch.from_pylist([_row(current, counts, turns, loss)], schema=DIGESTS)


def _row(conv, counts, turns, loss) -> dict:
    return dict(zip(DIGESTS.names, (conv, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns, trained text and length of each conversation, as counts and SHA-256 digests."""
    order = ["conv_id", "turn", "role", "text"]
    turns = read_turns(formatted).repartition("conv_id").sortWithinPartitions(*order)
    return turns.select("conv_id", "role", "text", "trained_text", "formatted_chars").mapInArrow(
        _digest_stream, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
