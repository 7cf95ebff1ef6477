"""Format conversations of typed content parts as training text.

A turn is written as ``<turn>role``, a line feed, its parts in order, and ``</turn>`` with a line
feed. An attachment becomes a placeholder such as ``<image/>``, which a model later expands into
many tokens. Control strings that occur in text are escaped with a backslash after the ``<``, which
prevents turn injection and is reversible.
"""

import hashlib
import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.operators.lookup import Lookup, attach

PARTS_SCHEMA = (
    "array<struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>>"
)

_SEGMENT_SCHEMA = """segment bigint, whole boolean, text string, n_turns bigint, n_tokens bigint,
    loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<type: string, uri: string, start: bigint, n_tokens: bigint>>"""
_DIGEST_SCHEMA = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_tokens bigint"""

_OPEN, _CLOSE = "<turn>", "</turn>\n"
_CONTROL_LOOKAHEAD = r"(?=\\*(?:/?turn|(?:image|audio|document)/)>)"
_TURN = re.compile(f"{_OPEN}([^\n]*)\n(.*?){_CLOSE}", re.DOTALL)
_ROWS_PER_BATCH = 64


def escape(text: str) -> str:
    """Escape control strings in ``text``. Other text, including backslashes, is unchanged."""
    return re.sub(f"<{_CONTROL_LOOKAHEAD}", r"<\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(rf"<\\{_CONTROL_LOOKAHEAD}", "<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each turn in a formatted text."""
    for turn in _TURN.finditer(formatted):
        yield unescape(turn[1]).replace("%0A", "\n").replace("%25", "%"), unescape(
            turn[2]
        )


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` column for a turn with a single text part."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5)).cast(PARTS_SCHEMA)


@dataclass(frozen=True)
class Text:
    """A text part, written inline in the formatted text."""

    text: str

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment, which expands to one token per patch."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment, which expands to one token per frame."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A document attachment, which expands to a fixed number of tokens per page."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def _count_words(text: str) -> int:
    return len(text.split())


@dataclass(frozen=True)
class ChatFormat:
    """Configures which roles contribute to the loss and how each content type is counted in tokens.

    A turn's start and end markers count as one token each. Text is measured by ``count_tokens``,
    which counts words by default. An attachment with an unknown or non-positive size counts as one
    patch, frame or page.
    """

    loss_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    frames_per_second: int = 25
    tokens_per_page: int = 256
    count_tokens: Callable[[str], int] = _count_words
    turns_per_task: int = 100_000
    segment_chars: int = 1_000_000

    def format(self, turns: DataFrame) -> DataFrame:
        """Format rows of ``(conv_id, turn, role, parts)`` as one row per conversation.

        The result has ``conv_id``, ``segment``, the formatted ``text``, ``n_turns``, ``n_tokens``,
        ``loss_spans`` (half-open code point ranges of the text from ``loss_roles``) and the ordered
        ``attachments``, each with its ``uri``, placeholder ``start`` and token count.

        Turns are ordered by ``turn``, nulls last, with ties broken by role and content. Duplicate
        rows are kept, rows with a null ``conv_id`` form one conversation, and other columns are
        ignored. A null role, text or parts array is treated as empty. A part of unknown type is a
        document if it has a ``uri``, and text otherwise.

        A conversation that exceeds ``segment_chars`` or ``turns_per_task`` is split into several
        rows, ordered by ``segment`` and with ``whole`` set to false, so it never has to fit in one
        task. A turn is never split, regardless of length. Empty input produces empty output.
        """
        sort_cols = (
            F.col("conv_id"),
            F.col("turn").asc_nulls_last(),
            F.col("role"),
            F.col("parts"),
        )
        df = turns.select(
            "conv_id", "turn", "role", "parts", F.xxhash64("conv_id").alias("key")
        )
        skewed_counts_df = (
            df.groupBy("key").count().where(f"count > {self.turns_per_task}")
        )
        skewed_keys = Lookup.build(skewed_counts_df, "key").select()

        regular_df = (
            attach(df, skewed_keys, how="left_anti") if skewed_keys.n_rows else df
        )
        regular_df = (
            regular_df.drop("key")
            .repartition("conv_id")
            .sortWithinPartitions(*sort_cols)
        )
        formatted_df = _map_conversations(regular_df, self._segments, _SEGMENT_SCHEMA)
        if skewed_keys.n_rows == 0:
            return formatted_df
        skewed_df = attach(df, skewed_keys, how="left_semi").repartitionByRange(
            *sort_cols
        )
        skewed_df = skewed_df.sortWithinPartitions(*sort_cols).withColumn(
            "span", F.spark_partition_id()
        )
        return formatted_df.unionByName(
            _map_conversations(skewed_df, self._segments, _SEGMENT_SCHEMA)
        )

    def _segments(self, turns: Iterator[dict]) -> Iterator[dict]:
        flattener, start_index = Flattener(self), 0
        for index, turn in enumerate(turns):
            partition_offset = turn.get("span", 0) << 32
            if flattener.length >= self.segment_chars:
                yield flattener.result() | {
                    "segment": partition_offset + start_index,
                    "whole": False,
                }
                flattener, start_index = Flattener(self), index
            flattener.add_turn(turn["role"] or "", _parse_parts(turn["parts"] or []))
        is_whole = start_index == 0 and "span" not in turn
        yield flattener.result() | {
            "segment": partition_offset + start_index,
            "whole": is_whole,
        }


class Flattener:
    """Visitor that renders parts into one text and records loss spans and attachment offsets."""

    def __init__(self, chat_format: ChatFormat) -> None:
        self._format = chat_format
        self._pieces: list[str] = []
        self._loss_spans: list[tuple[int, int]] = []
        self._attachments: list[tuple[str, str | None, int, int]] = []
        self._under_loss = False
        self.length = self._n_turns = self._n_tokens = 0

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        self._under_loss = role in self._format.loss_roles
        escaped_role = escape(role.replace("%", "%25").replace("\n", "%0A"))
        self._write(
            f"{_OPEN}{escaped_role}\n", 1 + self._format.count_tokens(escaped_role)
        )
        for part in parts:
            part.accept(self)
        self._write(_CLOSE, 1)
        self._n_turns += 1

    def visit_text(self, part: Text) -> None:
        escaped = escape(part.text)
        if self._under_loss and escaped:
            self._loss_spans.append((self.length, self.length + len(escaped)))
        self._write(escaped, self._format.count_tokens(escaped))

    def visit_image(self, part: Image) -> None:
        patches = (
            (side or 0) / self._format.patch_pixels
            for side in (part.width, part.height)
        )
        self._attach("image", part.uri, math.prod(map(_to_token_count, patches)))

    def visit_audio(self, part: Audio) -> None:
        frames = (part.seconds or 0) * self._format.frames_per_second
        self._attach("audio", part.uri, _to_token_count(frames))

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _to_token_count(part.pages or 0) * self._format.tokens_per_page,
        )

    def result(self) -> dict:
        return {
            "text": "".join(self._pieces),
            "n_turns": self._n_turns,
            "n_tokens": self._n_tokens,
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
        }

    def _attach(self, part_type: str, uri: str | None, n_tokens: int) -> None:
        self._attachments.append((part_type, uri, self.length, n_tokens))
        self._write(f"<{part_type}/>", n_tokens)

    def _write(self, text: str, n_tokens: int) -> None:
        self._pieces.append(text)
        self.length += len(text)
        self._n_tokens += n_tokens


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse and checksum formatted conversations to verify a training set against its source.

    ``turns_sha256`` covers the role, a line feed, the content and a line feed of every turn.
    ``loss_chars`` and ``loss_sha256`` cover all text under the loss mask, unescaped. Whole
    conversations are hashed before the shuffle, and ``formatted_df`` is evaluated once. Hashing is
    sequential, so the segments of a split conversation are streamed through a single task.
    """

    def digest(segments: Iterator[dict]) -> Iterator[dict]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0
        )
        for segment in segments:
            for role, content in parse_turns(segment["text"]):
                turns_hash.update(f"{role}\n{content}\n".encode())
                totals["n_turns"] += 1
            for span in segment["loss_spans"]:
                loss_text = unescape(segment["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                totals["loss_chars"] += len(loss_text)
            totals["formatted_chars"] += len(segment["text"])
            totals["n_tokens"] += segment["n_tokens"]
        yield totals | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    def digest_if_whole(segments: Iterator[dict]) -> Iterator[dict]:
        for segment in segments:
            yield from digest(iter([segment])) if segment["whole"] else [segment]

    def digest_if_split(rows: Iterator[dict]) -> Iterator[dict]:
        first = next(rows)
        yield from [first] if first["text"] is None else digest(chain([first], rows))

    df = formatted_df.select(
        "conv_id", "segment", "whole", "text", "loss_spans", "n_tokens"
    )
    passthrough_ddl = "segment bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"
    df = _map_conversations(df, digest_if_whole, f"{_DIGEST_SCHEMA}, {passthrough_ddl}")
    df = df.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return _map_conversations(df, digest_if_split, _DIGEST_SCHEMA)


def _map_conversations(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], output_ddl: str
) -> DataFrame:
    """Stream each conversation's rows through ``func``. Partitions must be sorted by ``conv_id``."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            {"conv_id": conv_id} | result
            for conv_id, conversation in groupby(rows, itemgetter("conv_id"))
            for result in func(conversation)
        )
        for output_rows in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _parse_parts(raw_parts: list[dict | None]) -> Iterator[Part]:
    """Parse parts, merging adjacent text parts because a control string could span them."""
    for part_type, group in groupby(
        (_parse_part(raw) for raw in raw_parts if raw), type
    ):
        yield from (
            [Text("".join(part.text for part in group))] if part_type is Text else group
        )


def _parse_part(raw: dict) -> Part:
    match raw.get("type"), raw.get("uri"):
        case "image", uri:
            return Image(uri, raw.get("width"), raw.get("height"))
        case "audio", uri:
            return Audio(uri, raw.get("seconds"))
        case part_type, uri if part_type == "document" or (part_type != "text" and uri):
            return Document(uri, raw.get("pages"))
        case _:
            return Text(raw.get("text") or "")


def _to_token_count(units: float) -> int:
    return math.ceil(units) if 0 < units < 2**31 else 1
