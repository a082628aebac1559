"""Format conversations for training, from turns made of typed content parts.

A visitor flattens each turn's parts in order. Text is escaped. Image, audio and document parts
are replaced with placeholders and recorded with their URI and the number of tokens they expand to.
The loss mask covers only the assistant's text.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby
from math import ceil, isfinite
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, floor, lit, struct

from lullwatch.llm import texts

_PAGE_SCHEMA = """conv_id long, section long, page int, n_turns long, text string,
    loss_spans array<struct<start: int, end: int>>,
    attachments array<struct<type: string, uri: string, start: int, n_tokens: long>>,
    attachment_tokens long"""
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_attachments long, attachment_tokens long"""
_BATCH_ROWS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as `turn_start`, role, `role_end`, content, `turn_end`.

    Control strings in a role or text are escaped by inserting a backslash after their first
    character. Strings that already look escaped are escaped again, so the change is reversible.
    `reserved` lists additional strings that the model's tokenizer treats as special.
    """

    turn_start: str = "<s>"
    role_end: str = "<|content|>"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    other: str = "<|attachment|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls} | {"\\"}
        for control in self.controls:
            is_prefix = sum(other.startswith(control) for other in self.controls) > 1
            if (
                len(control) < 2
                or control[0] == "\\"
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"The control string {control!r} could overlap another"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        placeholders = self.image, self.audio, self.document, self.other
        return (
            self.turn_start,
            self.role_end,
            self.turn_end,
            *placeholders,
            *self.reserved,
        )

    def escape(self, text: str) -> str:
        return self._lookalikes.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )

    def unescape(self, text: str) -> str:
        return self._lookalikes.sub(lambda match: match[0].replace("\\", "", 1), text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and content of each turn. Placeholders remain in the content."""
        for turn in formatted.split(self.turn_end)[:-1]:
            role, content = turn.removeprefix(self.turn_start).split(self.role_end)
            yield self.unescape(role), self.unescape(content)

    @cached_property
    def _lookalikes(self) -> re.Pattern:
        patterns = (
            rf"{re.escape(control[0])}\\*{re.escape(control[1:])}"
            for control in self.controls
        )
        return re.compile("|".join(patterns))


class PageWriter:
    """A visitor that writes the content parts of each turn to one page of formatted text."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        self.length = self.n_turns = 0
        self._pieces = []
        self._loss_spans = []
        self._attachments = []
        self._pending, self._trained = [], False

    def visit_turn(self, role: str, parts: Iterable[dict | None]) -> None:
        template = self.template
        visitors = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self._write(template.turn_start + template.escape(role) + template.role_end)
        self._trained = role == template.trained_role
        for part in filter(None, parts):
            visitors.get(part.get("type") or "text", self.visit_other)(part)
        self._write_pending()
        self._write(template.turn_end)
        self.n_turns += 1

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent text parts and escape them together, as a control string could span them.
        self._pending.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        patch_size = self.template.patch_pixels
        patch_cols, patch_rows = (
            ceil(_get_positive_or_zero(part, dim) / patch_size)
            for dim in ("width", "height")
        )
        self._attach(part, self.template.image, patch_cols * patch_rows)

    def visit_audio(self, part: dict) -> None:
        n_tokens = (
            _get_positive_or_zero(part, "seconds") * self.template.tokens_per_second
        )
        self._attach(part, self.template.audio, n_tokens)

    def visit_document(self, part: dict) -> None:
        n_tokens = _get_positive_or_zero(part, "pages") * self.template.tokens_per_page
        self._attach(part, self.template.document, n_tokens)

    def visit_other(self, part: dict) -> None:
        self._attach(part, self.template.other, 0)

    def page(self) -> tuple:
        n_tokens = sum(attachment[-1] for attachment in self._attachments)
        return (
            self.n_turns,
            "".join(self._pieces),
            self._loss_spans,
            self._attachments,
            n_tokens,
        )

    def _attach(self, part: dict, placeholder: str, n_tokens: float) -> None:
        self._write_pending()
        self._attachments.append(
            (part["type"], part.get("uri"), self.length, max(1, ceil(n_tokens)))
        )
        self._write(placeholder)

    def _write_pending(self) -> None:
        text = self.template.escape("".join(self._pending))
        self._pending.clear()
        if text and self._trained:
            self._loss_spans.append((self.length, self.length + len(text)))
        self._write(text)

    def _write(self, text: str) -> None:
        self._pieces.append(text)
        self.length += len(text)


def text_parts(text_column: str = "text") -> Column:
    """Build the `parts` array for a text-only turn."""
    return array(
        struct(
            lit("text").alias("type"), texts.sanitize_text(text_column).alias("text")
        )
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 1024,
    page_chars: int = 1 << 18,
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `parts`) as pages; most conversations fit on one.

    A part has a `type` and, as needed, `text`, `uri`, `width`, `height`, `seconds` or `pages`. A
    page has `conv_id`, `section`, `page`, `n_turns`, `text`, `loss_spans`, `attachments` and
    `attachment_tokens`; offsets are in code points. Conversations are partitioned into sections of
    `section_turns` turn numbers, and a page ends with the turn that reaches `page_chars`. Long
    conversations are therefore never held in memory in full, and turns are never split.

    Turns are sorted by number (nulls last), then by role and content; duplicate rows are kept.
    A null role, text or parts list is treated as empty, null parts are skipped, and a null type
    defaults to text. An attachment of unknown type or size counts as one token. Null ids form one
    conversation, other columns are ignored, and empty input produces empty output.
    """
    input_df = turns_df.select(
        col("conv_id").cast("long"),
        floor(col("turn") / section_turns).cast("long").alias("section"),
        "turn",
        texts.sanitize_text("role").alias("role"),
        "parts",
    )

    def iter_pages(batches):
        for section_key, group in groupby(
            _iter_row_dicts(batches), itemgetter("conv_id", "section")
        ):
            page_number, writer = 0, PageWriter(template)
            for turn in group:
                if writer.length >= page_chars:
                    yield *section_key, page_number, *writer.page()
                    page_number = page_number + 1
                    writer = PageWriter(template)
                writer.visit_turn(turn["role"], turn["parts"] or ())
            yield *section_key, page_number, *writer.page()

    sort_keys = map(asc_nulls_last, input_df.columns)
    sorted_df = input_df.repartition("conv_id", "section").sortWithinPartitions(
        *sort_keys
    )
    return texts.map_batches(
        sorted_df, lambda batches: _columns(iter_pages(batches)), _PAGE_SCHEMA
    )


def compute_conversation_digests(
    pages_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted pages into one digest row per conversation, to audit against the source.

    `turns_sha256` hashes each turn's role and content, each followed by a line feed. `loss_chars`
    and `loss_sha256` cover the unescaped text under the loss mask. Partial digests cannot be
    merged, so all pages of a conversation are streamed sequentially through a single task.
    """

    def iter_digests(batches):
        for conv_id, group in groupby(_iter_row_dicts(batches), itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = n_attachments = attachment_tokens = 0
            for page in group:
                for role, content in template.parse(page["text"]):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for span in page["loss_spans"]:
                    text = template.unescape(page["text"][span["start"] : span["end"]])
                    loss_hash.update(text.encode())
                    loss_chars += len(text)
                n_chars += len(page["text"])
                n_attachments += len(page["attachments"])
                attachment_tokens += page["attachment_tokens"]
            loss_fields = loss_chars, loss_hash.hexdigest()
            yield conv_id, n_turns, turns_hash.hexdigest(), *loss_fields, n_chars, n_attachments, attachment_tokens

    sort_keys = map(asc_nulls_last, ["conv_id", "section", "page"])
    sorted_df = pages_df.repartition("conv_id").sortWithinPartitions(*sort_keys)
    return texts.map_batches(
        sorted_df, lambda batches: _columns(iter_digests(batches)), _DIGEST_SCHEMA
    )


def _get_positive_or_zero(part: dict, key: str) -> float:
    value = float(part.get(key) or 0)
    return value if isfinite(value) and value > 0 else 0


def _iter_row_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _columns(rows: Iterable[tuple]) -> Iterator[list]:
    return (list(map(list, zip(*batch))) for batch in batched(rows, _BATCH_ROWS))
