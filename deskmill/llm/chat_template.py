"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.chat_layouts import LAYOUTS, Layouts, normalize_turns, make_turn
from deskmill.llm.columns import let, prefix_sums, span

_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `start`, role, `separator`, text and `end`.

    Roles and texts are escaped to prevent injection of these markers or of the `reserved` tokens
    used by other templates and tokenizers: backslashes are doubled, and a backslash is inserted
    after a marker's first character. The loss mask covers the text of the `trained` roles.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError(
                "a marker needs two characters or more and can't hold a backslash"
            )

    @property
    def markers(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        marker_pattern = "|".join(map(re.escape, self.markers))
        backslash_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(
            backslash_escaped, f"(?s)(?={marker_pattern}).", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Return a struct of the `formatted` text and its `loss_spans`, as code point offsets."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.start), self.escape(turn["role"]), F.lit(self.separator)
            )
            formatted_turn = F.concat(
                header, self.escape(turn["text"]), F.lit(self.end)
            )
            loss_offset = F.when(turn["role"].isin(*self.trained), F.length(header))
            length = F.length(formatted_turn).alias("length")
            return F.struct(
                formatted_turn.alias("whole"), length, loss_offset.alias("trained_from")
            )

        def compute_loss_span(rendered_turn: Column, end_offset: Column) -> Column:
            start = end_offset - rendered_turn["length"] + rendered_turn["trained_from"]
            return span(start, end_offset - len(self.end))

        def assemble(rendered_turns: Column) -> Column:
            spans = F.zip_with(
                rendered_turns, prefix_sums(rendered_turns["length"]), compute_loss_span
            )
            return F.struct(
                F.array_join(rendered_turns["whole"], "").alias("formatted"),
                F.filter(spans, lambda loss_span: loss_span["start"].isNotNull()).alias(
                    "loss_spans"
                ),
            )

        return let(F.transform(turns, render_turn), assemble)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns."""

        def parse_turn(formatted_turn: Column) -> Column:
            body = F.substr(formatted_turn, F.lit(len(self.start) + 1))
            role, text = (
                F.substring_index(body, self.separator, side) for side in (1, -1)
            )
            return make_turn(self.unescape(role), self.unescape(text))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss mask, unescaped and concatenated."""

        # Indexing by code point scans from the start of the string, so look up spans in short chunks.
        def concat_spans(chunks: Column) -> Column:
            def extract_span(loss_span: Column) -> Column:
                start, end = loss_span["start"], loss_span["end"]
                chunk_indices = F.sequence(
                    *((offset / _CHUNK_CHARS).cast("int") for offset in (start, end))
                )
                enclosing_text = F.array_join(
                    F.transform(chunk_indices, lambda i: F.get(chunks, i)), ""
                )
                return self.unescape(
                    F.substring(enclosing_text, start % _CHUNK_CHARS + 1, end - start)
                )

            return F.array_join(F.transform(loss_spans, extract_span), "")

        return let(
            F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0),
            concat_spans,
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Convert rows of `conv_id` and `record` to `conv_id`, `layout`, `formatted` and `loss_spans`.

    All columns except the ID are null for a record that matches no layout; see `normalize_turns`.
    """
    rendered = F.inline(F.array(template.render(F.col("turns"))))
    return normalize_turns(records_df, layouts).select("conv_id", "layout", rendered)
